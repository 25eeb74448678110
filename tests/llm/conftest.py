"""Fixtures for the corpus tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from gridhouse.llm.bpe import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    """The default vocabulary."""
    return Vocabulary()


@pytest.fixture(scope="session")
def library_ids():
    """A reference encoder that uses the `tokenizers` library and the default vocabulary."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
