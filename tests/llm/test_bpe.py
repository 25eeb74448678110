"""Tests comparing batched BPE with the `tokenizers` library."""

from __future__ import annotations

import json
import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridhouse.llm import bpe
from gridhouse.session import create_literal_df
from tests.llm.samples import create_documents_df, random_text

EDGE_CASE_STRINGS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|endoftext",
        "'s",
        "'LL",
        "''t",
        "'",
    ),
    *(" ", "  ", "\n", "\x0b", "\x1c", "\x85", "\xa0", " ", "\x00", "́", "e", "É"),
    *(
        "ΟΔΟΣ",
        "İ",
        "ß",
        "ſ",
        "ǅ",
        "12",
        "½",
        "aaaaa",
        "!!!",
        "....",
        "中文",
        "🙂",
        "한",
        "ᅡ",
    ),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request):
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return bpe.Vocabulary(path), Tokenizer.from_file(str(path))


def assert_same_as_library(pair, texts):
    vocabulary, tokenizer = pair
    expected = [
        enc.ids for enc in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    decoded = tokenizer.decode_batch(expected, skip_special_tokens=False)
    assert vocabulary.decode(ids).to_pylist() == decoded


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=4)).map("".join)
    )
)
def test_matches_library_on_edge_case_texts(pair, texts):
    assert_same_as_library(pair, texts)


def test_matches_library_across_first_two_unicode_planes(pair):
    chars = [chr(code) for code in [*range(0x3000), *range(0xE000, 0x20000, 13)]]
    assert_same_as_library(pair, [f"A{char}b {char}{char}'s" for char in chars])


def test_matches_library_on_very_long_words(pair):
    assert_same_as_library(
        pair, ["a" * 100_001, random_text(random.Random(0), 9_000).replace(" ", "")]
    )


def test_encodes_and_decodes_edge_case_rows_in_spark(spark, vocabulary, library_ids):
    rows = [
        (1, None),
        (2, ""),
        (None, "Hi"),
        (3, "a b"),
        (3, "a b"),
        (4, random_text(random.Random(0), 90_000)),
    ]
    encoded_df = bpe.encode(
        create_documents_df(spark, rows, "ids", "decoded"), vocabulary, decoded=True
    )
    actual = encoded_df.collect()
    expected = Counter((doc_id, tuple(library_ids(text))) for doc_id, text in rows)
    assert Counter((row.doc_id, tuple(row.ids)) for row in actual) == expected
    assert dict(bpe.decode(encoded_df, vocabulary).collect()) == {
        r.doc_id: r.decoded for r in actual
    }


def test_unknown_ids_are_skipped(spark, vocabulary, library_ids):
    rows = [(1, None), (2, [None, -4, *library_ids("hi there"), 10**6])]
    decoded_df = bpe.decode(
        create_literal_df(spark, rows, "doc_id long, ids array<int>"), vocabulary
    )
    assert dict(decoded_df.collect()) == {1: "", 2: "hi</w> there</w>"}


def test_encode_handles_empty_dataframe(spark, vocabulary):
    assert bpe.encode(create_documents_df(spark, []), vocabulary).count() == 0


def test_vocabulary_rejects_unsupported_options(tmp_path):
    spec = {
        "model": {"type": "BPE", "dropout": 0.1},
        "added_tokens": [],
        "pre_tokenizer": None,
    }
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary(tmp_path / "other.json")
