"""Test which intermediate data remains in scratch space after each operator returns."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from gridhouse.llm import minhash, suffix_dedup
from gridhouse.llm.embedding_dedup import find_near_duplicate_vectors
from gridhouse.llm.frames import interim_tables
from gridhouse.session import create_literal_df
from tests.llm.samples import create_documents_df, random_text
from tests.llm.test_embedding_dedup import (
    SCHEMA,
    make_clustered_vectors,
    expected_links,
)


def stored_columns(directory):
    files = list(directory.rglob("*.parquet"))
    assert files
    return {name for file in files for name in pq.read_schema(file).names}


@pytest.fixture
def near_copies(spark):
    text = random_text(random.Random(0), 80)
    return create_documents_df(spark, [(1, text), (2, f"{text} more")])


def test_interim_tables_are_cleaned_up_on_error(spark, scratch):
    with pytest.raises(InterruptedError), interim_tables(spark, "trial") as materialize:
        assert materialize(materialize(spark.range(3))).count() == 3
        assert stored_columns(scratch) == {"id"}
        raise InterruptedError
    assert not list(scratch.iterdir())


def test_minhash_leaves_no_text_in_scratch(near_copies, scratch):
    clusters = minhash.find_near_duplicates(near_copies)
    assert not stored_columns(scratch) & {"text", "bucket"}
    assert [row.component_id for row in clusters.collect()] == [1, 1]


def test_suffix_dedup_leaves_only_spans_in_scratch(near_copies, scratch):
    deduplicated = suffix_dedup.deduplicate_substrings(near_copies)
    assert stored_columns(scratch) == {"doc_id", "text_key", "spans"}
    assert deduplicated.filter("doc_id = 2").first().text == " more"


def test_embedding_dedup_leaves_no_vectors_in_scratch(spark, scratch):
    rows = [
        (n, vector, 0)
        for n, vector in enumerate(make_clustered_vectors(0, 60, 3).tolist())
    ]
    result = find_near_duplicate_vectors(
        create_literal_df(spark, rows, SCHEMA), block_rows=40
    )
    assert stored_columns(scratch) == {"vec_id", "n_links", "node", "root"}
    assert set(map(tuple, result.collect())) == expected_links(rows)
