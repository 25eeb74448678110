"""Test each pipeline stage in isolation, with edge-case rows and conflicting column names."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridhouse.llm.corpus import read_table
from gridhouse.session import create_literal_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "row",
    "score",
    "lang_pred",
    "statistics",
    "kept",
    "copy",
    "spans",
    "ids",
    "length",
)


@pytest.fixture(scope="module")
def odd_rows(spark, small_dir):
    """Return synthetic `(doc_id, text)` pairs built from shuffled words, keyed by edge case."""
    docs, labels = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    clean_docs = (
        docs.join(labels, "doc_id")
        .filter("quality = 1 AND lang = 'en'")
        .orderBy("doc_id")
    )
    words = " ".join(row.text for row in clean_docs.collect()).split(" ")
    rng = random.Random(1)
    repeated_text, shared_text, null_id_text = (
        " ".join(rng.sample(words, 300)) for _ in range(3)
    )
    return {
        "repeated": [(1, repeated_text)] * 2,
        "first of a tie": [(2, shared_text)],
        "second of a tie": [(3, shared_text)],
        "without id": [(None, null_id_text)] * 2,
        "without text": [(4, None), (5, ""), (None, None)],
        "very long": [(6, " ".join(rng.choices(words, k=150_000)))],
    }


def rows_excluding(rows_by_case, *excluded):
    return Counter(
        row
        for case, rows in rows_by_case.items()
        if case not in excluded
        for row in rows
    )


@pytest.fixture(scope="module")
def docs(spark, odd_rows):
    rows = [(*row, None, None, None) for row in rows_excluding(odd_rows).elements()]
    conflicting_columns = {name: F.lit("in the way") for name in CONFLICTING_COLUMNS}
    return (
        create_literal_df(spark, rows, SCHEMA)
        .repartition(3)
        .withColumns(conflicting_columns)
    )


def run_stage_and_collect(stage, docs, data_dir):
    """Run a stage, assert that it preserves all columns, and count its `(doc_id, text)` pairs."""
    output_df = stage(docs.sparkSession, docs, data_dir)
    rows = output_df.collect()
    assert output_df.dtypes == docs.dtypes
    assert all(
        row[name] == "in the way" for row in rows for name in CONFLICTING_COLUMNS
    )
    return Counter((row.doc_id, row.text) for row in rows)


def test_language_stage_drops_only_rows_without_text(docs, odd_rows, small_dir):
    result = run_stage_and_collect(
        corpus_pipeline.keep_known_languages, docs, small_dir
    )
    assert result == rows_excluding(odd_rows, "without text")


def test_quality_stage_filters_on_text_only(docs, odd_rows, medium_dir):
    result = run_stage_and_collect(corpus_pipeline.keep_good_quality, docs, medium_dir)
    assert result == rows_excluding(odd_rows, "without text")


def test_near_duplicate_stage_deduplicates_within_and_across_ids(
    docs, odd_rows, small_dir
):
    result = run_stage_and_collect(corpus_pipeline.drop_near_copies, docs, small_dir)
    assert result == rows_excluding(odd_rows, "second of a tie") - Counter(
        odd_rows["repeated"][:1]
    )


def test_passage_stage_drops_only_duplicate_text_with_higher_id(
    docs, odd_rows, small_dir
):
    result = run_stage_and_collect(
        corpus_pipeline.cut_repeated_passages, docs, small_dir
    )
    assert result == rows_excluding(odd_rows, "second of a tie")


def test_packing_stage_packs_every_row(spark, docs, odd_rows, small_dir, library_ids):
    expected = Counter()
    for doc_id, text in rows_excluding(odd_rows).elements():
        expected[doc_id] += len(library_ids(text)) + 1
    chunks = corpus_pipeline.pack_sequences(spark, docs, small_dir)
    assert dict(chunks.groupBy("doc_id").sum("length").collect()) == expected
    assert chunks.select("sequence_id").distinct().count() == chunks.count()
