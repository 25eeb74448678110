"""Test deduplication when a table has many exact duplicates of one row, including its ID."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from gridhouse.llm import minhash, suffix_dedup
from gridhouse.llm.frames import select_id_and_bytes
from gridhouse.llm.stars import cluster_near_duplicates
from tests.llm.samples import create_documents_df, random_text

TEXT = random_text(random.Random(0), 80)
COPIES = 3_000
ROWS = [(1, TEXT)] * COPIES + [(2, f"{TEXT} more"), (None, TEXT), (None, TEXT)]


def test_rows_are_deduplicated_before_tile_comparison(spark):
    def make_matcher(tile_texts):
        assert len(tile_texts) == 2
        return lambda pivot, candidates: np.ones(len(candidates), bool)

    texts = select_id_and_bytes(create_documents_df(spark, ROWS))
    sketch_columns = {
        "n_bytes": F.length("text"),
        "digest": F.md5("text"),
        "buckets": F.array(F.lit(0)),
    }
    clusters = cluster_near_duplicates(
        texts, texts.withColumns(sketch_columns).drop("text"), make_matcher
    )
    assert clusters.filter("component_id = 1").count() == COPIES + 1


def test_minhash_keeps_one_copy_of_duplicate_rows(spark):
    deduplicated = minhash.drop_near_duplicates(create_documents_df(spark, ROWS))
    assert Counter(row.doc_id for row in deduplicated.collect()) == {1: 1, None: 2}


def test_suffixes_of_duplicate_rows_are_sorted_once(spark, monkeypatch):
    max_group_sizes = []
    original_sort = suffix_dedup._sorted

    def sort_spy(segments, *args, **kwargs):
        max_group_sizes.append(
            segments.groupBy("anchor").count().agg(F.max("count")).first()[0] or 0
        )
        return original_sort(segments, *args, **kwargs)

    monkeypatch.setattr(suffix_dedup, "_sorted", sort_spy)
    result = suffix_dedup.remove_duplicate_spans(
        create_documents_df(spark, ROWS)
    ).select("doc_id", "n_removed")
    assert max(max_group_sizes) <= 2
    expected = {(1, 0): COPIES, (2, len(TEXT)): 1, (None, 0): 2}
    assert Counter(map(tuple, result.collect())) == expected
