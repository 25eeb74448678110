"""Tests for suffix sorting and substring deduplication against brute-force references."""

from __future__ import annotations

import random
from bisect import bisect_left
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridhouse.llm import suffix_dedup
from gridhouse.llm.frames import stored
from gridhouse.llm.suffix_dedup import remove_duplicate_spans, deduplicate_substrings
from gridhouse.llm.suffix_sort import rank_suffixes
from gridhouse.session import create_literal_df
from tests.llm.samples import create_documents_df, random_text, replace_random_words


def expected_removals(rows, length):
    """Yield each row's ID, removed spans and remaining bytes by indexing every window."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if row[0] is not None):
        for start in range(len(text) - length + 1):
            min_doc_ids.setdefault(text[start : start + length], doc_id)
    for doc_id, text in rows:
        mask = [False] * len(text)
        for start in range(len(text) - length + 1) if doc_id is not None else ():
            if min_doc_ids[text[start : start + length]] < doc_id:
                mask[start : start + length] = [True] * length
        removed_runs = [
            list(run)
            for removed, run in groupby(range(len(text)), mask.__getitem__)
            if removed
        ]
        remaining = bytes(
            byte for byte, removed in zip(text, mask, strict=True) if not removed
        )
        yield doc_id, tuple((run[0], run[-1] + 1) for run in removed_runs), remaining


def assert_removals_match(spark, rows, length, **options):
    docs_df = create_documents_df(
        spark, rows, "spans", "row", "text_key", "shared", "kept"
    )
    result = remove_duplicate_spans(docs_df, length, **options).collect()
    actual = [
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept)) for row in result
    ]
    assert Counter(actual) == Counter(expected_removals(rows, length))
    assert all(
        row.n_removed == len((row.text or "").encode()) - len(row.kept)
        for row in result
    )
    assert all(row.row == row.text_key == "in the way" for row in result)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"\x00", b"\xff", b"a" * 20, b"ab" * 9]), max_size=40
    ),
    st.integers(8, 70),
    st.integers(1, 3),
)
def test_suffix_ranks_match_naive_sort(parts, depth, num_buckets):
    text = b"".join(parts) + b"a" * depth
    starts = np.arange(len(text) - depth + 1)
    bucket_ids = starts * num_buckets // len(starts)
    keys = [(bucket_ids[start], text[start : start + depth]) for start in starts]
    ranks = rank_suffixes(np.frombuffer(text, np.uint8), starts, bucket_ids, depth)
    sorted_keys = sorted(keys)
    assert ranks.tolist() == [bisect_left(sorted_keys, key) for key in keys]


@pytest.mark.parametrize(
    ("length", "bucket_limit"), [(50, 2_000), (50, 2), (8, 20), (33, 5)]
)
def test_removed_spans_match_brute_force(spark, length, bucket_limit):
    rng = random.Random(length)
    passage = random_text(rng, 60, "bb")
    phrase = random_text(rng, 7)
    base = random_text(rng, 120, "cc")
    text_factories = [
        lambda: random_text(rng, rng.randint(1, 90)),
        lambda: f"{random_text(rng, 9)} {passage[rng.randrange(90) :]} {random_text(rng, rng.randint(0, 9))}",
        lambda: f"{random_text(rng, 12)} {phrase} {random_text(rng, 12)}",
        lambda: replace_random_words(rng, base, rng.randint(0, 6)),
        lambda: "ab" * rng.randint(1, 60) + "a" * rng.randint(0, 70),
    ]
    rows = [
        (doc_id, rng.choice(text_factories)())
        for doc_id in rng.sample(range(-500, 500), 200)
    ]
    assert_removals_match(spark, rows, length, bucket_limit=bucket_limit)


def test_edge_case_rows_match_brute_force(spark):
    rng = random.Random(1)
    text_a = random_text(rng, 30)
    text_b = random_text(rng, 30, "bb")
    long_text = random_text(rng, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (None, text_a),
        (3, text_a),
        (3, text_a),
        (None, text_a),
        (4, text_b + text_b),
    ]
    rows += [
        (5, text_a),
        (5, random_text(rng, 30)),
        (6, text_a[:49]),
        (7, text_a[:50]),
        (8, long_text),
        (9, long_text[9:]),
    ]
    # Windows must not span document boundaries.
    rows += [
        (10, text_a[-25:] + text_b[:25]),
        (2**63 - 1, text_b),
        (-(2**63), "z" * 50),
        (11, "z" * 99),
    ]
    assert_removals_match(spark, rows, 50)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(create_documents_df(spark, [])).count() == 0


def test_deduplication_drops_partial_utf8_characters(spark):
    shared = "q" * 50
    # The characters after the passage share their first byte, and those before it share their last.
    rows = [(1, f"é{shared}ä"), (2, f"aũ{shared}öb"), (3, shared), (4, None), (5, "")]
    result_df = deduplicate_substrings(create_documents_df(spark, rows, "spans"))
    assert result_df.columns == ["doc_id", "text", "spans"]
    assert dict(result_df.drop("spans").collect()) == {
        1: rows[0][1],
        2: "ab",
        4: None,
        5: "",
    }


def test_frequent_anchor_sends_one_representative_to_its_group():
    partitioned = suffix_dedup._partition_anchors(
        np.arange(1_000), np.full(1_000, 7 << 32), groups=16
    )
    sizes = {row["group"]: len(row["ids"]) for row in partitioned.to_pylist()}
    assert sizes[7] == 1 and sum(sizes.values()) == 1_001


def test_splits_oversized_bucket_of_duplicates_and_variants(spark):
    rng = random.Random(2)
    texts = [random_text(rng, 30) for _ in range(100)] + [random_text(rng, 30)] * 2_000
    rows = [(n, 0, 0, 52, 7, text.encode()[:52]) for n, text in enumerate(texts)]
    skewed_df = create_literal_df(spark, rows, suffix_dedup._SEGMENT_SCHEMA)
    segments_df = suffix_dedup._split_oversized_buckets(skewed_df, 50, 20, stored)
    sizes_df = segments_df.filter("bytes IS NOT NULL").groupBy("anchor").count()
    num_buckets, max_size = sizes_df.agg(F.count("*"), F.max("count")).first()
    assert num_buckets == 3 * 101 and max_size <= 20


def test_frequent_short_phrase_is_not_split_into_single_windows(spark, monkeypatch):
    # Synthetic documents: one shared phrase surrounded by random hex digits.
    rng = random.Random(3)
    phrase = "a phrase that all texts have here"
    rows = [
        (n, f"{rng.randbytes(20).hex()}{phrase}{rng.randbytes(20).hex()}")
        for n in range(400)
    ]
    rows += [(400, rows[7][1][9:]), (401, rows[8][1][:-9])]
    monkeypatch.setattr(
        suffix_dedup, "_single_windows", lambda *_: pytest.fail("cut up")
    )
    assert_removals_match(spark, rows, 50, bucket_limit=20)
