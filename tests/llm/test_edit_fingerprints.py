"""Test the edit-distance embedding against a scalar reference and its search against all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridhouse.llm import edit_fingerprints
from gridhouse.llm.edit_fingerprints import (
    EditEmbedding,
    batch_within_edit_distance,
    find_edit_duplicates,
    fingerprint_similarity,
    is_within_edit_distance,
)
from gridhouse.session import create_literal_df
from tests.llm.samples import create_documents_df, random_text


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def apply_random_edits(rng, text, n_edits):
    """Apply `n_edits` random character insertions, deletions or substitutions to the text."""
    for _ in range(n_edits):
        pos, (inserted, n_deleted) = rng.randrange(len(text)), rng.choice(
            [("#", 0), ("", 1), ("#", 1)]
        )
        text = text[:pos] + inserted + text[pos + n_deleted :]
    return text


def scalar_fingerprint(embedding, text, scale):
    advance_bits = embedding._coins()
    symbols = [ord(char) % 255 + 1 for char in text] + [0]
    samples = []
    for walk in range(embedding.walks):
        emitted, pos = [], 0
        for step in range(16 << scale):
            emitted.append(symbols[pos])
            pos += int(
                advance_bits[step % len(advance_bits), 256 * walk + symbols[pos]]
            )
        assert pos == len(text)
        sample_offsets = [i << scale for i in range(128)]
        samples += [
            embedding._sampled_bits(offset)[emitted[offset // 8]]
            for offset in sample_offsets
        ]
    return f"{scale:02}{bytes(samples).decode()}"


def test_batched_fingerprints_match_scalar_reference_on_full_text(spark):
    rng, embedding = random.Random(0), EditEmbedding()
    texts = [
        None,
        "",
        "\x00",
        "ÿ🙂",
        *(random_text(rng, n, "cc") for n in (1, 2, 9, 10, 80, 700, 20_000)),
    ]
    docs = create_documents_df(spark, enumerate(texts * 2)).select(
        "text", embedding.fingerprint("text")
    )
    result = set(map(tuple, docs.collect()))
    assert len(result) == len(texts)
    for text, fingerprint in result:
        assert fingerprint == scalar_fingerprint(
            embedding, text or "", int(fingerprint[:2])
        )
    assert embedding.sample(pa.array([], pa.binary()))[1].shape == (0, 4, 128)


def test_samples_are_independent_of_batch_size(monkeypatch):
    rng = random.Random(4)
    embedding = EditEmbedding(walks=12)
    texts = pa.array([random_text(rng, rng.randint(0, 60)).encode() for _ in range(20)])
    expected = embedding.sample(texts)[1]
    monkeypatch.setattr(edit_fingerprints, "_WALKED_TEXTS", 3)
    assert np.array_equal(embedding.sample(texts)[1], expected)


def test_similarity_decreases_with_edit_count(spark):
    rng, embedding = random.Random(1), EditEmbedding()
    texts = [random_text(rng, rng.randint(100, 400)) for _ in range(60)]
    rows = [
        (n_edits, text, apply_random_edits(rng, text, n_edits))
        for n_edits in (0, 2, 40)
        for text in texts
    ]
    rows += [(999, text, random_text(rng, rng.randint(1, 900))) for text in texts] + [
        (0, None, "")
    ]
    pairs = create_literal_df(spark, rows, "edits int, one string, other string")
    similarity = fingerprint_similarity(
        embedding.fingerprint("one"), embedding.fingerprint("other")
    ).alias("near")
    means = dict(
        pairs.select("edits", similarity).groupBy("edits").avg("near").collect()
    )
    assert 1 == means[0] > means[2] > 0.85 > means[40] > 0.2 > means[999] > 0
    assert (
        pairs.select(
            fingerprint_similarity(
                embedding.fingerprint("one"), F.lit(None).cast("string")
            )
        ).first()[0]
        is None
    )


@settings(max_examples=400, deadline=None)
@given(
    st.text("ab", max_size=9),
    st.text("ab", max_size=9),
    st.integers(0, 9),
    st.integers(0, 90),
)
def test_distance_check_matches_levenshtein(left, right, limit, prefix_length):
    arrays = (
        np.frombuffer(b"c" * prefix_length + text.encode(), np.uint8)
        for text in (left, right)
    )
    assert is_within_edit_distance(*arrays, limit) == (
        levenshtein(left, right) <= limit
    )


@settings(max_examples=400, deadline=None)
@given(
    st.text("ab", max_size=12), st.lists(st.tuples(st.text("ab"), st.integers(0, 12)))
)
def test_batch_distance_check_uses_per_candidate_limits(query, candidates):
    arrays = [
        np.frombuffer(text.encode(), np.uint8)
        for text in (query, *(t for t, _ in candidates))
    ]
    limits = np.array([limit for _, limit in candidates], np.int64)
    expected = [levenshtein(query, text) <= limit for text, limit in candidates]
    assert (
        batch_within_edit_distance(arrays[0], arrays[1:], limits).tolist() == expected
    )


def test_clusters_only_texts_within_edit_threshold(spark):
    rng = random.Random(2)
    # The fingerprint scale changes at about 890 characters, and some pairs straddle that boundary.
    base_texts = [
        random_text(rng, 400)[:n_chars] for n_chars in [*range(870, 910), 400, 2_000]
    ]
    rows = [(10 * n, text) for n, text in enumerate(base_texts)]
    rows += [
        (10 * n + 1, apply_random_edits(rng, text, 1) + "###")
        for n, text in enumerate(base_texts)
    ]
    rows += [(10 * n + 2, text[:-30] + "%" * 30) for n, text in enumerate(base_texts)]
    docs = create_documents_df(spark, rows, "digest", "kept")
    result = find_edit_duplicates(docs, max_share=0.01).collect()
    expected = {doc_id: doc_id - (doc_id % 10 == 1) for doc_id, _ in rows}
    assert {row.doc_id: row.component_id for row in result} == expected
    # Thirty edits are within the default `max_share` only for the 2,000-character text.
    result = find_edit_duplicates(docs).collect()
    assert {row.doc_id: row.component_id for row in result} == expected | {412: 410}


def test_edit_threshold_is_inclusive_at_any_length(spark):
    # The texts and their edits are synthetic.
    rng, rows, expected = random.Random(3), [], {}

    def substitute_evenly(text, n_edits):
        return "".join(
            "#" if n % 32 == 0 and n < 32 * n_edits else x for n, x in enumerate(text)
        )

    def shift_text(text, n_edits):
        return text[n_edits // 2 : -(n_edits - n_edits // 2)] + "#" * (
            n_edits - n_edits // 2
        )

    for n_chars in (100, 900, 1_700, 10_000, 60_000):
        for apply_edits in (
            substitute_evenly,
            shift_text,
            lambda text, n_edits: text[n_edits:],
        ):
            for extra_edits, n_words in ((0, n_chars), (1, n_chars), (0, 5), (1, 5)):
                text = random_text(rng, n_words, rng.choice(["aa", "cc"]))
                text, base_id = (text * (n_chars // len(text) + 1))[:n_chars], len(rows)
                rows += [
                    (base_id, text),
                    (base_id + 1, apply_edits(text, 3 * n_chars // 100 + extra_edits)),
                ]
                expected |= {base_id: base_id, base_id + 1: base_id + extra_edits}
    result = find_edit_duplicates(create_documents_df(spark, rows)).collect()
    assert {row.doc_id: row.component_id for row in result} == expected


def test_edge_case_rows_and_empty_input(spark):
    rows = [(1, None), (2, ""), (3, "a"), (3, "a"), (4, "b"), (None, "a")]
    result = Counter(
        map(tuple, find_edit_duplicates(create_documents_df(spark, rows)).collect())
    )
    expected = [(1, 1, True), (2, 1, False), (3, 3, True), (3, 3, True), (4, 4, True)]
    assert result == Counter([*expected, (None, None, True)])
    assert find_edit_duplicates(create_documents_df(spark, [])).count() == 0
