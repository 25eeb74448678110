"""Test MinHash clusters against brute-force Jaccard similarity of shingle sets."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from gridhouse.llm import minhash
from gridhouse.llm.stars import cluster_near_duplicates
from gridhouse.session import create_literal_df
from tests.llm.samples import (
    reference_components,
    create_documents_df,
    random_text,
    replace_random_words,
)


def shingles(text, width):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return {
        tuple(words[n : n + width]) for n in range(max(len(words) - width, 0) + 1)
    } - {()}


def expected_clusters(rows, width, threshold_percent):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    links = [
        (left, right)
        for left, right in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[left] & shingle_sets[right]))
        and 100 * overlap
        >= threshold_percent
        * (len(shingle_sets[left]) + len(shingle_sets[right]) - overlap)
    ]
    return {
        (n, len(shingle_sets[n]), root, n == root)
        for n, root in reference_components(shingle_sets, links).items()
    }


@pytest.mark.parametrize(
    ("width", "percent", "tile_bytes"), [(3, 85, 1 << 20), (5, 80, 8_000)]
)
def test_clusters_match_brute_force(spark, width, percent, tile_bytes):
    rng = random.Random(width)
    base_texts = [random_text(rng, n_words) for n_words in (20, 60, 100, 150)]
    shared_prefix = random_text(rng, 60)
    texts = [
        replace_random_words(rng, rng.choice(base_texts), rng.randint(1, 4))
        for _ in range(150)
    ]
    texts += [
        f"{shared_prefix} {random_text(rng, rng.randint(3, 12))}" for _ in range(60)
    ]
    texts += [random_text(rng, rng.randint(1, 6)) for _ in range(60)] + [
        base_texts[2]
    ] * 40
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), texts, strict=True))
    docs = create_documents_df(spark, rows, "root", "buckets", "kept")
    result = minhash.find_near_duplicates(
        docs, width, percent / 100, tile_bytes=tile_bytes
    ).collect()
    assert len(result) == len(rows)
    assert set(map(tuple, result)) == expected_clusters(rows, width, percent)


def test_threshold_boundary_and_edge_case_texts(spark):
    words = [f"w{n}" for n in range(22)]
    long_text = random_text(random.Random(0), 80_000)
    # Sharing 17 of 20 shingles exactly meets the threshold; 16 of 20 is below it.
    rows = [(1, " ".join(words)), (2, " ".join(words[:19])), (3, " ".join(words[4:]))]
    rows += [
        (4, None),
        (5, None),
        (6, ""),
        (7, " \t\n"),
        (8, "Two Words"),
        (9, "two\x0bwords "),
    ]
    rows += [
        (10, "É"),
        (11, "é"),
        (12, "two\xa0words"),
        (13, long_text),
        (14, f"{long_text} end"),
    ]
    result = set(
        map(
            tuple,
            minhash.find_near_duplicates(
                create_documents_df(spark, rows), 3, 0.85
            ).collect(),
        )
    )
    assert result == expected_clusters(rows, 3, 85)
    assert {row[0] for row in result if not row[3]} == {2, 9, 14}


def test_keeps_one_row_per_cluster(spark):
    text = random_text(random.Random(0), 50)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (None, text),
        (3, None),
        (4, None),
    ]
    deduplicated = minhash.drop_near_duplicates(
        create_documents_df(spark, rows, "row", "copy")
    )
    assert deduplicated.columns == ["doc_id", "text", "row", "copy"]
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [1, None, 3, 4]
    )


def test_empty_input(spark):
    assert minhash.drop_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_finds_links_between_non_pivot_bucket_members(spark):
    texts = create_literal_df(
        spark, [(n, bytes([n])) for n in range(30)], "doc_id long, text binary"
    )
    sketches = texts.selectExpr(
        "doc_id", "1L AS n_bytes", "text AS digest", "array(1L) AS buckets"
    )

    def make_matcher(tile_texts):
        values = np.array([text[0] for text in tile_texts])
        return lambda pivot, candidates: np.abs(values[candidates] - values[pivot]) == 7

    clusters = cluster_near_duplicates(
        texts, sketches, make_matcher, tile_bytes=1_500
    ).collect()
    assert {row.doc_id: row.component_id for row in clusters} == {
        n: n % 7 for n in range(30)
    }


@pytest.mark.parametrize("size", [6, 60, 6_000])
def test_signatures_estimate_jaccard_similarity_at_any_set_size(size):
    hashes = np.random.default_rng(size).integers(
        2**64, size=(200, size), dtype=np.uint64
    )
    left = minhash.compute_signatures(hashes[:, : 2 * size // 3])
    right = minhash.compute_signatures(hashes[:, size // 3 :])
    assert (left == right).mean() == pytest.approx(1 / 3, abs=0.015)
