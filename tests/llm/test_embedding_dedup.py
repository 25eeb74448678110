"""Test cover trees and near-duplicate vector search against brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridhouse.llm.cover_tree import (
    CoverTree,
    build_levels,
    find_close_nodes,
    normalize_vectors,
    link_trees,
)
from gridhouse.llm.embedding_dedup import find_near_duplicate_vectors
from gridhouse.session import create_literal_df
from tests.llm.samples import reference_components

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clustered_vectors(seed, count, dimensions):
    """Generate vectors in clusters that range from tight to far wider than the threshold."""
    rng = np.random.default_rng(seed)
    cluster_ids = rng.integers(6, size=count)
    stddev = np.array([1e-9, 0.01, 0.1, 0.15, 0.3, 5])[cluster_ids, None]
    return rng.normal(size=(6, dimensions))[cluster_ids] + stddev * rng.normal(
        size=(count, dimensions)
    )


def tree_of(vectors):
    return CoverTree(
        vectors,
        np.ones(len(vectors), np.int64),
        build_levels(normalize_vectors(vectors)),
    )


def expected_links(rows, threshold=0.98):
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    norms = np.linalg.norm(vectors, axis=1)
    similarities = vectors @ vectors.T / np.outer(norms, norms)
    adjacency = (similarities >= threshold) & (labels == labels[:, None])
    roots = reference_components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    counts = zip(ids.tolist(), adjacency.sum(axis=1).tolist(), strict=True)
    return {(n, count - 1, roots[n], roots[n] == n) for n, count in counts}


def test_levels_are_nested_and_radii_halve():
    tree = tree_of(make_clustered_vectors(0, 500, 4))
    for level in range(tree.levels.shape[1] - 1):
        centres = tree.centres(level)
        child_centres = tree.centres(level + 1)
        assert (child_centres[centres] == centres).all() and (
            centres[child_centres] == centres
        ).all()
        assert tree.radii(level).max() <= 2 / 2**level + 1e-6


@pytest.mark.parametrize("dimensions", [2, 5, 64])
def test_dual_tree_traversal_matches_brute_force(dimensions):
    left, right = map(
        tree_of, np.split(make_clustered_vectors(dimensions, 700, dimensions), [300])
    )
    adjacency = left.points @ right.points.T >= 0.98
    link_counts, components = link_trees(left, right, 0.98)
    assert link_counts.tolist() == [*adjacency.sum(axis=1), *adjacency.sum(axis=0)]
    links = (np.argwhere(adjacency) + [0, 300]).tolist()
    assert dict(enumerate(components)) == reference_components(range(700), links)


def test_distant_trees_are_pruned_at_their_roots():
    noise = np.random.default_rng(0).normal(0, 0.05, (200, 3))
    assert (
        len(
            list(
                find_close_nodes(
                    tree_of(noise + [1, 0, 0]), tree_of(noise + [0, 1, 0]), 0.98
                )
            )
        )
        == 1
    )


@pytest.mark.parametrize(("dimensions", "block_rows"), [(3, 40), (32, 60), (8, 1_500)])
def test_links_match_brute_force(spark, dimensions, block_rows):
    vectors = make_clustered_vectors(dimensions, 500, dimensions).tolist()
    vectors += [vectors[7]] * 250
    rows = [(3 * n % 751, vector, int(n % 5 == 0)) for n, vector in enumerate(vectors)]
    embeddings = create_literal_df(spark, rows, SCHEMA)
    result = find_near_duplicate_vectors(embeddings, block_rows=block_rows).collect()
    assert len(result) == len(rows)
    assert set(map(tuple, result)) == expected_links(rows)


def test_threshold_boundary_and_edge_case_rows(spark):
    unit = [1.0, 0, 0, 0]
    nan = float("nan")
    inf = float("inf")
    # The second vector has norm 50, so its cosine similarity with the first is exactly 0.98.
    linked = [
        (1, unit, 0),
        (2, [49.0, 9, 3, 3], 0),
        (3, [1e300, 0], 0),
        (4, [1e-300, 0], 0),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 0, 0],
        [1.0, nan, 0, 0],
        [inf, 0, 0, 0],
    ]
    singletons = [(10 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [(30, unit, None), (31, unit, None), (32, unit, 1), (None, unit, 0)]
    embeddings = create_literal_df(
        spark, linked + singletons + [(5, unit, 2)] * 2, SCHEMA
    )
    result = find_near_duplicate_vectors(
        embeddings.withColumns({"node": F.lit(1), "vector": F.lit(2)})
    )
    expected = [(1, 1, 1, True), (2, 1, 1, False), (3, 1, 3, True), (4, 1, 3, False)]
    expected += [(5, 1, 5, True)] * 2 + [
        (row[0], 0, row[0], True) for row in singletons
    ]
    assert Counter(map(tuple, result.collect())) == Counter(expected)


def test_empty_input(spark):
    assert (
        find_near_duplicate_vectors(create_literal_df(spark, [], SCHEMA)).count() == 0
    )
