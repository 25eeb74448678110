"""Cover trees over blocks of vectors (Beygelzimer et al. 2006), with dual-tree traversal.

The metric is Euclidean (chord) distance between unit vectors. Unlike cosine distance, it satisfies
the triangle inequality, so the distance between two centres and their covering radii bound the
distance between any pair of their descendants.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np

# Numerical tolerance for distances. Bounds are padded by this margin, and borderline pairs are
# resolved by computing their cosine similarity directly.
RESOLUTION = 1e-6


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and rescale each row exactly to avoid overflow or underflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def build_greedy_net(
    points: np.ndarray, radius: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Greedily cover all points with centres more than `radius` apart.

    Yields the index of each centre and the indices of the points it newly covers.
    """
    uncovered = np.ones(len(points), bool)
    for centre in range(len(points)):
        if uncovered[centre]:
            in_radius = uncovered[centre:] & (
                points[centre:] @ points[centre] >= 1 - radius**2 / 2
            )
            in_radius[0] = True
            uncovered[centre:] &= ~in_radius
            yield centre, centre + np.flatnonzero(in_radius)


def build_levels(points: np.ndarray) -> np.ndarray:
    """Return the index of each point's covering centre, with one column per tree level.

    The first level is the root and the last has one leaf per point. Between levels, the radius is
    halved until at least one point falls outside it. Existing centres are retained, and new centres
    are chosen from the points that are no longer covered.
    """
    levels = [np.zeros(len(points), np.int32)]
    while (
        distances := np.linalg.norm(points - points[levels[-1]], axis=1)
    ).max() > RESOLUTION:
        radius = 2 ** (np.ceil(np.log2(distances.max() - RESOLUTION / 2)) - 1)
        parents = levels[-1]
        centres = levels[-1].copy()
        outside_radius = distances > radius
        for parent in np.unique(parents[outside_radius]):
            uncovered = np.flatnonzero(outside_radius & (parents == parent))
            for centre, covered in build_greedy_net(points[uncovered], radius):
                centres[uncovered[covered]] = uncovered[centre]
        levels.append(centres)
    return np.stack([*levels, np.arange(len(points), dtype=np.int32)], axis=1)


@dataclass(frozen=True)
class CoverTree:
    """Cover tree for one block: its vectors, their duplicate counts and `build_levels` output."""

    vectors: np.ndarray
    weights: np.ndarray
    levels: np.ndarray

    @cached_property
    def points(self) -> np.ndarray:
        """The vectors normalized to unit length."""
        return normalize_vectors(self.vectors)

    def centres(self, level: int) -> np.ndarray:
        """Return each point's centre index. Beyond the last level, each point is its own centre."""
        return self.levels[:, min(level, self.levels.shape[1] - 1)]

    def radii(self, level: int) -> np.ndarray:
        """Return the distance from each centre to its farthest covered point, indexed by centre."""
        centres = self.centres(level)
        radii = np.zeros(len(self.points))
        np.maximum.at(
            radii, centres, np.linalg.norm(self.points - self.points[centres], axis=1)
        )
        return radii

    def children(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the children of the sorted `nodes` and each child's parent index in `nodes`."""
        child_nodes = np.unique(
            self.centres(level + 1)[np.isin(self.centres(level), nodes)]
        )
        return child_nodes, np.searchsorted(nodes, self.centres(level)[child_nodes])


def find_close_nodes(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Find all point pairs with cosine similarity of at least `threshold` by dual-tree traversal.

    Yields each level, the nodes visited in each tree, and a boolean matrix marking the node pairs
    whose points all match. Node pairs too far apart to contain a match are pruned. Every matching
    point pair descends from exactly one marked node pair.
    """
    max_distance = cosine_to_distance(threshold)
    left_nodes = right_nodes = np.zeros(1, np.int64)
    undecided = np.ones((1, 1), bool)
    for level in count():
        left_radii = left.radii(level)[left_nodes, None]
        right_radii = right.radii(level)[right_nodes]
        excess_distance = (
            cosine_to_distance(left.points[left_nodes] @ right.points[right_nodes].T)
            - max_distance
        )
        margin = left_radii + right_radii + RESOLUTION
        is_close = undecided & (excess_distance <= -margin)
        undecided &= ~is_close & (excess_distance <= margin)
        if level + 1 >= max(left.levels.shape[1], right.levels.shape[1]):
            rows, columns = np.nonzero(undecided)
            left_vectors = rescale_vectors(left.vectors[left_nodes[rows]])
            right_vectors = rescale_vectors(right.vectors[right_nodes[columns]])
            norm_products = np.sqrt(
                (left_vectors * left_vectors).sum(axis=1)
                * (right_vectors * right_vectors).sum(axis=1)
            )
            is_close[rows, columns] = (left_vectors * right_vectors).sum(
                axis=1
            ) / norm_products >= threshold
            undecided[:] = False
        yield level, left_nodes, right_nodes, is_close
        rows = np.flatnonzero(undecided.any(axis=1))
        columns = np.flatnonzero(undecided.any(axis=0))
        if not rows.size:
            return
        left_nodes, left_parents = left.children(level, left_nodes[rows])
        right_nodes, right_parents = right.children(level, right_nodes[columns])
        undecided = undecided[np.ix_(rows[left_parents], columns[right_parents])]


def link_trees(
    left: CoverTree, right: CoverTree, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's weighted match count in the other tree and its connected component.

    Points from `left` come first. Components are formed by matches between the two trees and are
    labelled with their smallest point index.
    """
    right_offset = len(left.points)
    components = np.arange(right_offset + len(right.points))
    match_counts = np.zeros_like(components)
    for level, left_nodes, right_nodes, is_close in find_close_nodes(
        left, right, threshold
    ):
        rows, columns = np.nonzero(is_close)
        left_nodes = left_nodes[rows]
        right_nodes = right_nodes[columns] + right_offset
        centres = np.concatenate(
            [left.centres(level), right.centres(level) + right_offset]
        )
        node_weights = np.zeros_like(components)
        matched_weights = np.zeros_like(components)
        np.add.at(node_weights, centres, np.concatenate([left.weights, right.weights]))
        np.add.at(matched_weights, left_nodes, node_weights[right_nodes])
        np.add.at(matched_weights, right_nodes, node_weights[left_nodes])
        match_counts += matched_weights[centres]
        matched_points = np.flatnonzero(matched_weights[centres])
        _union_groups(components, matched_points, centres[matched_points])
        _union_groups(components, left_nodes, right_nodes)
    return match_counts, components


def _union_groups(components: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge the components joined by each edge in place, using the smallest member as the root."""
    while (unmerged := components[src] != components[dst]).any():
        src = components[src[unmerged]]
        dst = components[dst[unmerged]]
        np.minimum.at(components, np.maximum(src, dst), np.minimum(src, dst))
        while (components[components] != components).any():
            components[:] = components[components]
