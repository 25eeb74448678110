"""Deep-shallow suffix sorting (Manzini and Ferragina 2004), vectorized over a task's buckets.

Multikey quicksort orders each bucket's suffixes by their first few bytes. Groups that remain tied
have long common prefixes, which quicksort would scan repeatedly. Each such group is inserted into
a blind trie instead, whose leaves give the sort order.
"""

from __future__ import annotations

import numpy as np

from gridhouse.llm.arrays import lengths_to_offsets, runs

WORD_BYTES = 8
_BYTE_PLACE_VALUES = np.uint64(256) ** np.arange(WORD_BYTES, dtype=np.uint64)


def sliding_uint64_words(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a big-endian uint64, preserving byte sort order."""
    padded = np.concatenate((data, np.zeros(WORD_BYTES, np.uint8)))
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def rank_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    shallow_words: int = 2,
) -> np.ndarray:
    """Return the inverse suffix array: the number of suffixes that sort before each of `starts`.

    Suffixes are ordered by bucket and then by their first `depth` bytes, and ties share a rank.
    `buckets` must be sorted, `depth` at least eight, and every suffix at least `depth` bytes long.
    """
    words = sliding_uint64_words(data)
    shallow_depth = WORD_BYTES * min(shallow_words, depth // WORD_BYTES)
    ranks = np.repeat(*runs(buckets))
    _multikey_quicksort(words, starts, ranks, shallow_depth)

    representatives = np.empty_like(starts)
    representatives[ranks] = starts
    tied_idx = np.flatnonzero(representatives[ranks] != starts)
    lcp = _common_prefix_lengths(
        words, starts[tied_idx], representatives[ranks[tied_idx]], shallow_depth, depth
    )
    # A group whose suffixes all equal its representative is a single-leaf trie and already sorted.
    needs_trie = np.zeros(len(starts), bool)
    needs_trie[ranks[tied_idx[lcp < depth]]] = True
    deep_idx = np.flatnonzero(needs_trie[ranks])
    if deep_idx.size:
        tries = _BlindTries(
            data, words, representatives[needs_trie], shallow_depth, depth
        )
        leaves = tries.insert(
            starts[deep_idx], (np.cumsum(needs_trie) - 1)[ranks[deep_idx]]
        )
        ranks[deep_idx] += tries.count_before(leaves)
    return ranks


def _multikey_quicksort(
    words: np.ndarray, starts: np.ndarray, ranks: np.ndarray, shallow_depth: int
) -> None:
    """Refine `ranks` in place using the first `shallow_depth` bytes.

    Each pass does a three-way partition of every unsorted group around a random pivot word. Only
    the partition equal to the pivot advances to its next word.
    """
    rng = np.random.default_rng(0)
    active = np.arange(len(starts))
    active_ranks = ranks.copy()
    offsets = np.zeros(len(starts), np.int16)
    while active.size:
        run_starts, sizes = runs(active_ranks)
        keys = words[starts[active] + offsets]
        pivots = np.repeat(
            keys[run_starts + (rng.random(len(sizes)) * sizes).astype(int)], sizes
        )
        less, greater = keys < pivots, keys > pivots
        equal = ~(less | greater)
        num_less, num_equal = (
            np.add.reduceat(mask, run_starts, dtype=np.int64) for mask in (less, equal)
        )
        active_ranks += (
            np.repeat(num_less, sizes) * ~less + np.repeat(num_equal, sizes) * greater
        )
        ranks[active] = active_ranks
        offsets += equal * np.int16(WORD_BYTES)
        partitions = (
            (less, num_less),
            (equal & (offsets < shallow_depth), num_equal),
            (greater, sizes - num_less - num_equal),
        )
        unsorted = [
            np.flatnonzero(mask & np.repeat(size > 1, sizes))
            for mask, size in partitions
        ]
        order = np.concatenate(unsorted)
        active = active[order]
        active_ranks = active_ranks[order]
        offsets = offsets[order]


def _common_prefix_lengths(
    words: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    known_prefix_len: int,
    depth: int,
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix pair, capped at `depth`.

    The first `known_prefix_len` bytes are assumed to match.
    """
    lcp = np.full(len(left), depth)
    active = np.arange(len(left))
    for offset in range(known_prefix_len, depth, WORD_BYTES):
        diff_bits = words[offset:][left] ^ words[offset:][right]
        is_equal = diff_bits == 0
        trailing_bytes = np.searchsorted(
            _BYTE_PLACE_VALUES, diff_bits[~is_equal], "right"
        )
        lcp[active[~is_equal]] = np.minimum(offset + WORD_BYTES - trailing_bytes, depth)
        active = active[is_equal]
        left = left[is_equal]
        right = right[is_equal]
    return lcp


class _BlindTries:
    """A forest of compressed tries whose nodes store a branching offset instead of a label.

    Each node has a `parent`, an `offset` (the full depth for a leaf) and one `sample` suffix from
    its subtree. Node n is a sentinel above the n-th trie, so that every real node has a parent.
    `stems` is the number of sentinels.
    """

    def __init__(
        self,
        data: np.ndarray,
        words: np.ndarray,
        representatives: np.ndarray,
        shallow_depth: int,
        depth: int,
    ) -> None:
        self.data = data
        self.words = words
        self.shallow = shallow_depth
        self.depth = depth
        self.parent = self.offset = self.sample = np.empty(0, np.int64)
        sentinels = self._add(
            np.full(len(representatives), -1), shallow_depth - 1, representatives
        )
        self._add(sentinels, depth, representatives)
        self.stems = len(sentinels)

    def _add(
        self, parents: np.ndarray, offsets: np.ndarray | int, samples: np.ndarray
    ) -> np.ndarray:
        self.parent = np.append(self.parent, parents)
        self.offset = np.append(self.offset, np.broadcast_to(offsets, len(parents)))
        self.sample = np.append(self.sample, samples)
        return np.arange(len(self.parent) - len(parents), len(self.parent))

    def _edge_keys(self, nodes: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        return nodes * 256 + self.data[suffixes + self.offset[nodes]]

    def _edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted edge keys, each encoding (parent, byte), and their child nodes."""
        keys = self._edge_keys(self.parent[self.stems :], self.sample[self.stems :])
        order = np.argsort(keys)
        return keys[order], order + self.stems

    def _descend(self, suffixes: np.ndarray, nodes: np.ndarray) -> None:
        """Advance `nodes` in place to the deepest match, comparing only the branching bytes."""
        keys, children = self._edges()
        active = np.arange(len(nodes))
        while (active := active[self.offset[nodes[active]] < self.depth]).size:
            lookup_keys = self._edge_keys(nodes[active], suffixes[active])
            edge_idx = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
            has_edge = keys[edge_idx] == lookup_keys
            active = active[has_edge]
            nodes[active] = children[edge_idx[has_edge]]

    def insert(self, suffixes: np.ndarray, trie_ids: np.ndarray) -> np.ndarray:
        """Insert suffixes into the given tries and return their leaves.

        All suffixes descend together, and each is compared with one sample to find its insertion
        point. Each pass inserts one suffix per insertion point, and the rest retry from there.
        """
        leaves = np.empty_like(suffixes)
        pending = np.arange(len(suffixes))
        nodes = trie_ids.copy()
        while pending.size:
            starts = suffixes[pending]
            self._descend(starts, nodes)
            lcp = _common_prefix_lengths(
                self.words, starts, self.sample[nodes], self.shallow, self.depth
            )
            while (too_deep := self.offset[self.parent[nodes]] >= lcp).any():
                nodes[too_deep] = self.parent[nodes[too_deep]]
            has_leaf = lcp == self.depth
            leaves[pending[has_leaf]] = nodes[has_leaf]

            on_edge = self.offset[nodes] > lcp
            retry_nodes = np.where(on_edge, self.parent[nodes], nodes)
            insert_idx = np.flatnonzero(~has_leaf)
            branch_bytes = self.data[starts[insert_idx] + lcp[insert_idx]].astype(
                np.int64
            )
            insertion_keys = nodes[insert_idx] * 257 + np.where(
                on_edge[insert_idx], 256, branch_bytes
            )
            insert_idx = insert_idx[np.unique(insertion_keys, return_index=True)[1]]
            split_idx = insert_idx[on_edge[insert_idx]]
            branch_nodes = self._add(
                self.parent[nodes[split_idx]], lcp[split_idx], starts[split_idx]
            )
            self.parent[nodes[split_idx]] = branch_nodes
            nodes[split_idx] = branch_nodes
            leaves[pending[insert_idx]] = self._add(
                nodes[insert_idx], self.depth, starts[insert_idx]
            )
            has_leaf[insert_idx] = True
            pending = pending[~has_leaf]
            nodes = retry_nodes[~has_leaf]
        return leaves

    def count_before(self, leaves: np.ndarray) -> np.ndarray:
        """Given each suffix's leaf, count the suffixes in the same trie that sort before it."""
        paths = [(np.arange(len(leaves)), leaves)]
        while (has_real_parent := self.parent[paths[-1][1]] >= self.stems).any():
            suffixes, nodes = paths[-1]
            paths.append(
                (suffixes[has_real_parent], self.parent[nodes[has_real_parent]])
            )
        subtree_sizes = np.bincount(np.concatenate([nodes for _, nodes in paths]))
        children = self._edges()[1]
        first_child, child_counts = runs(self.parent[children])
        prefix_sums = lengths_to_offsets(subtree_sizes[children])
        left_counts = np.zeros_like(subtree_sizes)
        left_counts[children] = prefix_sums[:-1] - np.repeat(
            prefix_sums[first_child], child_counts
        )
        ranks = np.zeros_like(leaves)
        for suffixes, nodes in paths:
            ranks[suffixes] += left_counts[nodes]
        return ranks
