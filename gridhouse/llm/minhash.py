"""Near-duplicate document detection using one-permutation MinHash.

Each shingle is hashed once into one of 256 bins, and each bin keeps its minimum hash (Li, Owen and
Zhang 2012). Empty bins are filled by optimal densification (Shrivastava 2017). LSH banding assigns
documents to buckets, each bucket yields a star graph of candidate pairs, and each link is verified
against the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from gridhouse.llm.arrays import (
    lengths_to_offsets,
    get_lengths,
    split_batches_by_size,
    concat_ranges,
    mix64,
)
from gridhouse.llm.frames import select_id_and_bytes, stored
from gridhouse.llm.stars import (
    TILE_BYTES,
    keep_cluster_representatives,
    cluster_near_duplicates,
)

BINS = 256
_BIN_SHIFT = np.uint64(56)
_EMPTY_BIN = np.iinfo(np.uint64).max
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BATCH_BYTES = 4 << 20
_SKETCH_SCHEMA = (
    "doc_id long, n_bytes long, n_shingles long, digest binary, buckets array<long>"
)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    miss_rate: float = 1e-5,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least `threshold`.

    Returns one row per input row with `doc_id`, `n_shingles` (see `hash_shingles`), `component_id`
    (the minimum id in its connected component) and `kept` (true for that minimum id). There are no
    false positive links. A pair exactly at the threshold shares no bucket with a probability of
    about `miss_rate`.

    Null texts and texts without words have no links. Rows with a null `doc_id` also have none, and
    are kept with a null component. Rows with the same `doc_id` share a cluster, and other columns
    are ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must lie in (0, 1]."
        )
    texts = select_id_and_bytes(docs)
    band_size = compute_band_size(threshold, miss_rate)
    compute_sketches = partial(
        _sketch_batches, shingle_words=shingle_words, band=band_size
    )
    build_matcher = partial(
        _build_jaccard_matcher, shingle_words=shingle_words, threshold=threshold
    )
    sketches = stored(texts.mapInArrow(compute_sketches, _SKETCH_SCHEMA))
    clusters = cluster_near_duplicates(texts, sketches, build_matcher, tile_bytes)
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return one unmodified row per cluster found by `find_near_duplicates`."""
    return keep_cluster_representatives(
        docs, find_near_duplicates(docs, shingle_words, threshold)
    )


def compute_band_size(threshold: float, miss_rate: float) -> int:
    """Return the largest band size whose false negative rate at `threshold` meets `miss_rate`."""
    valid_sizes = (
        n for n in range(1, BINS + 1) if (1 - threshold**n) ** (BINS // n) <= miss_rate
    )
    return max(valid_sizes, default=1)


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles of `shingle_words` words.

    The text is split on ASCII whitespace, and only A-Z is lowercased. A text with too few words for
    a full shingle produces a single shorter one.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    shingles = word_hashes
    for offset in range(1, min(shingle_words, len(words))):
        shingles = shingles[:-1] * _ODD_MULTIPLIER + word_hashes[offset:]
    shingles = np.sort(mix64(shingles))
    return np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


def compute_signatures(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute the densified MinHash signature of each shingle set, as a row of `BINS` values."""
    signatures = np.full((len(shingle_sets), BINS), _EMPTY_BIN, np.uint64)
    for signature, shingles in zip(signatures, shingle_sets, strict=True):
        np.minimum.at(signature, (shingles >> _BIN_SHIFT).view(np.int64), shingles)
    is_filled = signatures != _EMPTY_BIN
    rows, bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    # Each empty bin follows its own pseudo-random probe sequence, which is the same for every set,
    # and copies the value of the first bin that was filled before densification.
    for attempt in count(1):
        if not rows.size:
            return signatures
        probe_hashes = mix64(
            np.arange(attempt * BINS, (attempt + 1) * BINS, dtype=np.uint64)
        )
        source_bins = (probe_hashes >> _BIN_SHIFT).view(np.int64)[bins]
        hit = is_filled[rows, source_bins]
        signatures[rows[hit], bins[hit]] = signatures[rows[hit], source_bins[hit]]
        rows, bins = rows[~hit], bins[~hit]


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int, band: int
) -> Iterator[pa.RecordBatch]:
    num_bands = BINS // band
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        shingle_sets = [
            hash_shingles(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        bin_hashes = mix64(
            compute_signatures(shingle_sets) + np.arange(BINS, dtype=np.uint64)
        )
        bucket_keys = (
            bin_hashes[:, : num_bands * band]
            .reshape(-1, band)
            .sum(axis=1)
            .view(np.int64)
        )
        offsets = pa.array(range(0, len(bucket_keys) + 1, num_bands), pa.int32())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": get_lengths(batch["text"]),
                "n_shingles": sizes,
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                "buckets": pa.ListArray.from_arrays(
                    offsets, bucket_keys, mask=pa.array(sizes == 0)
                ),
            }
        )


def _build_jaccard_matcher(
    texts: list[bytes], shingle_words: int, threshold: float
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build a matcher that checks exact Jaccard similarity on the full shingle sets.

    It uses integer arithmetic so that pairs exactly at the threshold match.
    """
    shingle_sets = [hash_shingles(text, shingle_words) for text in texts]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    unique_shingles, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    offsets = lengths_to_offsets(sizes)
    numerator, denominator = (
        Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
    )

    def match_candidates(hub: int, candidates: np.ndarray) -> np.ndarray:
        in_hub = np.zeros(len(unique_shingles), bool)
        in_hub[shingle_ids[offsets[hub] : offsets[hub + 1]]] = True
        prefix_sums = lengths_to_offsets(
            in_hub[shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]]
        )
        overlap = np.diff(prefix_sums[lengths_to_offsets(sizes[candidates])])
        return (overlap > 0) & (
            denominator * overlap
            >= numerator * (sizes[hub] + sizes[candidates] - overlap)
        )

    return match_candidates
