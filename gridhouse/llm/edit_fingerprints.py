"""Fingerprints from a randomised edit embedding (Chakraborty, Goldenberg and Koucký 2016).

At each step, a random walk emits its current character and uses a random bit to decide whether to
advance. The bit is indexed by step and character and is shared by all texts. After an edit, the
walks over two texts diverge until they resynchronise and agree from then on, so a small edit
distance gives a small Hamming distance between embeddings.

A fingerprint samples four bits at each of 128 evenly spaced steps of each walk. The spacing is the
smallest power of two that reaches past the end of the text, so texts of any length are fully
covered. It is encoded as a two-digit scale and one hex digit per sample, or `-` once the walk ends.

For a fixed edit ratio, longer texts allow more edits, so their walks are in sync less of the time.
Near-duplicate detection therefore also uses LSH bands over character n-grams, which need no
alignment and are preserved in the same proportion at any text length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridhouse.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    get_lengths,
    list_array,
    slice_by_size,
    concat_ranges,
    runs,
    mix64,
)
from gridhouse.llm.frames import select_id_and_bytes, stored, encode_utf8
from gridhouse.llm.minhash import BINS, compute_band_size, compute_signatures
from gridhouse.llm.stars import cluster_near_duplicates

SAMPLES = 128
# At scale 0 each step is sampled eight times, so even very short texts produce many samples.
_SAMPLES_PER_STEP = 8
_RANDOM_BITS_PERIOD = 2048
_HEX_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)
_END_MARKER = ord("-")
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LSH_NGRAM_SIZE = 8
_COUNT_FILTER_NGRAM_SIZE = 3
_NGRAM_BATCH_BYTES = 1 << 20
_STRIDE = 512
# Number of texts walked per block, chosen so the characters being read stay in the CPU cache.
_WALKED_TEXTS = 512
_SKETCH_SCHEMA = "doc_id long, n_bytes long, digest binary, buckets array<long>"


def _to_code_points(text: bytes) -> np.ndarray:
    return np.frombuffer(text.decode(errors="replace").encode("utf-32-le"), np.uint32)


def _select_scales(lengths: np.ndarray) -> np.ndarray:
    """Choose scales whose samples span a full walk, which takes about two steps per character."""
    steps = 2 * lengths + 6 * np.sqrt(2 * lengths) + 16
    return np.ceil(np.log2(steps * _SAMPLES_PER_STEP / SAMPLES)).astype(np.int64)


def _downsample(samples: np.ndarray, scale_deltas: np.ndarray) -> np.ndarray:
    """Downsample each text's samples as if its scale were increased by `scale_deltas`."""
    downsampled = np.full_like(samples, _END_MARKER)
    for delta in np.unique(scale_deltas).tolist():
        strided = samples[scale_deltas == delta, :, :: 1 << delta]
        downsampled[scale_deltas == delta, :, : strided.shape[2]] = strided
    return downsampled


def _parse_fingerprints(fingerprints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    encoded = flatten_bytes(fingerprints)[0].reshape(len(fingerprints), -1)
    return (encoded[:, :2] - ord("0")) @ [10, 1], encoded[:, 2:].reshape(
        len(encoded), -1, SAMPLES
    )


@dataclass(frozen=True)
class EditEmbedding:
    """An edit distance embedding built from independent random walks.

    Fingerprints are comparable only if they were computed with the same `walks` and `seed`.
    """

    walks: int = 4
    seed: int = 0

    def fingerprint(self, text: Column | str) -> Column:
        """Fingerprint the full text, independently of other rows. Null is treated as empty."""

        @F.arrow_udf("string")
        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            lengths, samples = self.sample(texts)
            scale_digits = np.stack(
                np.divmod(_select_scales(lengths), 10), axis=1
            ).astype(np.uint8) + ord("0")
            encoded = np.hstack(
                [scale_digits, samples.reshape(len(texts), self.walks * SAMPLES)]
            )
            widths = np.full(len(texts), encoded.shape[1])
            return binary_array(encoded.ravel(), widths).cast(pa.string())

        return compute_fingerprints(encode_utf8(text))

    def sample(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's character count and per-walk samples, walking all texts as a batch."""
        # Each text ends with sentinel symbol 0. Its advance bit is always 0, so walks stop there.
        symbols = [
            (_to_code_points(text.as_py()) % 255 + 1).astype(np.uint8) for text in texts
        ]
        lengths = np.array([len(text) for text in symbols], np.int64)
        order = np.argsort(-lengths, kind="stable")
        symbols = np.frombuffer(
            b"\0".join([*(symbols[row] for row in order), b""]), np.uint8
        )
        advance_bits = self._coins()
        positions = np.repeat(lengths_to_offsets(lengths[order] + 1)[:-1], self.walks)
        scales = _select_scales(lengths[order])
        schedule = sorted(
            (sample_index << int(scales[start]), sample_index, start, start + size)
            for start, size in zip(*runs(scales), strict=True)
            for sample_index in range(SAMPLES)
        )
        samples = np.empty((len(texts), self.walks, SAMPLES), np.uint8)
        steps_taken, active_positions = 0, positions
        for sample_time, sample_index, start, stop in schedule:
            if steps := range(steps_taken, sample_time // _SAMPLES_PER_STEP):
                active_positions = active_positions[
                    : np.flatnonzero(symbols.take(active_positions) > 0).max(initial=-1)
                    + 1
                ]
                self._walk(active_positions, symbols, advance_bits, steps)
                steps_taken = steps.stop
            emitted = symbols.take(positions.reshape(-1, self.walks)[start:stop])
            samples[order[start:stop], :, sample_index] = self._sampled_bits(
                sample_time
            )[emitted]
        return lengths, samples

    def _walk(
        self,
        positions: np.ndarray,
        symbols: np.ndarray,
        advance_bits: np.ndarray,
        steps: range,
    ) -> None:
        """Advance `positions` in place over `steps`. Each text's walks are stored contiguously."""
        table_offsets = np.tile(256 * np.arange(self.walks), _WALKED_TEXTS)
        table_offsets = table_offsets.astype(np.min_scalar_type(256 * self.walks))
        for start in range(0, len(positions), len(table_offsets)):
            block = positions[start : start + len(table_offsets)]
            block_offsets = table_offsets[: len(block)]
            for step in steps:
                current_symbols = symbols.take(block, mode="wrap")
                block += advance_bits[step % _RANDOM_BITS_PERIOD].take(
                    current_symbols + block_offsets, mode="wrap"
                )

    def _draws(self, stream_id: int, start: int, count: int) -> np.ndarray:
        """Generate seeded random numbers, reproducible across processes and NumPy versions."""
        stream_seed = mix64(np.array([4 * self.seed + stream_id], np.uint64))
        return mix64(stream_seed + np.arange(start, start + count, dtype=np.uint64))

    def _coins(self) -> np.ndarray:
        """Return the random advance bit for each walk and symbol at every step of one period."""
        draws = self._draws(1, 0, _RANDOM_BITS_PERIOD * self.walks * 256 // 64).astype(
            "<u8"
        )
        advance_bits = np.unpackbits(draws.view(np.uint8)).reshape(
            _RANDOM_BITS_PERIOD, -1
        )
        advance_bits[:, ::256] = 0
        return advance_bits

    def _sampled_bits(self, sample_time: int) -> np.ndarray:
        """Return a lookup table mapping each symbol to four random bits, encoded as a hex digit."""
        digits = _HEX_DIGITS[self._draws(2, 256 * sample_time, 256) >> np.uint64(60)]
        digits[0] = _END_MARKER
        return digits

    def band_keys(
        self, samples: np.ndarray, scales: np.ndarray, bands: int, band_size: int
    ) -> np.ndarray:
        """Return `bands` LSH keys per walk, hashing one random sample from each of `band_size` segments."""
        segment_size = SAMPLES // band_size
        draws = self._draws(3, 0, self.walks * bands * band_size).reshape(
            self.walks, bands, band_size
        )
        sample_indices = segment_size * np.arange(band_size) + (
            draws % np.uint64(segment_size)
        ).view(np.int64)
        values = samples[:, np.arange(self.walks)[:, None, None], sample_indices]
        keys = (values * mix64(draws)).sum(axis=3).reshape(len(samples), -1)
        return mix64(keys + scales.astype(np.uint64)[:, None]).view(np.int64)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples, ignoring those where both walks have ended.

    This estimates one minus the normalized Hamming distance between the embeddings: 1 for identical
    texts, including empty ones, and about 0.1 for unrelated prose. Returns null if either
    fingerprint is null.
    """

    @F.arrow_udf("double")
    def compute_similarity(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        is_valid = (get_lengths(left_batch) > 0) & (get_lengths(right_batch) > 0)
        similarities = np.zeros(len(is_valid))
        if is_valid.any():
            parsed = [
                _parse_fingerprints(batch.filter(is_valid))
                for batch in (left_batch, right_batch)
            ]
            common_scales = np.maximum(parsed[0][0], parsed[1][0])
            left_samples, right_samples = (
                _downsample(samples, common_scales - scales)
                for scales, samples in parsed
            )
            n_compared = (
                (left_samples != _END_MARKER) | (right_samples != _END_MARKER)
            ).sum(axis=(1, 2))
            similarities[is_valid] = 1 - (left_samples != right_samples).sum(
                axis=(1, 2)
            ) / np.maximum(n_compared, 1)
        return pa.array(similarities, mask=~is_valid)

    return compute_similarity(left, right)


def find_edit_duplicates(
    docs_df: DataFrame,
    max_share: float = 0.03,
    *,
    miss_rate: float = 1e-4,
    embedding: EditEmbedding = EditEmbedding(walks=12),
    bands: int = 4,
    band_samples: int = 16,
) -> DataFrame:
    """Cluster near-duplicate documents by normalized edit distance.

    Two texts of any length match if their edit distance is at most `max_share` times the longer
    length. Candidate pairs share an LSH band of sampled bits or character n-grams and are verified
    exactly, so there are no false positives. The n-gram bands are sized for `max_share`: a pair at
    that threshold with worst-case edit positions shares no band with probability about `miss_rate`.

    Returns `doc_id`, `component_id` (the smallest id in the connected component) and `kept` for
    each input row. Null text is treated as empty. Rows with a null `doc_id` are kept with a null
    component, rows with the same `doc_id` share a component, and other columns are ignored.
    """
    if not 0 <= max_share < 1:
        raise ValueError("The share of edits must lie in [0, 1).")
    edit_ratio = Fraction(max_share).limit_denominator(1_000_000)

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            lengths, samples = embedding.sample(batch["text"])
            minhash_keys = _compute_minhash_bands(batch["text"], max_share, miss_rate)
            # A longer match may use a larger scale, so emit band keys at every scale up to that of
            # the longest possible match. Texts too short to allow an edit match by digest only.
            max_match_lengths = (
                lengths
                * edit_ratio.denominator
                // (edit_ratio.denominator - edit_ratio.numerator)
            )
            base_scales, keys = _select_scales(lengths), []
            n_scales = np.where(
                max_match_lengths > lengths,
                _select_scales(max_match_lengths) - base_scales + 1,
                0,
            )
            for delta in range(n_scales.max(initial=1)):
                downsampled = _downsample(samples, np.full_like(base_scales, delta))
                embedding_keys = embedding.band_keys(
                    downsampled, base_scales + delta, bands, band_samples
                )
                keys.append(
                    np.hstack(
                        [embedding_keys, minhash_keys + (base_scales + delta)[:, None]]
                    )
                )
            bucket_keys = np.stack(keys, axis=1)[
                np.arange(len(keys)) < n_scales[:, None]
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": get_lengths(batch["text"]),
                    "digest": [
                        xxhash.xxh3_128_digest(text.as_py()) for text in batch["text"]
                    ],
                    "buckets": list_array(
                        bucket_keys.ravel(), n_scales * bucket_keys.shape[1]
                    ),
                }
            )

    texts_df = select_id_and_bytes(docs_df)
    sketches_df = stored(texts_df.mapInArrow(compute_sketches, _SKETCH_SCHEMA))
    matcher_factory = partial(_build_edit_distance_matcher, share=edit_ratio)
    return cluster_near_duplicates(texts_df, sketches_df, matcher_factory).select(
        "doc_id", "component_id", "kept"
    )


def _hash_ngrams(code_points: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every character n-gram, including the padded n-grams at both ends of the text."""
    padding = np.zeros(ngram_size - 1, np.uint64)
    padded = np.concatenate([padding, code_points + 1, padding])
    hashes = np.zeros(len(code_points) + ngram_size - 1, np.uint64)
    for offset in range(ngram_size):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= _ODD_MULTIPLIER
    return hashes


def _compute_minhash_bands(
    texts: pa.Array, max_share: float, miss_rate: float
) -> np.ndarray:
    """Compute MinHash band keys over each text's n-gram multiset, numbering repeated n-grams.

    One edit changes at most `ngram_size` n-grams, so texts within `max_share` differ in at most a
    fraction `ngram_size * max_share` of them. This gives a lower bound on Jaccard similarity, even
    for highly repetitive texts.
    """
    ngram_size = max(
        (n for n in range(1, _LSH_NGRAM_SIZE + 1) if n * max_share <= 1 / 4), default=1
    )
    band_size = compute_band_size(
        (1 - ngram_size * max_share) / (1 + ngram_size * max_share), miss_rate
    )

    def hash_ngram_multiset(text: bytes) -> np.ndarray:
        hashes = np.sort(_hash_ngrams(_to_code_points(text), ngram_size))
        return mix64(hashes + concat_ranges(0, runs(hashes)[1]).view(np.uint64))

    chunks = (
        texts[rows].to_pylist()
        for rows in slice_by_size(get_lengths(texts), _NGRAM_BATCH_BYTES)
    )
    signatures = np.vstack(
        [
            compute_signatures([hash_ngram_multiset(text) for text in chunk])
            for chunk in chunks
        ]
    )
    bin_hashes = mix64(signatures + np.arange(BINS, dtype=np.uint64))[
        :, : BINS - BINS % band_size
    ]
    return bin_hashes.reshape(len(texts), -1, band_size).sum(axis=2).view(np.int64)


def _build_edit_distance_matcher(
    texts: list[bytes], share: Fraction
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build an exact edit distance matcher that prefilters pairs by length and n-gram counts."""
    decoded = [_to_code_points(text) for text in texts]
    lengths = np.array([len(text) for text in decoded], np.int64)
    hash_bits = int(lengths.mean() + 1).bit_length()

    @cache
    def count_ngrams(row: int) -> np.ndarray:
        bins = _hash_ngrams(decoded[row], _COUNT_FILTER_NGRAM_SIZE) >> np.uint64(
            64 - hash_bits
        )
        return np.bincount(bins.view(np.int64), minlength=1 << hash_bits).astype(
            np.int32
        )

    def match_candidates(query_row: int, candidate_rows: np.ndarray) -> np.ndarray:
        max_lengths = np.maximum(lengths[query_row], lengths[candidate_rows])
        max_edits = max_lengths * share.numerator // share.denominator
        eligible = np.flatnonzero(
            np.abs(lengths[candidate_rows] - lengths[query_row]) <= max_edits
        )
        is_match = np.zeros(len(candidate_rows), bool)
        if eligible.size:
            overlap = np.minimum(
                [count_ngrams(row) for row in candidate_rows[eligible]],
                count_ngrams(query_row),
            ).sum(axis=1)
            eligible = eligible[
                max_lengths[eligible] + _COUNT_FILTER_NGRAM_SIZE - 1 - overlap
                <= _COUNT_FILTER_NGRAM_SIZE * max_edits[eligible]
            ]
        if eligible.size:
            candidate_texts = [decoded[row] for row in candidate_rows[eligible]]
            is_match[eligible] = batch_within_edit_distance(
                decoded[query_row], candidate_texts, max_edits[eligible]
            )
        return is_match

    return match_candidates


def is_within_edit_distance(one: np.ndarray, other: np.ndarray, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most `max_edits`."""
    return bool(batch_within_edit_distance(one, [other], np.array([max_edits]))[0])


def batch_within_edit_distance(
    one: np.ndarray, others: list[np.ndarray], max_edits: np.ndarray
) -> np.ndarray:
    """Return a mask of the `others` within their `max_edits` of `one` (Landau and Vishkin 1989).

    For each edit count, tracks the furthest position in `one` reached on each diagonal of each
    pair's dynamic programming table.
    """
    lengths = np.array([len(other) for other in others], np.int64)
    offsets = len(one) + lengths_to_offsets(lengths)
    target_diagonals = lengths - len(one)
    concatenated = np.concatenate([one, *others, np.zeros(_STRIDE, one.dtype)])
    windows = sliding_window_view(concatenated, _STRIDE)
    is_match = np.zeros(len(others), bool)
    active_rows = np.flatnonzero(np.abs(target_diagonals) <= max_edits)
    edits = 0
    prev_min_diagonal = 0
    frontier = np.full((len(active_rows), 1), -1)
    while active_rows.size:
        targets = target_diagonals[active_rows]
        remaining_edits = max_edits[active_rows] - edits
        min_diagonal = max(-edits, -len(one), (targets - remaining_edits).min())
        diagonals = np.arange(
            min_diagonal, min(edits, (targets + remaining_edits).max()) + 1
        )
        prev_frontier = np.full((len(active_rows), frontier.shape[1] + 4), -2)
        prev_frontier[:, 2:-2] = frontier
        prev_frontier = prev_frontier[:, min_diagonal - prev_min_diagonal + 1 :][
            :, : len(diagonals) + 2
        ]
        positions = np.maximum(
            np.maximum(prev_frontier[:, 1:-1], prev_frontier[:, 2:]) + 1,
            prev_frontier[:, :-2],
        )
        ends = np.minimum(len(one), lengths[active_rows, None] - diagonals)
        frontier = _extend_diagonal_matches(
            windows, positions, offsets[active_rows, None] + diagonals, ends
        )
        is_match[active_rows] = (
            (diagonals == targets[:, None]) & (frontier == len(one))
        ).any(axis=1)
        undecided = ~is_match[active_rows] & (remaining_edits > 0)
        edits = edits + 1
        prev_min_diagonal = min_diagonal
        active_rows = active_rows[undecided]
        frontier = frontier[undecided]
    return is_match


def _extend_diagonal_matches(
    windows: np.ndarray, positions: np.ndarray, offsets: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Advance each position, up to its end, while its character matches that at position + offset."""
    shape = positions.shape
    positions = positions.flatten()
    offsets = offsets.ravel()
    ends = ends.ravel()
    active = np.flatnonzero(positions < ends)
    active = active[
        windows[positions[active], 0] == windows[positions[active] + offsets[active], 0]
    ]
    while active.size:
        starts = positions[active]
        stride = min(_STRIDE, 8 + 16 * _STRIDE // active.size)
        mismatches = (
            windows[starts, :stride] != windows[starts + offsets[active], :stride]
        )
        has_mismatch = mismatches.any(axis=1)
        positions[active] = starts + np.where(
            has_mismatch, mismatches.argmax(axis=1), stride
        )
        active = active[~has_mismatch & (starts + stride < ends[active])]
    return np.minimum(positions, ends).reshape(shape)
