"""Exact substring deduplication across documents, using a partitioned suffix array.

A corpus-wide suffix array is too large to shuffle, so it is partitioned into buckets that can be
sorted independently. A suffix's window is its first `min_bytes` bytes, and its bucket key is its
anchor (minimizer): the smallest hash of the shorter substrings in that window. Equal windows have
equal anchors, and adjacent windows usually share one, so each run is shuffled as one text segment.

1. Shuffle only the anchors to find the buckets that contain more than one document.
2. Apply deep-shallow sorting to those buckets' segments, first within each batch, which resolves
   duplicates of frequent passages before any shuffle, and then across the corpus.
3. Mark a window for removal if its suffix has the same rank as one from an earlier document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridhouse.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    get_lengths,
    list_array,
    split_batches_by_size,
    slice_by_size,
    concat_ranges,
    runs,
    mix64,
)
from gridhouse.llm.frames import (
    Materializer,
    deduplicate_texts,
    find_frequent_keys,
    select_id_and_bytes,
    interim_tables,
    get_shuffle_partitions,
    stored,
    encode_utf8,
)
from gridhouse.llm.suffix_sort import WORD_BYTES, rank_suffixes, sliding_uint64_words

_BATCH_BYTES = 8 << 20
# Batch sizes for hashing and sorting, chosen to keep the working arrays in the CPU caches.
_HASH_BATCH_BYTES = 1 << 15
_SORT_BATCH_BYTES = 1 << 19
_TEXT_BYTES_PER_ANCHOR_GROUP = 16 << 20
_LONG_ANCHOR_SHARE = 0.8
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# `text_key` distinguishes texts that share a `doc_id`. Null `bytes` marks a segment as a confirmed
# duplicate of text in an earlier document.
_SEGMENT_SCHEMA = (
    "doc_id long, text_key int, start long, stop long, anchor long, bytes binary"
)
_SPAN_SCHEMA = "doc_id long, text_key int, spans array<struct<start: long, stop: long>>"


def remove_duplicate_spans(
    docs: DataFrame, min_bytes: int = 50, bucket_limit: int = 2_000
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes also found in a document with a smaller `doc_id`.

    Preserves all rows and columns, and adds or replaces `spans` (see `find_duplicate_spans`),
    `n_removed` and `kept`. `kept` holds the remaining UTF-8 bytes and may contain partial
    characters. Null text is treated as empty. Rows with a null `doc_id` are excluded from matching,
    and rows with the same `doc_id` are not deduplicated against each other.
    """

    @F.arrow_udf("binary")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(map(b"".join, _split_around_spans(texts, spans)), pa.binary())

    annotated = _with_spans(
        docs.drop("spans", "n_removed", "kept"), min_bytes, bucket_limit
    )
    remaining = remove_spans(encode_utf8("row.text"), "spans").alias("kept")
    return annotated.select("row.*", "spans", "n_removed", remaining)


def deduplicate_substrings(
    docs: DataFrame, min_bytes: int = 50, bucket_limit: int = 2_000
) -> DataFrame:
    """Deduplicate `text` as in `remove_duplicate_spans`, discarding any partial characters.

    Documents with every byte removed are dropped. Those with no bytes removed, including null
    texts, are returned unchanged.
    """

    @F.arrow_udf("string")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        decode = partial(bytes.decode, errors="ignore")
        joined = (
            "".join(map(decode, parts)) for parts in _split_around_spans(texts, spans)
        )
        return pa.array(joined, pa.string())

    text = F.col("row.text")
    is_unchanged = F.col("n_removed") == 0
    deduped_text = F.when(is_unchanged, text).otherwise(
        remove_spans(encode_utf8(text), "spans")
    )
    return (
        _with_spans(docs, min_bytes, bucket_limit)
        .filter(is_unchanged | (F.col("n_removed") < F.octet_length(text)))
        .select(F.col("row").withField("text", deduped_text).alias("row"))
        .select("row.*")
    )


def _with_spans(docs: DataFrame, min_bytes: int, bucket_limit: int) -> DataFrame:
    """Return each input as a `row` struct, with its `spans` and their byte count, `n_removed`."""
    join_keys = F.col("doc_id").cast("long"), F.hash(encode_utf8("text")).alias(
        "text_key"
    )
    spans = F.coalesce("spans", F.array())
    n_removed = F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
    return (
        docs.select(F.struct("*").alias("row"), *join_keys)
        .join(
            find_duplicate_spans(docs, min_bytes, bucket_limit),
            ["doc_id", "text_key"],
            "left",
        )
        .select("row", spans.alias("spans"), n_removed.alias("n_removed"))
    )


def _split_around_spans(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    """Yield the parts of each text that lie before, between and after its spans."""
    for value, text_spans in zip(texts, spans.to_pylist(), strict=True):
        text = value.as_py()
        starts, stops = [0, *(span["stop"] for span in text_spans)], [
            *(span["start"] for span in text_spans),
            None,
        ]
        yield [text[start:stop] for start, stop in zip(starts, stops, strict=True)]


def find_duplicate_spans(
    docs: DataFrame, min_bytes: int = 50, bucket_limit: int = 2_000
) -> DataFrame:
    """Return `doc_id`, `text_key` and `spans` for texts that duplicate part of an earlier document.

    `spans` holds the maximal duplicate byte ranges as sorted, half-open [`start`, `stop`)
    intervals. Buckets with more than `bucket_limit` segments, caused by frequent phrases, are split
    before sorting, which does not affect the result. Duplicate rows are sorted once and produce
    one output row. Task memory scales with the longest document.
    """
    if min_bytes < WORD_BYTES or bucket_limit < 2:
        raise ValueError(
            f"min_bytes must be at least {WORD_BYTES}, and bucket_limit at least 2."
        )
    with interim_tables(docs.sparkSession, "segments") as materialize:
        texts = deduplicate_texts(select_id_and_bytes(docs), materialize).filter(
            F.length("text") >= min_bytes
        )
        candidates = texts.join(_find_shared_anchors(texts, min_bytes), "doc_id")
        local_sort = partial(_sort_within_batches, min_bytes=min_bytes)
        keyed = candidates.withColumn("text_key", F.hash("text"))
        segments = materialize(keyed.mapInArrow(local_sort, _SEGMENT_SCHEMA))
        undecided = segments.filter("bytes IS NOT NULL")
        rebucketed = _limit_bucket_sizes(
            undecided, min_bytes, bucket_limit, materialize
        )
        global_duplicates = _sorted(rebucketed, min_bytes, last=True)
        duplicates = global_duplicates.union(segments.filter("bytes IS NULL")).drop(
            "anchor", "bytes"
        )
        spans = (
            duplicates.repartition("doc_id")
            .sortWithinPartitions("doc_id", "text_key", "start")
            .mapInArrow(_merge_spans, _SPAN_SCHEMA)
        )
        return stored(spans)


def _find_anchor_segments(
    texts: pa.Array, min_bytes: int, share: float = 0.5
) -> tuple[np.ndarray, ...]:
    """Return the row index, start, stop and anchor of each run of windows sharing an anchor.

    `share` is the approximate fraction of a window that an anchor covers. Every text must be at
    least one window long.
    """
    anchor_words = max(1, int(share * min_bytes) // WORD_BYTES)
    hashes_per_window = min_bytes - WORD_BYTES * anchor_words + 1
    results = []
    for chunk in slice_by_size(get_lengths(texts), _HASH_BATCH_BYTES):
        data, bounds = flatten_bytes(texts[chunk])
        min_hashes = word_hashes = mix64(sliding_uint64_words(data))
        for _ in range(anchor_words - 1):
            word_hashes = word_hashes[WORD_BYTES:]
            min_hashes = min_hashes[:-WORD_BYTES] * _ODD_MULTIPLIER + word_hashes
        covered = 1
        while step := min(covered, hashes_per_window - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        # Break runs where windows start to cross into the next text, and where that text starts.
        region_lengths = np.diff(
            np.stack([bounds[:-1], bounds[1:] - min_bytes + 1], axis=1).ravel()
        )
        is_valid = np.repeat(np.arange(len(region_lengths)) % 2 == 0, region_lengths)
        starts, window_counts = runs(min_hashes[: len(is_valid)], is_valid)
        starts, window_counts = (
            starts[is_valid[starts]],
            window_counts[is_valid[starts]],
        )
        rows = np.searchsorted(bounds, starts, "right") - 1
        offsets = starts - bounds[rows]
        stops = offsets + window_counts + min_bytes - 1
        results.append(
            (
                rows + chunk.start,
                offsets,
                stops,
                mix64(min_hashes[starts]).view(np.int64),
            )
        )
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def _find_shared_anchors(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return each `doc_id` with `shared`, the low 32 bits of its anchors found in another text.

    False positives from hash collisions add work but do not affect the result.
    """
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = max(
        2 * get_shuffle_partitions(texts), total_bytes // _TEXT_BYTES_PER_ANCHOR_GROUP
    )

    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
            rows, _, _, anchors = _find_anchor_segments(batch["text"], min_bytes)
            yield _partition_anchors(batch["doc_id"].to_numpy()[rows], anchors, groups)

    def filter_shared_anchors(group: pa.Table) -> pa.Table:
        doc_ids, low_bits = (
            pc.list_flatten(group[name]).to_numpy() for name in ("ids", "halves")
        )
        order = np.argsort(low_bits)
        run_lengths = runs(low_bits[order])[1]
        order = order[np.repeat(run_lengths > 1, run_lengths)]
        return pa.table({"doc_id": doc_ids[order], "half": low_bits[order]})

    return (
        texts.mapInArrow(emit_anchors, "group long, ids array<long>, halves array<int>")
        .groupBy("group")
        .applyInArrow(filter_shared_anchors, "doc_id long, half int")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("half").alias("shared"))
    )


def _partition_anchors(
    doc_ids: np.ndarray, anchors: np.ndarray, groups: int
) -> pa.RecordBatch:
    """Partition a batch's anchors by their high 32 bits and pack them into one row per group.

    If several documents in the batch share an anchor, one representative goes to the anchor's own
    group. All of them also go to a group salted per batch, so hot anchors do not cause skew.
    """
    order = np.argsort(anchors, kind="stable")
    order = order[runs(anchors[order], doc_ids[order])[0]]
    doc_ids, anchors = doc_ids[order], anchors[order]
    first_idx, doc_counts = runs(anchors)
    shared_idx = concat_ranges(first_idx[doc_counts > 1], doc_counts[doc_counts > 1])
    salt = np.repeat(doc_ids[first_idx] % groups, doc_counts)[shared_idx] + 1
    output_idx = np.concatenate((first_idx, shared_idx))
    group_ids = (
        (anchors[output_idx] >> 32) + np.pad(salt, (len(first_idx), 0))
    ) % groups
    order = np.lexsort((doc_ids[output_idx], group_ids))
    output_idx = output_idx[order]
    group_ids = group_ids[order]
    run_starts, counts = runs(group_ids)
    low_bits = list_array(anchors[output_idx].astype(np.int32), counts)
    return pa.record_batch(
        {
            "group": group_ids[run_starts],
            "ids": list_array(doc_ids[output_idx], counts),
            "halves": low_bits,
        }
    )


def _sort_within_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Extract each batch's segments with shared anchors, and sort its multi-segment buckets.

    Segments in singleton buckets pass through unchanged. They stay in text order, where their
    overlapping bytes compress well.
    """
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        candidates = np.stack(_find_anchor_segments(batch["text"], min_bytes))
        is_shared = pc.is_in(candidates[-1].astype(np.int32), batch["shared"].flatten())
        _, starts, stops, anchors = candidates = candidates[
            :, is_shared.to_numpy(zero_copy_only=False)
        ]
        order = np.argsort(anchors)
        bucket_sizes = runs(anchors[order])[1]
        shares_bucket = np.repeat(bucket_sizes > 1, bucket_sizes)
        singletons = np.sort(order[~shares_bucket])
        to_sort = order[shares_bucket]
        for chunk in slice_by_size((stops - starts)[singletons], _SORT_BATCH_BYTES):
            yield _extract_segments(batch, *candidates[:, singletons[chunk]])
        for chunk in _slice_at_bucket_boundaries(
            anchors[to_sort], (stops - starts)[to_sort]
        ):
            segments = _extract_segments(batch, *candidates[:, to_sort[chunk]])
            yield _sort_buckets(segments, min_bytes, keep_undecided=True)


def _extract_segments(
    texts: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    anchors: np.ndarray,
    offsets: np.ndarray | int = 0,
) -> pa.RecordBatch:
    data, bounds = flatten_bytes(texts["text"])
    segment_bytes = binary_array(
        data[concat_ranges(bounds[rows] + starts, stops - starts)], stops - starts
    )
    key_cols = {name: texts[name].take(rows) for name in ("doc_id", "text_key")}
    segment_cols = {
        "start": offsets + starts,
        "stop": offsets + stops,
        "anchor": anchors,
    }
    return pa.record_batch(key_cols | segment_cols | {"bytes": segment_bytes})


def _sorted(segments: DataFrame, min_bytes: int, last: bool = False) -> DataFrame:
    """Repartition by anchor and sort each bucket. If `last` is true, return only duplicates."""

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_key(batches, "anchor"):
            if batch["bytes"].null_count:
                yield batch.filter(batch["bytes"].is_null())
                batch = batch.filter(batch["bytes"].is_valid())
            for chunk in _slice_at_bucket_boundaries(
                batch["anchor"].to_numpy(), get_lengths(batch["bytes"])
            ):
                yield _sort_buckets(batch[chunk], min_bytes, keep_undecided=not last)

    # Null out `stop` where it can be derived from `bytes`, to reduce shuffle size.
    compact = segments.withColumn(
        "stop", F.when(F.col("bytes").isNull(), F.col("stop"))
    )
    return (
        compact.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(sort_partition, _SEGMENT_SCHEMA)
    )


def _rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that all rows with the same key are in one batch."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        pending = [batch[last_key_start:]]
        if last_key_start:
            yield batch[:last_key_start]
    yield from pending


def _slice_at_bucket_boundaries(
    anchors: np.ndarray, lengths: np.ndarray
) -> Iterator[slice]:
    """Yield CPU-cache-sized slices of segments sorted by anchor, without splitting a bucket."""
    bucket_bounds = np.append(runs(anchors)[0], len(anchors))
    for chunk in slice_by_size(
        np.diff(lengths_to_offsets(lengths)[bucket_bounds]), _SORT_BATCH_BYTES
    ):
        yield slice(int(bucket_bounds[chunk.start]), int(bucket_bounds[chunk.stop]))


def _sort_buckets(
    segments: pa.RecordBatch, min_bytes: int, keep_undecided: bool
) -> pa.RecordBatch:
    """Sort the segments' suffixes and split the segments into duplicate and undecided runs."""
    data, bounds = flatten_bytes(segments["bytes"])
    window_counts = np.diff(bounds) - min_bytes + 1
    segment_idx = np.repeat(np.arange(len(window_counts)), window_counts)
    starts = concat_ranges(bounds[:-1], window_counts)
    ranks = rank_suffixes(
        data, starts, segments["anchor"].to_numpy()[segment_idx], min_bytes
    )
    doc_ids = segments["doc_id"].to_numpy()[segment_idx]
    min_doc_ids = np.full(len(ranks), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, ranks, doc_ids)
    undecided = doc_ids == min_doc_ids[ranks]

    run_starts, run_lengths = runs(segment_idx, undecided)
    keep_mask = ~undecided[run_starts] | keep_undecided
    run_starts = run_starts[keep_mask]
    lengths = run_lengths[keep_mask] + min_bytes - 1
    rows = segment_idx[run_starts]
    starts = starts[run_starts]
    undecided = undecided[run_starts]
    offsets = segments["start"].to_numpy()[rows] + starts - bounds[rows]
    segment_bytes = binary_array(
        data[concat_ranges(starts, lengths * undecided)], lengths * undecided
    )
    return pa.record_batch(
        {
            "doc_id": segments["doc_id"].take(rows),
            "text_key": segments["text_key"].take(rows),
            "start": offsets,
            "stop": offsets + lengths,
            "anchor": segments["anchor"].take(rows),
            "bytes": pc.if_else(undecided, segment_bytes, None),
        }
    )


def _limit_bucket_sizes(
    segments: DataFrame, min_bytes: int, limit: int, materialize: Materializer
) -> DataFrame:
    """Rebucket undecided segments so that each bucket has at most about `limit` of them.

    A frequent phrase shorter than a window skews its bucket with windows that differ around the
    phrase. Longer anchors separate those windows while preserving runs, so only buckets that
    remain oversized have to be split into single windows.
    """

    def resegment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", _SORT_BATCH_BYTES):
            rows, *segment_cols = _find_anchor_segments(
                batch["text"], min_bytes, _LONG_ANCHOR_SHARE
            )
            yield _extract_segments(
                batch, rows, *segment_cols, offsets=batch["start"].to_numpy()[rows]
            )

    hot_anchors = find_frequent_keys(segments, "anchor", limit, materialize)
    if hot_anchors.isEmpty():
        return segments
    texts = segments.join(hot_anchors, "anchor", "semi").withColumnRenamed(
        "bytes", "text"
    )
    rebucketed = _split_oversized_buckets(
        materialize(texts.mapInArrow(resegment, _SEGMENT_SCHEMA)),
        min_bytes,
        limit,
        materialize,
    )
    return rebucketed.unionByName(segments.join(hot_anchors, "anchor", "anti"))


def _split_oversized_buckets(
    segments: DataFrame, min_bytes: int, limit: int, materialize: Materializer
) -> DataFrame:
    """Split every bucket that has more than `limit` segments.

    Each such bucket is first sorted in salted sub-buckets of about that size, leaving one document
    per distinct window in each sub-bucket. The remaining windows are then bucketed by content.
    While those buckets could still be oversized, sorting repeats with progressively fewer salts.
    """
    salt_counts = segments.groupBy("anchor").agg(
        F.ceil(F.count("*") / limit).alias("parts")
    )
    hot_anchors = materialize(salt_counts.filter("parts > 1").hint("rebalance"))
    if not (num_salts := hot_anchors.agg(F.max("parts")).first()[0]):
        return segments

    def build_salted_key(key_col: str, num_salts: Column) -> Column:
        salt = F.pmod(F.xxhash64("doc_id", num_salts), num_salts)
        return F.when(F.col("bytes").isNull(), F.col("anchor")).otherwise(
            F.xxhash64(key_col, salt)
        )

    salted = segments.join(hot_anchors, "anchor").withColumn(
        "anchor", build_salted_key("anchor", F.col("parts"))
    )
    windows = _single_windows(
        _sorted(salted.select(segments.columns), min_bytes), min_bytes
    )
    while (num_salts := -(-num_salts // limit)) > 1:
        windows = _sorted(
            windows.withColumn("anchor", build_salted_key("bytes", F.lit(num_salts))),
            min_bytes,
        )
    non_skewed = segments.join(hot_anchors, "anchor", "anti")
    return windows.withColumn(
        "anchor", build_salted_key("bytes", F.lit(1))
    ).unionByName(non_skewed)


def _single_windows(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Explode each undecided segment into one row per window."""
    max_shift = F.coalesce(F.length("bytes") - min_bytes, F.lit(0))
    shift = F.col("shift")
    is_duplicate = F.col("bytes").isNull()
    window_cols = {
        "start": F.col("start") + shift,
        "stop": F.when(is_duplicate, F.col("stop")).otherwise(
            F.col("start") + shift + min_bytes
        ),
        "bytes": F.substring("bytes", shift + 1, min_bytes),
    }
    exploded = segments.withColumn("shift", F.explode(F.sequence(F.lit(0), max_shift)))
    return exploded.withColumns(window_cols).drop("shift")


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's overlapping or adjacent duplicate spans, which must be sorted by start."""
    for batch in _rebatch_by_key(batches, "doc_id"):
        doc_ids, text_keys, starts, stops = (
            column.to_numpy() for column in batch.columns
        )
        run_starts, run_lengths = runs(doc_ids, text_keys)
        text_idx = np.repeat(np.arange(len(run_starts)), run_lengths)
        running_max_stop = np.maximum.accumulate(text_idx << 32 | stops)
        first_idx = np.flatnonzero(
            (text_idx << 32 | starts) > np.append(-1, running_max_stop[:-1])
        )
        endpoints = [starts[first_idx], np.maximum.reduceat(stops, first_idx)]
        spans = pa.StructArray.from_arrays(endpoints, ["start", "stop"])
        keys = batch.select(["doc_id", "text_key"]).take(run_starts)
        yield keys.append_column(
            "spans", list_array(spans, np.bincount(text_idx[first_idx]))
        )
