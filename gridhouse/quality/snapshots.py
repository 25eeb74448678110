"""Snapshot diffs between consecutive fetches of the same country-day.

A cell is a (timestamp, header) pair that has a reading. Each response holds hundreds of cells, so
responses are shuffled without being exploded: Spark pairs each one with its predecessor, and both
are flattened and compared as arrays within the task. Cells are never shuffled as individual rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridhouse.functions.keys import country_key
from gridhouse.operators.quantiles import descending_rank_ranges
from gridhouse.plans.requests import COUNTRY_DAY_KEY
from gridhouse.session import register_pickle_by_value
from gridhouse.sources.responses import filter_successful

register_pickle_by_value(__name__)

# Small enough for a batch's cells to fit in the CPU cache.
_PAIRS_PER_BATCH = 128
_ID_COLUMNS = ["response_id", "feed", "previous_id"]
_SCHEMA = (
    "response_id bigint, feed string, previous_id bigint, "
    "added bigint, removed bigint, revised bigint, unchanged bigint"
)


def snapshot_changes(responses: DataFrame) -> DataFrame:
    """Count the added, removed, revised and unchanged cells for each successful response.

    Duplicate cells within a response resolve to the maximum reading. The first response for a
    country-day has a null `previous_id`, and all its cells count as added.
    """
    group_keys = ["feed", *COUNTRY_DAY_KEY]
    fetches = filter_successful(responses).withColumns(
        {"country_key": country_key(), "version": F.struct("fetched_at", "response_id")}
    )
    # Ranked newest first, so a predecessor's ranks start right after the response's last duplicate.
    rank_ranges = descending_rank_ranges(fetches, group_keys, "version")
    rank_ranges = rank_ranges.select(
        *group_keys, "version.response_id", "first_place", "last_place"
    )
    # Adjacent responses share a rank boundary, where the newer is `now` and the older is `before`.
    boundaries = F.posexplode(F.array(F.col("first_place") - 1, "last_place"))
    bodies = fetches.select("response_id", F.struct("headers", "points").alias("body"))

    def get_side_value(is_now: int, column: str) -> Column:
        return F.first(
            F.when(F.col("is_now") == is_now, F.col(column)), ignorenulls=True
        )

    pairs = (
        bodies.join(rank_ranges, "response_id")
        .select(
            *group_keys, "response_id", "body", boundaries.alias("is_now", "border")
        )
        .where(F.col("border") > 0)
        .groupBy(*group_keys, "border")
        .agg(
            get_side_value(1, "response_id").alias("response_id"),
            get_side_value(0, "response_id").alias("previous_id"),
            get_side_value(1, "body").alias("now"),
            get_side_value(0, "body").alias("before"),
        )
        .select(*_ID_COLUMNS, "now", "before")
    )
    return pairs.mapInArrow(_diff_batches, _SCHEMA)


def _diff_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _PAIRS_PER_BATCH):
            pairs = batch.slice(start, _PAIRS_PER_BATCH)
            pair_idx, current, previous = _align_cells(pairs["now"], pairs["before"])
            change_masks = {
                "added": np.isnan(previous),
                "removed": np.isnan(current),
                "revised": (current < previous) | (current > previous),
                "unchanged": current == previous,
            }
            result = pairs.select(_ID_COLUMNS)
            for change_type, mask in change_masks.items():
                counts = np.bincount(pair_idx[mask], minlength=len(pairs))
                result = result.append_column(change_type, pa.array(counts))
            yield result


def _align_cells(
    current: pa.StructArray, previous: pa.StructArray
) -> tuple[np.ndarray, ...]:
    """Return the pair index and both readings (NaN if missing) for each cell in either body."""
    body_idx, ts_codes, header_codes, values = _flatten_cells(
        pa.concat_arrays([current, previous])
    )
    side_idx, pair_idx = np.divmod(body_idx, len(current))
    shape = (len(current), ts_codes.max(initial=0) + 1, header_codes.max(initial=0) + 1)
    cell_idx, cell_keys = pd.factorize(
        np.ravel_multi_index((pair_idx, ts_codes, header_codes), shape)
    )
    max_values = np.full(2 * len(cell_keys), np.nan)
    np.fmax.at(max_values, side_idx * len(cell_keys) + cell_idx, values)
    return cell_keys // (shape[1] * shape[2]), *max_values.reshape(2, len(cell_keys))


def _flatten_cells(bodies: pa.StructArray) -> tuple[np.ndarray, ...]:
    """Return the body index, timestamp code, header code and value of each valid reading."""
    headers, points = bodies.flatten()
    ts, readings = points.flatten().flatten()
    point_idx, positions = _list_element_indices(readings)
    body_idx = _list_element_indices(points)[0][point_idx]
    header_counts = _list_lengths(headers)
    # Readings beyond the last header map to a null sentinel appended to the header codes.
    header_idx = np.where(
        positions < header_counts[body_idx],
        (header_counts.cumsum() - header_counts)[body_idx] + positions,
        -1,
    )
    ts_codes = _dictionary_encode(ts)[point_idx]
    header_codes = np.append(_dictionary_encode(headers.flatten()), -1)[header_idx]
    values = readings.flatten().to_numpy(zero_copy_only=False)
    is_valid = (ts_codes >= 0) & (header_codes >= 0) & ~np.isnan(values)
    return (
        body_idx[is_valid],
        ts_codes[is_valid],
        header_codes[is_valid],
        values[is_valid],
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    """Encode each distinct value as an integer code, using -1 for null."""
    return values.dictionary_encode().indices.fill_null(-1).to_numpy()


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def _list_element_indices(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each flattened element's parent list index and its position within that list."""
    lengths = _list_lengths(lists)
    parent_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_idx,
        np.arange(len(parent_idx)) - (lengths.cumsum() - lengths)[parent_idx],
    )
