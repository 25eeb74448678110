"""Compaction: merge the many small daily files of closed months into a few large ones."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.feeds import Feed
from gridhouse.functions.keys import content_digest
from gridhouse.sources.landing import (
    BUCKET,
    MONTH_PARTS,
    Landing,
    days_of_month,
    list_files,
    month_folder,
)
from gridhouse.sources.partitions import FILE_NO, rewrite_subfolder

TARGET_FILE_BYTES = 256 * 1024 * 1024


class CompactionError(RuntimeError):
    """Raised when a month's compacted files do not contain the same rows as its daily files."""


@dataclass(frozen=True)
class MonthFileStats:
    """The count and total size of a month's data files, across all buckets or for a single one."""

    count: int
    size_bytes: int

    def merged_count(self, target_file_bytes: int) -> int:
        """Return the file count for the target size, kept below the current count if possible."""
        return max(
            1, min(self.count - 1, math.ceil(self.size_bytes / target_file_bytes))
        )


def file_stats_by_month(landing: Landing, feed: Feed) -> dict[date, MonthFileStats]:
    """Return a feed's file statistics keyed by month start date, using only the file listing."""
    return {month: stats for (month,), stats in _file_stats_by(landing, feed).items()}


def compact_landing(
    landing: Landing,
    feed: Feed,
    as_of: date,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> list[date]:
    """Compact and return the months before the `as_of` month that still have daily partitions.

    Row values and logical dates are preserved. The compacted files are verified against the daily
    files before those are deleted, and an interrupted run is completed by the next one.
    """
    landing.recover(feed)
    file_stats = _file_stats_by(landing, feed, BUCKET)
    months = sorted(
        month for month in landing.daily_months(feed) if month < as_of.replace(day=1)
    )
    for month in months:
        file_counts = {
            bucket: stats.merged_count(target_file_bytes)
            for (file_month, bucket), stats in file_stats.items()
            if file_month == month
        }
        _compact_month(landing, feed, month, file_counts)
        landing.publish_again(feed)
    return months


def _file_stats_by(
    landing: Landing, feed: Feed, *keys: str
) -> dict[tuple, MonthFileStats]:
    month = F.make_date("year", "month", F.lit(1))
    files_df = list_files(landing.folder(feed))
    stats_df = files_df.groupBy(month, *keys).agg(F.count("*"), F.sum("length"))
    return {row[:-2]: MonthFileStats(*row[-2:]) for row in stats_df.collect()}


def _compact_month(
    landing: Landing, feed: Feed, month: date, file_counts: dict[int, int]
) -> None:
    rows = landing.read(feed, days_of_month(month), provenance=True).drop(*MONTH_PARTS)

    def verify_digest(compacted_df: DataFrame) -> None:
        digest = content_digest(rows.columns)
        if rows.agg(digest).first() != compacted_df.agg(digest).first():
            raise CompactionError(f"Rows of {feed.name} would change in {month:%Y-%m}")

    partition_columns = landing.bucket_level(feed)
    assigned_df = _dealt_into_files(
        rows.withColumn(BUCKET, landing.bucket_of(feed)), file_counts
    )
    rewrite_subfolder(
        assigned_df.select(*rows.columns, *partition_columns, FILE_NO),
        landing.folder(feed),
        month_folder(month),
        files=max(1, sum(file_counts.values())),
        partition_by=partition_columns,
        sort_by=("day", "country_code", "ts"),
        verify=verify_digest,
    )


def _dealt_into_files(rows: DataFrame, file_counts: dict[int, int]) -> DataFrame:
    """Assign output file numbers, splitting each bucket into day ranges with similar row counts.

    A day that spans several files is distributed round-robin by scan position. Hashing the row
    values would send all duplicates of a row to the same file.
    """
    slot = 32 * F.col(BUCKET) + F.col("day")
    row_counts = sorted(rows.groupBy(BUCKET, slot).count().collect())
    num_slots = 32 * (max(file_counts, default=0) + 1)
    first_files = [0] * num_slots
    file_spans = [1] * num_slots
    bucket_offset = 0
    for bucket, group in groupby(row_counts, itemgetter(0)):
        day_counts = list(group)
        num_files = file_counts[bucket]
        total_rows = sum(count for *_, count in day_counts)
        row_offset = 0
        for _, day_slot, count in day_counts:
            start = row_offset * num_files // total_rows
            end = (row_offset + count) * num_files // total_rows
            first_files[day_slot], file_spans[day_slot] = bucket_offset + start, max(
                1, end - start
            )
            row_offset += count
        bucket_offset += num_files
    file_offset = F.pmod(F.monotonically_increasing_id(), F.lit(file_spans)[slot]).cast(
        "int"
    )
    return rows.withColumn(FILE_NO, F.lit(first_files)[slot] + file_offset)
