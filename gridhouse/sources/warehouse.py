"""Named Parquet tables under one root, partitioned by time."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass
from datetime import date, datetime, time, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from gridhouse.functions.time import instant, month_start, to_naive_utc, utc_day
from gridhouse.sources import names
from gridhouse.sources.folders import CURRENT_RUN_ID, Folder
from gridhouse.sources.partitions import (
    NULL_PARTITION,
    append_partitions,
    rebalance_by_partition,
    recover_rewrites,
    overwrite_folder,
    overwrite_partitions,
    require_no_pending_rewrites,
    rewrite_partitions,
)

PARTITION_PREFIX = "partition_"

_SLOTS = ("a", "b")
_BUILD_MARKER = "_build.json"
_CHANGED_BY_PREFIX = "_changed-by-"
_EXPIRY_PREFIX = "_expiry-"

# Partitions are identified by start date; None is the partition for null timestamps.
Partitions = Iterable[date | None]


@dataclass(frozen=True)
class Layout:
    """Partitioning and sort configuration for a table.

    Attributes:
        time_column: The column that partitions are derived from; None for an unpartitioned table.
        grain: Whether a partition holds a UTC day or a UTC month.
        ordered: Whether each file is sorted by `time_column`, which lets range reads skip pages.
        writers: A fixed number of write tasks, for a small table with many partitions. By
            default Spark chooses based on data size.
    """

    time_column: str | None = None
    grain: Literal["day", "month"] = "day"
    ordered: bool = False
    writers: int | None = None

    @property
    def partition_column(self) -> str:
        """The name of the derived partition column, which is hidden from `Table` readers."""
        return f"{PARTITION_PREFIX}{self.grain}"

    @property
    def partition_by(self) -> list[str]:
        """The columns to partition a write by."""
        return [self.partition_column] if self.time_column else []

    @property
    def sort_by(self) -> list[str]:
        """The columns to sort each file by."""
        return [self.time_column] if self.ordered else []

    def partition_of(self, ts: Column | str) -> Column:
        """Return the start date of the partition containing a timestamp."""
        return utc_day(ts) if self.grain == "day" else month_start(ts)

    def stored_schema(self, schema: StructType) -> StructType:
        """Return `schema` with the partition column appended, if there is one."""
        return StructType(
            [*schema, *(StructField(name, DateType()) for name in self.partition_by)]
        )

    def folder_name(self, day: date | None) -> str:
        """Return the folder name of the partition starting on `day`."""
        return f"{self.partition_column}={day or NULL_PARTITION}"

    def range_sql(self, relation: str) -> str:
        """Return SQL that selects rows in [`start_ts`, `end_ts`) with partition pruning."""
        day, ts = self.partition_column, self.time_column
        return f"""
            SELECT * EXCEPT ({day}) FROM {relation}
            WHERE {day} >= date(start_ts) AND {day} <= date(end_ts - INTERVAL 1 MICROSECOND)
              AND {ts} >= start_ts AND {ts} < end_ts
        """

    def since(self, df: DataFrame, start_date: date) -> DataFrame:
        """Filter to partitions on or after `start_date`, plus the null partition."""
        if start_date == date.min:
            return df
        day = F.col(self.partition_column)
        return df.filter(day.isNull() | (day >= start_date))

    def arrange(
        self, df: DataFrame, start_date: date = date.min, grouped: bool = False
    ) -> DataFrame:
        """Add the partition column, drop partitions before `start_date` and repartition.

        Input that is already `grouped` by partition skips the shuffle unless `writers` is set.
        """
        if self.time_column:
            df = df.withColumn(
                self.partition_column, self.partition_of(self.time_column)
            )
            df = self.since(df, start_date)
        if self.writers:
            return df.repartition(self.writers, *self.partition_by)
        return df if grouped else rebalance_by_partition(df, self.partition_by)


UNPARTITIONED = Layout()
BY_DAY = Layout("ts")
BY_DAY_ORDERED = Layout("ts", ordered=True)


@dataclass(frozen=True)
class Build:
    """A committed version of a table. Partitions before `first_kept_day` have expired."""

    number: int
    folder: Folder
    schema: StructType
    layout: Layout
    built_rows: int
    built_by: str | None
    first_kept_day: date

    @property
    def row_count(self) -> int:
        """The row count, recomputed only if the table has changed since it was built."""
        return (
            self.read().count()
            if self.folder.holds(f"{_CHANGED_BY_PREFIX}*")
            else self.built_rows
        )

    def stored_days(self) -> list[date | None]:
        """Return the start dates of all stored partitions, including expired ones."""
        folders = self.folder.glob(f"{self.layout.partition_column}=*")
        values = (name.partition("=")[2] for name in folders)
        return [
            None if value == NULL_PARTITION else date.fromisoformat(value)
            for value in values
        ]

    def kept_days(self) -> list[date | None]:
        """Return the start dates of unexpired partitions."""
        return [
            day
            for day in self.stored_days()
            if day is None or day >= self.first_kept_day
        ]

    def read(self, predicate: Callable[[date | None], bool] | None = None) -> DataFrame:
        """Read all rows, or only the partitions whose start date satisfies `predicate`."""
        require_no_pending_rewrites(self.folder)
        reader = self.folder.spark.read
        layout = self.layout
        if predicate and layout.partition_by:
            folders = map(layout.folder_name, filter(predicate, self.kept_days()))
            return reader.schema(self.schema).parquet(
                *(f"{self.folder.path}/{x}" for x in folders)
            )
        stored_df = reader.schema(layout.stored_schema(self.schema)).parquet(
            self.folder.path
        )
        return layout.since(stored_df, self.first_kept_day).select(*self.schema.names)

    def note_change(self) -> None:
        """Record that this run is about to modify the build."""
        if not self.folder.holds(_CHANGED_BY_PREFIX + CURRENT_RUN_ID):
            self.folder.write_marker(_CHANGED_BY_PREFIX + CURRENT_RUN_ID, {})

    def free_expired(self) -> None:
        """Delete expired partition folders, unless another run has written to this build."""
        modified_by = (
            name.removeprefix(_CHANGED_BY_PREFIX)
            for name in self.folder.glob(f"{_CHANGED_BY_PREFIX}*")
        )
        writer_run_ids = {self.built_by, *modified_by}
        for day in set(self.stored_days()) - set(self.kept_days()):
            self.folder.remove_if_own(self.layout.folder_name(day), writer_run_ids)


class Table:
    """A table that supports full rebuilds and incremental partition updates.

    Rebuilds alternate between two folders. A commit marker, written last, makes the new build
    current, so a failed or interrupted rebuild leaves the previous one intact and readable.
    `layout` applies to rebuilds; other operations use the layout recorded with the current build.
    An unpartitioned table is treated as a single partition.

    Catalog entries and the retention policy are stored with the table and apply to every write.
    """

    def __init__(self, folder: Folder, layout: Layout = UNPARTITIONED) -> None:
        self.spark = folder.spark
        self.folder = folder
        self.layout = layout

    def current_build(self) -> Build | None:
        """Return the latest committed build, or None if the table has never been built."""
        return max(self._builds(), key=lambda build: build.number, default=None)

    def exists(self) -> bool:
        """Return whether the table has been built."""
        return self.folder.holds(f"*/{_BUILD_MARKER}")

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read all rows, or only the given partitions without listing files in the others."""
        if partitions is None:
            return self._require_build().read()
        selected_partitions = set(partitions)
        return self._require_build().read(lambda day: day in selected_partitions)

    def read_range(self, start: datetime, end: datetime) -> DataFrame:
        """Read rows in [`start`, `end`), listing files only in overlapping partitions."""
        build = self._require_build()
        start, end = to_naive_utc(start), to_naive_utc(end)
        min_day = (
            start.date() if build.layout.grain == "day" else start.date().replace(day=1)
        )
        pruned_df = build.read(
            lambda day: day is not None
            and min_day <= day
            and datetime.combine(day, time.min) < end
        )
        ts = F.col(build.layout.time_column)
        return pruned_df.filter((ts >= instant(start)) & (ts < instant(end)))

    def rebuild(self, df: DataFrame, grouped: bool = False) -> Table:
        """Replace the whole table with `df`, which may be read from the table itself.

        Set `grouped` to skip the shuffle when `df` is already grouped by partition, for example
        when it comes from a table with the same layout.
        """
        previous = self.current_build()
        # An interrupted run may have left catalog entries pointing at the slot overwritten next.
        self._repoint_names(previous)
        version = previous.number + 1 if previous else 0
        slot = self._slot(version)
        layout = self.layout
        observation = Observation()
        partitioned_df = layout.arrange(df, self._expiry()[1], grouped)
        observed_df = partitioned_df.observe(
            observation, F.count("*").alias("row_count")
        )
        overwrite_folder(observed_df, slot, layout.partition_by, layout.sort_by)
        marker = {
            "number": version,
            "schema": df.schema.jsonValue(),
            "layout": asdict(layout),
        }
        slot.write_marker(
            _BUILD_MARKER, marker | observation.get | {"run": CURRENT_RUN_ID}
        )
        self._repoint_names(self.current_build())
        return self

    def append(self, df: DataFrame) -> None:
        """Append `df` without deduplication."""
        if build := self._writable_build():
            self._write(append_partitions, build, df)
        else:
            self.rebuild(df)

    def append_new(self, df: DataFrame, partitions: Partitions | None = None) -> None:
        """Idempotently append the distinct rows that are not already in the table.

        Pass the `partitions` covered by `df` to avoid a full table scan.
        """
        build = self._writable_build()
        self.append(df.subtract(self.read(partitions)) if build else df.distinct())

    def overwrite(self, df: DataFrame, emptied: Partitions = ()) -> None:
        """Overwrite the partitions present in `df`, which must be computed from other tables.

        Partitions that should become empty must be listed in `emptied`.
        """
        build = self._writable_build()
        if build and build.layout.partition_by:
            for day in set(emptied) & set(build.kept_days()) if emptied else ():
                overwrite_folder(
                    df.limit(0), build.folder / build.layout.folder_name(day), []
                )
            self._write(overwrite_partitions, build, df)
        else:
            self.rebuild(df)

    def merge(
        self,
        df: DataFrame,
        partitions: Partitions,
        resolve: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert `df`, whose rows must belong to `partitions`.

        `resolve` receives the union of the existing and new rows in those partitions, and returns
        the rows that replace them.
        """
        build = self._writable_build()
        merged_df = resolve(self.read(partitions).unionByName(df) if build else df)
        if build and build.layout.partition_by:
            self._write(rewrite_partitions, build, merged_df)
        else:
            self.rebuild(merged_df)

    def compact_log(self, partitions: Partitions, max_appends: int = 16) -> None:
        """Compact and deduplicate any of `partitions` with more than `max_appends` writes."""

        def count_appends(day: date | None) -> int:
            # Spark file names contain the task number followed by the write ID.
            files = build.folder.glob(f"{build.layout.folder_name(day)}/part-*")
            return len({file.rpartition("/")[2].split("-")[2] for file in files})

        if (build := self._writable_build()) and (
            days_to_compact := [
                day for day in partitions if count_appends(day) > max_appends
            ]
        ):
            self._write(
                rewrite_partitions, build, self.read(days_to_compact).distinct()
            )

    def limit_age(self, max_age_days: int | None, as_of: date) -> list[date]:
        """Set or clear the stored retention policy and return the newly expired partition dates.

        Age is based on the partition date; rows with a null timestamp never expire. Expired
        partitions are excluded from subsequent reads, catalog tables and writes. Retained files
        are not modified. Expired files are deleted immediately if this run wrote them, and
        otherwise when rebuilds overwrite the table's folders.
        """
        build = self._writable_build()
        if (build.layout if build else self.layout).partition_by != BY_DAY.partition_by:
            raise ValueError(f"{self.folder.path} is not stored by day")
        if max_age_days is not None and max_age_days < 0:
            raise ValueError(f"A retention limit cannot be negative: {max_age_days}")
        previously_retained = build.kept_days() if build else []
        cutoff = (
            date.min if max_age_days is None else as_of - timedelta(days=max_age_days)
        )
        if (max_age_days, cutoff) != self._expiry():
            if build:
                build.note_change()
            policy = {
                "max_age_days": max_age_days,
                "first_kept_day": cutoff.isoformat(),
            }
            self.folder.write_marker(
                f"{_EXPIRY_PREFIX}{self.folder.count(f'{_EXPIRY_PREFIX}*')}", policy
            )
        for entry, _ in names.list_published_entries(self.folder) if build else ():
            self.publish(entry)
        for stored_build in self._builds():
            stored_build.free_expired()
        return [day for day in previously_retained if day and day < cutoff]

    def expire(self, as_of: date) -> list[date]:
        """Apply the retention policy, if any. An earlier `as_of` never restores expired data."""
        max_age_days, cutoff = self._expiry()
        if max_age_days is None:
            return []
        return self.limit_age(
            max_age_days, max(as_of, cutoff + timedelta(days=max_age_days))
        )

    def publish(
        self, entry: names.CatalogEntry, fallback_schema: StructType | None = None
    ) -> None:
        """Register the table in the catalog and keep the entry in sync on later writes.

        Until it is built, the table is registered as empty with `fallback_schema`. A table
        partitioned by day also gets `<name>_between(start_ts, end_ts)`, which scans only the
        partitions that overlap the range.
        """
        if fallback_schema and not self.exists():
            schema = fallback_schema
            layout = self.layout
            folder = self.folder / "unbuilt"
            days = []
        else:
            build = self._require_build()
            schema = build.schema
            layout = build.layout
            folder = build.folder
            days = build.kept_days()
        full_schema = layout.stored_schema(schema)
        partitions = list(map(layout.folder_name, days))
        names.write_publish_marker(self.folder, entry)
        names.create_external_table(
            entry, folder, full_schema, layout.partition_by, partitions
        )
        if layout.partition_by == BY_DAY.partition_by:
            names.create_range_function(
                self.spark, entry.text, layout.range_sql(entry.text)
            )

    def _write(
        self, write_fn: Callable[..., None], build: Build, df: DataFrame
    ) -> None:
        layout = build.layout
        build.note_change()
        partitioned_df = layout.arrange(df, build.first_kept_day)
        write_fn(partitioned_df, build.folder, layout.partition_by, layout.sort_by)
        self._show_new_files(build)

    def _repoint_names(self, build: Build | None) -> None:
        for entry, path in names.list_published_entries(self.folder) if build else ():
            if path != build.folder.qualified_path:
                self.publish(entry)

    def _show_new_files(self, build: Build) -> None:
        self._repoint_names(build)
        for entry, _ in names.list_published_entries(self.folder):
            partitions = [build.layout.folder_name(day) for day in build.kept_days()]
            names.add_partitions(entry.text, build.folder, partitions)

    def _expiry(self) -> tuple[int | None, date]:
        """Return the retention period in days and the earliest date retained when last applied."""
        if not (marker_count := self.folder.count(f"{_EXPIRY_PREFIX}*")):
            return None, date.min
        latest = self.folder.read_marker(f"{_EXPIRY_PREFIX}{marker_count - 1}")
        return latest["max_age_days"], date.fromisoformat(latest["first_kept_day"])

    def _builds(self) -> list[Build]:
        return [
            Build(
                number=marker["number"],
                folder=self._slot(marker["number"]),
                schema=StructType.fromJson(marker["schema"]),
                layout=Layout(**marker["layout"]),
                built_rows=marker["row_count"],
                built_by=marker.get("run"),
                first_kept_day=self._expiry()[1],
            )
            for marker in map(
                self.folder.read_marker, self.folder.glob(f"*/{_BUILD_MARKER}")
            )
        ]

    def _slot(self, build_number: int) -> Folder:
        return self.folder / _SLOTS[build_number % len(_SLOTS)]

    def _require_build(self) -> Build:
        build = self.current_build()
        if build is None:
            raise FileNotFoundError(f"No table has been built at {self.folder.path}")
        return build

    def _writable_build(self) -> Build | None:
        build = self.current_build()
        if build and recover_rewrites(build.folder):
            self._show_new_files(build)
        return build


class BucketedTable:
    """A table hash-partitioned by series key, so a job can overwrite only the affected buckets."""

    COLUMN = f"{PARTITION_PREFIX}bucket"

    def __init__(self, folder: Folder, layout: Layout = UNPARTITIONED) -> None:
        self.folder = folder
        self.layout = layout

    def overwrite(self, df: DataFrame, bucket: Column) -> None:
        """Overwrite the buckets present in `df`, or only their affected time partitions, if any."""
        if not self.folder.holds(_BUILD_MARKER):
            self.folder.write_marker(_BUILD_MARKER, {"schema": df.schema.jsonValue()})
        partition_by = [self.COLUMN, *self.layout.partition_by]
        bucketed_df = self.layout.arrange(df, grouped=True).withColumn(
            self.COLUMN, bucket
        )
        overwrite_partitions(
            rebalance_by_partition(bucketed_df, partition_by), self.folder, partition_by
        )

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """Read all rows, or only the given buckets without listing files in the others."""
        schema = StructType.fromJson(self.folder.read_marker(_BUILD_MARKER)["schema"])
        bucket_glob = "*" if buckets is None else f"{{{','.join(map(str, buckets))}}}"
        folders = self.folder.glob(f"{self.COLUMN}={bucket_glob}")
        paths = [f"{self.folder.path}/{name}" for name in folders]
        return self.folder.spark.read.schema(schema).parquet(
            *paths, recursiveFileLookup=True
        )


class SideOutput:
    """A job's secondary output, partitioned by batch so that replays create no duplicates."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def write(self, batch_id: str | int, df: DataFrame) -> None:
        """Write a batch, overwriting the output of any previous attempt."""
        df.write.mode("overwrite").parquet(f"{self.folder.path}/batch={batch_id}")

    def read(self) -> DataFrame:
        """Read all batches, including the `batch` partition column."""
        return self.folder.spark.read.parquet(self.folder.path)


class Warehouse:
    """The root folder for all modelled tables, with one subfolder per table."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root)

    def table(self, name: str, layout: Layout = UNPARTITIONED) -> Table:
        """Return the named table, whether or not it has been built."""
        return Table(self.root / name, layout)

    def side_output(self, name: str) -> SideOutput:
        """Return the named side output."""
        return SideOutput(self.root / name)

    def read(self, name: str) -> DataFrame:
        """Read all rows of the named table."""
        return self.table(name).read()

    def store(
        self, name: str, df: DataFrame, layout: Layout = UNPARTITIONED
    ) -> DataFrame:
        """Rebuild a table from `df` and read it back."""
        return self.table(name, layout).rebuild(df).read()


def collect_distinct_days(df: DataFrame, ts: Column | str = "ts") -> list[date | None]:
    """Collect the distinct UTC dates in `df`. Result size depends on date range, not row count."""
    return [row.day for row in df.select(utc_day(ts).alias("day")).distinct().collect()]
