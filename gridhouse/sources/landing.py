"""Landing zone for all fetched rows, partitioned by the logical date of their run.

    <root>/<feed>/year=2024/month=03/day=09/partition_bucket=5/*.parquet    daily layout
    <root>/<feed>/year=2024/month=02/partition_bucket=5/*.parquet           compacted layout

Areas are hashed into a fixed number of buckets, so replacing a country-day rewrites only its own
bucket. Partitioning by area would make rewrites even cheaper, but would multiply the file count by
the number of areas, and most country-days are tiny. With one bucket, the bucket level is omitted.
"""

from __future__ import annotations

from calendar import monthrange
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from gridhouse.feeds import DATE_PARTITION_COLUMNS, FEEDS, Feed
from gridhouse.functions.calendar import zero_pad
from gridhouse.functions.keys import PARTITION_VALUE_WIDTHS, country_key, logical_date
from gridhouse.functions.time import midnight, month_start
from gridhouse.session import materialized, map_concurrently
from gridhouse.sources import names
from gridhouse.sources.folders import Folder
from gridhouse.sources.partitions import (
    append_partitions,
    rebalance_by_partition,
    recover_rewrites,
    overwrite_partitions,
    require_no_pending_rewrites,
    rewrite_partitions,
)
from gridhouse.sources.warehouse import BucketedTable

BUCKET = BucketedTable.COLUMN
DEFAULT_BUCKETS = 16
MONTH_PARTS = DATE_PARTITION_COLUMNS[:2]

# Optional provenance columns. They are read as null from files that lack them.
PROVENANCE_SCHEMA = StructType(
    [
        StructField("response_id", LongType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("repaired", BooleanType()),
    ]
)

_YEAR_FOLDER_GLOB = "year=*"
_DAY_FOLDER_GLOB = "year=*/month=*/day=*"
_COMPACTED_GLOB = f"year=*/month=*/{{*.parquet,{BUCKET}=*}}"
_BUCKETS_MARKER = "_buckets.json"

# A (logical date, bucket ID) pair.
DateBucket = tuple[date, int]


def source_view(landed_df: DataFrame, feed: Feed) -> DataFrame:
    """Select the staged columns and combine the date partition columns into `import_date`."""
    return landed_df.select(*feed.staged_columns, logical_date().alias("import_date"))


def to_published_view(source_df: DataFrame) -> DataFrame:
    """Convert a source view's `import_date` to the midnight timestamp exposed to SQL users."""
    return source_df.withColumn("import_date", midnight("import_date"))


def with_path_values(df: DataFrame, date_cols: Iterable[str]) -> DataFrame:
    """Format date partition columns as the zero-padded strings used in partition paths."""
    return df.withColumns(
        {
            name: zero_pad(F.col(name), PARTITION_VALUE_WIDTHS[name])
            for name in date_cols
        }
    )


def list_files(folder: Folder) -> DataFrame:
    """List a feed's data files with their `path`, `length` and partition values.

    `day` is null for compacted months. No files are opened.
    """
    year_paths = [f"{folder.path}/{year}" for year in folder.glob(_YEAR_FOLDER_GLOB)]
    reader = folder.spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    relative_path = F.regexp_extract("path", r".*(/year=\d+/month=.*)", 1)
    partition_values = {
        name: F.regexp_extract(relative_path, rf"/{name}=(\d+)/", 1).try_cast("int")
        for name in (*DATE_PARTITION_COLUMNS, BUCKET)
    }
    files_df = reader.load(year_paths, format="binaryFile").drop("content")
    return files_df.withColumns(partition_values).fillna({BUCKET: 0})


class Landing:
    """Reads and writes the landing folders of all feeds under one root.

    `buckets` applies only to new feeds; existing folders keep their original bucket count.
    """

    def __init__(
        self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self._new_buckets = buckets

    def folder(self, feed: Feed) -> Folder:
        """Return the feed's landing folder."""
        return self.root / feed.name

    def buckets(self, feed: Feed) -> int:
        """Return the number of buckets that the feed's areas are hashed into."""
        folder = self.folder(feed)
        if folder.holds(_BUCKETS_MARKER):
            return folder.read_marker(_BUCKETS_MARKER)["buckets"]
        return 1 if folder.holds(_YEAR_FOLDER_GLOB) else self._new_buckets

    def bucket_of(self, feed: Feed, country_col: str = "country_code") -> Column:
        """Compute an area's bucket ID from its case-insensitive code."""
        return F.pmod(F.hash(country_key(country_col)), self.buckets(feed))

    def bucket_level(self, feed: Feed) -> tuple[str, ...]:
        """Return the bucket partition column as a tuple, empty if the feed has only one bucket."""
        return (BUCKET,) if self.buckets(feed) > 1 else ()

    def read(
        self,
        feed: Feed,
        dates: Collection[date] | None = None,
        provenance: bool = False,
    ) -> DataFrame:
        """Read a feed with its declared schema, returning an empty DataFrame if it has no files.

        Args:
            feed: The feed to read.
            dates: Read only these logical dates, without listing files for other dates.
            provenance: Whether to include the `PROVENANCE_SCHEMA` columns.
        """
        folder = self.folder(feed)
        require_no_pending_rewrites(folder)
        schema = StructType(
            [*feed.landed_schema, *(PROVENANCE_SCHEMA if provenance else ())]
        )
        df = _scan(folder, schema, *_paths_to_read(folder, dates))
        return df if dates is None else df.filter(logical_date().isin(list(dates)))

    def view(self, feed: Feed) -> DataFrame:
        """Return the feed's source view."""
        return source_view(self.read(feed), feed)

    def views(self, feeds: Collection[Feed] = FEEDS) -> dict[Feed, DataFrame]:
        """Build source views concurrently and return them keyed by feed."""
        return dict(
            zip(feeds, map_concurrently(self.spark, self.view, feeds), strict=True)
        )

    def daily_months(self, feed: Feed) -> set[date]:
        """Return the start date of each month that has daily partitions."""
        return {
            _parse_path_date(path).replace(day=1)
            for path in self.folder(feed).glob(_DAY_FOLDER_GLOB)
        }

    def compacted_months(self, feed: Feed) -> set[date]:
        """Return the start date of each compacted month."""
        return {
            _parse_path_date(path) for path in self.folder(feed).glob(_COMPACTED_GLOB)
        }

    def versions(self, feed: Feed) -> dict[date, int]:
        """Return a metadata fingerprint of the files that may contain each logical date's rows."""
        fingerprint = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        fingerprints_df = (
            list_files(self.folder(feed))
            .groupBy(*DATE_PARTITION_COLUMNS)
            .agg(fingerprint)
        )
        versions = defaultdict(int)
        for year, month, day, version in fingerprints_df.collect():
            for covered_date in (
                [date(year, month, day)] if day else days_of_month(date(year, month, 1))
            ):
                versions[covered_date] ^= version
        return dict(versions)

    def append(self, feed: Feed, df: DataFrame, grouped: bool = False) -> None:
        """Append `df` to the feed, partitioned by `year`, `month` and `day`.

        Late-arriving rows for a compacted month use the compacted layout, so a month never mixes
        layouts. Input already `grouped` by date skips the shuffle unless any month is compacted.
        """
        self.recover(feed)
        if compacted := self.compacted_months(feed):
            is_late = month_start(logical_date()).isin(compacted)
            with materialized(df) as materialized_df:
                self._write(
                    append_partitions,
                    feed,
                    materialized_df.filter(~is_late),
                    DATE_PARTITION_COLUMNS,
                )
                self._write(
                    append_partitions,
                    feed,
                    materialized_df.filter(is_late),
                    MONTH_PARTS,
                )
        else:
            self._write(append_partitions, feed, df, DATE_PARTITION_COLUMNS, grouped)

    def overwrite_dates(self, feed: Feed, df: DataFrame) -> None:
        """Load complete logical dates from another source, overwriting any previous attempt."""
        self.recover(feed)
        if self.compacted_months(feed):
            raise ValueError(
                f"Cannot overwrite dates of {feed.name}: it has compacted months"
            )
        self._write(overwrite_partitions, feed, df, DATE_PARTITION_COLUMNS)

    def replace(self, feed: Feed, snapshots_df: DataFrame) -> None:
        """Upsert snapshots by country-day, skipping those older than the landed data.

        Only the affected buckets of each date or compacted month are rewritten.

        Args:
            feed: The feed that the snapshots belong to.
            snapshots_df: Rows with `response_id` and `fetched_at`, from one response per country-day.
        """
        self.recover(feed)
        if not self.folder(feed).holds(_YEAR_FOLDER_GLOB):
            self.overwrite_dates(feed, snapshots_df)
            return
        with materialized(snapshots_df) as incoming_df:
            date_buckets = self._places(
                feed, incoming_df.withColumn("logical_date", logical_date())
            )
            existing_df = self._read_places(feed, date_buckets)
            with materialized(
                _country_days_to_replace(incoming_df, existing_df)
            ) as keys_df:
                self._rewrite(feed, incoming_df, keys_df)

    def recover(self, feed: Feed) -> None:
        """Complete any interrupted replacement or compaction."""
        if recover_rewrites(self.folder(feed)):
            self.publish_again(feed)

    def publish(self, feed: Feed, entry: names.CatalogEntry) -> None:
        """Register the feed's folder as an external table and its source view as `vw_<name>`.

        Later writes keep both up to date. Compacted months have one less partition level, so they
        get a separate table.
        """
        folder = self._made(feed)
        bucket_cols = self.bucket_level(feed)
        schema = StructType(
            [
                *feed.landed_schema,
                *(StructField(name, IntegerType()) for name in bucket_cols),
            ]
        )
        tables = {entry.text: (DATE_PARTITION_COLUMNS, self._daily_partitions(feed))}
        if compacted := folder.glob(_COMPACTED_GLOB):
            monthly_paths = (
                compacted
                if bucket_cols
                else sorted({path.rpartition("/")[0] for path in compacted})
            )
            tables[f"{entry.text}_compacted"] = MONTH_PARTS, monthly_paths
        names.write_publish_marker(folder, entry)
        for name, (date_cols, paths) in tables.items():
            names.create_external_table(
                replace(entry, text=name),
                folder,
                schema,
                date_cols + bucket_cols,
                paths,
            )
        columns = ", ".join(feed.staged_columns)
        import_date = (
            "CAST(make_date(year, month, day) AS TIMESTAMP_NTZ) AS import_date"
        )
        query = " UNION ALL ".join(
            f"SELECT {columns}, {import_date} FROM {name}" for name in tables
        )
        namespace, dot, table = entry.text.rpartition(".")
        names.create_or_replace_view(
            self.spark, replace(entry, text=f"{namespace}{dot}vw_{table}"), query
        )

    def publish_again(self, feed: Feed) -> None:
        """Re-register the feed's catalog entries after partition folders have been replaced."""
        for entry, _ in names.list_published_entries(self.folder(feed)):
            self.publish(feed, entry)

    def _places(
        self, feed: Feed, df: DataFrame, country_col: str = "country_code"
    ) -> set[DateBucket]:
        """Collect distinct (logical date, bucket) pairs; the size is bounded by dates times buckets."""
        date_buckets_df = df.select(
            "logical_date", self.bucket_of(feed, country_col)
        ).distinct()
        return set(map(tuple, date_buckets_df.collect()))

    def _read_places(self, feed: Feed, targets: set[DateBucket]) -> DataFrame:
        """Read in full every partition that may contain the target dates and buckets."""
        folder = self.folder(feed)
        month_buckets = {(day.replace(day=1), bucket) for day, bucket in targets}
        daily_paths = [
            path
            for path in self._daily_partitions(feed, targets)
            if _parse_date_bucket(path) in targets
        ]
        monthly_paths = [
            path
            for path in folder.glob(_COMPACTED_GLOB)
            if _parse_date_bucket(path) in month_buckets
        ]
        return _scan(
            folder,
            StructType([*feed.landed_schema, *PROVENANCE_SCHEMA]),
            daily_paths,
            monthly_paths,
        )

    def _daily_partitions(
        self, feed: Feed, targets: set[DateBucket] | None = None
    ) -> list[str]:
        """List daily leaf partition paths, optionally limited to the months of `targets`."""
        bucket_glob = "".join(f"/{column}=*" for column in self.bucket_level(feed))
        months = (
            ["year=*/month=*"]
            if targets is None
            else {month_folder(day) for day, _ in targets}
        )
        folder = self.folder(feed)
        return [
            path
            for month in months
            for path in folder.glob(f"{month}/day=*{bucket_glob}")
        ]

    def _rewrite(self, feed: Feed, snapshots_df: DataFrame, keys_df: DataFrame) -> None:
        """Replace the country-days in `keys_df` by rewriting their daily or compacted buckets."""
        date_buckets = self._places(feed, keys_df, "country_key")
        compacted = self.compacted_months(feed)
        compacted_buckets = {
            (day, bucket)
            for day, bucket in date_buckets
            if day.replace(day=1) in compacted
        }
        targets_by_layout = {
            DATE_PARTITION_COLUMNS: date_buckets - compacted_buckets,
            MONTH_PARTS: {
                (d, bucket)
                for day, bucket in compacted_buckets
                for d in days_of_month(day)
            },
        }
        join_condition = (country_key() == keys_df.country_key) & (
            logical_date() == keys_df.logical_date
        )
        for date_cols, targets in targets_by_layout.items():
            if targets:
                days = {day for day, _ in targets}
                unchanged_df = self._read_places(feed, targets).join(
                    keys_df, join_condition, "left_anti"
                )
                updates_df = snapshots_df.filter(logical_date().isin(days)).join(
                    keys_df, join_condition, "left_semi"
                )
                merged_df = unchanged_df.unionByName(
                    updates_df, allowMissingColumns=True
                )
                self._write(rewrite_partitions, feed, merged_df, date_cols)

    def _write(
        self,
        write_fn: Callable[..., None],
        feed: Feed,
        df: DataFrame,
        date_cols: tuple[str, ...],
        grouped: bool = False,
    ) -> None:
        folder = self._made(feed)
        bucket_cols = self.bucket_level(feed)
        bucketed_df = df.withColumns(
            {column: self.bucket_of(feed) for column in bucket_cols}
        )
        output_df = (
            bucketed_df
            if grouped
            else rebalance_by_partition(bucketed_df, date_cols + bucket_cols)
        )
        write_fn(
            with_path_values(output_df, date_cols), folder, date_cols + bucket_cols
        )
        for entry, _ in (
            names.list_published_entries(folder)
            if date_cols == DATE_PARTITION_COLUMNS
            else ()
        ):
            names.add_partitions(entry.text, folder, self._daily_partitions(feed))
        if date_cols == MONTH_PARTS:
            self.publish_again(feed)

    def _made(self, feed: Feed) -> Folder:
        """Return the feed's folder, persisting its bucket count on first use."""
        folder = self.folder(feed)
        if not folder.holds(_BUCKETS_MARKER):
            folder.write_marker(_BUCKETS_MARKER, {"buckets": self.buckets(feed)})
        return folder


def month_folder(day: date) -> str:
    """Return the month partition path for a date, relative to the feed's folder."""
    return f"year={day.year:04}/month={day.month:02}"


def days_of_month(month: date) -> list[date]:
    """Return every date in the month containing the given date."""
    return [
        month.replace(day=day + 1)
        for day in range(monthrange(month.year, month.month)[1])
    ]


def _scan(
    folder: Folder, schema: StructType, daily_paths: list[str], monthly_paths: list[str]
) -> DataFrame:
    def read_paths(paths: list[str]) -> DataFrame:
        reader = folder.spark.read.schema(schema)
        if paths:
            reader = reader.option("basePath", folder.path)
        return reader.parquet(*(f"{folder.path}/{path}" for path in paths)).select(
            schema.names
        )

    # Spark's partition discovery cannot handle two directory depths in one scan.
    return (
        read_paths(daily_paths).union(read_paths(monthly_paths))
        if monthly_paths
        else read_paths(daily_paths)
    )


def _paths_to_read(
    folder: Folder, dates: Collection[date] | None
) -> tuple[list[str], list[str]]:
    """Return the daily and compacted paths that may contain rows for the given dates."""
    monthly_paths = folder.glob(_COMPACTED_GLOB)
    if dates is not None:
        months = {day.replace(day=1) for day in dates}
        daily_paths = [
            path
            for path in folder.glob(_DAY_FOLDER_GLOB)
            if _parse_path_date(path) in dates
        ]
        return daily_paths, [
            path for path in monthly_paths if _parse_path_date(path) in months
        ]
    if not folder.holds(_DAY_FOLDER_GLOB):
        return [], monthly_paths
    return (
        folder.glob(_DAY_FOLDER_GLOB if monthly_paths else _YEAR_FOLDER_GLOB),
        monthly_paths,
    )


def _parse_date_bucket(path: str) -> DateBucket:
    """Parse the date and bucket from a path. Compacted paths map to the first day of the month."""
    partition_values = dict(
        segment.split("=", 1) for segment in path.split("/") if "=" in segment
    )
    day = date(
        int(partition_values["year"]),
        int(partition_values["month"]),
        int(partition_values.get("day", 1)),
    )
    return day, int(partition_values.get(BUCKET, 0))


def _parse_path_date(path: str) -> date:
    return _parse_date_bucket(path)[0]


def _country_days_to_replace(
    snapshots_df: DataFrame, landed_df: DataFrame
) -> DataFrame:
    """Return the country-day keys whose incoming snapshot is at least as recent as any landed data."""
    keys = {"country_key": country_key(), "logical_date": logical_date()}
    version_cols = ["fetched_at", "response_id", "is_offered"]
    incoming_df, existing_df = (
        df.withColumns({**keys, "is_offered": F.lit(is_incoming)}).select(
            *keys, *version_cols
        )
        for df, is_incoming in ((snapshots_df, True), (landed_df, False))
    )
    return (
        incoming_df.union(existing_df)
        .distinct()
        .groupBy(*keys)
        .agg(F.max(F.struct(*version_cols)).alias("newest"))
        .filter("newest.is_offered")
        .select(*keys)
    )
