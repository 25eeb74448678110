"""A folder of exported tables, one Parquet file or folder per table.

Named queries read from this folder. Queries that write data use their own scratch space.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gridhouse.feeds import ACTUAL_LOAD, DATE_PARTITION_COLUMNS, FEEDS, Feed
from gridhouse.operators.current import current_readings, current_rows
from gridhouse.operators.tasks import can_write_without_shuffle, with_small_scans
from gridhouse.session import map_concurrently, create_scratch_folder
from gridhouse.sources.landing import Landing, source_view
from gridhouse.sources.responses import RESPONSE_SCHEMA
from gridhouse.sources.warehouse import Warehouse

# Bucket count for a scratch landing zone that receives country-day upserts.
UPSERT_BUCKETS = 4

SCHEMAS = {
    **{f"raw_{feed.name}": feed.landed_schema for feed in FEEDS},
    "responses": RESPONSE_SCHEMA,
    "scheduled_runs": (
        "run_id bigint, job string, ds string, started_at timestamp_ntz, country_codes string"
    ),
    "run_installations": "run_id bigint, installation_id bigint",
    "countries": "country string, time_zone string, grid_region string",
    "production_types": (
        "measure_name string, provider_label string, column_no int, is_output boolean, "
        "is_renewable boolean, co2_factor double"
    ),
    "holiday_lines": "line_no bigint, line_text string",
}


class Dataset:
    """Typed access to the tables `<folder>/<name>.parquet` listed in `SCHEMAS`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def landed(self, feed: Feed) -> DataFrame:
        """Read a feed's raw rows, including the `year`, `month` and `day` partition columns."""
        return self.table(f"raw_{feed.name}")

    def view(self, feed: Feed) -> DataFrame:
        """Return the source view of a feed."""
        return source_view(self.landed(feed), feed)

    def views(self, feeds: Iterable[Feed] = FEEDS) -> dict[Feed, DataFrame]:
        """Return the source views of the given feeds, keyed by feed."""
        return {feed: self.view(feed) for feed in feeds}

    def current(self, feed: Feed) -> DataFrame:
        """Return a feed's current row for each area and timestamp."""
        return current_rows(self.view(feed), feed)

    def readings(self, feed: Feed = ACTUAL_LOAD) -> DataFrame:
        """Return a feed's latest complete reading for each area and timestamp."""
        return current_readings(self.view(feed), feed)

    def scratch_landing(self, feeds: Iterable[Feed] = (), buckets: int = 1) -> Landing:
        """Create a scratch landing zone seeded with this dataset's rows for the given feeds.

        Multiple `buckets` only help when country-days will be upserted. A feed is shuffled only
        if a count shows that its files are not already clustered by date.
        """
        landing = Landing(
            self.spark, create_scratch_folder(self.spark, "landing").path, buckets
        )
        source_dataset = Dataset(with_small_scans(self.spark), self.folder)

        def ingest_feed(feed: Feed) -> None:
            raw_df = source_dataset.landed(feed)
            landing.append(
                feed,
                raw_df,
                grouped=can_write_without_shuffle(raw_df, *DATE_PARTITION_COLUMNS),
            )

        map_concurrently(self.spark, ingest_feed, feeds)
        return landing

    def scratch_warehouse(self) -> Warehouse:
        """Create an empty warehouse in a scratch folder."""
        return Warehouse(
            self.spark, create_scratch_folder(self.spark, "warehouse").path
        )
