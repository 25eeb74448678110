"""Streaming jobs over provider responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.feeds import FEEDS, Feed
from gridhouse.functions.keys import country_key
from gridhouse.functions.time import utc_day
from gridhouse.operators.runs import RunDetector
from gridhouse.plans.ingest import ingest
from gridhouse.session import map_concurrently
from gridhouse.sources.landing import Landing
from gridhouse.sources.responses import RESPONSE_SCHEMA
from gridhouse.sources.warehouse import BY_DAY, BucketedTable, Layout, Warehouse


class LandingJob:
    """Upserts snapshots into the landing folders; the latest replaces its whole country-day.

    Landed rows store their fetch timestamp, so a late-arriving older snapshot is ignored.
    """

    def __init__(self, landing: Landing, feeds: tuple[Feed, ...] = FEEDS) -> None:
        self.inputs = {"responses": RESPONSE_SCHEMA}
        self.landing = landing
        self.feeds = feeds

    def prepare(self, responses_df: DataFrame) -> DataFrame:
        """Return the responses unchanged."""
        return responses_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Ingest the batch into each feed's folder."""
        landing = self.landing
        map_concurrently(
            landing.spark, lambda feed: ingest(batch_df, landing, feed), self.feeds
        )


class FetchOutagesJob:
    """Maintains a table of outages: periods of consecutive fetch failures per feed and area.

    Fetches are aggregated into runs of consecutive failures or successes, partitioned by day and
    series hash bucket. A batch recomputes only the affected days, and merges runs across days only
    in the affected buckets. A late-arriving success therefore splits the outage that contains it,
    regardless of its length. The number of `buckets` must not change for the life of the table.
    """

    _STRETCHES = RunDetector(
        keys=("feed", "country_key"),
        state="failed",
        tie_breakers=("response_id",),
        summaries={"first_fetch": (F.min, "fetch")},
    )

    def __init__(
        self, warehouse: Warehouse, name: str = "fetch_outages", buckets: int = 8
    ) -> None:
        self.inputs = {"responses": RESPONSE_SCHEMA}
        self.table = BucketedTable(warehouse.root / name)
        self._bucket = F.pmod(F.hash(*self._STRETCHES.keys), buckets)
        self._fetches = warehouse.table(f"{name}_fetches", BY_DAY)
        self._summaries = BucketedTable(
            warehouse.root / f"{name}_days", Layout("first_ts")
        )

    def prepare(self, responses_df: DataFrame) -> DataFrame:
        """Select the keys, timestamp and outcome of each fetch, dropping the payload."""
        return responses_df.select(
            "feed",
            country_key().alias("country_key"),
            F.col("fetched_at").alias("ts"),
            "response_id",
            F.col("failure").isNotNull().alias("failed"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Log the batch, recompute its daily summaries and overwrite the outages in its buckets."""
        partitions = batch_df.select(utc_day(), self._bucket).distinct().collect()
        days = {day for day, _ in partitions}
        buckets = {bucket for _, bucket in partitions}
        self._fetches.append(batch_df)
        self._fetches.compact_log(days)
        fetches_df = (
            self._fetches.read(days).filter(self._bucket.isin(buckets)).distinct()
        )
        daily_runs_df = self._STRETCHES.pieces(
            fetches_df.withColumn("fetch", F.struct("ts", "response_id"))
        )
        self._summaries.overwrite(daily_runs_df, self._bucket)
        runs_df = self._STRETCHES.stitch(self._summaries.read(buckets))
        outages_df = runs_df.filter("failed").select(
            F.col("first_fetch.response_id").alias("first_response_id"),
            "feed",
            "country_key",
            F.col("first_ts").alias("first_failed_at"),
            F.col("last_ts").alias("last_failed_at"),
            F.col("row_count").alias("failures"),
            F.col("next_ts").alias("recovered_at"),
        )
        self.table.overwrite(outages_df, self._bucket)
