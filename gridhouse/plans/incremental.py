"""Incrementally maintained tables that rewrite only the day partitions affected by each batch."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridhouse.feeds import ACTUAL_LOAD, FORECAST_FEEDS, Feed
from gridhouse.operators.current import READING_KEY, filter_complete_rows
from gridhouse.operators.frames import SourceViews, report_per_source
from gridhouse.plans.changes import ImportChanges, replace_days
from gridhouse.plans.models import FORECAST_FACT
from gridhouse.quality.gates import violates_not_null
from gridhouse.session import run_parallel_jobs
from gridhouse.sources.landing import Landing
from gridhouse.sources.warehouse import (
    BY_DAY,
    BY_DAY_ORDERED,
    Warehouse,
    collect_distinct_days,
)


def union_with_source(views: SourceViews) -> DataFrame:
    """Union the views with a `source` column, dropping rows with a null area or timestamp."""
    return report_per_source(views, lambda view, _: view.dropna(subset=READING_KEY))


class DeliveryLog:
    """A log of all feed deliveries, partitioned by UTC day so days can be recomputed independently.

    This is the state of an incremental job. Unlike a streaming state store, it adds no cost for
    days that a batch doesn't affect, so late data never has to be dropped. A replayed batch is
    logged twice, so consumers must deduplicate, which they need to do regardless.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, feeds: tuple[Feed, ...]
    ) -> None:
        self.table = warehouse.table(f"{name}_deliveries", BY_DAY)
        self.feeds = feeds

    def absorb(
        self, batch: DataFrame, update: Callable[[SourceViews, list[date]], None]
    ) -> None:
        """Append a `union_with_source` batch to the log and recompute its days in parallel.

        `update` receives each feed's full delivery history for those days, and the list of days.
        """
        days = collect_distinct_days(batch)
        self.table.compact_log(days)
        history_df = (
            batch.unionByName(self.table.read(days)) if self.table.exists() else batch
        )
        source = F.col("source")
        views = {
            feed: history_df.filter(source == feed.name).select(
                *feed.staged_columns, "import_date"
            )
            for feed in self.feeds
        }
        log = self.table
        run_parallel_jobs(
            log.spark, lambda: log.append(batch), lambda: update(views, days)
        )


class IncrementalForecastFact:
    """The forecast fact by country, updated from new imports. The result matches a full rebuild."""

    def __init__(
        self, warehouse: Warehouse, name: str = "fct_forecast_by_country"
    ) -> None:
        self.table = warehouse.table(name, BY_DAY_ORDERED)
        self.applied_imports = warehouse.table(f"{name}_imports")

    def advance(self, landing: Landing, through: date = date.max) -> None:
        """Apply all new or changed imports up to `through` as a single batch.

        This includes rows backfilled or replaced under an import date that was already applied.
        """
        changes = ImportChanges(landing, FORECAST_FEEDS, self.applied_imports, through)
        days = changes.days(*FORECAST_FEEDS)
        with changes.applying():
            if days or not self.table.exists():
                staging = {
                    feed: changes.staged(feed, days).dropna(subset=READING_KEY)
                    for feed in FORECAST_FEEDS
                }
                replace_days(
                    self.table, FORECAST_FACT.rows(staging, by_country=True), days
                )


class CurrentLoad:
    """The latest load per area and timestamp. Revisions overwrite earlier values."""

    def __init__(self, warehouse: Warehouse, name: str = "current_load") -> None:
        self.table = warehouse.table(name, BY_DAY)
        self.rejected = warehouse.side_output(f"{name}_rejected")

    def upsert(self, batch_name: str | int, view: DataFrame) -> None:
        """Upsert a batch from the load source view, quarantining rows that fail not-null checks.

        Conflicts resolve to the latest import, then the highest value, so batches may be late,
        replayed or out of order.
        """
        valid_df = filter_complete_rows(view, ACTUAL_LOAD).select(
            *ACTUAL_LOAD.staged_columns,
            F.col("import_date").alias("first_import_date"),
            F.col("import_date").alias("last_import_date"),
        )
        run_parallel_jobs(
            self.table.spark,
            lambda: self.rejected.write(
                batch_name, view.filter(violates_not_null(ACTUAL_LOAD))
            ),
            lambda: self.table.merge(
                valid_df, collect_distinct_days(valid_df), _deduplicate_readings
            ),
        )


def _deduplicate_readings(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(*READING_KEY)
        .agg(
            F.min("first_import_date").alias("first_import_date"),
            F.max(F.struct("last_import_date", "actual_load")).alias("latest"),
        )
        .select(
            "country_code",
            "ts",
            "latest.actual_load",
            "first_import_date",
            "latest.last_import_date",
        )
    )


def load_revision_history(view: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each load reading, with validity ranges based on import date.

    Within an import, the highest value is used. Redelivering the same value creates no new version,
    but reverting to an older value does. `valid_to` is exclusive, and null for the current version.
    """
    version_window = Window.partitionBy(*READING_KEY).orderBy("valid_from")
    is_unchanged = (
        F.lag("actual_load").over(version_window).eqNullSafe(F.col("actual_load"))
    )
    return (
        filter_complete_rows(view, ACTUAL_LOAD)
        .groupBy(*READING_KEY, F.col("import_date").alias("valid_from"))
        .agg(F.max("actual_load").alias("actual_load"))
        .withColumn("unchanged", is_unchanged)
        .filter(~F.col("unchanged"))
        .select(
            "country_code",
            "ts",
            F.row_number().over(version_window).alias("version"),
            "actual_load",
            "valid_from",
            F.lead("valid_from").over(version_window).alias("valid_to"),
        )
    )
