"""Streaming jobs over landed rows, which include `year`, `month` and `day` columns."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.feeds import ACTUAL_LOAD, FORECAST_FEEDS, LOAD_FORECAST, Feed
from gridhouse.functions.time import hour_start
from gridhouse.operators.current import (
    READING_KEY,
    filter_complete_rows,
    current_readings,
    current_rows,
)
from gridhouse.operators.frames import SourceViews
from gridhouse.plans.incremental import DeliveryLog, union_with_source
from gridhouse.plans.models import join_forecasts, staged, staging_name, staging_table
from gridhouse.session import run_parallel_jobs
from gridhouse.sources.landing import source_view
from gridhouse.sources.warehouse import (
    BY_DAY,
    BY_DAY_ORDERED,
    Layout,
    Warehouse,
    collect_distinct_days,
)


class StagingJob:
    """Deduplicates a feed's rows and appends the new ones to its staging table.

    Rows with a null area or timestamp go to the side output `stg_<feed>_quarantine`.
    """

    def __init__(self, warehouse: Warehouse, feed: Feed) -> None:
        self.inputs = {feed.name: feed.landed_schema}
        self.feed = feed
        self.table = staging_table(warehouse, feed)
        self.quarantine = warehouse.side_output(f"{staging_name(feed)}_quarantine")

    def prepare(self, landed_df: DataFrame) -> DataFrame:
        """Return the landed rows unchanged."""
        return landed_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Quarantine rows with null keys and append new valid rows to the affected partitions."""
        has_key = F.col("country_code").isNotNull() & F.col("ts").isNotNull()
        valid_df = batch_df.filter(has_key).select(*self.feed.staged_columns)
        run_parallel_jobs(
            self.table.spark,
            lambda: self.quarantine.write(batch_id, batch_df.filter(~has_key)),
            lambda: self.table.append_new(valid_df, collect_distinct_days(valid_df)),
        )


class _DeliveryLogJob(ABC):
    """Base class for jobs that log every delivery and recompute the affected days from the log."""

    def __init__(
        self, warehouse: Warehouse, name: str, feeds: tuple[Feed, ...]
    ) -> None:
        self.inputs = {feed.name: feed.landed_schema for feed in feeds}
        self._log = DeliveryLog(warehouse, name, feeds)

    def prepare(self, *landed_dfs: DataFrame) -> DataFrame:
        """Union the job's feeds into a single stream."""
        streams = zip(self._log.feeds, landed_dfs, strict=True)
        return union_with_source(
            {feed: source_view(stream, feed) for feed, stream in streams}
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the batch to the delivery log and recompute the affected days."""
        self._log.absorb(batch_df, self._update)

    @abstractmethod
    def _update(self, views: SourceViews, days: list[date]) -> None:
        """Compute and write the job's output for `days` from all deliveries for those days."""


class HourlyLoadJob(_DeliveryLogJob):
    """Maintains hourly load aggregates per area. Superseded readings are excluded."""

    def __init__(self, warehouse: Warehouse, name: str = "hourly_load") -> None:
        super().__init__(warehouse, name, (ACTUAL_LOAD,))
        self.table = warehouse.table(name, Layout("hour_start"))

    def _update(self, views: SourceViews, days: list[date]) -> None:
        self.table.overwrite(
            current_readings(views[ACTUAL_LOAD], ACTUAL_LOAD)
            .groupBy("country_code", hour_start().alias("hour_start"))
            .agg(
                F.count("*").alias("readings"),
                F.min("actual_load").alias("min_load"),
                F.avg("actual_load").alias("mean_load"),
                F.max("actual_load").alias("max_load"),
            )
        )


class CurrentForecastJob(_DeliveryLogJob):
    """Maintains one current forecast row per area and timestamp, whichever feed arrives first."""

    def __init__(self, warehouse: Warehouse, name: str = "current_forecast") -> None:
        super().__init__(warehouse, name, FORECAST_FEEDS)
        self.table = warehouse.table(name, BY_DAY_ORDERED)

    def _update(self, views: SourceViews, days: list[date]) -> None:
        load_df, wind_solar_df = (
            current_rows(view, feed) for feed, view in views.items()
        )
        joined_df = join_forecasts(
            load_df, wind_solar_df.withColumn("has_wind_solar", F.lit(True))
        )
        self.table.overwrite(joined_df.fillna({"has_wind_solar": False}))


class ForecastAlertsJob(_DeliveryLogJob):
    """Logs an alert once a load reading and its forecast have both arrived and differ too much.

    The threshold is a deviation of more than 1/`parts` of the forecast. Duplicates do not trigger
    a second alert. A revised value may trigger a new alert but never retracts an existing one.
    """

    def __init__(
        self, warehouse: Warehouse, name: str = "forecast_alerts", parts: int = 10
    ) -> None:
        super().__init__(warehouse, name, (ACTUAL_LOAD, LOAD_FORECAST))
        self.table = warehouse.table(name, BY_DAY)
        self.parts = parts

    def _update(self, views: SourceViews, days: list[date]) -> None:
        actuals_df, forecasts_df = (
            staged(filter_complete_rows(view, feed), feed)
            for feed, view in views.items()
        )
        actual = F.col("actual_load")
        forecast = F.col("forecasted_load")
        direction = F.when(actual > forecast, "above").otherwise("below")
        alerts_df = (
            actuals_df.join(forecasts_df, READING_KEY)
            .filter(self.parts * F.abs(actual - forecast) > F.abs(forecast))
            .select(*actuals_df.columns, forecast, direction.alias("direction"))
        )
        self.table.append_new(alerts_df, days)
