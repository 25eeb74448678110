"""Data quality checks and reports, exposed as named queries over a dataset folder."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridhouse.feeds import ACTUAL_LOAD, FORECAST_FEEDS, GENERATION, WIND_SOLAR_FORECAST
from gridhouse.operators.current import filter_complete_rows
from gridhouse.plans.models import staged
from gridhouse.quality import (
    deliveries,
    fetches,
    gates,
    model_rules,
    schedule,
    series,
    snapshots,
)
from gridhouse.sources.dataset import Dataset

AS_OF = datetime(2024, 4, 3, 7)
CHECK_TIMES = (AS_OF, datetime(2024, 4, 4), datetime(2024, 4, 4, 7))


def check_freshness(
    spark: SparkSession, data_dir: str, check_times: Sequence[datetime] = CHECK_TIMES
) -> DataFrame:
    """Save and return a report on whether each feed is fresh enough for a rebuild."""
    dataset = Dataset(spark, data_dir)
    report = gates.freshness(dataset.views(), check_times)
    return gates.save_check_report(
        report, dataset.scratch_warehouse(), "freshness"
    ).report


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a report of not-null rule violations."""
    dataset = Dataset(spark, data_dir)
    return gates.save_check_report(
        gates.count_null_violations(dataset.views()),
        dataset.scratch_warehouse(),
        "not_null",
    ).report


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each landed feed."""
    return gates.find_duplicate_keys(Dataset(spark, data_dir).views())


def skipped_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scheduled runs that an installation skipped or repeated."""
    dataset = Dataset(spark, data_dir)
    return schedule.find_irregular_runs(
        dataset.table("scheduled_runs"), dataset.table("run_installations")
    )


def freshness_by_country(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report stale and missing areas in each feed."""
    return gates.freshness_by_country(Dataset(spark, data_dir).views(), as_of)


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily coverage and the reporting interval per feed and area."""
    return deliveries.feed_completeness(Dataset(spark, data_dir).views())


def reporting_interval_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which an area's reporting interval for a feed changes."""
    return deliveries.interval_changes(Dataset(spark, data_dir).views())


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival delay in days for first deliveries, duplicates and revisions."""
    return deliveries.late_arrivals(Dataset(spark, data_dir).views())


def generation_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the generation measures of each area."""
    staged_df = staged(Dataset(spark, data_dir).view(GENERATION), GENERATION)
    return deliveries.column_profile(staged_df, GENERATION)


def generation_column_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each area's landed generation data for shifted columns, based on solar output."""
    dataset = Dataset(spark, data_dir)
    forecasts = dataset.current(WIND_SOLAR_FORECAST)
    generation = dataset.current(GENERATION)
    return deliveries.solar_column_offsets(forecasts, generation)


def forecast_join_on_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fan-out in row counts and totals when the forecast join key omits the area."""
    dataset = Dataset(spark, data_dir)
    load, wind_solar = (staged(dataset.view(feed), feed) for feed in FORECAST_FEEDS)
    return deliveries.time_only_join_growth(load, wind_solar)


def reconcile_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare landed actual load with the latest provider responses to find missed corrections."""
    dataset = Dataset(spark, data_dir)
    return fetches.reconcile_landing(
        dataset.table("responses"), dataset.landed(ACTUAL_LOAD), ACTUAL_LOAD
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes between consecutive fetches of each country-day."""
    return snapshots.snapshot_changes(Dataset(spark, data_dir).table("responses"))


def generation_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the areas and columns whose generation labels are not in their expected positions."""
    dataset = Dataset(spark, data_dir)
    return fetches.generation_label_drift(
        dataset.table("responses"), dataset.table("production_types")
    )


def fetch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reliability and latency of scheduled requests per feed and day."""
    dataset = Dataset(spark, data_dir)
    return fetches.fetch_reliability(
        dataset.table("scheduled_runs"), dataset.table("responses")
    )


def load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than an hour in each area's actual load."""
    return series.find_gaps(
        filter_complete_rows(Dataset(spark, data_dir).view(ACTUAL_LOAD), ACTUAL_LOAD)
    )


def stuck_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least three hours in which an area's load is constant."""
    return series.find_stuck_runs(Dataset(spark, data_dir).readings())


def load_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find load readings that are outliers for their area and hour of day."""
    return series.find_outliers(Dataset(spark, data_dir).readings())
