"""The streaming jobs as named queries over a dataset folder.

Each query replays the dataset's tables through its job, restarting the job between deliveries,
and returns the job's final output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhouse.feeds import FEEDS, GENERATION, with_wind_columns_swapped
from gridhouse.functions.keys import logical_date
from gridhouse.plans.ingest import landed_snapshots
from gridhouse.sources.dataset import UPSERT_BUCKETS, Dataset
from gridhouse.streaming.readings import (
    CurrentForecastJob,
    ForecastAlertsJob,
    HourlyLoadJob,
    StagingJob,
)
from gridhouse.streaming.replay import replay
from gridhouse.streaming.responses import FetchOutagesJob, LandingJob
from gridhouse.streaming.runner import StreamJob


def stream_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream snapshots into the four landing folders and return the landed country-days."""
    data = Dataset(spark, data_dir)
    job = LandingJob(
        data.scratch_landing(buckets=UPSERT_BUCKETS), with_wind_columns_swapped(FEEDS)
    )
    _replay_responses(job, data)
    return landed_snapshots(job.landing)


def stream_fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ongoing and resolved periods of consecutive fetch failures per feed and area."""
    data = Dataset(spark, data_dir)
    job = FetchOutagesJob(data.scratch_warehouse())
    _replay_responses(job, data)
    return job.table.read()


def stream_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream generation data into its staging table and return the result."""
    data = Dataset(spark, data_dir)
    job = StagingJob(data.scratch_warehouse(), GENERATION)
    _replay_imports(job, data)
    return job.table.read()


def stream_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly load aggregates per area from a stream that includes revised readings."""
    data = Dataset(spark, data_dir)
    job = HourlyLoadJob(data.scratch_warehouse())
    _replay_imports(job, data)
    return job.table.read()


def stream_forecast_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current forecast per area and timestamp, merged from both forecast streams."""
    data = Dataset(spark, data_dir)
    job = CurrentForecastJob(data.scratch_warehouse())
    _replay_imports(job, data)
    return job.table.read()


def stream_forecast_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for load readings that deviate from their forecast by more than 10%."""
    data = Dataset(spark, data_dir)
    job = ForecastAlertsJob(data.scratch_warehouse())
    _replay_imports(job, data)
    return job.table.read()


def _replay_responses(job: StreamJob, data: Dataset) -> None:
    replay(
        data.spark,
        job,
        {"responses": data.table("responses")},
        arrival=F.col("response_id"),
    )


def _replay_imports(job: StreamJob, data: Dataset) -> None:
    tables = {feed.name: data.landed(feed) for feed in FEEDS if feed.name in job.inputs}
    replay(data.spark, job, tables, arrival=F.unix_date(logical_date()))
