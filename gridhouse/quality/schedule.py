"""Checks that each installation ran its jobs on schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.functions.time import HOUR, from_ticks, to_ticks, utc_day

# Schedule interval of each job, in hours. All schedules are anchored at 06:00 UTC.
JOB_PERIODS = {"actual_load": 6, "generation": 6, "forecasts": 24}
_DUE_HOUR = 6


def find_irregular_runs(runs: DataFrame, installations: DataFrame) -> DataFrame:
    """Find the scheduled times that an installation `skipped` or `repeated`.

    Each run is assigned to its job's most recent scheduled time, whose logical date is the date of
    the previous scheduled time. An installation is expected to run all jobs for every logical date
    from that of its first run through that of its last. Runs of unknown jobs or installations are
    ignored.
    """
    periods = F.map_from_arrays(
        F.lit(list(JOB_PERIODS)), F.lit(list(JOB_PERIODS.values()))
    )
    period = periods[F.col("job")]
    start_hour = to_ticks("started_at", HOUR)
    due_hour = F.col("due_hour")
    logical_day = F.floor((due_hour - period) / 24)
    actual_runs = (
        runs.filter(F.col("job").isin(*JOB_PERIODS))
        .join(installations, "run_id")
        .withColumn("due_hour", start_hour - F.pmod(start_hour - _DUE_HOUR, period))
        .groupBy("installation_id", "job", "due_hour")
        .agg(
            F.count("*").alias("runs"),
            F.min("started_at").alias("first_started_at"),
            F.max("started_at").alias("last_started_at"),
        )
    )
    midnight = 24 * F.col("day")
    interval_starts = F.sequence(midnight + _DUE_HOUR % period, midnight + 23, period)
    expected_runs = (
        actual_runs.groupBy("installation_id")
        .agg(F.sequence(F.min(logical_day), F.max(logical_day)).alias("days"))
        .select("installation_id", F.explode("days").alias("day"))
        .withColumn("job", F.explode(F.map_keys(periods)))
        .withColumn("preceding", F.explode(interval_starts))
        .withColumn("due_hour", F.col("preceding") + period)
    )
    run_count = F.coalesce("runs", F.lit(0))
    return (
        expected_runs.join(actual_runs, ["installation_id", "job", "due_hour"], "left")
        .filter(run_count != 1)
        .select(
            "installation_id",
            "job",
            from_ticks(due_hour, HOUR).alias("due_at"),
            utc_day(from_ticks("preceding", HOUR)).alias("logical_date"),
            F.when(run_count == 0, "skipped").otherwise("repeated").alias("status"),
            run_count.alias("run_count"),
            "first_started_at",
            "last_started_at",
        )
    )
