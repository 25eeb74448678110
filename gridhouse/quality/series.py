"""Anomaly detection for each area's load time series: gaps, stuck values and outliers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridhouse.functions.time import HOUR, interval, seconds_between, to_ticks
from gridhouse.operators.quantiles import Medians
from gridhouse.operators.runs import RunDetector
from gridhouse.session import materialize, materialized


def find_gaps(df: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Find consecutive timestamps within an area that are more than `max_gap` apart.

    Such a gap cannot fit inside a time bucket of length `max_gap`, so only each bucket's first and
    last timestamps are shuffled, and `df` does not need to be deduplicated.
    """
    time_buckets = df.groupBy(
        "country_code", to_ticks("ts", max_gap).alias("slot")
    ).agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
    next_seen = F.lead("first_seen").over(
        Window.partitionBy("country_code").orderBy("slot")
    )
    return (
        time_buckets.select("country_code", "last_seen", next_seen.alias("next_seen"))
        .filter(F.col("next_seen") - F.col("last_seen") > interval(max_gap))
        .withColumn("gap_seconds", seconds_between("last_seen", "next_seen"))
    )


def find_stuck_runs(
    readings: DataFrame, min_duration: timedelta = 3 * HOUR, max_gap: timedelta = HOUR
) -> DataFrame:
    """Find periods of at least `min_duration` in which an area reports a constant load."""
    detector = RunDetector(keys=("country_code",), state="actual_load", max_gap=max_gap)
    return detector.find(readings, min_duration).select(
        "country_code",
        F.col("first_ts").alias("run_start"),
        F.col("last_ts").alias("run_end"),
        "actual_load",
        F.col("row_count").alias("readings"),
    )


def find_outliers(readings: DataFrame, threshold: float = 8) -> DataFrame:
    """Find readings more than `threshold` median absolute deviations (MAD) from the median load.

    The median (`usual_load`) and MAD (`spread`) are computed per area and UTC hour of day. Unlike
    the mean and standard deviation, both are robust to outliers.
    """
    group_keys = ["country_code", "hour_of_day"]
    deviation = F.col("actual_load") - F.col("usual_load")
    with materialized(readings.withColumn("hour_of_day", F.hour("ts"))) as df:
        medians = Medians(df, group_keys)
        median_df = materialize(medians.of(df, F.col("actual_load"), "usual_load"))
        with_median_df = df.join(median_df, group_keys)
        mad_df = materialize(medians.of(with_median_df, F.abs(deviation), "spread"))
        return materialize(
            with_median_df.join(mad_df.filter(F.col("spread") > 0), group_keys)
            .filter(F.abs(deviation) > threshold * F.col("spread"))
            .select(*readings.columns, "usual_load", "spread")
            .withColumn("score", deviation / F.col("spread"))
        )
