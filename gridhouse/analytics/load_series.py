"""Load time series analysis: resampling, energy, rolling windows, ramps and duration curves.

No sampling interval is assumed. Areas may report hourly or several times a second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridhouse.functions.measures import or_zero, time_of_max, time_of_min
from gridhouse.functions.time import (
    DAY,
    HOUR,
    MICROSECOND,
    units_between,
    interval,
    midnight,
    to_ticks,
    utc_day,
)
from gridhouse.operators.current import hourly_load
from gridhouse.operators.lookback import with_rolling_stats, with_lagged_values
from gridhouse.operators.quantiles import descending_rank_ranges
from gridhouse.operators.tasks import spread


def resample_hourly(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Resample each area's load to one row per hour, from its first reading's hour to its last.

    `origin` is 'observed' for the mean of an hour's readings, 'interpolated' for linear
    interpolation across a gap of at most `max_gap_hours`, and 'missing' throughout a longer gap.
    """
    area_window = Window.partitionBy("country_code").orderBy("hour_start")
    hours_to_next = units_between(
        "hour_start", F.lead("hour_start").over(area_window), HOUR
    )
    load = F.col("hourly_load")
    step = F.col("step")
    offset = F.col("offset")
    is_observed = offset == 0
    is_short_gap = step - 1 <= max_gap_hours
    interpolated_load = load + (F.col("next_load") - load) * offset / step
    origin = (
        F.when(is_observed, "observed")
        .when(is_short_gap, "interpolated")
        .otherwise("missing")
    )
    return (
        spread(hourly_load(readings), "country_code")
        .withColumns(
            {
                "step": F.coalesce(hours_to_next, F.lit(1)),
                "next_load": F.lead(load).over(area_window),
            }
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), step - 1)))
        .select(
            "country_code",
            (F.col("hour_start") + interval(HOUR) * offset).alias("hour_start"),
            F.when(is_observed, F.col("readings")).otherwise(0).alias("readings"),
            F.when(is_observed, load)
            .when(is_short_gap, interpolated_load)
            .alias("hourly_load"),
            origin.alias("origin"),
        )
    )


def daily_energy(readings: DataFrame) -> DataFrame:
    """Compute energy per area and UTC day, forward-filling each reading for at most an hour."""
    micros_per_hour = HOUR / MICROSECOND
    next_ts = F.lead("ts").over(
        Window.partitionBy("hour", "country_code").orderBy("ts")
    )
    hourly_stats = (
        readings.withColumn("hour", to_ticks("ts", HOUR))
        .withColumn("held", units_between("ts", next_ts, MICROSECOND))
        .groupBy("hour", "country_code")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max_by("actual_load", "ts").alias("last_load"),
            F.sum(F.col("actual_load") * (F.col("held") / micros_per_hour)).alias(
                "inner_energy"
            ),
        )
    )
    # Only an hour's last reading can extend past the hour boundary, and so possibly past midnight.
    next_first_ts = F.lead("first_ts").over(
        Window.partitionBy("country_code").orderBy("hour")
    )
    day = utc_day("last_ts")
    split_ts = F.least("until", midnight(F.date_add(day, 1)))

    def build_segment(
        segment_day: Column, start: Column | str, end: Column | str, energy: Column
    ) -> Column:
        last_reading_micros = units_between(
            F.greatest(start, "last_ts"), end, MICROSECOND
        )
        return F.struct(
            segment_day.alias("utc_day"),
            units_between(start, end, MICROSECOND).alias("held"),
            (
                energy + F.col("last_load") * (last_reading_micros / micros_per_hour)
            ).alias("energy"),
        )

    segments = F.array(
        build_segment(day, "first_ts", split_ts, or_zero("inner_energy")),
        build_segment(F.date_add(day, 1), split_ts, "until", F.lit(0.0)),
    )
    return (
        hourly_stats.withColumn(
            "until", F.least(next_first_ts, F.col("last_ts") + interval(HOUR))
        )
        .select("country_code", F.inline(segments))
        .filter(F.col("held") > 0)
        .groupBy("country_code", "utc_day")
        .agg(
            (F.sum("held") / micros_per_hour).alias("covered_hours"),
            F.sum("energy").alias("energy"),
        )
        .withColumn("mean_load", F.col("energy") / F.col("covered_hours"))
    )


def add_rolling_24h_stats(readings: DataFrame) -> DataFrame:
    """Add the area's trailing 24-hour count, mean, minimum and maximum to each reading."""
    return with_rolling_stats(
        readings, ["country_code"], "actual_load", DAY
    ).withColumnsRenamed(
        {
            "trailing_count": "window_readings",
            "trailing_mean": "mean_24h",
            "trailing_min": "min_24h",
            "trailing_max": "max_24h",
        }
    )


def compute_daily_ramps(readings: DataFrame) -> DataFrame:
    """Compute max and min load ramps per area and UTC day from readings exactly an hour apart."""
    return (
        with_lagged_values(readings, ["country_code"], ["actual_load"], HOUR)
        .withColumn("ramp", F.col("actual_load") - F.col("earlier.actual_load"))
        .groupBy("country_code", utc_day().alias("utc_day"))
        .agg(
            F.count("*").alias("ramps"),
            F.max("ramp").alias("max_ramp"),
            time_of_max("ramp").alias("max_ramp_ts"),
            F.min("ramp").alias("min_ramp"),
            time_of_min("ramp").alias("min_ramp_ts"),
        )
    )


def compute_duration_curve(readings: DataFrame) -> DataFrame:
    """Compute each area's exact load duration curve for every integer `pct` from 0 to 100.

    Each point is the load met or exceeded by `pct` percent of readings: the value at rank
    `max(1, ceil(pct * n / 100))` among the n values in descending order.
    """
    row_count = F.col("group_rows")
    previous_pct = F.call_function("div", (F.col("first_place") - 1) * 100, row_count)
    first_pct = (
        F.when(F.col("first_place") == 1, 0).otherwise(previous_pct + 1).cast("int")
    )
    last_pct = F.call_function("div", F.col("last_place") * 100, row_count).cast("int")
    return (
        descending_rank_ranges(readings, ["country_code"], "actual_load")
        .filter(first_pct <= last_pct)
        .select(
            "country_code",
            F.explode(F.sequence(first_pct, last_pct)).alias("pct"),
            row_count.alias("readings"),
            F.col("actual_load").alias("load_level"),
        )
    )
