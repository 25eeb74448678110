"""Calendar-based load reports: rollups, weekly change, local-time profiles, peaks and holidays."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridhouse.analytics.places import (
    parse_holiday_dates,
    join_countries,
    with_local_time,
)
from gridhouse.functions import calendar
from gridhouse.functions.measures import time_of_max
from gridhouse.functions.time import DAY, instant, to_local_time, month_start, utc_day
from gridhouse.operators.current import hourly_load, group_by_area_day
from gridhouse.session import materialize


def compute_calendar_rollup(
    readings: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Roll up load per area by month, quarter, year and overall for an inclusive UTC date range."""
    day, ts = F.col("utc_day"), F.col("ts")
    periods = {
        "month": calendar.month_label(day),
        "quarter": F.concat_ws(
            "-", calendar.year_label(day), calendar.quarter_label(day)
        ),
        "year": calendar.year_label(day),
        "all": F.lit("all"),
    }
    rollup_levels = [
        F.struct(F.lit(grain).alias("grain"), period.alias("period"))
        for grain, period in periods.items()
    ]
    readings_in_range = readings.filter(
        (ts >= instant(first_day)) & (ts < instant(last_day + DAY))
    )
    daily_stats = group_by_area_day(readings_in_range).agg(
        *_load_total_aggregates(),
        F.min("actual_load").alias("min_load"),
        F.max("actual_load").alias("max_load"),
    )
    return (
        daily_stats.select("*", F.inline(F.array(*rollup_levels)))
        .groupBy("country_code", "grain", "period")
        .agg(
            F.sum("readings").alias("readings"),
            F.count("*").alias("days_covered"),
            F.min("min_load").alias("min_load"),
            _mean_from_totals().alias("mean_load"),
            F.max("max_load").alias("max_load"),
        )
    )


def compute_weekly_change(readings: DataFrame) -> DataFrame:
    """Compute mean load and its week-over-week ratio per area and ISO week."""
    previous_week_window = (
        Window.partitionBy("country_code")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        readings.groupBy(
            "country_code", calendar.week_start(utc_day()).alias("week_start")
        )
        .agg(F.count("*").alias("readings"), F.avg("actual_load").alias("mean_load"))
        .select(
            "country_code",
            "week_start",
            calendar.iso_year("week_start").alias("iso_year"),
            calendar.iso_week("week_start").alias("iso_week"),
            "readings",
            "mean_load",
            F.max("mean_load").over(previous_week_window).alias("previous_mean"),
        )
        .withColumn("load_ratio", F.try_divide("mean_load", "previous_mean"))
    )


def compute_local_profile(readings: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute each area's weekday and weekend load profile by local hour, accounting for DST."""
    is_weekend = calendar.is_weekend(F.col("local_ts").cast("date"))
    return (
        with_local_time(readings, countries)
        .groupBy(
            "country_code",
            F.when(is_weekend, "weekend").otherwise("weekday").alias("day_type"),
            F.hour("local_ts").alias("local_hour"),
            "time_zone",
        )
        .agg(
            F.count("*").alias("readings"),
            F.avg("actual_load").alias("mean_load"),
            F.max("actual_load").alias("max_load"),
        )
    )


def find_peak_days(readings: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` UTC days by peak load per area and year, breaking ties by earliest day."""
    rank_window = Window.partitionBy("country_code", "calendar_year").orderBy(
        F.desc("peak_load"), "utc_day"
    )
    return (
        group_by_area_day(readings)
        .agg(
            F.max("actual_load").alias("peak_load"),
            time_of_max("actual_load").alias("peak_ts"),
        )
        .withColumn("calendar_year", F.year("utc_day"))
        .withColumn("peak_rank", F.row_number().over(rank_window))
        .filter(F.col("peak_rank") <= top_n)
        .select("country_code", "calendar_year", "peak_rank", "peak_ts", "peak_load")
    )


def find_coincident_peaks(readings: DataFrame, countries: DataFrame) -> DataFrame:
    """Find each grid region's peak hour per UTC month, with each area's load and share in it."""
    hourly_by_area = materialize(
        join_countries(hourly_load(readings), countries).select(
            "grid_region",
            "country_code",
            F.col("hour_start").alias("ts"),
            F.col("hourly_load").alias("area_load"),
        )
    )
    region_peaks = (
        hourly_by_area.groupBy("grid_region", "ts")
        .agg(F.sum("area_load").alias("load"))
        .groupBy("grid_region", month_start().alias("month_start"))
        .agg(F.max("load").alias("region_load"), time_of_max("load").alias("ts"))
    )
    return hourly_by_area.join(region_peaks, ["grid_region", "ts"]).select(
        "grid_region",
        "month_start",
        "country_code",
        F.col("ts").alias("peak_hour"),
        "region_load",
        "area_load",
        F.try_divide("area_load", "region_load").alias("share"),
    )


def compute_holiday_effect(
    readings: DataFrame,
    countries: DataFrame,
    holiday_lines: DataFrame,
    baseline_offsets: Sequence[int] = (-14, -7, 7, 14),
) -> DataFrame:
    """Compare each area's mean public holiday load with non-holidays `baseline_offsets` days away.

    Dates are in local time. Areas with an unknown country are excluded.
    """
    local_day = to_local_time("ts", "time_zone").cast("date").alias("local_day")
    daily_totals = (
        join_countries(readings, countries)
        .groupBy("country", "country_code", local_day)
        .agg(*_load_total_aggregates())
        .join(parse_holiday_dates(holiday_lines), ["country", "local_day"], "left")
    )
    # A holiday maps to its own date; a non-holiday maps to every date it is a baseline for.
    is_holiday = F.col("is_holiday").isNotNull()
    day_offsets = F.when(is_holiday, F.lit([0])).otherwise(
        F.lit(list(baseline_offsets))
    )
    return (
        daily_totals.withColumn("distance", F.explode(day_offsets))
        .groupBy(
            "country_code", F.date_sub("local_day", "distance").alias("holiday_date")
        )
        .agg(
            _mean_from_totals(is_holiday).alias("holiday_load"),
            _mean_from_totals(~is_holiday).alias("usual_load"),
        )
        .filter(F.col("holiday_load").isNotNull())
        .withColumn("load_ratio", F.try_divide("holiday_load", "usual_load"))
    )


def _load_total_aggregates() -> tuple[Column, Column]:
    return F.count("*").alias("readings"), F.sum("actual_load").alias("total_load")


def _mean_from_totals(condition: Column | None = None) -> Column:
    """Aggregate `_load_total_aggregates` sums and counts into a mean, or null if no rows match."""
    total = F.col("total_load")
    reading_count = F.col("readings")
    if condition is not None:
        total = F.when(condition, total)
        reading_count = F.when(condition, reading_count)
    return F.sum(total) / F.sum(reading_count)
