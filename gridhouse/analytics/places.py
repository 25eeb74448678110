"""Reference data lookups for an area's country, time zone, grid region and public holidays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.functions.keys import extract_country
from gridhouse.functions.time import to_local_time, parse_iso_date


def join_countries(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add `country`, `time_zone` and `grid_region`, dropping areas with an unknown country."""
    return df.withColumn("country", extract_country()).join(countries, "country")


def with_local_time(
    df: DataFrame, countries: DataFrame, ts_col: str = "ts"
) -> DataFrame:
    """Add `country`, `time_zone` and `local_ts`. Areas with an unknown country default to UTC."""
    return (
        df.withColumn("country", extract_country())
        .join(countries.select("country", "time_zone"), "country", "left")
        .fillna({"time_zone": "UTC"})
        .withColumn("local_ts", to_local_time(ts_col, "time_zone"))
    )


def parse_holiday_dates(holiday_lines: DataFrame) -> DataFrame:
    """Parse holiday file lines into distinct `country` and `local_day` rows with `is_holiday` true.

    Only the first two fields are parsed, so a holiday with a malformed name is still included.
    """
    country, day = (
        F.regexp_extract("line_text", r"\A([^,]+),([^,]+),", group) for group in (1, 2)
    )
    holidays = holiday_lines.select(
        country.alias("country"), parse_iso_date(day).alias("local_day")
    )
    return holidays.dropna().distinct().withColumn("is_holiday", F.lit(True))
