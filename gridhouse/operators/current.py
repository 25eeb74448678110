"""Deduplication of repeated and revised rows to one current row per area and timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from gridhouse.feeds import Feed
from gridhouse.functions.time import hour_start, utc_day
from gridhouse.operators.tasks import DAY_KEY, by_day, spread

# `ts` comes first because Spark sorts fastest when the leading key has high cardinality.
READING_KEY = ["ts", "country_code"]


def current_rows(view: DataFrame, feed: Feed) -> DataFrame:
    """Return `country_code`, `ts` and the measures of the latest import per area and timestamp.

    Ties within an import are broken by the measures in column order, descending with nulls last,
    so the result is deterministic. Rows with a null area or timestamp are dropped.

    Each area-day is sorted in one task, so a downstream daily or hourly aggregation reduces the
    rows before any further shuffle. For skewed days, Spark also applies the top-1 filter before
    the shuffle, so a heavily duplicated row is shuffled only once per task.
    """
    valid_df = view.filter(F.col("ts").isNotNull() & F.col("country_code").isNotNull())
    sort_order = map(F.desc, ("import_date", *feed.measures))
    row_number = F.row_number().over(
        Window.partitionBy(*READING_KEY, DAY_KEY).orderBy(*sort_order)
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.withColumn("recency", row_number).filter("recency = 1")

    return by_day(valid_df, deduplicate, series="country_code").select(
        *feed.staged_columns
    )


def filter_complete_rows(view: DataFrame, feed: Feed) -> DataFrame:
    """Keep rows whose area, timestamp and measures are all non-null."""
    for column in feed.staged_columns:
        view = view.filter(F.col(column).isNotNull())
    return view


def current_readings(view: DataFrame, feed: Feed) -> DataFrame:
    """Like `current_rows`, but drop incomplete rows first so they never supersede complete ones."""
    return current_rows(filter_complete_rows(view, feed), feed)


def join_current_rows(df: DataFrame, larger_df: DataFrame) -> DataFrame:
    """Inner join two feeds' current rows on area and timestamp, sizing partitions by `larger_df`.

    Neither side is broadcast: a feed with small files can still hold millions of rows.
    """
    return df.join(spread(larger_df, *READING_KEY).hint("merge"), READING_KEY)


def group_by_area_day(df: DataFrame, *extra_keys: Column | str) -> GroupedData:
    """Group by `country_code`, `utc_day` and any extra keys."""
    return df.groupBy("country_code", utc_day().alias("utc_day"), *extra_keys)


def hourly_load(readings: DataFrame) -> DataFrame:
    """Compute the count and mean (`hourly_load`) of load readings per area and UTC hour."""
    return (
        group_by_area_day(readings, hour_start().alias("hour_start"))
        .agg(F.count("*").alias("readings"), F.avg("actual_load").alias("hourly_load"))
        .drop("utc_day")
    )
