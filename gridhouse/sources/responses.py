"""Parse provider responses into feed rows.

A response is a full-day snapshot of one area. It contains a list of column `headers` and a list
of `points`, where each point's n-th reading corresponds to the n-th header.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridhouse.feeds import GENERATION, Feed
from gridhouse.functions.keys import country_key, date_partition_columns, request_window

RESPONSE_SCHEMA = """
    response_id bigint, run_id bigint, feed string, country_code string, logical_date date,
    fetched_at timestamp_ntz, failure string, headers array<string>,
    points array<struct<ts: timestamp_ntz, readings: array<double>>>
"""


def filter_successful(responses_df: DataFrame, feed: Feed | None = None) -> DataFrame:
    """Return successful responses, optionally filtered to one feed."""
    responses_df = responses_df.filter(F.col("failure").isNull())
    return responses_df.filter(F.col("feed") == feed.name) if feed else responses_df


def find_narrow_responses(responses_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per response with too few columns to map by position, including its `width`."""
    return (
        filter_successful(responses_df, feed)
        .filter(~_has_enough_columns(feed))
        .select(
            "response_id",
            "country_code",
            "logical_date",
            _header_count().alias("width"),
        )
        .distinct()
    )


def latest_snapshots(responses_df: DataFrame, feed: Feed) -> DataFrame:
    """Return each country-day's latest successful response with a point in its request window.

    The highest `response_id` breaks ties on `fetched_at`, and repeated deliveries are deduplicated.
    Spark also applies the top-1 limit before the shuffle, so even a frequently fetched country-day
    shuffles only one response per task.
    """
    start, end = request_window("logical_date", feed.day_offset)
    recency_window = Window.partitionBy(country_key(), "logical_date").orderBy(
        F.desc("fetched_at"), F.desc("response_id")
    )
    return (
        filter_successful(responses_df, feed)
        .withColumns({"window_start": start, "window_end": end})
        .filter(F.exists("points", lambda point: _in_window(point.ts)))
        .withColumn("recency", F.row_number().over(recency_window))
        .filter(F.col("recency") == 1)
        .drop("recency")
    )


def extract(responses_df: DataFrame, feed: Feed) -> DataFrame:
    """Extract a feed's landing rows from the latest valid response for each country-day.

    Returns the feed's landed columns, followed by `response_id` and `fetched_at`. Measures with a
    missing label or reading are null; readings that map to no measure are dropped.
    """
    snapshots_df = latest_snapshots(
        responses_df.filter(_has_enough_columns(feed)), feed
    ).withColumns(
        {
            "positions": F.array(*_measure_positions(feed)),
            **date_partition_columns("logical_date"),
        }
    )
    measures = {
        measure: F.get("readings", F.col("positions")[index])
        for index, measure in enumerate(feed.measures)
    }
    return (
        _explode_points(snapshots_df)
        .withColumns(measures)
        .select(*feed.landed_schema.names, "response_id", "fetched_at")
    )


def labelled_generation(production_types_df: DataFrame) -> Feed:
    """Return the generation feed configured to map readings by provider label instead of position."""
    known_types_df = production_types_df.filter(
        F.col("measure_name").isin(*GENERATION.measures)
    )
    labels = dict(known_types_df.select("measure_name", "provider_label").collect())
    return replace(
        GENERATION, labels=tuple(labels[name] for name in GENERATION.measures)
    )


def generation_by_label(
    responses_df: DataFrame, production_types_df: DataFrame
) -> DataFrame:
    """Return generation readings in long format, mapped by provider label instead of position.

    Handles responses with missing, extra or shifted columns. A label that is not in
    `production_types_df` passes through as the measure name, with `known` set to false.
    """
    readings_df = (
        _explode_points(latest_snapshots(responses_df, GENERATION))
        .select(
            "response_id",
            "country_code",
            "ts",
            F.inline(F.arrays_zip("headers", "readings")),
        )
        .dropna(subset=["headers", "readings"])
    )
    return readings_df.join(
        production_types_df, F.col("headers") == F.col("provider_label"), "left"
    ).select(
        "response_id",
        "country_code",
        "ts",
        F.coalesce("measure_name", "headers").alias("measure"),
        F.col("measure_name").isNotNull().alias("known"),
        F.col("readings").alias("reading"),
    )


def _header_count() -> Column:
    return F.coalesce(F.array_size("headers"), F.lit(0))


def _has_enough_columns(feed: Feed) -> Column:
    return F.lit(True) if feed.labels else _header_count() >= len(feed.measures)


def _in_window(ts: Column) -> Column:
    return (ts >= F.col("window_start")) & (ts < F.col("window_end"))


def _measure_positions(feed: Feed) -> list[Column]:
    """Return each measure's zero-based index in `readings`, negative if its label is missing."""
    if feed.labels is None:
        return [F.lit(index) for index in range(len(feed.measures))]
    return [F.array_position("headers", label).cast("int") - 1 for label in feed.labels]


def _explode_points(snapshots_df: DataFrame) -> DataFrame:
    """Explode snapshots into one row per point in the request window, with `ts` and `readings`."""
    return (
        snapshots_df.select("*", F.inline("points"))
        .drop("points")
        .filter(_in_window(F.col("ts")))
    )
