"""Build provider requests: one per feed, area and logical date."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.feeds import FEEDS, Feed
from gridhouse.functions.keys import country_key, object_name, request_window
from gridhouse.functions.time import parse_iso_date
from gridhouse.operators.frames import SourceViews, union_all

LOOKBACK_DAYS = 7
COUNTRY_DAY_KEY = ["country_key", "logical_date"]


def requested_areas(runs_df: DataFrame) -> DataFrame:
    """Explode each scheduled run into one row per `feed` of its job and listed `country_code`.

    The country lists are entered manually, so items are trimmed, and empty items and exact
    duplicates are dropped.
    """
    feed_structs = F.array(
        *(
            F.struct(
                F.lit(feed.job).alias("feed_job"),
                F.lit(feed.name).alias("feed"),
                F.lit(feed.day_offset).alias("day_offset"),
            )
            for feed in FEEDS
        )
    )
    country_codes = F.transform(
        F.split("country_codes", ","), lambda code: F.trim(code)
    )
    return (
        runs_df.select("*", F.inline(feed_structs))
        .filter(F.col("job") == F.col("feed_job"))
        .withColumn(
            "country_code",
            F.explode(F.array_distinct(F.array_remove(country_codes, ""))),
        )
        .select("run_id", "ds", "started_at", "feed", "day_offset", "country_code")
    )


def request_grid(runs_df: DataFrame) -> DataFrame:
    """Build the requests for scheduled runs, each with its UTC window and landing object name."""
    start, end = request_window("logical_date", F.col("day_offset"))
    return (
        requested_areas(runs_df)
        .withColumn("logical_date", parse_iso_date("ds"))
        .filter(F.col("logical_date").isNotNull())
        .select(
            "run_id",
            "feed",
            "country_code",
            "logical_date",
            start.alias("window_start"),
            end.alias("window_end"),
            object_name("feed", "logical_date", "country_code").alias("object_name"),
        )
    )


def match_responses(requests_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Return the responses that match a request from `request_grid`."""
    join_keys = ["run_id", "feed", *COUNTRY_DAY_KEY]
    request_keys_df = requests_df.withColumn("country_key", country_key()).select(
        *join_keys
    )
    keyed_responses_df = responses_df.withColumn("country_key", country_key())
    return keyed_responses_df.join(request_keys_df, join_keys, "left_semi").drop(
        "country_key"
    )


def due_dates(
    feed: Feed, as_of: date, lookback_days: int = LOOKBACK_DAYS
) -> list[date]:
    """Return the logical dates that should have landed by `as_of`.

    Forecasts are fetched once a day, after their logical date has ended, and missed days are
    backfilled. Actuals are fetched throughout the day, and only for that day.
    """
    if not feed.is_forecast:
        return [as_of]
    return [
        as_of - timedelta(days=days_ago) for days_ago in range(lookback_days, 0, -1)
    ]


def landed_country_days(source_df: DataFrame, dates: list[date]) -> DataFrame:
    """Return the distinct country-days in a source view, restricted to `dates`."""
    keys = country_key().alias("country_key"), F.col("import_date").alias(
        "logical_date"
    )
    return source_df.select(*keys).filter(F.col("logical_date").isin(dates)).distinct()


def backfill_requests(
    runs_df: DataFrame,
    views: SourceViews,
    as_of: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return due country-days that have not landed, for every area ever requested for a feed."""
    due_dates_by_feed = {feed: due_dates(feed, as_of, lookback_days) for feed in views}
    due_dates_col = F.coalesce(
        *(
            F.when(F.col("feed") == feed.name, F.lit(dates).cast("array<date>"))
            for feed, dates in due_dates_by_feed.items()
        )
    )
    expected_df = (
        requested_areas(runs_df)
        .select("feed", country_key().alias("country_key"))
        .distinct()
        .withColumn("logical_date", F.explode(due_dates_col))
    )
    landed_df = union_all(
        landed_country_days(source_df, due_dates_by_feed[feed]).withColumn(
            "feed", F.lit(feed.name)
        )
        for feed, source_df in views.items()
    )
    return expected_df.join(landed_df, ["feed", *COUNTRY_DAY_KEY], "left_anti")
