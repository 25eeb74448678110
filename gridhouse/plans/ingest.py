"""Ingest provider responses. A single Spark job covers every area and logical date."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.feeds import FEEDS, FORECAST_FEEDS, Feed
from gridhouse.functions.keys import country_key, logical_date
from gridhouse.operators.frames import union_all
from gridhouse.plans.requests import (
    COUNTRY_DAY_KEY,
    LOOKBACK_DAYS,
    due_dates,
    landed_country_days,
)
from gridhouse.session import map_concurrently
from gridhouse.sources.landing import Landing, source_view
from gridhouse.sources.partitions import recover_rewrites
from gridhouse.sources.responses import extract, find_narrow_responses
from gridhouse.sources.warehouse import Table


def ingest(
    responses: DataFrame,
    landing: Landing,
    feed: Feed,
    logical_dates: Collection[date] | None = None,
    countries: Collection[str] | None = None,
) -> None:
    """Write the latest response per country-day to the landing zone, replacing its existing rows.

    Ingestion is idempotent, and failed or empty responses never delete data. Responses with too few
    columns to map by position are recorded in `rejected_responses_table`; the rest are ingested.

    Args:
        responses: Provider responses. Responses for other feeds are ignored.
        landing: The landing zone to write to.
        feed: The feed to ingest.
        logical_dates: The dates to ingest, or None for all.
        countries: The areas to ingest (case-insensitive), or None for all.
    """
    if logical_dates is not None:
        responses = responses.filter(F.col("logical_date").isin(list(logical_dates)))
    if countries is not None:
        responses = responses.filter(
            country_key().isin([code.lower() for code in countries])
        )
    landing.replace(feed, extract(responses, feed))
    if feed.labels is None:
        rejected_responses_table(landing, feed).append_new(
            find_narrow_responses(responses, feed)
        )


def rejected_responses_table(landing: Landing, feed: Feed) -> Table:
    """Return the table that records a feed's rejected responses and their `width`."""
    return Table(landing.root / f"{feed.name}_rejected")


def backfill_missing_days(
    responses: DataFrame,
    landing: Landing,
    as_of: date,
    lookback_days: int = LOOKBACK_DAYS,
    feeds: Iterable[Feed] = FORECAST_FEEDS,
) -> None:
    """Backfill country-days that are due but missing, without modifying existing files.

    Gaps are detected from the landing zone itself, so a restart ingests only what the
    interrupted run did not.
    """

    def backfill_feed(feed: Feed) -> None:
        recover_rewrites(landing.folder(feed))
        dates = due_dates(feed, as_of, lookback_days)
        existing_df = source_view(landing.read(feed, dates), feed)
        missing_df = (
            responses.filter(F.col("logical_date").isin(dates))
            .withColumn("country_key", country_key())
            .join(landed_country_days(existing_df, dates), COUNTRY_DAY_KEY, "left_anti")
        )
        landing.append(feed, extract(missing_df, feed))

    map_concurrently(landing.spark, backfill_feed, feeds)


def landed_snapshots(landing: Landing, feeds: Iterable[Feed] = FEEDS) -> DataFrame:
    """Return the source response, row count and time range per feed and landed country-day."""
    landed_df = union_all(
        landing.read(feed, provenance=True).select(
            F.lit(feed.name).alias("feed"),
            country_key().alias("country_key"),
            logical_date().alias("logical_date"),
            "response_id",
            "fetched_at",
            "ts",
        )
        for feed in feeds
    )
    return (
        landed_df.filter(F.col("country_key").isNotNull())
        .groupBy("feed", *COUNTRY_DAY_KEY)
        .agg(
            F.max("response_id").alias("response_id"),
            F.max("fetched_at").alias("fetched_at"),
            F.count("*").alias("row_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
