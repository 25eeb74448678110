"""Reports on provider responses: fetch reliability, label drift and landing reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.feeds import GENERATION, Feed
from gridhouse.functions.keys import country_key, logical_date
from gridhouse.functions.time import seconds_between, utc_day
from gridhouse.operators.frames import union_all
from gridhouse.operators.quantiles import Medians
from gridhouse.plans.requests import COUNTRY_DAY_KEY, requested_areas
from gridhouse.session import materialize
from gridhouse.sources.responses import extract, filter_successful


def reconcile_landing(
    responses_df: DataFrame, landed_df: DataFrame, feed: Feed
) -> DataFrame:
    """Reconcile each country-day's latest response against its landed rows, by timestamp.

    A timestamp counts as the same if both sides have the same set of values for it, and as changed
    if it exists on both sides with different sets.
    """
    key_exprs = {"country_key": country_key(), "logical_date": logical_date()}
    provider_df = extract(responses_df, feed).withColumns(key_exprs)
    successful_df = filter_successful(responses_df, feed).withColumn(
        "country_key", country_key()
    )
    matched_landed_df = (
        landed_df.filter(F.col("ts").isNotNull())
        .withColumns(key_exprs)
        .join(
            successful_df.select(*COUNTRY_DAY_KEY).distinct(),
            COUNTRY_DAY_KEY,
            "left_semi",
        )
        .select(*COUNTRY_DAY_KEY, "ts", *feed.measures)
    )
    in_provider = F.col("response_id").isNotNull()
    in_landing = F.col("is_held")
    response_id = F.max("response_id").alias("response_id")
    values_df = (
        union_all([provider_df, matched_landed_df])
        .groupBy(*COUNTRY_DAY_KEY, "ts", *feed.measures)
        .agg(response_id, F.bool_or(~in_provider).alias("is_held"))
    )
    timestamps_df = values_df.groupBy(*COUNTRY_DAY_KEY, "ts").agg(
        response_id,
        F.bool_and(in_provider & in_landing).alias("same"),
        F.bool_or(in_landing).alias("is_held"),
    )
    return (
        timestamps_df.groupBy(*COUNTRY_DAY_KEY)
        .agg(
            response_id,
            F.count_if("same").alias("same_count"),
            F.count_if(in_provider & in_landing & ~F.col("same")).alias(
                "changed_count"
            ),
            F.count_if(~in_landing).alias("provider_only"),
            F.count_if(~in_provider).alias("landing_only"),
        )
        .filter(in_provider)
    )


def generation_label_drift(responses_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Report, per area, response headers that differ from the label expected at their position.

    These are the columns where positional mapping fails or silently mislabels generation data.
    """
    layouts_df = (
        filter_successful(responses_df, GENERATION)
        .filter(F.col("headers").isNotNull())
        .groupBy(country_key().alias("country_key"), "headers")
        .agg(
            F.count_distinct("response_id").alias("response_count"),
            F.min("logical_date").alias("first_date"),
            F.max("logical_date").alias("last_date"),
        )
    )
    column_count = F.greatest(F.array_size("headers"), F.lit(len(GENERATION.measures)))
    expected_df = labels_df.select(
        "column_no", F.col("provider_label").alias("expected_label")
    )
    return (
        layouts_df.withColumn(
            "column_no", F.explode(F.sequence(F.lit(1), column_count))
        )
        .withColumn("found_label", F.try_element_at("headers", F.col("column_no")))
        .join(expected_df, "column_no", "left")
        .filter(~F.col("found_label").eqNullSafe(F.col("expected_label")))
        .groupBy("country_key", "column_no", "found_label", "expected_label")
        .agg(
            F.sum("response_count").alias("response_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def fetch_reliability(runs_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Count served, failed, unanswered and retried requests per feed and day.

    `median_wait` is the median latency in seconds from a run's start to a request's first success.
    """
    request_keys = ["run_id", "feed", "country_key"]
    day_keys = ["feed", "run_day"]
    requests_df = requested_areas(runs_df).withColumn("country_key", country_key())
    response_stats_df = (
        responses_df.withColumn("country_key", country_key())
        .groupBy(*request_keys)
        .agg(
            (F.min("response_id") != F.max("response_id")).alias("retried"),
            F.min(F.when(F.col("failure").isNull(), F.col("fetched_at"))).alias(
                "served_at"
            ),
        )
    )
    outcomes_df = materialize(
        requests_df.select(*request_keys, "started_at")
        .distinct()
        .join(response_stats_df, request_keys, "left")
        .select(
            "feed",
            utc_day("started_at").alias("run_day"),
            F.col("retried").isNotNull().alias("answered"),
            "retried",
            seconds_between("started_at", "served_at").alias("wait"),
        )
    )
    counts_df = outcomes_df.groupBy(*day_keys).agg(
        F.count("*").alias("requests"),
        F.count("wait").alias("served"),
        F.count_if(F.col("answered") & F.col("wait").isNull()).alias("failed"),
        F.count_if(~F.col("answered")).alias("unanswered"),
        F.count_if("retried").alias("retried"),
    )
    latency_df = Medians(outcomes_df, day_keys).of(
        outcomes_df, F.col("wait"), "median_wait"
    )
    return counts_df.join(latency_df, day_keys, "left")
