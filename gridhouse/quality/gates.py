"""Data quality checks on the landed feeds: freshness, nulls and duplicate keys.

Each check returns a report with a row per rule. `save_check_report` saves and evaluates a report.
"""

from __future__ import annotations

import logging
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridhouse.feeds import Feed
from gridhouse.functions.time import SECOND, units_between, instant, interval, midnight
from gridhouse.operators.frames import SourceViews, report_per_source
from gridhouse.operators.tasks import DAY_KEY, by_day
from gridhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_STATUSES_BY_SEVERITY = ("pass", "warn", "fail", "error")


@dataclass(frozen=True)
class FreshnessThresholds:
    """Warning and error thresholds for the age of a feed's latest import."""

    warn_after: timedelta = timedelta(hours=24)
    error_after: timedelta = timedelta(hours=48)

    def assess(self, as_of: Column) -> dict[str, Column]:
        """Derive `age_seconds` and `status` from `max_loaded_at`. Having no import is an error."""
        age = as_of - F.col("max_loaded_at")
        status = (
            F.when(age <= interval(self.warn_after), "pass")
            .when(age <= interval(self.error_after), "warn")
            .otherwise("error")
        )
        return {
            "age_seconds": units_between("max_loaded_at", as_of, SECOND),
            "status": status,
        }


@dataclass(frozen=True)
class CheckResult:
    """A check's saved report, and whether any status is more severe than a warning."""

    report: DataFrame
    failed: bool


def worst_status(report_df: DataFrame) -> str:
    """Return the most severe `status` in a report, or 'pass' if it is empty."""
    statuses = report_df.agg(F.collect_set("status")).first()[0]
    return max(statuses, key=_STATUSES_BY_SEVERITY.index, default="pass")


def has_failed(report_df: DataFrame) -> bool:
    """Return whether any status in a report is more severe than a warning."""
    return worst_status(report_df) not in ("pass", "warn")


def save_check_report(
    report_df: DataFrame, warehouse: Warehouse, check_name: str
) -> CheckResult:
    """Save a report to the `check_<check_name>` table and return the check result."""
    saved_df = warehouse.store(f"check_{check_name}", report_df)
    result = CheckResult(saved_df, has_failed(saved_df))
    if result.failed:
        log.warning(
            "The %s check failed; its report is in %s", check_name, warehouse.root.path
        )
    return result


def freshness(
    views: SourceViews,
    times: Sequence[datetime],
    thresholds: FreshnessThresholds = FreshnessThresholds(),
) -> DataFrame:
    """Report the age and status of each feed's latest import date, as of each of `times`."""
    max_loaded_at = midnight(F.max("import_date")).alias("max_loaded_at")
    return (
        report_per_source(views, lambda df, _: df.agg(max_loaded_at))
        .select(F.explode(F.array(*map(instant, times))).alias("as_of"), "*")
        .withColumns(thresholds.assess(F.col("as_of")))
    )


def freshness_by_country(
    views: SourceViews,
    as_of: datetime,
    thresholds: FreshnessThresholds = FreshnessThresholds(),
) -> DataFrame:
    """Report freshness per feed and area, since one active area can mask stale ones in a feed.

    An area present in any feed is expected in all feeds.
    """
    max_import_dates = [
        F.max(F.when(F.col("source") == feed.name, F.col("import_date"))).alias(
            feed.name
        )
        for feed in views
    ]
    return (
        report_per_source(views, lambda df, _: df.select("country_code", "import_date"))
        .filter(F.col("country_code").isNotNull())
        .groupBy("country_code")
        .agg(*max_import_dates)
        .unpivot("country_code", None, "source", "newest")
        .select("source", "country_code", midnight("newest").alias("max_loaded_at"))
        .withColumns(thresholds.assess(instant(as_of)))
    )


def violates_not_null(feed: Feed) -> Column:
    """Return a predicate matching rows with a null in any of the feed's required columns."""
    return reduce(operator.or_, (F.col(column).isNull() for column in feed.required))


def violated_rule_names(feed: Feed) -> Column:
    """Return an array column with the names of the not-null rules that a row violates."""
    rules = (
        F.when(F.col(column).isNull(), f"not_null_{column}") for column in feed.required
    )
    return F.array_compact(F.array(*rules))


def count_null_violations(views: SourceViews) -> DataFrame:
    """Count the `failures` of each not-null rule.

    Each feed is scanned once, and Parquet statistics let the scan skip row groups without nulls.
    """

    def count_failures(source_df: DataFrame, feed: Feed) -> DataFrame:
        null_counts = (
            F.count_if(F.col(column).isNull()).alias(column) for column in feed.required
        )
        failures_df = source_df.filter(violates_not_null(feed)).agg(*null_counts)
        return failures_df.unpivot([], list(feed.required), "column_name", "failures")

    status = F.when(F.col("failures") > 0, "fail").otherwise("pass")
    return report_per_source(views, count_failures).withColumn("status", status)


def find_duplicate_keys(views: SourceViews) -> DataFrame:
    """Find duplicate keys under the 'ts' and 'country_ts' rules. This check is non-blocking.

    `variants` counts a key's distinct combinations of measures, so 1 means its rows have identical
    values. Rows with a null in a rule's key are excluded from that rule.
    """
    country = F.col("country_code")
    # Each row is also counted with a null placeholder for its area, which represents the 'ts' rule.
    areas = F.when(country.isNull(), F.array(country)).otherwise(
        F.array(F.lit(None), country)
    )
    rule_name = F.when(country.isNull(), "ts").otherwise("country_ts")

    def count_dupes(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("country_code", F.explode(areas))
            .groupBy(*df.columns)
            .count()
            .groupBy(DAY_KEY, "country_code", "ts")
            .agg(F.sum("count").alias("row_count"), F.count("*").alias("variants"))
            .filter(F.col("row_count") > 1)
            .select(rule_name.alias("rule_name"), "*")
        )

    def find_feed_duplicates(df: DataFrame, feed: Feed) -> DataFrame:
        return by_day(
            df.filter(F.col("ts").isNotNull()).select(*feed.staged_columns), count_dupes
        )

    return report_per_source(views, find_feed_duplicates)
