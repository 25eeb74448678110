"""Propagate new fetches through landing, staging and facts, rewriting only the changed days."""

from __future__ import annotations

from collections.abc import Collection
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.feeds import FEEDS, Feed
from gridhouse.functions.time import utc_day
from gridhouse.operators.tasks import DAY_KEY, by_day
from gridhouse.plans import models
from gridhouse.plans.changes import ImportChanges, replace_days
from gridhouse.plans.ingest import ingest
from gridhouse.plans.refresh import rebuild_facts
from gridhouse.session import map_concurrently
from gridhouse.sources.landing import Landing
from gridhouse.sources.warehouse import Table, Warehouse, collect_distinct_days


def propagate_fetches(
    responses: DataFrame,
    landing: Landing,
    warehouse: Warehouse,
    feeds: Collection[Feed] = FEEDS,
) -> None:
    """Ingest responses, overwriting their country-days, then sync the warehouse."""
    map_concurrently(
        landing.spark, lambda feed: ingest(responses, landing, feed), feeds
    )
    sync_warehouse(landing, warehouse)


def sync_warehouse(landing: Landing, warehouse: Warehouse) -> None:
    """Rewrite the changed days so that the staging and fact tables match a full rebuild.

    A row removed from an import is deleted unless another import contains it. Missing tables are
    built. After a rebuild by another job, the first call has to compare all of staging with the
    landing zone. An interrupted run is completed by the next one.
    """

    def sync_fact(fact: models.Fact) -> None:
        fact_table = fact.table(warehouse)
        staging = {feed: models.staging_table(warehouse, feed) for feed in fact.feeds}
        is_new = not all(table.exists() for table in (fact_table, *staging.values()))
        if is_new:
            rebuild_facts(landing.views(fact.feeds), warehouse, [fact])
        changes = {
            feed: _detect_import_changes(landing, feed, staging[feed], is_new)
            for feed in fact.feeds
        }
        changed_days = set()
        with ExitStack() as stack:
            for feed, feed_changes in changes.items():
                stack.enter_context(feed_changes.applying())
                if days := feed_changes.days(feed):
                    replace_days(staging[feed], feed_changes.staged(feed, days), days)
                    changed_days |= days
            if changed_days:
                staged_dfs = {
                    feed: table.read(changed_days) for feed, table in staging.items()
                }
                by_country = "country_code" in fact_table.current_build().schema.names
                replace_days(
                    fact_table, fact.rows(staged_dfs, by_country), changed_days
                )

    map_concurrently(warehouse.spark, sync_fact, models.FACTS)


def diff_staging(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the distinct rows `added`, `removed` and `kept` between two snapshots, per UTC day."""
    in_before = F.col("was")
    in_after = F.col("is_now")
    union_df = before.withColumn("late", F.lit(False))
    union_df = union_df.unionByName(after.withColumn("late", F.lit(True)))
    presence_flags = F.bool_or(~F.col("late")).alias("was"), F.bool_or("late").alias(
        "is_now"
    )
    return (
        by_day(
            union_df,
            lambda df: df.groupBy(DAY_KEY, *before.columns).agg(*presence_flags),
        )
        .groupBy(utc_day().alias("utc_day"))
        .agg(
            F.count_if(~in_before).alias("added"),
            F.count_if(~in_after).alias("removed"),
            F.count_if(in_before & in_after).alias("kept"),
        )
    )


def _detect_import_changes(
    landing: Landing, feed: Feed, staging: Table, just_built: bool
) -> ImportChanges:
    # The state table is stored inside the build it describes, so a rebuild resets it.
    state_table = Table(staging.current_build().folder / "_imports")
    changes = ImportChanges(landing, [feed], state_table)
    if just_built:
        changes.assume_applied(feed, but_for=set())
    elif not state_table.exists():
        diff_df = diff_staging(staging.read(), models.staged(landing.view(feed), feed))
        changes.assume_applied(
            feed,
            set(
                collect_distinct_days(diff_df.filter("added + removed > 0"), "utc_day")
            ),
        )
    return changes
