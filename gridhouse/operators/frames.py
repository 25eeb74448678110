"""Helpers for combining DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.feeds import Feed

SourceViews = Mapping[Feed, DataFrame]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def report_per_source(
    views: SourceViews, report: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    """Run `report` on each feed and union the results, prepending the feed name as `source`."""
    return union_all(
        report(view, feed).select(F.lit(feed.name).alias("source"), "*")
        for feed, view in views.items()
    )


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate so it can be joined back to its source rows on a skewed key.

    Spark splits a skewed join only if both sides are shuffled for it. An aggregate is already
    partitioned by its key, so that partitioning must be discarded first.
    """
    return aggregated.hint("rebalance")
