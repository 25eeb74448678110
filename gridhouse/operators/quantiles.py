"""Exact order statistics for groups of any size.

Spark's exact `percentile` holds every distinct value of a group in one task's memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridhouse.functions.measures import array_median
from gridhouse.session import materialize

SMALL_GROUP_ROWS = 200_000
_SKETCH_ACCURACY = 10_000


class Medians:
    """Compute exact medians for any number of value columns over the same grouping.

    Group sizes are counted once. If all groups are small, each is sorted in one task. Otherwise a
    quantile sketch first bounds each group's median, and values are clamped to those bounds. This
    preserves the median, while all but about 1/2000 of the group is reduced to two counts before
    the shuffle.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        small_group_rows: int = SMALL_GROUP_ROWS,
    ) -> None:
        self.keys = list(keys)
        self.small_group_rows = small_group_rows
        group_sizes = df.groupBy(*keys).count()
        self.all_small = (
            group_sizes.agg(F.max("count")).first()[0] or 0
        ) <= small_group_rows

    def of(self, df: DataFrame, value: Column, alias: str) -> DataFrame:
        """Return the median of `value` as `alias` for each group with a non-null value.

        For an even count, the two middle values are averaged. `df` must hold the rows passed to the
        constructor, possibly with extra columns. Keys must not be null.
        """
        values = df.select(*self.keys, value.alias("value")).filter(
            F.col("value").isNotNull()
        )
        if self.all_small:
            return values.groupBy(*self.keys).agg(
                array_median(F.collect_list("value")).alias(alias)
            )
        window = Window.partitionBy(*self.keys).orderBy("value")
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        midpoint_offset = 2 * F.sum("count").over(window) - F.sum("count").over(
            full_window
        )
        lower = F.min(F.when(F.col("past_half") >= 0, F.col("value")))
        upper = F.min(F.when(F.col("past_half") > 0, F.col("value")))
        return (
            self._bracketed_counts(values)
            .withColumn("past_half", midpoint_offset)
            .groupBy(*self.keys)
            .agg(((lower + upper) / 2).alias(alias))
        )

    def _bracketed_counts(self, values: DataFrame) -> DataFrame:
        """Count each value per group, after clamping large groups to their median bounds."""
        # Twice the sketch's rank error on each side covers both middle rows of any group that is
        # several times larger than the accuracy; smaller groups are not clamped.
        margin = 2 / _SKETCH_ACCURACY
        bounds = F.percentile_approx(
            "value", [0.5 - margin, 0.5 + margin], _SKETCH_ACCURACY
        )
        is_large = F.col("count") > max(self.small_group_rows, 4 * _SKETCH_ACCURACY)
        large_groups = materialize(values.groupBy(*self.keys).count().filter(is_large))
        group_bounds = materialize(
            values.join(large_groups, self.keys, "left_semi")
            .groupBy(*self.keys)
            .agg(bounds.alias("edge"))
        )
        clamped = F.least(F.greatest("value", F.get("edge", 0)), F.get("edge", 1))
        with_bounds = values.join(group_bounds, self.keys, "left")
        return with_bounds.groupBy(*self.keys, clamped.alias("value")).count()


def descending_rank_ranges(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the range of descending ranks that each distinct value occupies in its group.

    Returns the keys, the value, `first_place` and `last_place` (1-based) and `group_rows`. Values
    are evenly range-partitioned, so a large group spans many partitions. Each partition is ranked
    independently and then offset by the group's row count in the preceding partitions.
    """
    keys = list(keys)
    # Range boundaries are sampled, so materialize to fix them before anything depends on them.
    value_counts = materialize(
        df.groupBy(*keys, value_col)
        .count()
        .repartitionByRange(*keys, F.desc(value_col))
        .withColumn("slice", F.spark_partition_id())
    )
    group_window = Window.partitionBy(*keys)
    offsets = (
        value_counts.groupBy(*keys, "slice")
        .agg(F.sum("count").alias("rows"))
        .select(
            *keys,
            "slice",
            (F.sum("rows").over(group_window.orderBy("slice")) - F.col("rows")).alias(
                "rows_before"
            ),
            F.sum("rows").over(group_window).alias("group_rows"),
        )
    )
    partition_window = Window.partitionBy(*keys, "slice").orderBy(F.desc(value_col))
    last_rank = F.col("rows_before") + F.col("rows_so_far")
    return (
        value_counts.withColumn("rows_so_far", F.sum("count").over(partition_window))
        .join(offsets, [*keys, "slice"])
        .select(
            *keys,
            value_col,
            (last_rank - F.col("count") + 1).alias("first_place"),
            last_rank.alias("last_place"),
            "group_rows",
        )
    )
