"""Operators that look a short way back in time without ordering a whole series in one task.

A series is cut into blocks of time, and rows near the end of a block are also handed to the next.
Every block then holds all that its own rows need, and can be sorted by itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridhouse.functions.measures import sum_measures
from gridhouse.functions.time import MICROSECOND, interval, to_ticks
from gridhouse.operators.frames import union_all
from gridhouse.operators.tasks import spread

_BLOCKS_PER_WINDOW = 24


def with_lagged_values(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], distance: timedelta
) -> DataFrame:
    """The rows that have another exactly `distance` before them, with its `columns` as `earlier`.

    Such rows share their remainder of time by the distance, so a series is sorted in that many
    parts, each with at most one row per distance. `rows` must have one row per key and instant.
    """
    phase = to_ticks("ts", MICROSECOND) % (distance // MICROSECOND)
    earlier = F.lag(F.struct("ts", *columns)).over(
        Window.partitionBy(*keys, phase).orderBy("ts")
    )
    paired = spread(rows, *keys, phase).withColumn("earlier", earlier)
    return paired.filter(F.col("ts") - F.col("earlier.ts") == interval(distance))


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tolerance: timedelta,
    matched_ts: str,
) -> DataFrame:
    """Give each left row the latest right row at or before its `ts`, if younger than `tolerance`.

    Returns all left rows with the right side's other columns, and its `ts` as `matched_ts`. They
    are null where nothing matches. `right` must have one row per key and instant.
    """
    values = [column for column in right.columns if column not in (*keys, "ts")]
    block, reached = (
        to_ticks(ts, 2 * tolerance) for ts in ("ts", F.col("ts") + interval(tolerance))
    )
    candidates = right.select(
        *keys,
        F.explode(F.sequence(block, reached)).alias("block"),
        "ts",
        F.struct(F.col("ts").alias(matched_ts), *values).alias("candidate"),
    )
    is_left = F.col("candidate").isNull()
    so_far = (
        Window.partitionBy("block", *keys)
        .orderBy("ts", is_left)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest = F.col("latest")
    return (
        union_all([left.withColumn("block", block), candidates])
        .withColumn("latest", F.last("candidate", ignorenulls=True).over(so_far))
        .filter(is_left)
        .withColumn(
            "match",
            F.when(F.col("ts") - latest[matched_ts] < interval(tolerance), latest),
        )
        .select(*left.columns, "match.*")
    )


def with_rolling_stats(
    rows: DataFrame, keys: Sequence[str], value: str, span: timedelta
) -> DataFrame:
    """Add count, mean, minimum and maximum of `value` over the time window `(ts - span, ts]`.

    A sliding frame would aggregate the whole window again for every row, which is hopeless for an
    area that reports every second. Time is cut into blocks of a 24th of the span instead. A window
    is a prefix of its own block, a suffix of the block one span earlier (van Herk 1992) and the
    whole blocks between. Two running aggregates give the ends, and summaries of blocks the rest.

    `rows` must have one row per key and instant. The new columns are `trailing_count`,
    `trailing_mean`, `trailing_min` and `trailing_max`.
    """
    length = F.lit(span // MICROSECOND).cast("long")
    block_length, rest = divmod(span // MICROSECOND, _BLOCKS_PER_WINDOW)
    if rest or block_length < 1:
        raise ValueError(
            f"The span must be a multiple of {_BLOCKS_PER_WINDOW} microseconds"
        )
    leaves = F.col("leaves")
    # Each row appears twice: at the instant it enters the window and at the instant it leaves.
    events = (
        rows.withColumn("at", to_ticks("ts", MICROSECOND))
        .withColumn("leaves", F.explode(F.lit([False, True])))
        .withColumn("at", F.col("at") + F.when(leaves, length).otherwise(0))
        .withColumn("block", F.call_function("div", F.col("at"), F.lit(block_length)))
    )
    block = Window.partitionBy("block", *keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    halves = {
        "entered": (F.when(~leaves, F.col(value)), block.orderBy("at")),
        "staying": (F.when(leaves, F.col(value)), block.orderBy(F.desc("at"), leaves)),
    }
    running = {
        f"{half}_{aggregate.__name__}": aggregate(values).over(window)
        for half, (values, window) in halves.items()
        for aggregate in (F.count, F.sum, F.min, F.max)
    }
    whole = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rangeBetween(1 - _BLOCKS_PER_WINDOW, -1)
    )
    merges = {F.count: F.sum, F.sum: F.sum, F.min: F.min, F.max: F.max}
    between = rows.groupBy(
        *keys, to_ticks("ts", block_length * MICROSECOND).alias("block")
    ).agg(*(aggregate(value).alias(aggregate.__name__) for aggregate in merges))
    between = between.select(
        *keys,
        "block",
        *(
            merge(aggregate.__name__).over(whole).alias(f"between_{aggregate.__name__}")
            for aggregate, merge in merges.items()
        ),
    )

    def parts(figure: str) -> list[str]:
        return [f"{part}_{figure}" for part in (*halves, "between")]

    return (
        events.withColumns(running)
        .filter(~leaves)
        .join(between, ["block", *keys])
        .select(
            *rows.columns,
            sum_measures(parts("count")).alias("trailing_count"),
            (sum_measures(parts("sum")) / sum_measures(parts("count"))).alias(
                "trailing_mean"
            ),
            F.least(*parts("min")).alias("trailing_min"),
            F.greatest(*parts("max")).alias("trailing_max"),
        )
    )
