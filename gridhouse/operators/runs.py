"""Run detection (gaps and islands): maximal sequences of consecutive rows with the same state."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridhouse.functions.time import HOUR, interval, to_ticks
from gridhouse.operators.tasks import spread

Aggregate = Callable[[str], Column]


@dataclass(frozen=True)
class RunDetector:
    """Detect runs within each series in two stages.

    `pieces` finds run segments within each UTC hour. `stitch` merges segments across hour
    boundaries, bringing only the first and last segment of each hour together in one task.

    Attributes:
        keys: The columns that identify a series.
        state: The non-null column that is constant within a run.
        max_gap: The maximum time between consecutive rows of a run; None for no limit.
        tie_breakers: Columns that order rows with the same `ts`.
        summaries: Extra output columns as `name: (aggregate, input column)`. The aggregate is
            applied to rows and again to segments, so it must be `sum`, `min` or `max`.
    """

    keys: tuple[str, ...]
    state: str
    max_gap: timedelta | None = None
    tie_breakers: tuple[str, ...] = ()
    summaries: Mapping[str, tuple[Aggregate, str]] = field(default_factory=dict)

    def find(self, df: DataFrame, min_duration: timedelta = timedelta(0)) -> DataFrame:
        """Return one row per run that spans at least `min_duration` from first to last row.

        The columns are the keys, the state, `first_ts`, `last_ts`, `row_count`, the summaries and
        `next_ts`: the timestamp of the row that follows the run, null at the end of a series.
        """
        long_enough = F.col("last_ts") - F.col("first_ts") >= interval(min_duration)
        return self.stitch(
            self.pieces(df).filter(_is_boundary_segment() | long_enough)
        ).filter(long_enough)

    def pieces(self, df: DataFrame) -> DataFrame:
        """Find the run segments within each hour, using only that hour's rows."""
        window = Window.partitionBy("hour", *self.keys).orderBy(
            "ts", *self.tie_breakers
        )
        return (
            spread(df.withColumn("hour", to_ticks("ts", HOUR)), "hour", *self.keys)
            .withColumns(
                {
                    "continues": self._continues("ts", "ts", window),
                    "next_ts": F.lead("ts").over(window),
                }
            )
            .withColumn("piece_no", _cumulative_run_starts(window))
            .groupBy("hour", *self.keys, "piece_no", self.state)
            .agg(
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                F.count("*").alias("row_count"),
                F.max("next_ts").alias("next_ts"),
                F.bool_or(F.col("next_ts").isNull()).alias("ends_hour"),
                *(
                    agg(column).alias(name)
                    for name, (agg, column) in self.summaries.items()
                ),
            )
        )

    def stitch(self, segments: DataFrame) -> DataFrame:
        """Merge segments across hours into complete runs, with the same columns as `find`."""
        # Interior segments are already complete runs, so they stay partitioned by hour.
        window = Window.partitionBy(*self.keys, "inner_hour").orderBy(
            "hour", "piece_no"
        )
        continues_run = (F.col("piece_no") == 1) & self._continues(
            "first_ts", "last_ts", window
        )
        next_hour_ts = F.lead("first_ts").over(window)
        next_ts = F.when(F.col("ends_hour"), next_hour_ts).otherwise(F.col("next_ts"))
        keyed_df = segments.withColumn(
            "inner_hour", F.when(~_is_boundary_segment(), F.col("hour"))
        )
        return (
            spread(keyed_df, *self.keys, "inner_hour")
            .withColumns({"continues": continues_run, "next_ts": next_ts})
            .withColumn("run_no", _cumulative_run_starts(window))
            .groupBy(*self.keys, "inner_hour", "run_no", self.state)
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                F.sum("row_count").alias("row_count"),
                *(agg(name).alias(name) for name, (agg, _) in self.summaries.items()),
                F.max_by("next_ts", "hour").alias("next_ts"),
            )
            .drop("inner_hour", "run_no")
        )

    def _continues(self, start_col: str, end_col: str, window: WindowSpec) -> Column:
        """Return whether a row or segment belongs to the same run as the previous one."""
        same_run = F.lag(self.state).over(window) == F.col(self.state)
        if self.max_gap is not None:
            same_run &= F.col(start_col) - F.lag(end_col).over(window) <= interval(
                self.max_gap
            )
        return F.coalesce(same_run, F.lit(False))


def _is_boundary_segment() -> Column:
    return (F.col("piece_no") == 1) | F.col("ends_hour")


def _cumulative_run_starts(window: WindowSpec) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.count_if(~F.col("continues")).over(running_window)
