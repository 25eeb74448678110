"""Column expressions for nullable power readings."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_zero(measure: Column | str) -> Column:
    """Return the measure with nulls replaced by 0."""
    return F.coalesce(measure, F.lit(0))


def sum_measures(measures: Iterable[str]) -> Column:
    """Sum the measures row-wise, treating nulls as 0."""
    return reduce(operator.add, map(or_zero, measures))


def any_not_null(measures: Iterable[str]) -> Column:
    """Return whether at least one of the measures is non-null."""
    return F.coalesce(*measures).isNotNull()


def sum_measures_or_null(*measures: str) -> Column:
    """Sum the non-null measures row-wise, or return null if all are null."""
    return F.when(any_not_null(measures), sum_measures(measures))


def array_median(values: Column | str) -> Column:
    """Return an array's median (the mean of the middle two for even sizes), or null if empty."""
    sorted_values = F.sort_array(values)
    size = F.array_size(values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2


def aggregate_per_measure(
    measures: Iterable[str], **aggregates: Callable[[Column], Column]
) -> Column:
    """Aggregate into an array of structs, one per measure, with `measure_name` and `aggregates`.

    Aggregating in wide format and exploding only the result avoids unpivoting the input into one
    row per measure and reading.
    """
    return F.array(
        *(
            F.struct(
                F.lit(measure).alias("measure_name"),
                *(
                    agg_func(F.col(measure)).alias(name)
                    for name, agg_func in aggregates.items()
                ),
            )
            for measure in measures
        )
    )


def time_of_max(value_column: str) -> Column:
    """Aggregate to the `ts` of the maximum value, breaking ties by earliest `ts`."""
    return F.min_by("ts", F.struct(-F.col(value_column), "ts"))


def time_of_min(value_column: str) -> Column:
    """Aggregate to the `ts` of the minimum value, breaking ties by earliest `ts`."""
    return F.min_by("ts", F.struct(value_column, "ts"))
