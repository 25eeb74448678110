"""Correlation matrices for a few long series, computed without a self-join."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_STEPS = 512

# A standard deviation below this fraction of the mean is just floating-point summation error.
_ZERO_VARIANCE_TOLERANCE = 1e-12
_PAIR_KEY = ["leader", "follower", "lag"]
_MOMENTS_SCHEMA = (
    "leader string, follower string, lag int, pairs bigint, "
    "mean_x double, mean_y double, xx double, yy double, xy double"
)


def lagged_correlations(values: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Compute the Pearson correlation of each series with every other series `lag` steps later.

    The data is split into time blocks. Each block is pivoted to a small matrix and reduced to
    centred moments per pair, which are then merged (Chan, Golub and LeVeque 1979). The output is
    quadratic in the number of series, so this suits low-cardinality keys such as countries.

    Args:
        values: One non-null `value` per `series` and non-negative integer `step`.
        lags: Non-negative offsets in steps.

    Returns:
        `leader`, `follower`, `lag`, the number of `pairs` of values, and their `correlation`,
        which is null if either side is constant.
    """
    max_lag = max(lags)
    block_size = max(BLOCK_STEPS, max_lag)

    def compute_moments(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        steps = range(key[0] * block_size, (key[0] + 1) * block_size + max_lag)
        pivoted = pdf.pivot(index="step", columns="series", values="value").reindex(
            steps
        )
        return pd.concat(
            _compute_block_moments(pivoted, block_size, lag) for lag in lags
        )

    # Replicate the first `max_lag` steps of a block to the previous one to complete its pairs.
    first_block, last_block = (
        F.floor((F.col("step") - offset) / block_size) for offset in (max_lag, 0)
    )
    blocks = values.withColumn("block", F.explode(F.sequence(first_block, last_block)))
    return _merge_moments(
        blocks.groupBy("block").applyInPandas(compute_moments, _MOMENTS_SCHEMA)
    )


def _compute_block_moments(
    pivoted: pd.DataFrame, block_size: int, lag: int
) -> pd.DataFrame:
    """Compute pairwise-complete counts, means and centred products for distinct column pairs."""
    matrix = pivoted.to_numpy()
    series_names = pivoted.columns.to_numpy()
    x = matrix[:block_size, :, None]
    y = matrix[lag : lag + block_size, None, :]
    valid = ~np.isnan(x) & ~np.isnan(y)
    counts = valid.sum(axis=0)
    mean_x, mean_y = (
        np.where(valid, side, 0).sum(axis=0) / np.maximum(counts, 1) for side in (x, y)
    )
    dx = np.where(valid, x - mean_x, 0)
    dy = np.where(valid, y - mean_y, 0)
    columns = {
        "pairs": counts,
        "mean_x": mean_x,
        "mean_y": mean_y,
        "xx": (dx * dx).sum(axis=0),
        "yy": (dy * dy).sum(axis=0),
        "xy": (dx * dy).sum(axis=0),
    }
    leader, follower = np.nonzero((counts > 0) & ~np.eye(len(series_names), dtype=bool))
    return pd.DataFrame(
        {"leader": series_names[leader], "follower": series_names[follower], "lag": lag}
        | {name: column[leader, follower] for name, column in columns.items()}
    )


def _merge_moments(moments: DataFrame) -> DataFrame:
    count = F.col("pairs")
    window = Window.partitionBy(*_PAIR_KEY)

    def overall_mean(side: str) -> Column:
        return F.sum(count * F.col(f"mean_{side}")).over(window) / F.sum(count).over(
            window
        )

    def comoment(a: str, b: str) -> Column:
        delta_a, delta_b = (
            F.col(f"mean_{side}") - F.col(f"overall_{side}") for side in (a, b)
        )
        return F.sum(F.col(a + b) + count * delta_a * delta_b)

    def has_variance(side: str) -> Column:
        stddev = F.sqrt(comoment(side, side) / F.sum(count))
        return stddev > _ZERO_VARIANCE_TOLERANCE * F.abs(F.max(f"overall_{side}"))

    coefficient = F.try_divide(
        comoment("x", "y"), F.sqrt(comoment("x", "x") * comoment("y", "y"))
    )
    return (
        moments.withColumns({f"overall_{side}": overall_mean(side) for side in "xy"})
        .groupBy(*_PAIR_KEY)
        .agg(
            F.sum(count).alias("pairs"),
            F.when(has_variance("x") & has_variance("y"), coefficient).alias(
                "correlation"
            ),
        )
    )
