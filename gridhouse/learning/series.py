"""Per-area time series methods: smoothing, decomposition and change point detection.

Spark first aggregates the readings to one value per hour or day. This keeps each area's series
small (8,760 hourly values a year, regardless of reporting frequency), so its full history can be
processed in NumPy.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.functions.time import HOUR, from_ticks, to_ticks, utc_day
from gridhouse.operators.current import group_by_area_day
from gridhouse.operators.quantiles import Medians
from gridhouse.session import materialize, materialized, register_pickle_by_value

register_pickle_by_value(__name__)

HOURS_PER_DAY = 24


def forecast_seasonal_load(
    readings: DataFrame, level_rate: float = 0.2, season_rate: float = 0.1
) -> DataFrame:
    """Forecast each area's next 24 hours of load by exponential smoothing with daily seasonality.

    The level is initialized to the first hourly load and the 24 seasonal terms to zero. Each
    observed hour updates the level and that hour's seasonal term by the error times the respective
    smoothing rate. Missing hours are skipped.
    """

    def forecast(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("hour")
        hours = series["hour"].to_numpy()
        loads = series["hourly_load"].tolist()
        level, seasonal = loads[0], [0.0] * HOURS_PER_DAY
        for hour_of_day, load in zip(
            (hours % HOURS_PER_DAY).tolist(), loads, strict=True
        ):
            error = load - level - seasonal[hour_of_day]
            level += level_rate * error
            seasonal[hour_of_day] += season_rate * error
        forecast_hours = hours[-1] + 1 + np.arange(HOURS_PER_DAY)
        return pd.DataFrame(
            {
                "country_code": series["country_code"].iloc[0],
                "hour": forecast_hours,
                "final_level": level,
                "predicted_load": level
                + np.take(seasonal, forecast_hours % HOURS_PER_DAY),
            }
        )

    schema = (
        "country_code string, hour bigint, final_level double, predicted_load double"
    )
    return _apply_per_area(_aggregate_hourly_load(readings), forecast, schema)


def decompose(readings: DataFrame, iterations: int = 5) -> DataFrame:
    """Decompose each area's hourly load into a level per UTC day and an hour-of-day effect.

    Uses Tukey's median polish, so both components are robust to outliers and missing values.
    `expected_load` is the sum of the two.
    """

    def median_polish(series: pd.DataFrame) -> pd.DataFrame:
        day_numbers, hours_of_day = np.divmod(series["hour"].to_numpy(), HOURS_PER_DAY)
        days, day_idx = np.unique(day_numbers, return_inverse=True)
        hours, hour_idx = np.unique(hours_of_day, return_inverse=True)
        loads = np.full((len(days), len(hours)), np.nan)
        loads[day_idx, hour_idx] = series["hourly_load"]
        level = np.zeros(len(days))
        effect = np.zeros(len(hours))
        for _ in range(iterations):
            level = _row_medians(loads - effect)
            effect = _row_medians(loads.T - level)
        return series.assign(
            day_level=level[day_idx], expected_load=level[day_idx] + effect[hour_idx]
        )

    schema = (
        "country_code string, hour bigint, hourly_load double, day_level double, "
        "expected_load double"
    )
    return _apply_per_area(_aggregate_hourly_load(readings), median_polish, schema)


def detect_level_shifts(
    readings: DataFrame, min_days: int = 7, penalty: float = 0.1
) -> DataFrame:
    """Split each area's daily median load into constant-level segments.

    The segmentation exactly minimizes the sum of squared deviations from the segment means plus a
    per-segment cost of `penalty` times the squared median of the area's daily values. Each segment
    has at least `min_days` days with readings, unless the whole series is shorter.
    """

    def segment(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("utc_day")
        days = series["utc_day"].to_numpy()
        values = series["median_load"].to_numpy()
        boundaries = _find_optimal_boundaries(
            values, min_days, penalty * np.median(values) ** 2
        )
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        return pd.DataFrame(
            {
                "country_code": series["country_code"].iloc[0],
                "first_day": days[starts],
                "last_day": days[starts + lengths - 1],
                "day_count": lengths,
                "mean_level": np.add.reduceat(values, starts) / lengths,
            }
        )

    loads = readings.select("country_code", utc_day().alias("utc_day"), "actual_load")
    with materialized(loads) as df:
        medians = Medians(df, ["country_code", "utc_day"])
        daily_medians = materialize(medians.of(df, F.col("actual_load"), "median_load"))
    return daily_medians.groupBy("country_code").applyInPandas(
        segment,
        "country_code string, first_day date, last_day date, day_count bigint, mean_level double",
    )


def _aggregate_hourly_load(readings: DataFrame) -> DataFrame:
    """Average the load per area and `hour`, an integer index where `hour % 24` is the UTC hour."""
    grouped = group_by_area_day(readings, to_ticks("ts", HOUR).alias("hour"))
    return grouped.agg(F.avg("actual_load").alias("hourly_load")).drop("utc_day")


def _apply_per_area(
    hourly_df: DataFrame, func: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply `func` to each area's hourly series and convert the output `hour` to `hour_start`."""
    df = hourly_df.groupBy("country_code").applyInPandas(func, schema)
    return df.withColumn("hour", from_ticks("hour", HOUR)).withColumnRenamed(
        "hour", "hour_start"
    )


def _row_medians(matrix: np.ndarray) -> np.ndarray:
    """Return the median of each row, ignoring NaNs. Relies on NaNs sorting last."""
    ordered = np.sort(matrix, axis=1)
    rows = np.arange(len(matrix))
    valid_counts = (~np.isnan(matrix)).sum(axis=1)
    return (
        ordered[rows, (valid_counts - 1) // 2] + ordered[rows, valid_counts // 2]
    ) / 2


def _find_optimal_boundaries(
    values: np.ndarray, min_length: int, segment_cost: float
) -> np.ndarray:
    """Find segment boundaries, 0 to `len(values)`, by optimal partitioning (Jackson et al. 2005)."""
    size = len(values)
    centred = values - values.mean()
    sums, sq_sums = (
        np.concatenate(([0], np.cumsum(terms))) for terms in (centred, centred**2)
    )
    min_cost = np.concatenate(([0], np.full(size, np.inf)))
    last_start = np.zeros(size + 1, dtype=int)
    for end in range(min_length, size + 1):
        starts = np.arange(end - min_length + 1)
        sse = (
            sq_sums[end]
            - sq_sums[starts]
            - (sums[end] - sums[starts]) ** 2 / (end - starts)
        )
        costs = min_cost[starts] + sse + segment_cost
        min_cost[end], last_start[end] = costs.min(), costs.argmin()
    boundaries = [size]
    while boundaries[-1]:
        boundaries.append(last_start[boundaries[-1]])
    return np.array(boundaries[::-1])
