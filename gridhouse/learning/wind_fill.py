"""Imputation of missing onshore wind generation.

A missing value is estimated from three predictors: the area's offshore output at that timestamp,
its total wind forecast for that hour, and its onshore output in the nearest observed hours. The
model fits each predictor's relation to the target and its error variance per area. Estimates are
combined by inverse-variance weighting, which skips missing predictors and downweights noisy ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridhouse.feeds import ONSHORE_OUTPUT
from gridhouse.functions.measures import or_zero, sum_measures_or_null
from gridhouse.functions.time import HOUR, to_ticks
from gridhouse.learning.evaluation import Evaluation, evaluate
from gridhouse.session import materialized
from gridhouse.sources.warehouse import Warehouse

_HOUR_KEY = ["country_code", "hour"]
_SCALED_PREDICTORS = ("offshore", "forecast")
_MIN_HOURS = 12
# Variance floor: assume every predictor has a relative error of at least about 1%.
_MIN_VARIANCE = 1e-4


def simulated_outage_holdout() -> Column:
    """Return a holdout condition that simulates 12-hour outages from 06:00 to 18:00 UTC."""
    return (F.dayofmonth(F.col("ts").cast("date")) % 5 == 0) & F.hour("ts").between(
        6, 17
    )


def impute_onshore_wind(
    generation: DataFrame,
    forecasts: DataFrame,
    warehouse: Warehouse,
    hide: Column | None = None,
    name: str = "wind_fill",
) -> Evaluation:
    """Fit and store the model, then impute a `filled_value` for every row with a missing target.

    Args:
        generation: Current generation rows.
        forecasts: Current wind and solar forecasts. The onshore and offshore columns may be swapped.
        warehouse: Where the model, the imputed rows and the metrics are stored.
        hide: Condition selecting holdout rows, whose target is masked, imputed and scored. The
            actual value is returned as `hidden_value`. The baseline imputes the area's mean.
        name: Name of the model table.
    """
    is_holdout = F.lit(False) if hide is None else hide
    targets = generation.select(
        "country_code",
        "ts",
        to_ticks("ts", HOUR).alias("hour"),
        F.when(is_holdout, None).otherwise(F.col(ONSHORE_OUTPUT)).alias("target"),
        F.when(is_holdout, F.col(ONSHORE_OUTPUT)).alias("hidden_value"),
        F.col("wind_offshore_actual_aggregated").alias("offshore"),
    )
    with (
        materialized(targets) as df,
        materialized(
            _with_neighbour_features(_aggregate_hourly(df, forecasts))
        ) as hourly_df,
    ):
        return _fit_and_impute(df, hourly_df, warehouse, name)


def _fit_and_impute(
    df: DataFrame, hourly_df: DataFrame, warehouse: Warehouse, name: str
) -> Evaluation:
    model = warehouse.store(name, _fit(hourly_df))
    imputed_df = (
        df.filter(F.col("target").isNull())
        .join(
            hourly_df.select(*_HOUR_KEY, "forecast", "nearby", "hours_away"), _HOUR_KEY
        )
        .join(model, "country_code")
        .select(
            "country_code",
            "ts",
            "hidden_value",
            _blend_estimates().alias("filled_value"),
            "mean_target",
        )
    )
    actual = F.when(F.col("mean_target").isNotNull(), F.col("hidden_value"))
    metrics = {
        "scored_rows": F.count(actual),
        "model_mae": F.avg(F.abs(F.col("filled_value") - actual)),
        "baseline_mae": F.avg(F.abs(F.col("mean_target") - actual)),
    }
    return evaluate(warehouse, name, imputed_df, metrics)


def _aggregate_hourly(df: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Resample to hourly means to align feeds with different reporting intervals."""
    hourly_forecasts = forecasts.groupBy(
        "country_code", to_ticks("ts", HOUR).alias("hour")
    ).agg(
        F.avg(sum_measures_or_null("wind_offshore", "wind_onshore")).alias("forecast")
    )
    return (
        df.groupBy(*_HOUR_KEY)
        .agg(
            F.count("target").alias("targets"),
            F.avg("target").alias("target"),
            F.avg("offshore").alias("offshore"),
        )
        .join(hourly_forecasts, _HOUR_KEY, "left")
    )


def _with_neighbour_features(hourly_df: DataFrame) -> DataFrame:
    """Add the `previous` hour's target and a `nearby` value interpolated from observed hours.

    `hours_away` is the effective distance of the interpolation: how far away a single observed
    hour would be if it were equally informative.
    """
    observed = F.when(F.col("target").isNotNull(), F.struct("hour", "target"))
    area_window = Window.partitionBy("country_code")
    asc_window = area_window.orderBy("hour")
    desc_window = area_window.orderBy(F.desc("hour"))
    gap_before = F.col("hour") - F.col("before.hour")
    gap_after = F.col("after.hour") - F.col("hour")
    fraction = F.try_divide(gap_before, gap_before + gap_after)
    interpolated = (
        F.col("before.target")
        + (F.col("after.target") - F.col("before.target")) * fraction
    )
    return (
        hourly_df.withColumns(
            {
                "previous": F.max("target").over(asc_window.rangeBetween(-1, -1)),
                "before": F.last(observed, ignorenulls=True).over(asc_window),
                "after": F.last(observed, ignorenulls=True).over(desc_window),
            }
        )
        .withColumn("nearby", F.coalesce(interpolated, "before.target", "after.target"))
        .withColumn(
            "hours_away", F.coalesce(fraction * gap_after, gap_before, gap_after)
        )
        .drop("before", "after")
    )


def _fit(hourly_df: DataFrame) -> DataFrame:
    """Fit each area's mean target and the mean and variance of log(target / predictor)."""
    mean_target = F.try_divide(
        F.sum(F.col("target") * F.col("targets")), F.sum("targets")
    )
    agg_exprs = [mean_target.alias("mean_target")]
    for predictor in (*_SCALED_PREDICTORS, "previous"):
        log_ratio = F.log(F.try_divide("target", predictor))
        variance = F.when(
            F.count(log_ratio) >= _MIN_HOURS, F.var_pop(log_ratio) + _MIN_VARIANCE
        )
        agg_exprs.append(variance.alias(f"{predictor}_variance"))
        if predictor in _SCALED_PREDICTORS:
            agg_exprs.append(F.exp(F.avg(log_ratio)).alias(f"{predictor}_scale"))
    return hourly_df.groupBy("country_code").agg(*agg_exprs)


def _blend_estimates() -> Column:
    """Return the inverse-variance weighted mean of the estimates, clipped at zero.

    Falls back to the interpolated value, then to the area's mean.
    """
    estimates = [
        (F.col(name) * F.col(f"{name}_scale"), F.col(f"{name}_variance"))
        for name in _SCALED_PREDICTORS
    ]
    # Model wind as a random walk, so variance grows with the time gap. The 0.25 offset accounts for
    # readings deviating even from the mean of their own hour.
    estimates.append(
        (F.col("nearby"), F.col("previous_variance") * (F.col("hours_away") + 0.25))
    )
    weighted_sum = sum(
        or_zero(F.when(value >= 0, value / variance)) for value, variance in estimates
    )
    total_weight = sum(
        or_zero(F.when(value >= 0, 1 / variance)) for value, variance in estimates
    )
    blended = F.coalesce(
        F.try_divide(weighted_sum, total_weight), "nearby", "mean_target"
    )
    return F.greatest(blended, F.lit(0.0))
