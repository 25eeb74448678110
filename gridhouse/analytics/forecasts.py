"""Forecast accuracy metrics, comparisons with actuals and residual load."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.functions.measures import or_zero, time_of_max, sum_measures_or_null
from gridhouse.functions.time import HOUR, month_start, utc_day
from gridhouse.operators.current import READING_KEY, join_current_rows
from gridhouse.operators.lookback import as_of_join

# The forecast measures that make up each technology. Total wind doesn't depend on which of the
# two wind columns a value was ingested into.
TECHNOLOGIES = {"solar": ("solar",), "wind": ("wind_offshore", "wind_onshore")}


def compute_load_accuracy(actuals: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compute the load forecast's bias, MAE, RMSE and MAPE per area and UTC month.

    Errors are forecast minus actual. MAPE is a fraction and excludes actuals of zero.
    """
    error = F.col("forecasted_load") - F.col("actual_load")
    return (
        actuals.join(forecasts, READING_KEY)
        .groupBy("country_code", month_start().alias("month_start"))
        .agg(
            F.count("*").alias("pairs"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(F.try_divide(error, "actual_load"))).alias("mape"),
        )
    )


def join_latest_forecast(
    actuals: DataFrame, forecasts: DataFrame, max_age: timedelta = HOUR
) -> DataFrame:
    """As-of join each load reading to its area's latest forecast less than `max_age` old."""
    matched = as_of_join(
        actuals, forecasts, ["country_code"], max_age, matched_ts="forecast_ts"
    )
    return matched.withColumn(
        "deviation", F.col("actual_load") - F.col("forecasted_load")
    )


def wind_solar_accuracy(forecasts: DataFrame, generation: DataFrame) -> DataFrame:
    """Compute solar and total wind forecast errors against actual output per area."""
    comparisons = [
        F.struct(
            F.lit(technology).alias("technology"),
            sum_measures_or_null(*measures).alias("forecast"),
            sum_measures_or_null(
                *(f"{name}_actual_aggregated" for name in measures)
            ).alias("actual"),
        )
        for technology, measures in TECHNOLOGIES.items()
    ]
    error = F.col("forecast") - F.col("actual")
    return (
        join_current_rows(forecasts, generation)
        .select("country_code", F.inline(F.array(*comparisons)))
        .filter(error.isNotNull())
        .groupBy("country_code", "technology")
        .agg(
            F.count("*").alias("pairs"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            F.try_divide(F.sum(F.abs(error)), F.sum(F.abs("actual"))).alias(
                "relative_mae"
            ),
        )
    )


def compute_residual_load(load: DataFrame, wind_solar: DataFrame) -> DataFrame:
    """Summarize residual load (forecast load minus forecast wind and solar) per area and UTC day.

    Missing wind or solar forecasts are treated as zero. A negative residual is a surplus.
    """
    residual = (
        F.col("forecasted_load")
        - or_zero("solar")
        - or_zero("wind_offshore")
        - or_zero("wind_onshore")
    )
    return (
        load.filter(F.col("forecasted_load").isNotNull())
        .join(wind_solar, READING_KEY, "left")
        .withColumn("residual", residual)
        .groupBy("country_code", utc_day().alias("utc_day"))
        .agg(
            F.count("*").alias("instants"),
            F.count_if(F.col("residual") < 0).alias("surplus_instants"),
            F.min("residual").alias("min_residual"),
            F.avg("residual").alias("mean_residual"),
            F.max("residual").alias("max_residual"),
            time_of_max("residual").alias("peak_ts"),
        )
    )
