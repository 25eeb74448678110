"""Named queries that run the time series analyses and ML models on a dataset directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridhouse.feeds import ACTUAL_LOAD, GENERATION, LOAD_FORECAST, WIND_SOLAR_FORECAST
from gridhouse.learning import day_ahead, forecast_errors, series, shapes, wind_fill
from gridhouse.sources.dataset import Dataset

# Train/test split: models train on data before this timestamp and predict from it onward.
CUTOFF = datetime(2024, 3, 28)


def smooth_load_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each area's next 24 hours of load using seasonal exponential smoothing."""
    return series.forecast_seasonal_load(Dataset(spark, data_dir).readings())


def decompose_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each area's hourly load into a daily level and an hour-of-day effect."""
    return series.decompose(Dataset(spark, data_dir).readings())


def load_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each area's load history into segments separated by sustained level shifts."""
    return series.detect_level_shifts(Dataset(spark, data_dir).readings())


def similar_load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each area and day, find the three most similar daily load shapes across all areas."""
    return shapes.find_similar_days(
        shapes.compute_daily_shapes(Dataset(spark, data_dir).readings())
    )


def load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each area and day to one of six daily load shape clusters."""
    dataset = Dataset(spark, data_dir)
    daily_shapes = shapes.compute_daily_shapes(dataset.readings())
    return shapes.fit_typical_shapes(daily_shapes, dataset.scratch_warehouse())


def mirrored_area_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group areas that publish identical load series on at least one day."""
    return shapes.group_areas_with_duplicate_series(Dataset(spark, data_dir).readings())


def forecast_bias_correction(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Correct the bias of load forecasts from `cutoff` onward with a per-area linear model."""
    dataset = Dataset(spark, data_dir)
    actuals = dataset.readings(ACTUAL_LOAD)
    forecasts = dataset.readings(LOAD_FORECAST)
    model = forecast_errors.BiasCorrection(dataset.scratch_warehouse())
    model.fit(forecast_errors.build_training_pairs(actuals, forecasts, cutoff))
    return model.predict(forecast_errors.since(forecasts, cutoff))


def load_forecast_intervals(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Use past errors to estimate 80% prediction intervals for forecasts from `cutoff` onward."""
    dataset = Dataset(spark, data_dir)
    model = forecast_errors.ForecastIntervals(dataset.scratch_warehouse())
    result = model.backtest(
        dataset.readings(ACTUAL_LOAD), dataset.readings(LOAD_FORECAST), cutoff
    )
    return result.predictions.select(
        *LOAD_FORECAST.staged_columns, "lower_load", "upper_load"
    )


def forecast_miss_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Estimate the probability of an error above 5% for each load forecast from `cutoff` onward."""
    dataset = Dataset(spark, data_dir)
    model = forecast_errors.MissRisk(dataset.scratch_warehouse())
    result = model.backtest(
        dataset.readings(ACTUAL_LOAD), dataset.readings(LOAD_FORECAST), cutoff
    )
    return result.predictions.select("country_code", "ts", "missed", "risk")


def day_ahead_load_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return hourly loads from `cutoff` onward with predictions from lag and calendar features."""
    dataset = Dataset(spark, data_dir)
    history = day_ahead.build_load_history(
        dataset.readings(), dataset.table("countries"), dataset.table("holiday_lines")
    )
    result = day_ahead.DayAheadModel(dataset.scratch_warehouse()).backtest(
        history, cutoff
    )
    return result.predictions.drop("baseline_load")


def impute_wind_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing onshore wind generation, along with values held out for evaluation."""
    dataset = Dataset(spark, data_dir)
    result = wind_fill.impute_onshore_wind(
        dataset.current(GENERATION),
        dataset.current(WIND_SOLAR_FORECAST),
        dataset.scratch_warehouse(),
        hide=wind_fill.simulated_outage_holdout(),
    )
    return result.predictions.drop("mean_target")
