"""Named queries that run the load, forecast and generation reports on a dataset directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridhouse.analytics import (
    forecasts,
    generation,
    load_calendar,
    load_series,
    mart,
    sketches,
)
from gridhouse.feeds import (
    ACTUAL_LOAD,
    GENERATION,
    LOAD_FORECAST,
    ONSHORE_OUTPUT,
    WIND_SOLAR_FORECAST,
)
from gridhouse.plans.models import CALENDAR_START
from gridhouse.sources.dataset import Dataset


def hourly_load_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample load to a continuous hourly series per area, interpolating short gaps."""
    return load_series.resample_hourly(Dataset(spark, data_dir).readings())


def daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy per area and day from irregularly sampled power readings."""
    return load_series.daily_energy(Dataset(spark, data_dir).readings())


def rolling_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load reading with its trailing 24-hour mean, minimum and maximum."""
    return load_series.add_rolling_24h_stats(Dataset(spark, data_dir).readings())


def load_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum and minimum one-hour load ramps per area and day."""
    return load_series.compute_daily_ramps(Dataset(spark, data_dir).readings())


def load_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's exact load duration curve."""
    return load_series.compute_duration_curve(Dataset(spark, data_dir).readings())


def load_calendar_rollup(
    spark: SparkSession, data_dir: str, last_day: date = date(2024, 12, 31)
) -> DataFrame:
    """Roll up load per area by month, quarter, year and overall, within the calendar dimension."""
    readings = Dataset(spark, data_dir).readings()
    return load_calendar.compute_calendar_rollup(readings, CALENDAR_START, last_day)


def weekly_load_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's mean load per ISO week with the previous week."""
    return load_calendar.compute_weekly_change(Dataset(spark, data_dir).readings())


def local_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's weekday and weekend load profile by local hour."""
    data = Dataset(spark, data_dir)
    return load_calendar.compute_local_profile(data.readings(), data.table("countries"))


def peak_load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five days by peak load per area and year."""
    return load_calendar.find_peak_days(Dataset(spark, data_dir).readings())


def coincident_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each grid region's monthly peak hour and each area's share of that peak."""
    data = Dataset(spark, data_dir)
    return load_calendar.find_coincident_peaks(data.readings(), data.table("countries"))


def holiday_load_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare load on public holidays with the same weekday in neighbouring weeks."""
    data = Dataset(spark, data_dir)
    return load_calendar.compute_holiday_effect(
        data.readings(), data.table("countries"), data.table("holiday_lines")
    )


def load_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-ahead load forecast error metrics per area and month."""
    data = Dataset(spark, data_dir)
    return forecasts.compute_load_accuracy(
        data.readings(ACTUAL_LOAD), data.readings(LOAD_FORECAST)
    )


def forecast_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each load reading to the forecast in effect at its timestamp."""
    data = Dataset(spark, data_dir)
    return forecasts.join_latest_forecast(
        data.readings(ACTUAL_LOAD), data.readings(LOAD_FORECAST)
    )


def wind_solar_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute solar and total wind forecast error metrics per area."""
    data = Dataset(spark, data_dir)
    return forecasts.wind_solar_accuracy(
        data.current(WIND_SOLAR_FORECAST), data.current(GENERATION)
    )


def residual_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast load net of wind and solar per area and day."""
    data = Dataset(spark, data_dir)
    return forecasts.compute_residual_load(
        data.current(LOAD_FORECAST), data.current(WIND_SOLAR_FORECAST)
    )


def generation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's monthly generation mix, with shares and ranks."""
    data = Dataset(spark, data_dir)
    return generation.compute_monthly_mix(
        data.current(GENERATION), data.table("production_types")
    )


def renewable_share_and_carbon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the renewable share and carbon intensity of generation per area and day."""
    data = Dataset(spark, data_dir)
    return generation.renewable_share_and_carbon(
        data.current(GENERATION), data.table("production_types")
    )


def marginal_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the marginal emission factor per area and month."""
    data = Dataset(spark, data_dir)
    return generation.marginal_emissions(
        data.current(GENERATION), data.table("production_types")
    )


def supply_demand_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare net generation with load per area and day."""
    data = Dataset(spark, data_dir)
    return generation.compute_supply_demand_balance(
        data.current(ACTUAL_LOAD), data.current(GENERATION)
    )


def pumped_storage_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each area's pumped storage readings into pumping and generating phases."""
    feed = GENERATION.through("hydro_pumped_storage_actual_consumption")
    return generation.pumped_storage_phases(Dataset(spark, data_dir).current(feed))


def low_wind_solar_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sustained periods in which wind and solar cover less than 10% of an area's load."""
    data = Dataset(spark, data_dir)
    return generation.find_low_wind_solar_periods(
        data.current(ACTUAL_LOAD), data.current(GENERATION)
    )


def wind_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged correlations of onshore wind output between countries."""
    data = Dataset(spark, data_dir)
    current = data.current(GENERATION.through(ONSHORE_OUTPUT))
    return generation.wind_correlation(current, data.table("countries"))


def approx_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate load percentiles per area, by month and overall, from stored monthly sketches."""
    data = Dataset(spark, data_dir)
    monthly_sketches = sketches.build_monthly_load_sketches(data.readings())
    return sketches.estimate_load_quantiles(
        data.scratch_warehouse().store("load_sketches", monthly_sketches)
    )


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct readings per feed, by month and overall, from stored daily sketches."""
    data = Dataset(spark, data_dir)
    daily_sketches = sketches.build_daily_key_sketches(data.views())
    return sketches.estimate_distinct_readings(
        data.scratch_warehouse().store("key_sketches", daily_sketches)
    )
