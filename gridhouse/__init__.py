"""A Spark warehouse for electricity time series: load, forecasts and generation."""

from gridhouse.feeds import (
    ACTUAL_LOAD,
    FEEDS,
    GENERATION,
    LOAD_FORECAST,
    WIND_SOLAR_FORECAST,
    Feed,
)
from gridhouse.session import build_session
from gridhouse.sources.dataset import Dataset
from gridhouse.sources.landing import Landing
from gridhouse.sources.warehouse import Warehouse

__all__ = [
    "ACTUAL_LOAD",
    "FEEDS",
    "GENERATION",
    "LOAD_FORECAST",
    "WIND_SOLAR_FORECAST",
    "Dataset",
    "Feed",
    "Landing",
    "Warehouse",
    "build_session",
]
