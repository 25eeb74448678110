"""Wide data mart with the actuals and forecasts of all feeds, one row per area and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.feeds import (
    ACTUAL_LOAD,
    GENERATION,
    LOAD_FORECAST,
    ONSHORE_OUTPUT,
    OUTPUT_MEASURES,
    WIND_SOLAR_FORECAST,
    Feed,
)
from gridhouse.functions.keys import country_key
from gridhouse.functions.measures import sum_measures_or_null
from gridhouse.functions.time import hour_start
from gridhouse.operators.current import current_rows
from gridhouse.operators.frames import SourceViews, union_all
from gridhouse.plans.catalog import create_namespace
from gridhouse.sources.names import CatalogEntry
from gridhouse.sources.warehouse import Layout, Table, Warehouse

MART_NAME = "hourly_grid_mart"

# For each feed, maps the mart's columns to the source measures summed to produce them.
_MART_COLUMNS_BY_FEED = {
    ACTUAL_LOAD: {"actual_load": ("actual_load",)},
    LOAD_FORECAST: {"forecasted_load": ("forecasted_load",)},
    WIND_SOLAR_FORECAST: {
        "solar_forecast": ("solar",),
        "wind_forecast": ("wind_offshore", "wind_onshore"),
    },
    GENERATION: {
        "solar_output": ("solar_actual_aggregated",),
        "wind_output": ("wind_offshore_actual_aggregated", ONSHORE_OUTPUT),
        "total_output": OUTPUT_MEASURES,
    },
}


def build_hourly_mart(views: SourceViews) -> DataFrame:
    """Average each column's current values per area (case-insensitive) and UTC hour.

    Feeds are unioned, not joined, so their timestamps need not match. Gaps are not filled.
    """

    def select_mart_columns(feed: Feed) -> DataFrame:
        df = current_rows(views[feed].withColumn("country_code", country_key()), feed)
        totals = (
            sum_measures_or_null(*measures).alias(name)
            for name, measures in _MART_COLUMNS_BY_FEED[feed].items()
        )
        return df.select(F.col("country_code").alias("country_key"), "ts", *totals)

    means = (
        F.avg(name).alias(name)
        for columns in _MART_COLUMNS_BY_FEED.values()
        for name in columns
    )
    unioned = union_all(map(select_mart_columns, _MART_COLUMNS_BY_FEED))
    return unioned.groupBy("country_key", hour_start().alias("hour_start")).agg(*means)


def rebuild_mart(
    views: SourceViews, warehouse: Warehouse, namespace: str = "modelled"
) -> Table:
    """Fully rebuild the mart, partitioned by UTC day, and publish it in `namespace`."""
    table = warehouse.table(MART_NAME, Layout("hour_start", ordered=True))
    table.rebuild(build_hourly_mart(views))
    create_namespace(warehouse, namespace)
    table.publish(
        CatalogEntry(
            f"{namespace}.{MART_NAME}", "Hourly actuals and forecasts per area"
        )
    )
    return table
