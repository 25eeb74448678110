"""Warehouse models: four staging tables, three fact tables, a date dimension and one report."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridhouse.feeds import ACTUAL_LOAD, FORECAST_FEEDS, GENERATION, Feed
from gridhouse.functions import calendar
from gridhouse.functions.time import midnight, utc_day
from gridhouse.operators.current import READING_KEY
from gridhouse.operators.frames import union_all
from gridhouse.operators.tasks import DAY_KEY, by_day
from gridhouse.sources.partitions import rebalance_by_partition
from gridhouse.sources.warehouse import BY_DAY, BY_DAY_ORDERED, Layout, Table, Warehouse

CALENDAR_NAME = "dim_date"
CALENDAR_START = date(2016, 1, 1)
REPORT_VIEW = "vw_forecast_by_type"

# Maps each measure of the forecast fact to its `type` in the report.
FORECAST_TYPES = {
    "load": "consumption",
    "solar": "solar",
    "wind_offshore": "wind_offshore",
    "wind_onshore": "wind_onshore",
}


def staged(view: DataFrame, feed: Feed) -> DataFrame:
    """Drop exact duplicates from a feed, keeping both original and revised values.

    The result is partitioned by UTC day, so it can be written without another shuffle.
    """
    return by_day(
        view.select(*feed.staged_columns),
        lambda df: df.distinct(),
        lambda df: rebalance_by_partition(df.distinct(), [DAY_KEY]),
    )


def staging_name(feed: Feed) -> str:
    """Return the name of a feed's staging table."""
    return f"stg_{feed.name}"


def staging_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return a feed's staging table, partitioned by UTC day."""
    return warehouse.table(staging_name(feed), BY_DAY)


def rebuild_staging(warehouse: Warehouse, view: DataFrame, feed: Feed) -> Table:
    """Rebuild a feed's staging table, sorting by area and timestamp for the best compression."""
    sorted_df = staged(view, feed).sortWithinPartitions(utc_day(), "country_code", "ts")
    return staging_table(warehouse, feed).rebuild(sorted_df, grouped=True)


def join_forecasts(
    load: DataFrame, wind_solar: DataFrame, grouped: bool = False
) -> DataFrame:
    """Left join load forecasts to wind and solar forecasts on area and timestamp.

    The area is part of the join key even if the fact drops it afterwards. Joining on timestamp
    alone would match each area's load with every other area's wind.

    If `grouped`, the result is partitioned by UTC day, which requires counting both sides first.
    """
    load = load.withColumnRenamed("forecasted_load", "load")
    if grouped:
        joined_df = _left_join_by_day(load, wind_solar)
    else:
        joined_df = load.join(wind_solar, READING_KEY, "left")
    return joined_df.select("country_code", *joined_df.drop("country_code").columns)


def _left_join_by_day(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on area and timestamp, reusing the shuffle that partitions the rows by day."""
    left_columns, right_columns = (
        df.drop(*READING_KEY).columns for df in (left, right)
    )
    left_projection = [DAY_KEY, *READING_KEY, *left_columns]
    is_left = F.col("is_left").isNotNull()

    def join_with_window(df: DataFrame) -> DataFrame:
        matches = F.collect_list(F.when(~is_left, F.struct(*right_columns)))
        return (
            df.withColumn(
                "matches", matches.over(Window.partitionBy(*READING_KEY, DAY_KEY))
            )
            .filter(is_left)
            .select(*left_projection, F.inline_outer("matches"))
        )

    def join_and_rebalance(df: DataFrame) -> DataFrame:
        right_df = df.filter(~is_left).select(*READING_KEY, *right_columns)
        joined_df = (
            df.filter(is_left)
            .select(*left_projection)
            .join(right_df, READING_KEY, "left")
        )
        return rebalance_by_partition(joined_df, [DAY_KEY])

    union_df = union_all(
        [left.withColumn("is_left", F.lit(True)), right.dropna(subset=READING_KEY)]
    )
    return by_day(union_df, join_with_window, join_and_rebalance)


@dataclass(frozen=True)
class Fact:
    """A fact table built by applying `combine` to the staged rows of its `feeds`."""

    name: str
    description: str
    feeds: tuple[Feed, ...]
    combine: Callable[..., DataFrame] = lambda df: df

    def rows(
        self,
        staging: Mapping[Feed, DataFrame],
        by_country: bool = False,
        grouped: bool = False,
    ) -> DataFrame:
        """Build the fact rows. Without `by_country`, identical rows from different areas are kept.

        If the staged rows are `grouped` by UTC day, as stored ones are, the result is too.
        """
        options = {"grouped": grouped} if len(self.feeds) > 1 else {}
        fact_df = self.combine(*(staging[feed] for feed in self.feeds), **options)
        return fact_df if by_country else fact_df.drop("country_code")

    def table(self, warehouse: Warehouse) -> Table:
        """Return the fact table, partitioned by UTC day and sorted by timestamp within files."""
        return warehouse.table(self.name, BY_DAY_ORDERED)


LOAD_FACT = Fact("fct_actual_load", "Measured load over time", (ACTUAL_LOAD,))
GENERATION_FACT = Fact(
    "fct_generation", "Generation by production type over time", (GENERATION,)
)
FORECAST_FACT = Fact(
    "fct_forecast",
    "Load, solar and wind forecasts side by side",
    FORECAST_FEEDS,
    join_forecasts,
)
FACTS = (LOAD_FACT, GENERATION_FACT, FORECAST_FACT)


def calendar_attributes(day: Column) -> dict[str, Column]:
    """Return the date dimension's column expressions for `day`."""
    return {
        "date": midnight(day),
        "day": F.dayofmonth(day).cast("long"),
        "month": calendar.month_name(day),
        "short_month": calendar.short_month_name(day),
        "calendar_month_number": F.month(day).cast("long"),
        "calendar_year": F.year(day).cast("long"),
        "quarter": calendar.quarter_label(day),
        "iso_week_number": calendar.iso_week(day).cast("long"),
    }


def build_dim_date(
    spark: SparkSession, as_of: date, start: date = CALENDAR_START
) -> DataFrame:
    """Build the date dimension: one row per day from `start` to the end of the `as_of` year."""
    num_days = max(0, (date(as_of.year, 12, 31) - start).days + 1)
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(num_days).withColumns(calendar_attributes(day)).drop("id")


def calendar_table(warehouse: Warehouse) -> Table:
    """Return the date dimension table, partitioned by month and sorted by date within files."""
    return warehouse.table(
        CALENDAR_NAME, Layout("date", "month", ordered=True, writers=8)
    )


def read_load_between(
    warehouse: Warehouse, start: datetime, end: datetime
) -> DataFrame:
    """Read the load fact for the range [`start`, `end`) and add calendar attributes."""
    attributes = calendar_attributes(utc_day())
    columns = {
        name: attributes[name] for name in ("short_month", "quarter", "iso_week_number")
    }
    return LOAD_FACT.table(warehouse).read_range(start, end).withColumns(columns)


def report_sql(fact_name: str, by_country: bool = False, ordered: bool = True) -> str:
    """Return the SQL for the long-format forecast report over the table or view `fact_name`.

    Each fact row is unpivoted into four rows in a single scan, including nulls. Using the value as
    the last sort key lets Spark split a heavily skewed timestamp across partitions.
    """
    types = ", ".join(
        f"{column} AS {label}" for column, label in FORECAST_TYPES.items()
    )
    return f"""
        SELECT {"country_code, " if by_country else ""}ts, type, value AS load
        FROM {fact_name} UNPIVOT INCLUDE NULLS (value FOR type IN ({types}))
        {"ORDER BY ts NULLS FIRST, type, value" if ordered else ""}
    """


def register_report_view(fact_df: DataFrame) -> DataFrame:
    """Register a forecast fact and its report as temporary views, and return the report."""
    spark = fact_df.sparkSession
    fact_df.createOrReplaceTempView(FORECAST_FACT.name)
    query = report_sql(FORECAST_FACT.name, by_country="country_code" in fact_df.columns)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {REPORT_VIEW} AS {query}")
    return spark.table(REPORT_VIEW)


def unpivot_forecasts(fact_df: DataFrame) -> DataFrame:
    """Unpivot the forecast measures into unsorted report rows, keeping all other fact columns."""
    id_columns = [column for column in fact_df.columns if column not in FORECAST_TYPES]
    value_columns = [
        F.col(column).alias(label) for column, label in FORECAST_TYPES.items()
    ]
    return fact_df.unpivot(id_columns, value_columns, "type", "load")
