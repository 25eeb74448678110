"""Definitions of the four electricity feeds.

Jobs are parameterized by `Feed`, so adding a feed only requires a new entry here.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DATE_PARTITION_COLUMNS = ("year", "month", "day")


@dataclass(frozen=True)
class Feed:
    """A time series that is fetched per area and UTC day.

    Attributes:
        name: Name of the feed in responses, and of its landing folder.
        description: The provider's title for the feed, as shown in the catalog.
        job: The scheduled job that fetches the feed.
        measures: Value columns, in schema order.
        labels: The provider's header for each measure, or None to map values by position.
        day_offset: Days from a run's logical date to the day that it fetches.
        required_measures: Measures that must be non-null for a rebuild to proceed.
    """

    name: str
    description: str
    job: str
    measures: tuple[str, ...]
    labels: tuple[str, ...] | None
    day_offset: int = 0
    required_measures: tuple[str, ...] = ()

    @property
    def is_forecast(self) -> bool:
        """Whether the feed covers a day after its logical date."""
        return self.day_offset > 0

    @property
    def required(self) -> tuple[str, ...]:
        """The columns covered by a not-null rule."""
        return ("ts", "country_code", *self.required_measures)

    @property
    def staged_columns(self) -> tuple[str, ...]:
        """The columns of the feed's staging table."""
        return ("country_code", "ts", *self.measures)

    @property
    def file_schema(self) -> StructType:
        """The declared schema of a landing file."""
        return StructType(
            [
                StructField("ts", TimestampNTZType()),
                StructField("country_code", StringType()),
                *(StructField(measure, DoubleType()) for measure in self.measures),
            ]
        )

    @property
    def landed_schema(self) -> StructType:
        """The file schema followed by the logical date partition columns from the path."""
        partition_fields = [
            StructField(column, IntegerType()) for column in DATE_PARTITION_COLUMNS
        ]
        return StructType([*self.file_schema, *partition_fields])

    def through(self, last_measure: str) -> Feed:
        """Return a copy of the feed without the measures after `last_measure`, for column pruning.

        Deduplication breaks ties in column order, so dropping trailing measures does not change
        the current values of the remaining ones.
        """
        count = self.measures.index(last_measure) + 1
        labels = self.labels and self.labels[:count]
        return replace(self, measures=self.measures[:count], labels=labels)


ACTUAL_LOAD = Feed(
    name="actual_load",
    description="Actual Total Load",
    job="actual_load",
    measures=("actual_load",),
    labels=("Actual Load",),
    required_measures=("actual_load",),
)

LOAD_FORECAST = Feed(
    name="load_forecast",
    description="Day-Ahead Total Load Forecast",
    job="forecasts",
    measures=("forecasted_load",),
    labels=("Forecasted Load",),
    day_offset=1,
)

WIND_SOLAR_FORECAST = Feed(
    name="wind_solar_forecast",
    description="Day-ahead Generation Forecasts for Wind and Solar",
    job="forecasts",
    measures=("solar", "wind_offshore", "wind_onshore"),
    labels=("Solar", "Wind Offshore", "Wind Onshore"),
    day_offset=1,
)

# Legacy landing folders have the offshore and onshore wind columns swapped. Ingesting with this
# variant keeps such a folder consistent until it has been repaired.
WIND_SOLAR_SWAPPED = replace(
    WIND_SOLAR_FORECAST, labels=("Solar", "Wind Onshore", "Wind Offshore")
)

GENERATION = Feed(
    name="generation",
    description="Installed Generation Capacity Aggregated",
    job="generation",
    # Target names for the provider's generation columns, in source column order.
    measures=(
        "biomass_actual_aggregated",
        "fossil_brown_coal_lignite_actual_aggregated",
        "fossil_gas_actual_aggregated",
        "fossil_hard_coal_actual_aggregated",
        "fossil_oil_actual_aggregated",
        "geothermal_actual_aggregated",
        "hydro_pumped_storage_actual_aggregated",
        "hydro_pumped_storage_actual_consumption",
        "hydro_run_of_river_and_poundage_actual_aggregated",
        "hydro_water_reservoir_actual_aggregated",
        "nuclear_actual_aggregated",
        "other_actual_aggregated",
        "other_renewable_actual_aggregated",
        "solar_actual_aggregated",
        "solar_actual_consumption",
        "waste_actual_aggregated",
        "wind_offshore_actual_aggregated",
        "wind_onshore_actual_aggregated",
        "wind_onshore_actual_consumption",
    ),
    labels=None,
)

ONSHORE_OUTPUT = "wind_onshore_actual_aggregated"
OUTPUT_MEASURES = tuple(
    name for name in GENERATION.measures if name.endswith("_aggregated")
)
CONSUMPTION_MEASURES = tuple(
    name for name in GENERATION.measures if name.endswith("_consumption")
)

FEEDS = (ACTUAL_LOAD, LOAD_FORECAST, WIND_SOLAR_FORECAST, GENERATION)
FORECAST_FEEDS = (LOAD_FORECAST, WIND_SOLAR_FORECAST)


def with_wind_columns_swapped(feeds: tuple[Feed, ...]) -> tuple[Feed, ...]:
    """Return the feeds with the wind and solar forecast replaced by its swapped-column variant."""
    return tuple(
        WIND_SOLAR_SWAPPED if feed == WIND_SOLAR_FORECAST else feed for feed in feeds
    )
