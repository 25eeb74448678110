"""Repair landed wind forecasts whose offshore and onshore columns are swapped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridhouse.feeds import GENERATION, ONSHORE_OUTPUT, WIND_SOLAR_FORECAST
from gridhouse.functions.measures import or_zero
from gridhouse.operators.current import current_rows, join_current_rows
from gridhouse.sources.landing import Landing, source_view
from gridhouse.sources.warehouse import Warehouse

WIND_SWAP_TABLE = "wind_label_verdicts"


def wind_label_verdicts(forecasts_df: DataFrame, generation_df: DataFrame) -> DataFrame:
    """Flag areas where actual onshore output is closer to the offshore than the onshore forecast.

    Both inputs must be current rows. Areas with no timestamp common to both feeds are omitted.
    """

    def sum_absolute_error(forecast_col: str) -> Column:
        return F.sum(F.abs(or_zero(forecast_col) - F.col(ONSHORE_OUTPUT)))

    return (
        join_current_rows(
            forecasts_df, generation_df.filter(F.col(ONSHORE_OUTPUT).isNotNull())
        )
        .groupBy("country_code")
        .agg(
            F.count("*").alias("pairs"),
            sum_absolute_error("wind_offshore").alias("offshore_error"),
            sum_absolute_error("wind_onshore").alias("onshore_error"),
        )
        .withColumn("exchanged", F.col("offshore_error") < F.col("onshore_error"))
    )


def repair_wind_labels(
    forecasts_df: DataFrame,
    generation_df: DataFrame,
    warehouse: Warehouse,
    target: Landing,
) -> None:
    """Save swap detection results per area and write repaired forecasts to a new landing zone.

    Rows whose wind values were swapped back are flagged `repaired`. The input is not modified, so
    the job is idempotent: reruns never swap a row twice.

    Args:
        forecasts_df: Landed wind and solar forecasts. Must not be read from `target`.
        generation_df: Landed generation, used as the reference for detecting swaps.
        warehouse: The warehouse that stores the `wind_label_verdicts` table.
        target: The landing zone that receives all rows under their original logical dates.
    """
    swaps_df = wind_label_verdicts(
        current_rows(
            source_view(forecasts_df, WIND_SOLAR_FORECAST), WIND_SOLAR_FORECAST
        ),
        current_rows(source_view(generation_df, GENERATION), GENERATION),
    )
    swap_flags_df = warehouse.store(WIND_SWAP_TABLE, swaps_df).select(
        "country_code", "exchanged"
    )
    is_swapped = F.coalesce("exchanged", F.lit(False))
    offshore = F.col("wind_offshore")
    onshore = F.col("wind_onshore")
    repaired_df = forecasts_df.join(swap_flags_df, "country_code", "left").withColumns(
        {
            "wind_offshore": F.when(is_swapped, onshore).otherwise(offshore),
            "wind_onshore": F.when(is_swapped, offshore).otherwise(onshore),
            "repaired": is_swapped,
        }
    )
    columns = [*forecasts_df.drop("repaired").columns, "repaired"]
    target.overwrite_dates(WIND_SOLAR_FORECAST, repaired_df.select(*columns))
