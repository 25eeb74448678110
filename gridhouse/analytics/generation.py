"""Generation reports: mix, emissions, balance, storage, low wind/solar periods, wind correlation."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridhouse.analytics.places import join_countries
from gridhouse.feeds import (
    CONSUMPTION_MEASURES,
    GENERATION,
    ONSHORE_OUTPUT,
    OUTPUT_MEASURES,
)
from gridhouse.functions.measures import (
    any_not_null,
    or_zero,
    aggregate_per_measure,
    sum_measures,
    sum_measures_or_null,
)
from gridhouse.functions.time import (
    HOUR,
    hour_start,
    interval,
    month_start,
    to_ticks,
    utc_day,
)
from gridhouse.operators.correlation import lagged_correlations
from gridhouse.operators.current import READING_KEY, group_by_area_day
from gridhouse.operators.lookback import with_lagged_values
from gridhouse.operators.runs import RunDetector

WIND_SOLAR_MEASURES = (
    "solar_actual_aggregated",
    "wind_offshore_actual_aggregated",
    ONSHORE_OUTPUT,
)


def compute_monthly_mix(
    generation: DataFrame, production_types: DataFrame
) -> DataFrame:
    """Compute each production type's output, share and rank per area and UTC month."""
    month_window = Window.partitionBy("country_code", "month_start")
    rank_window = month_window.orderBy(F.desc("total_output"), "column_no")
    summaries = aggregate_per_measure(
        GENERATION.measures, readings=F.count, total_output=F.sum
    )
    return (
        generation.groupBy("country_code", month_start().alias("month_start"))
        .agg(summaries.alias("summaries"))
        .select("country_code", "month_start", F.inline("summaries"))
        .filter(F.col("readings") > 0)
        .join(production_types.filter("is_output"), "measure_name")
        .select(
            "country_code",
            "month_start",
            "measure_name",
            "readings",
            (F.col("total_output") / F.col("readings")).alias("mean_output"),
            "total_output",
            F.try_divide(
                "total_output", F.sum("total_output").over(month_window)
            ).alias("share"),
            F.row_number().over(rank_window).alias("mix_rank"),
        )
    )


def renewable_share_and_carbon(
    generation: DataFrame, production_types: DataFrame
) -> DataFrame:
    """Compute the renewable share and output-weighted mean emission factor per area and UTC day.

    Only positive values count as output. `rated_share` is the fraction of output with a known
    emission factor, which indicates how reliable `carbon_intensity` is.
    """
    summaries = aggregate_per_measure(
        GENERATION.measures, positive=lambda x: F.sum(F.when(x > 0, x))
    )
    output = F.when(F.col("is_output"), F.col("positive"))
    renewable_output = F.sum(F.when(F.col("is_renewable"), output))
    output_with_factor = F.sum(F.when(F.col("co2_factor").isNotNull(), output))
    return (
        group_by_area_day(generation)
        .agg(F.count("*").alias("instants"), summaries.alias("summaries"))
        .select("country_code", "utc_day", "instants", F.inline("summaries"))
        .join(production_types, "measure_name", "left")
        .groupBy("country_code", "utc_day", "instants")
        .agg(
            (or_zero(renewable_output) / F.sum(output)).alias("renewable_share"),
            (or_zero(output_with_factor) / F.sum(output)).alias("rated_share"),
            (F.sum(output * F.col("co2_factor")) / output_with_factor).alias(
                "carbon_intensity"
            ),
        )
    )


def marginal_emissions(generation: DataFrame, production_types: DataFrame) -> DataFrame:
    """Estimate the change in emissions per unit change in output, by area and UTC month.

    Fits a least-squares slope through the origin to the deltas between rows exactly an hour apart.
    Only output measures with a known emission factor and a value in both rows are used. A pair is
    excluded as an outlier unless both totals are positive and within a factor of two of each other.
    """
    is_measure = F.col("measure_name").isin(*GENERATION.measures)
    output_types = production_types.filter(F.col("is_output") & is_measure)
    known_factors = dict(
        output_types.select("measure_name", "co2_factor").dropna().collect()
    )
    factors = {
        name: known_factors[name]
        for name in GENERATION.measures
        if name in known_factors
    }

    def sum_non_null_pairs(
        term_fn: Callable[[Column, Column, float], Column],
    ) -> Column:
        pairs = (
            (F.col("earlier")[name], F.col(name), factor)
            for name, factor in factors.items()
        )
        terms = (
            F.when((x + y).isNotNull(), term_fn(x, y, factor)).otherwise(0)
            for x, y, factor in pairs
        )
        return sum(terms, F.lit(0.0))

    sums = {
        "before": sum_non_null_pairs(lambda before, after, factor: before),
        "after": sum_non_null_pairs(lambda before, after, factor: after),
        "output": sum_non_null_pairs(lambda before, after, factor: after - before),
        "emissions": sum_non_null_pairs(
            lambda before, after, factor: (after - before) * factor
        ),
    }
    before, after, output_delta, emissions_delta = map(F.col, sums)
    slope = F.try_divide(
        F.sum(output_delta * emissions_delta), F.sum(output_delta * output_delta)
    )
    return (
        with_lagged_values(generation, ["country_code"], list(factors), HOUR)
        .withColumns(sums)
        .filter((before > 0) & (before <= 2 * after) & (after <= 2 * before))
        .groupBy("country_code", month_start().alias("month_start"))
        .agg(F.count("*").alias("pairs"), slope.alias("marginal_factor"))
    )


def compute_supply_demand_balance(load: DataFrame, generation: DataFrame) -> DataFrame:
    """Compute net generation minus load, and count unmatched timestamps, per area and UTC day.

    A negative balance is a deficit, and implies imports.
    """
    net = (sum_measures(OUTPUT_MEASURES) - sum_measures(CONSUMPTION_MEASURES)).alias(
        "net"
    )
    supply = generation.filter(any_not_null(GENERATION.measures)).select(
        *READING_KEY, net
    )
    demand = load.filter(F.col("actual_load").isNotNull())
    balance = F.col("net") - F.col("actual_load")
    return (
        demand.join(supply, READING_KEY, "full")
        .groupBy("country_code", utc_day().alias("utc_day"))
        .agg(
            F.count(balance).alias("matched"),
            F.count_if(F.col("net").isNull()).alias("load_only"),
            F.count_if(F.col("actual_load").isNull()).alias("generation_only"),
            F.count_if(balance < 0).alias("deficit_instants"),
            F.avg(balance).alias("mean_balance"),
            F.min(balance).alias("min_balance"),
        )
    )


def pumped_storage_phases(generation: DataFrame) -> DataFrame:
    """Find contiguous periods of net pumping or net generation for each area's pumped storage."""
    output = F.col("hydro_pumped_storage_actual_aggregated")
    net = output - F.col("hydro_pumped_storage_actual_consumption")
    phase = F.when(net > 0, "generating").when(net < 0, "pumping").otherwise("idle")
    storage_readings = generation.filter(net.isNotNull()).select(
        *READING_KEY, phase.alias("phase"), F.abs(net).alias("power")
    )
    phase_detector = RunDetector(
        keys=("country_code",),
        state="phase",
        max_gap=HOUR,
        summaries={"total_power": (F.sum, "power"), "peak_power": (F.max, "power")},
    )
    return (
        phase_detector.find(storage_readings)
        .filter(F.col("phase") != "idle")
        .select(
            "country_code",
            "first_ts",
            "last_ts",
            "phase",
            F.col("row_count").alias("readings"),
            (F.col("total_power") / F.col("row_count")).alias("mean_power"),
            "peak_power",
        )
    )


def find_low_wind_solar_periods(
    load: DataFrame,
    generation: DataFrame,
    load_multiple: float = 10,
    min_hours: int = 12,
) -> DataFrame:
    """Find periods of at least `min_hours` where load exceeds a multiple of wind and solar output.

    Each hour is evaluated on timestamps present in both feeds; an hour with none ends the period.
    """
    wind_solar = generation.select(
        *READING_KEY, sum_measures_or_null(*WIND_SOLAR_MEASURES).alias("green")
    )
    low_output_hours = (
        load.join(wind_solar, READING_KEY)
        .dropna(subset=["actual_load", "green"])
        .groupBy("country_code", hour_start().alias("hour_start"))
        .agg(F.sum("actual_load").alias("load"), F.sum("green").alias("green"))
        .filter((F.col("load") > 0) & (F.col("load") > load_multiple * F.col("green")))
    )
    # Gaps and islands: the hour index minus the row number is constant across consecutive hours.
    row_number = F.row_number().over(
        Window.partitionBy("country_code").orderBy("hour_start")
    )
    return (
        low_output_hours.withColumn("spell", to_ticks("hour_start", HOUR) - row_number)
        .groupBy("country_code", "spell")
        .agg(
            F.min("hour_start").alias("spell_start"),
            (F.max("hour_start") + interval(HOUR)).alias("spell_end"),
            F.count("*").alias("spell_hours"),
            (F.sum("green") / F.sum("load")).alias("green_share"),
        )
        .filter(F.col("spell_hours") >= min_hours)
        .drop("spell")
    )


def wind_correlation(
    generation: DataFrame,
    countries: DataFrame,
    lag_hours: Sequence[int] = (0, 6, 12, 24),
    min_hours: int = 24,
) -> DataFrame:
    """Compute lagged correlations of hourly onshore wind output between pairs of countries."""
    hourly_by_area = (
        group_by_area_day(generation, to_ticks("ts", HOUR).alias("step"))
        .agg(F.avg(ONSHORE_OUTPUT).alias("wind"))
        .filter(F.col("wind").isNotNull())
    )
    hourly_by_country = (
        join_countries(hourly_by_area, countries)
        .groupBy(F.col("country").alias("series"), "step")
        .agg(F.sum("wind").alias("value"))
    )
    return (
        lagged_correlations(hourly_by_country, lag_hours)
        .filter(F.col("pairs") >= min_hours)
        .toDF("country_a", "country_b", "lag_hours", "paired_hours", "correlation")
    )
