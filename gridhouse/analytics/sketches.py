"""KLL and HyperLogLog sketches that can be stored and merged later to avoid rescanning history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridhouse.functions.calendar import month_label
from gridhouse.functions.time import month_start
from gridhouse.operators.current import READING_KEY
from gridhouse.operators.frames import SourceViews, report_per_source

# A KLL sketch of this size stays below about 25 kB and has a rank error of about 0.3 percent.
QUANTILE_SKETCH_SIZE = 1024
# A HyperLogLog sketch with 2^14 registers uses at most 16 kB and has an error of about 0.8 percent.
DISTINCT_SKETCH_BITS = 14


def build_monthly_load_sketches(readings: DataFrame) -> DataFrame:
    """Build a KLL quantile sketch and count of load readings per area and UTC month."""
    return readings.groupBy("country_code", month_start().alias("month_start")).agg(
        F.count("*").alias("readings"),
        F.kll_sketch_agg_double("actual_load", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )


def estimate_load_quantiles(
    sketches: DataFrame, percentiles: Sequence[int] = (5, 50, 95, 99)
) -> DataFrame:
    """Estimate load percentiles per area, by month and overall ('all'), from monthly sketches."""
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([pct / 100 for pct in percentiles])
    )
    return (
        sketches.withColumn("period", _explode_rollup_periods("month_start"))
        .groupBy("country_code", "period")
        .agg(
            F.sum("readings").alias("readings"),
            F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .withColumn("levels", F.map_from_arrays(F.lit(list(percentiles)), quantiles))
        .select("*", F.explode("levels").alias("pct", "load_level"))
        .select("country_code", "period", "pct", "readings", "load_level")
    )


def build_daily_key_sketches(views: SourceViews) -> DataFrame:
    """Build an HLL sketch and count of non-null (area, timestamp) keys per feed and import date."""

    def build_feed_sketches(view: DataFrame, _: object) -> DataFrame:
        return (
            view.dropna(subset=READING_KEY)
            .groupBy("import_date")
            .agg(
                F.count("*").alias("row_count"),
                F.hll_sketch_agg(F.xxhash64(*READING_KEY), DISTINCT_SKETCH_BITS).alias(
                    "sketch"
                ),
            )
        )

    return report_per_source(views, build_feed_sketches)


def estimate_distinct_readings(sketches: DataFrame) -> DataFrame:
    """Count rows and estimate distinct readings per feed, by import month and overall ('all')."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches.withColumn("period", _explode_rollup_periods("import_date"))
        .groupBy("source", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.least(estimate, F.sum("row_count")).alias("distinct_keys"),
        )
    )


def _explode_rollup_periods(date_col: str) -> Column:
    return F.explode(F.array(month_label(date_col), F.lit("all")))
