"""Data quality reports on landed data: completeness, late arrivals and profiling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridhouse.feeds import GENERATION, LOAD_FORECAST, WIND_SOLAR_FORECAST, Feed
from gridhouse.functions.measures import any_not_null, or_zero
from gridhouse.functions.time import HOUR, MICROSECOND, units_between, to_ticks, utc_day
from gridhouse.operators.current import READING_KEY
from gridhouse.operators.frames import SourceViews, report_per_source, union_all
from gridhouse.operators.tasks import DAY_KEY, by_day

_SERIES_KEY = ["source", "country_code"]


def _step_counts(steps_df: DataFrame) -> DataFrame:
    """Sum timestamp counts and build a bitmask of the hours covered, per area, day and `step`."""
    return (
        steps_df.groupBy(DAY_KEY, "country_code", "step")
        .agg(
            F.sum("instants").alias("instants"),
            F.bit_or(F.expr("1 << hour(last_ts)")).alias("hours"),
        )
        .withColumnRenamed(DAY_KEY, "utc_day")
    )


def _steps_by_day(instants: DataFrame) -> DataFrame:
    """Compute `_step_counts` with one sort, dropping zero steps to deduplicate timestamps."""
    day_window = Window.partitionBy(DAY_KEY, "country_code").orderBy("ts")
    return _step_counts(
        instants.withColumn(
            "step", units_between(F.lag("ts").over(day_window), "ts", MICROSECOND)
        )
        .filter(~F.col("step").eqNullSafe(0))
        .withColumns({"instants": F.lit(1), "last_ts": F.col("ts")})
    )


def _steps_by_hour(instants: DataFrame) -> DataFrame:
    """Compute `_step_counts` for days that are too large for one task.

    Timestamps are sorted within hourly partitions, so only the hourly step counts are shuffled by
    day. Steps across hour boundaries are derived from each hour's first and last timestamps.
    """
    hour_window = Window.partitionBy("hour", "country_code").orderBy("ts")
    day_window = Window.partitionBy(DAY_KEY, "country_code").orderBy("hour")
    prev_ts = F.max("last_ts").over(
        day_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return _step_counts(
        instants.distinct()
        .withColumn("hour", to_ticks("ts", HOUR))
        .withColumn(
            "step", units_between(F.lag("ts").over(hour_window), "ts", MICROSECOND)
        )
        .groupBy(DAY_KEY, "hour", "country_code", "step")
        .agg(F.count("*").alias("instants"), F.max("ts").alias("last_ts"))
        .withColumn(
            "step", F.coalesce("step", units_between(prev_ts, "last_ts", MICROSECOND))
        )
    )


def _observed_days(views: SourceViews) -> DataFrame:
    """Compute `feed_completeness` metrics for days with data, plus their `usual_steps` count."""

    def count_steps(source_df: DataFrame, feed: Feed) -> DataFrame:
        timestamps_df = (
            source_df.filter(any_not_null(feed.measures)).select(*READING_KEY).dropna()
        )
        return by_day(timestamps_df, _steps_by_day, _steps_by_hour)

    step_counts_df = report_per_source(views, count_steps)
    mode_sort_key = F.when(
        F.col("step").isNotNull(), F.struct(-F.col("instants"), "step")
    )
    return step_counts_df.groupBy("utc_day", *_SERIES_KEY).agg(
        F.sum("instants").alias("instants"),
        F.bit_count(F.bit_or("hours")).alias("hours_covered"),
        F.min_by("step", mode_sort_key).alias("usual_step_micros"),
        F.min_by("instants", mode_sort_key).alias("usual_steps"),
    )


def feed_completeness(views: SourceViews) -> DataFrame:
    """Report the timestamp count, hours covered and modal step per feed, area and UTC day.

    A timestamp counts if any of its rows has a non-null measure. Missing days between an area's
    first and last day are zero-filled. The modal step is the most frequent interval between
    consecutive timestamps of the day; ties resolve to the smallest.
    """
    next_day = F.lead("utc_day").over(
        Window.partitionBy(*_SERIES_KEY).orderBy("utc_day")
    )
    is_observed = F.col("offset") == 0
    return (
        _observed_days(views)
        .withColumn(
            "empty_days", F.coalesce(F.datediff(next_day, "utc_day") - 1, F.lit(0))
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "empty_days")))
        .select(
            *_SERIES_KEY,
            F.date_add("utc_day", "offset").alias("utc_day"),
            F.when(is_observed, F.col("instants")).otherwise(0).alias("instants"),
            F.when(is_observed, F.col("hours_covered"))
            .otherwise(0)
            .alias("hours_covered"),
            F.when(is_observed, F.col("usual_step_micros")).alias("usual_step_micros"),
        )
    )


def interval_changes(views: SourceViews) -> DataFrame:
    """Find the days on which an area's reporting interval changes.

    Averages over readings weight periods with different intervals unequally. A day is considered
    only if a majority of its steps, and at least two, are equal, so a data gap is not mistaken
    for a change and does not mask one.
    """
    series_window = Window.partitionBy(*_SERIES_KEY).orderBy("utc_day")
    mode_count = F.col("usual_steps")
    return (
        _observed_days(views)
        .filter((mode_count >= 2) & (2 * mode_count > F.col("instants") - 1))
        .select(
            "source",
            "country_code",
            F.lag("utc_day").over(series_window).alias("last_old_day"),
            F.col("utc_day").alias("first_new_day"),
            F.lag("usual_step_micros").over(series_window).alias("old_step_micros"),
            F.col("usual_step_micros").alias("new_step_micros"),
        )
        .filter(F.col("old_step_micros") != F.col("new_step_micros"))
    )


def late_arrivals(views: SourceViews) -> DataFrame:
    """Count first arrivals, duplicates and revisions per feed and delay in days.

    Each distinct row of an import is a first arrival if no earlier import has its area and
    timestamp, a duplicate if an earlier import has the same row, and otherwise a revision.
    """
    min_delay = F.get("delays", 0)

    def aggregate_delays(df: DataFrame, feed: Feed) -> DataFrame:
        keys = [*READING_KEY, DAY_KEY]
        delay = F.datediff("import_date", utc_day()) + feed.day_offset
        # The set holds one delay per calendar day, regardless of how many duplicates a row has.
        return (
            df.groupBy(*keys, *feed.measures)
            .agg(F.collect_set(delay).alias("delays"))
            .groupBy(*keys, F.sort_array("delays").alias("delays"))
            .count()
            .withColumn("first_delay", F.min(min_delay).over(Window.partitionBy(*keys)))
        )

    def classify_arrivals(source_df: DataFrame, feed: Feed) -> DataFrame:
        is_first = F.col("delay_days") == F.col("first_delay")
        is_duplicate = F.col("delay_days") > min_delay
        return (
            by_day(
                source_df.dropna(subset=READING_KEY),
                lambda df: aggregate_delays(df, feed),
            )
            .withColumn("delay_days", F.explode("delays"))
            .groupBy("delay_days")
            .agg(
                _count_rows_where(is_first).alias("first_count"),
                _count_rows_where(is_duplicate).alias("copy_count"),
                _count_rows_where(~is_first & ~is_duplicate).alias("revision_count"),
            )
        )

    return report_per_source(views, classify_arrivals)


def column_profile(staged_df: DataFrame, feed: Feed) -> DataFrame:
    """Profile a staged feed per area and measure: null/zero/negative counts, range and mean."""
    value = F.col("value")
    metrics = {
        "row_count": F.count("*"),
        "null_count": F.count("*") - F.count(value),
        "zero_count": F.count_if(value == 0),
        "negative_count": F.count_if(value < 0),
        "min_value": F.min(value),
        "max_value": F.max(value),
        "mean_value": F.avg(value),
    }
    nulls = F.col("null_count")
    total = F.col("row_count")
    presence = (
        F.when(nulls == total, "absent")
        .when(nulls == 0, "complete")
        .otherwise("patchy")
    )
    measure = F.get(F.lit(list(feed.measures)), "position")
    # Explode first: 100+ aggregates in one step generate code too large for the JVM to compile.
    return (
        staged_df.select("country_code", F.posexplode(F.array(*feed.measures)))
        .toDF("country_code", "position", "value")
        .groupBy("country_code", "position")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(
            "country_code",
            measure.alias("measure"),
            *metrics,
            presence.alias("presence"),
        )
    )


def solar_column_offsets(
    forecasts_df: DataFrame, generation_df: DataFrame, max_relative_error: float = 0.5
) -> DataFrame:
    """Find the generation column that best matches the solar forecast in each area.

    Generation columns are mapped by position, so a missing or extra column in a response shifts
    all later ones. Solar output has a distinctive profile, which makes the shift detectable from
    landed rows alone: `column_offset` is its offset from the expected position, and should be 0.
    `relative_error` is the matched column's total absolute error divided by the total forecast,
    which is 1 for an all-null column. Unless it is below `max_relative_error`, no column matches
    and the measure and offset are null. Both inputs must be current rows. Areas without a nonzero
    solar forecast are omitted.
    """
    relative_error = F.col("best.error") / F.col("best.forecast")
    position = F.when(relative_error < max_relative_error, F.col("best.position"))
    expected_position = GENERATION.measures.index("solar_actual_aggregated")
    exploded_measures = F.posexplode(F.array(*GENERATION.measures)).alias(
        "position", "value"
    )
    errors_df = (
        forecasts_df.filter(F.col("solar").isNotNull())
        .join(generation_df, READING_KEY)
        .select("country_code", "solar", exploded_measures)
        .groupBy("country_code", "position")
        .agg(
            F.count("*").alias("pairs"),
            F.sum(F.abs("solar")).alias("forecast"),
            F.sum(F.abs(F.col("solar") - or_zero("value"))).alias("error"),
        )
    )
    return (
        errors_df.filter(F.col("forecast") > 0)
        .groupBy("country_code")
        .agg(F.min(F.struct("error", "position", "pairs", "forecast")).alias("best"))
        .select(
            "country_code",
            "best.pairs",
            F.get(F.lit(list(GENERATION.measures)), position).alias("closest_measure"),
            (position - expected_position).alias("column_offset"),
            relative_error.alias("relative_error"),
        )
    )


def time_only_join_growth(load_df: DataFrame, vre_df: DataFrame) -> DataFrame:
    """Compute per-timestamp row counts and totals for joining staged forecasts on time alone.

    `vre_df` holds the variable renewable energy (wind and solar) forecasts. `by_country_rows` is
    the row count with country in the join key, for comparison. The join is never executed: each
    row would fan out once per row on the other side, so counts and sums are sufficient.
    """
    measures = (*LOAD_FORECAST.measures, *WIND_SOLAR_FORECAST.measures)
    load_rows = F.col("load_rows")
    wind_solar_rows = F.col("wind_solar_rows")
    combined_df = union_all(
        [
            load_df.withColumn("is_load", F.lit(True)),
            vre_df.withColumn("is_load", F.lit(False)),
        ]
    )
    area_totals_df = (
        combined_df.filter(F.col("ts").isNotNull())
        .groupBy(*READING_KEY)
        .agg(
            F.count_if("is_load").alias("load_rows"),
            F.count_if(~F.col("is_load")).alias("wind_solar_rows"),
            *(F.sum(measure).alias(measure) for measure in measures),
        )
    )
    fanout = F.greatest(wind_solar_rows, F.lit(1))
    area_fanout = F.when(F.col("country_code").isNotNull(), fanout).otherwise(1)
    return (
        area_totals_df.groupBy("ts")
        .agg(
            F.sum(load_rows * area_fanout).alias("by_country_rows"),
            *(
                F.sum(name).alias(name)
                for name in ("load_rows", "wind_solar_rows", *measures)
            ),
        )
        .filter(load_rows > 0)
        .select(
            "ts",
            load_rows,
            wind_solar_rows,
            (load_rows * fanout).alias("fact_rows"),
            "by_country_rows",
            (F.col("forecasted_load") * fanout).alias("load_sum"),
            *(
                (F.col(measure) * load_rows).alias(f"{measure}_sum")
                for measure in WIND_SOLAR_FORECAST.measures
            ),
        )
    )


def _count_rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))
