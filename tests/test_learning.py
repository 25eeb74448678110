"""Tests for ML algorithms against brute-force references, and for models on holdout data."""

from __future__ import annotations

import math
from collections import defaultdict
from functools import cache
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridhouse import Dataset
from gridhouse.feeds import (
    GENERATION,
    LOAD_FORECAST,
    ONSHORE_OUTPUT,
    WIND_SOLAR_FORECAST,
)
from gridhouse.functions.time import DAY, HOUR, instant
from gridhouse.learning import (
    day_ahead,
    forecast_errors,
    queries,
    series,
    shapes,
    wind_fill,
)
from gridhouse.learning.queries import CUTOFF
from gridhouse.operators.current import hourly_load
from gridhouse.session import create_literal_df
from tests.compare import assert_same_rows
from tests.samples import parse_ts, readings


@pytest.fixture(scope="module")
def odd_hours(spark, odd_dir):
    return group_hours_by_area(Dataset(spark, odd_dir))


def group_hours_by_area(data):
    loads_by_area = defaultdict(dict)
    for row in hourly_load(data.readings()).orderBy("hour_start").collect():
        loads_by_area[row.country_code][row.hour_start] = row.hourly_load
    return loads_by_area


def get_daily_load_profiles(data):
    daily_loads = defaultdict(list)
    for code, hourly_loads in group_hours_by_area(data).items():
        for ts, load in hourly_loads.items():
            daily_loads[code, ts.date()].append(load)
    return {
        area_day: np.array(loads) / fmean(loads)
        for area_day, loads in daily_loads.items()
        if len(loads) == 24 and 0 < max(loads) <= 3 * min(loads)
    }


def triple_column_where(df, column, condition):
    return df.withColumn(
        column, F.when(condition, F.col(column) * 3).otherwise(F.col(column))
    )


def test_seasonal_smoothing(spark, odd_dir, odd_hours):
    expected = {}
    for code, loads in odd_hours.items():
        level = next(iter(loads.values()))
        seasonal = defaultdict(float)
        for ts, load in loads.items():
            error = load - level - seasonal[ts.hour]
            level, seasonal[ts.hour] = (
                level + 0.2 * error,
                seasonal[ts.hour] + 0.1 * error,
            )
        for forecast_ts in (max(loads) + step * HOUR for step in range(1, 25)):
            expected[code, forecast_ts] = pytest.approx(
                (level, level + seasonal[forecast_ts.hour])
            )
    result = queries.smooth_load_seasonal(spark, odd_dir).collect()
    assert {row[:2]: row[2:] for row in result} == expected


def test_median_polish(spark, odd_dir, odd_hours):
    expected = {}
    for code, loads in odd_hours.items():
        hour_effects = {ts.hour: 0 for ts in loads}
        for _ in range(5):
            day_levels = {
                day: median(
                    loads[h] - hour_effects[h.hour] for h in loads if h.date() == day
                )
                for day in {ts.date() for ts in loads}
            }
            hour_effects = {
                hour: median(
                    loads[h] - day_levels[h.date()] for h in loads if h.hour == hour
                )
                for hour in hour_effects
            }
        for ts, load in loads.items():
            day_level = day_levels[ts.date()]
            expected[code, ts] = pytest.approx(
                (load, day_level, day_level + hour_effects[ts.hour])
            )
    result = queries.decompose_load(spark, odd_dir).collect()
    assert {row[:2]: row[2:] for row in result} == expected


@pytest.mark.parametrize(
    "levels",
    [
        [5],
        [100] * 6 + [900] * 7,
        [100] * 7 + [900] * 7,
        [100] * 20 + [160] * 4 + [40] * 17,
    ],
    ids=len,
)
def test_level_shift_detection_finds_optimal_segmentation(spark, levels):
    values = [level + day % 3 for day, level in enumerate(levels)]
    rows = [
        ("DE", parse_ts("2024-01-01") + 2 * day * DAY + hour * HOUR, reading)
        for day, value in enumerate(values)
        for hour, reading in enumerate((value - 1, value + 1, 10 * value, 0))
    ]

    def cost(segment_values):
        return np.var(segment_values) * len(segment_values) + 0.1 * median(values) ** 2

    @cache
    def min_cost(start):
        splits = range(start + 7, len(values) - 6)
        return min(
            [
                cost(values[start:]),
                *(cost(values[start:n]) + min_cost(n) for n in splits),
            ]
        )

    start, total_cost = 0, 0
    for segment in (
        series.detect_level_shifts(readings(spark, rows)).orderBy("first_day").collect()
    ):
        segment_values = values[start : start + segment.day_count]
        assert segment.first_day == (parse_ts("2024-01-01") + 2 * start * DAY).date()
        assert (
            segment.last_day == segment.first_day + 2 * (len(segment_values) - 1) * DAY
        )
        assert segment.mean_level == pytest.approx(fmean(segment_values))
        assert len(segment_values) >= min(7, len(values))
        start, total_cost = start + len(segment_values), total_cost + cost(
            segment_values
        )
    assert start == len(values)
    assert total_cost == pytest.approx(min_cost(0))


@pytest.mark.parametrize("dataset", ["odd_dir", "medium_dir"])
def test_similar_days_are_approximate_nearest_neighbors(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    profiles = get_daily_load_profiles(Dataset(spark, data_dir))
    matrix = np.array(list(profiles.values()))
    result = queries.similar_load_days(spark, data_dir).collect()
    assert len(result) == 3 * len(profiles)
    num_within_tolerance = 0
    for code, day, rank, *neighbor, distance in result:
        assert distance == pytest.approx(
            math.dist(profiles[code, day], profiles[tuple(neighbor)])
        )
        exact_distance = np.sort(np.linalg.norm(matrix - profiles[code, day], axis=1))[
            rank
        ]
        num_within_tolerance += distance <= 1.25 * exact_distance + 1e-6
    assert num_within_tolerance >= 0.98 * len(result)


def test_shape_clusters_are_compact_and_assignments_match_fit(
    spark, medium_dir, warehouse
):
    data = Dataset(spark, medium_dir)
    profiles = get_daily_load_profiles(data)
    shapes_df = shapes.compute_daily_shapes(data.readings())
    result = shapes.fit_typical_shapes(shapes_df, warehouse).collect()
    matrix = np.array([profiles[row[:2]] for row in result])
    labels = np.array([row.cluster_no for row in result])
    centroids = np.array([matrix[labels == label].mean(axis=0) for label in range(6)])
    distances = np.linalg.norm(matrix - centroids[labels], axis=1)
    assert len(result) == len(profiles)
    assert [row.distance for row in result] == pytest.approx(distances)
    assert (distances**2).sum() <= 0.2 * ((matrix - matrix.mean(axis=0)) ** 2).sum()
    assignments = {
        row[:3] for row in shapes.assign_typical_shapes(shapes_df, warehouse).collect()
    }
    assert len(assignments & {row[:3] for row in result}) >= 0.98 * len(result)


@pytest.mark.parametrize("kinds", [1, 6])
def test_each_rare_shape_gets_its_own_cluster(spark, warehouse, kinds):
    rows = [
        (
            "DE",
            parse_ts("2024-01-01") + day * DAY + hour * HOUR,
            100 + (0.1**day if hour == day else 0),
        )
        for day in range(60)
        for hour in range(24)
        if day < kinds - 1 or day >= 24
    ]
    result_df = shapes.fit_typical_shapes(
        shapes.compute_daily_shapes(readings(spark, rows)), warehouse
    )
    assert {row.cluster_no for row in result_df.collect()} == set(range(kinds))


def test_empty_clusters_are_reseeded(spark):
    rows = [
        ("DE", (parse_ts("2024-01-01") + n * DAY).date(), [n % 4] * 24, 5)
        for n in range(12)
    ]
    single_cluster_df = create_literal_df(
        spark,
        rows,
        "country_code string, utc_day date, shape array<double>, cluster_no int",
    )
    assignments = shapes.reseed_empty_clusters(single_cluster_df, clusters=6).collect()
    assert len({row.cluster_no for row in assignments}) == 4
    assert len({(row.cluster_no, row["shape"][0]) for row in assignments}) == 4


def test_day_ahead_model_beats_naive_baseline_without_leakage(
    spark, medium_dir, warehouse
):
    data = Dataset(spark, medium_dir)
    lookups = (data.table("countries"), data.table("holiday_lines"))
    perturbed_from = CUTOFF + 3 * DAY

    def backtest(loads_df, name):
        history = day_ahead.build_load_history(loads_df, *lookups)
        result = day_ahead.DayAheadModel(warehouse, name).backtest(history, CUTOFF)
        unaffected_df = result.predictions.filter(
            F.col("hour_start") < instant(perturbed_from + DAY)
        )
        return result.scores.first(), unaffected_df.drop("hourly_load")

    scores, predictions_df = backtest(data.readings(), "honest")
    perturbed_df = triple_column_where(
        data.readings(), "actual_load", F.col("ts") >= instant(perturbed_from)
    )
    assert scores.scored_rows > 3000
    assert scores.model_mae < 0.75 * scores.baseline_mae
    assert_same_rows(backtest(perturbed_df, "changed")[1], predictions_df)


def backtest_with_leakage_check(model_class, data, warehouse, *outcome_columns):
    """Assert that post-cutoff actuals don't leak into predictions and return the model's scores."""
    actuals_df = data.readings()
    forecasts_df = data.readings(LOAD_FORECAST)
    perturbed_df = triple_column_where(
        actuals_df, "actual_load", F.col("ts") >= instant(CUTOFF)
    )
    original_run = model_class(warehouse, "honest").backtest(
        actuals_df, forecasts_df, CUTOFF
    )
    perturbed_run = model_class(warehouse, "changed").backtest(
        perturbed_df, forecasts_df, CUTOFF
    )
    assert_same_rows(
        *(
            run.predictions.drop(*outcome_columns)
            for run in (perturbed_run, original_run)
        )
    )
    return original_run.scores.first()


def test_prediction_intervals_meet_coverage_and_width_targets(
    spark, medium_dir, warehouse
):
    data = Dataset(spark, medium_dir)
    scores = backtest_with_leakage_check(
        forecast_errors.ForecastIntervals, data, warehouse, "actual_load"
    )
    pairs_df = forecast_errors.build_training_pairs(
        data.readings(), data.readings(LOAD_FORECAST), CUTOFF
    )
    ratio = F.try_divide("actual_load", "forecasted_load")
    p10, p90 = pairs_df.agg(F.percentile(ratio, [0.1, 0.9])).first()[0]
    assert 0.7 <= scores.coverage <= 0.9
    assert scores.mean_relative_width <= 1.25 * (p90 - p10)


def test_prediction_intervals_cover_actuals_at_five_times_forecast(spark, warehouse):
    timestamps = [CUTOFF + hour * HOUR for hour in range(-420, 168)]
    actuals_df = readings(
        spark, [("DE", ts, 490 + n % 21) for n, ts in enumerate(timestamps)]
    )
    forecasts_df = readings(
        spark, [("DE", ts, 100) for ts in timestamps], LOAD_FORECAST
    )
    scores_df = (
        forecast_errors.ForecastIntervals(warehouse)
        .backtest(actuals_df, forecasts_df, CUTOFF)
        .scores
    )
    assert scores_df.first()[1:] == pytest.approx((0.8, 0.16), abs=0.1)


def test_bias_correction_recovers_linear_coefficients_and_ignores_outliers(
    spark, warehouse
):
    rows = [
        ("DE", CUTOFF - n * HOUR, 10 + 1.5 * (100 + n), 100 + n) for n in range(1, 25)
    ]
    rows += [("DE", CUTOFF - 25 * HOUR, 1_000, 100), ("FR", CUTOFF - HOUR, 120, 100)]
    schema = "country_code string, ts timestamp_ntz, actual_load double, forecasted_load double"
    model = forecast_errors.BiasCorrection(warehouse)
    model.fit(create_literal_df(spark, rows, schema))
    test_df = readings(
        spark, [(code, CUTOFF, 200) for code in ("DE", "FI", "FR")], LOAD_FORECAST
    )
    assert [
        row[3:] for row in model.predict(test_df).orderBy("country_code").collect()
    ] == [
        pytest.approx((24, 1.5, 10, 310)),
        (0, 1, 0, 200),
        (1, 1, 0, 200),
    ]


def test_miss_risk_model_beats_base_rate(spark, medium_dir, warehouse):
    data = Dataset(spark, medium_dir)
    scores = backtest_with_leakage_check(
        forecast_errors.MissRisk, data, warehouse, "actual_load", "missed"
    )
    assert scores.model_brier < 0.95 * scores.baseline_brier


def test_wind_imputation_beats_mean_baseline_without_leakage(
    spark, medium_dir, warehouse
):
    data = Dataset(spark, medium_dir)
    is_holdout = wind_fill.simulated_outage_holdout()
    generation_df = data.current(GENERATION)
    forecasts_df = data.current(WIND_SOLAR_FORECAST)
    perturbed_df = triple_column_where(generation_df, ONSHORE_OUTPUT, is_holdout)
    original_run = wind_fill.impute_onshore_wind(
        generation_df, forecasts_df, warehouse, is_holdout, "honest"
    )
    perturbed_run = wind_fill.impute_onshore_wind(
        perturbed_df, forecasts_df, warehouse, is_holdout, "changed"
    )
    scores = original_run.scores.first()
    assert scores.model_mae < 0.4 * scores.baseline_mae
    assert_same_rows(
        *(run.predictions.drop("hidden_value") for run in (perturbed_run, original_run))
    )


@pytest.mark.parametrize(
    ("query", "is_sound"),
    [
        (queries.day_ahead_load_model, "abs(predicted_load) < 1e9"),
        (
            queries.load_forecast_intervals,
            "lower_load <= upper_load AND upper_load < 1e9",
        ),
        (queries.forecast_miss_risk, "risk BETWEEN 0 AND 1"),
    ],
)
@pytest.mark.parametrize(
    "cutoff", [CUTOFF, parse_ts("1600-01-01")], ids=["odd", "no_history"]
)
def test_predictions_are_finite(spark, odd_dir, query, is_sound, cutoff):
    validity_df = query(spark, odd_dir, cutoff).selectExpr(is_sound).distinct()
    assert validity_df.collect() == [(True,)]


def test_imputed_values_are_finite(spark, odd_dir):
    imputed_df = queries.impute_wind_generation(spark, odd_dir)
    assert imputed_df.selectExpr(
        "filled_value BETWEEN 0 AND 1e9"
    ).distinct().collect() == [(True,)]
