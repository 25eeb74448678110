"""Test the reusable operators against brute-force reference implementations."""

from __future__ import annotations

import random
import statistics
from datetime import UTC, datetime, timedelta, timezone
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridhouse.functions import time
from gridhouse.functions.time import DAY, HOUR, MICROSECOND
from gridhouse.operators.components import connected_components
from gridhouse.operators.correlation import lagged_correlations
from gridhouse.operators.lookback import as_of_join, with_rolling_stats
from gridhouse.operators.neighbours import assign_cells, nearest_neighbours
from gridhouse.operators.quantiles import Medians, descending_rank_ranges
from gridhouse.operators.regression import fit_least_squares
from gridhouse.operators.runs import RunDetector
from gridhouse.session import create_literal_df
from tests.samples import parse_ts, readings


def make_irregular_series(seed, length=400):
    """Generate rows for one area with intervals at, just below and just above common thresholds."""
    rng = random.Random(seed)
    ts = parse_ts("2024-03-28")
    value = 0
    intervals = [MICROSECOND, HOUR / 2, HOUR - MICROSECOND, HOUR] * 12 + [
        HOUR + MICROSECOND,
        DAY,
    ]
    rows = []
    for _ in range(length):
        ts += rng.choice(intervals)
        value = rng.randrange(-3, 4) if rng.random() < 0.1 else value
        rows.append(("DE", ts, value))
    return rows


def test_time_functions_ignore_dst_and_floor_pre_epoch_timestamps(spark):
    ts_strings = [
        "2024-03-31 02:30",
        "2024-10-27 02:30",
        "1969-12-31 23:59:59.5",
        "1678-01-01 00:00:01",
    ]
    df = readings(
        spark, [("DE", parse_ts(ts_string), 0) for ts_string in ts_strings]
    ).select(
        "ts",
        time.hour_start(),
        time.from_ticks(time.to_ticks("ts", HOUR), HOUR),
        time.to_ticks("ts", MICROSECOND),
    )
    for ts, hour_start, from_ticks, micros in df.collect():
        assert hour_start == from_ticks == ts.replace(minute=0, second=0, microsecond=0)
        assert micros == (ts - datetime.min) // MICROSECOND


def test_timezone_aware_instant_is_converted_to_utc(spark):
    aware_ts = (
        parse_ts("2024-03-31 02:30")
        .replace(tzinfo=UTC)
        .astimezone(timezone(timedelta(hours=5)))
    )
    assert spark.range(1).select(time.instant(aware_ts)).first()[0] == parse_ts(
        "2024-03-31 02:30"
    )


@pytest.mark.parametrize("span", [HOUR, 7 * HOUR, DAY])
def test_rolling_stats(spark, span):
    rows = make_irregular_series(1)
    result = with_rolling_stats(
        readings(spark, rows), ["country_code"], "actual_load", span
    ).collect()
    assert len(result) == len(rows)
    for _, ts, _, *stats in result:
        window = [value for _, other_ts, value in rows if ts - span < other_ts <= ts]
        assert stats == pytest.approx(
            [len(window), np.mean(window), min(window), max(window)]
        )


def test_as_of_join(spark):
    left = make_irregular_series(2)
    right = make_irregular_series(3)
    right_df = readings(spark, right).withColumnRenamed("actual_load", "other")
    result = as_of_join(
        readings(spark, left), right_df, ["country_code"], HOUR, "other_ts"
    ).collect()
    assert len(result) == len(left)
    for row in result:
        candidates = [
            (ts, value) for _, ts, value in right if row.ts - HOUR < ts <= row.ts
        ]
        assert (row.other_ts, row.other) == max(candidates, default=(None, None))


@pytest.mark.parametrize("max_gap", [HOUR, None])
def test_run_detection(spark, max_gap):
    rows = make_irregular_series(4, length=800)
    rows += [("DE", rows[-1][1] + hour * HOUR, 9) for hour in range(1, 100)]
    runs = [[rows[0]]]
    for prev_row, row in pairwise(rows):
        if row[2] != prev_row[2] or (max_gap and row[1] - prev_row[1] > max_gap):
            runs.append([])
        runs[-1].append(row)
    next_run_starts = [run[0][1] for run in runs[1:]] + [None]
    expected = [
        ("DE", run[0][2], run[0][1], run[-1][1], len(run), next_ts)
        for run, next_ts in zip(runs, next_run_starts, strict=True)
    ]
    runs_df = RunDetector(("country_code",), "actual_load", max_gap).find(
        readings(spark, rows)
    )
    assert runs_df.orderBy("first_ts").collect() == expected


@pytest.mark.parametrize("small_group_rows", [10, 10**6], ids=["bracketed", "sorted"])
def test_medians_are_exact_for_small_and_large_groups(spark, small_group_rows):
    rng = random.Random(5)
    groups = {
        "single": [4.0],
        "even": [1.0, 2.0, 2.0, 8.0, 9.0, 30.0],
        "large": [rng.expovariate(1) for _ in range(60_001)],
        "two_levels": [0.0, 10.0] * 25_000,
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = create_literal_df(
        spark, [*rows, ("even", None), ("void", None)], "name string, x double"
    )
    medians_df = Medians(df, ["name"], small_group_rows).of(df, F.col("x"), "median")
    assert dict(medians_df.collect()) == {
        name: statistics.median(groups[name]) for name in groups
    }


def test_descending_rank_ranges(spark):
    rng = random.Random(6)
    rows = [("hot", rng.randrange(500)) for _ in range(3000)] + [
        ("cold", 1),
        ("cold", 1),
    ]
    ranks_df = descending_rank_ranges(
        create_literal_df(spark, rows, "name string, x int"), ["name"], "x"
    )
    result = ranks_df.collect()
    assert len(result) == len(set(rows))
    for name, x, first, last, size in result:
        values = [value for group, value in rows if group == name]
        num_greater = sum(value > x for value in values)
        assert (first, last, size) == (
            num_greater + 1,
            num_greater + values.count(x),
            len(values),
        )


def test_least_squares_ignores_unlabelled_rows_and_all_zero_features(spark):
    rows = [(1, x, 0, 3 - 2 * x + (-1) ** x) for x in range(20)] + [(1, 999, 0, None)]
    df = create_literal_df(spark, rows, "one double, x double, idle double, y double")
    slope, intercept = np.polyfit(*np.array(rows[:-1])[:, [1, 3]].T, deg=1)
    weights = fit_least_squares(df, ["one", "x", "idle"], "y")
    assert weights == pytest.approx({"one": intercept, "x": slope, "idle": 0})


def test_connected_components_on_shuffled_chain_and_star_graph(spark):
    chain = list(range(40))
    random.Random(7).shuffle(chain)
    edges = [*pairwise(chain), *((199, leaf) for leaf in range(100, 130)), (300, 300)]
    roots = connected_components(
        create_literal_df(spark, edges, "a int, b int")
    ).collect()
    assert dict(roots) == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 130), 199], 100
    )


def test_connected_components_retains_only_final_checkpoint(spark, scratch):
    roots_df = connected_components(
        create_literal_df(spark, pairwise(range(9)), "a int, b int")
    )
    assert len(list(scratch.iterdir())) == 1
    assert dict(roots_df.collect()) == dict.fromkeys(range(1, 9), 0)


def test_lagged_correlations_across_blocks_and_gaps(spark):
    rng = np.random.default_rng(8)
    signal = 1e6 + rng.normal(size=1300).cumsum()
    series = {
        "early": dict(enumerate(signal[6:])),
        "late": {
            step: signal[step] + rng.normal()
            for step in range(1300)
            if rng.random() < 0.8
        },
        "flat": dict.fromkeys(range(1300), 0.1),
    }
    rows = [
        (name, *point) for name, points in series.items() for point in points.items()
    ]
    df = create_literal_df(spark, rows, "series string, step bigint, value double")
    result = lagged_correlations(df, (0, 6)).collect()
    assert len(result) == 12
    for leader, follower, lag, count, correlation in result:
        x, y = series[leader], series[follower]
        pairs = np.array([(x[step], y[step + lag]) for step in x if step + lag in y])
        assert count == len(pairs)
        if "flat" in (leader, follower):
            assert correlation is None
        else:
            assert correlation == pytest.approx(np.corrcoef(pairs.T)[0, 1], abs=1e-9)


@pytest.mark.parametrize(
    ("distinct", "copies", "probes", "least_recall"),
    [(600, 300, 5, 0.95), (200, 0, 99, 1), (1, 50, 5, 1), (3, 0, 5, 1), (1, 0, 5, 1)],
)
def test_nearest_neighbours(spark, distinct, copies, probes, least_recall):
    vectors = np.random.default_rng(9).normal(size=(distinct, 4))
    vectors = np.vstack([vectors, np.repeat(vectors[:1], copies, axis=0)])
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    points_df = create_literal_df(
        spark, enumerate(vectors.tolist()), "id int, vector array<double>"
    )
    result = nearest_neighbours(points_df, 3, probes, tile_points=32).collect()

    assert len({(row.id, row.neighbour) for row in result}) == len(result)
    assert len(result) == len(vectors) * min(3, len(vectors) - 1)
    exact_matches = 0
    for point, rank, neighbour, distance in result:
        assert point != neighbour
        assert distance == pytest.approx(distances[point, neighbour])
        exact_matches += distance <= np.sort(distances[point])[rank] + 1e-12
    assert exact_matches >= least_recall * len(result)


def test_oversized_cells_are_split_until_within_size_limit(spark):
    vectors = np.random.default_rng(10).normal(size=(500, 3)).tolist()
    points_df = create_literal_df(
        spark, enumerate(vectors), "id int, vector array<double>"
    )
    assigned_df = assign_cells(
        points_df.withColumn("searches", F.lit(False)), 1, cell_points=40, fan_out=4
    )
    cell_sizes = [row["count"] for row in assigned_df.groupBy("cell").count().collect()]
    assert sum(cell_sizes) == 500 and max(cell_sizes) <= 40
