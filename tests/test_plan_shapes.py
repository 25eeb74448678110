"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import pytest

from gridhouse import ACTUAL_LOAD, Dataset
from gridhouse.functions.time import HOUR, SECOND
from gridhouse.named_queries import named_queries
from gridhouse.operators.current import current_readings, hourly_load
from gridhouse.quality.deliveries import feed_completeness
from gridhouse.sources import partitions
from gridhouse.sources.landing import source_view
from gridhouse.sources.responses import extract
from tests.compare import assert_same_rows
from tests.samples import parse_ts, landed, make_landed_row, write_dataset


@pytest.fixture(scope="module")
def no_broadcast(spark):
    """A session with automatic broadcast joins disabled to simulate production-sized tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("request_grid", 1, 0),
        ("forecast_by_type", 1, 1),
        ("load_gaps", 1, 2),
        ("stuck_load_runs", 1, 3),
        ("daily_energy", 1, 3),
        ("load_ramps", 1, 3),
        ("rolling_load", 2, 6),
        ("peak_load_days", 1, 3),
        ("renewable_share_and_carbon", 2, 5),
        ("marginal_emissions", 1, 3),
        ("forecast_in_force", 2, 3),
    ],
)
def test_reports_have_expected_scans_and_shuffles_and_no_costly_operators(
    no_broadcast, odd_dir, plan_of, name, scans, shuffles
):
    plan = plan_of(named_queries()[name](no_broadcast, odd_dir))
    assert plan.count("FileScan") == scans
    assert plan.count(" Exchange ") == shuffles
    for operator in (
        "Python",
        "Pandas",
        "Arrow",
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
    ):
        assert operator not in plan


def test_superseded_responses_are_dropped_before_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(extract(Dataset(spark, odd_dir).table("responses"), ACTUAL_LOAD))
    assert "Partial" in plan.split(" Exchange ")[1]
    assert "EqualTo(feed,actual_load)" in plan


def test_hot_key_is_deduplicated_before_shuffle(spark, plan_of):
    rows = [
        make_landed_row("DE", parse_ts("2024-03-01") + hour * HOUR, hour)
        for hour in range(3000)
    ]
    uniform_df, skewed_df = (
        source_view(
            landed(spark, ACTUAL_LOAD, rows + rows[:1] * num_duplicates), ACTUAL_LOAD
        )
        for num_duplicates in (0, 1500)
    )
    expected_df, actual_df = (
        hourly_load(current_readings(df, ACTUAL_LOAD)) for df in (uniform_df, skewed_df)
    )
    assert "Partial" in plan_of(actual_df).split(" Exchange ")[-1]
    assert (
        "HashAggregate"
        in plan_of(feed_completeness({ACTUAL_LOAD: skewed_df})).split(" Exchange ")[-1]
    )
    assert_same_rows(actual_df, expected_df)
    assert_same_rows(
        *(feed_completeness({ACTUAL_LOAD: df}) for df in (skewed_df, uniform_df))
    )


@pytest.fixture(scope="module")
def one_busy_day(spark, tmp_path_factory):
    """A dataset in which one area reports every three seconds for one day."""
    rows = [
        make_landed_row("DE", parse_ts("2024-03-01") + 3 * n * SECOND, n * n % 997)
        for n in range(28_800)
    ]
    tables = {"raw_actual_load": rows, "raw_load_forecast": rows[::300]}
    return write_dataset(tmp_path_factory.mktemp("busy"), tables)


def get_shuffle_partition_bytes(plan):
    """Yield the partition sizes in bytes for each shuffle in an executed plan."""
    if plan.nodeName() == "ShuffleQueryStage":
        yield list(plan.mapStats().get().bytesByPartitionId())
    children = [plan.children().apply(n) for n in range(plan.children().size())]
    for child in [plan.plan()] if plan.nodeName().endswith("QueryStage") else children:
        yield from get_shuffle_partition_bytes(child)


@pytest.mark.parametrize(
    "name",
    [
        "daily_energy",
        "load_ramps",
        "forecast_in_force",
        "rolling_load",
        "stuck_load_runs",
        "feed_completeness",
    ],
)
def test_skewed_day_is_spread_across_partitions(no_broadcast, one_busy_day, name):
    df = named_queries()[name](no_broadcast, one_busy_day)
    df.collect()
    shuffles = get_shuffle_partition_bytes(
        df._jdf.queryExecution().executedPlan().executedPlan()
    )
    large_shuffles = [sizes for sizes in shuffles if sum(sizes) > 50_000]
    assert large_shuffles and all(
        max(sizes) < sum(sizes) / 2 for sizes in large_shuffles
    )


def test_response_bodies_are_scanned_and_joined_once(no_broadcast, odd_dir, plan_of):
    plan = plan_of(named_queries()["snapshot_changes"](no_broadcast, odd_dir))
    assert (
        sum("FileScan" in line and "points#" in line for line in plan.splitlines()) == 1
    )


def test_import_date_filter_prunes_landing_partitions(spark, landing, plan_of):
    landing.append(
        ACTUAL_LOAD,
        landed(spark, ACTUAL_LOAD, [make_landed_row("DE", parse_ts("2024-03-01"), 1)]),
    )
    plan = plan_of(landing.view(ACTUAL_LOAD).where("import_date > DATE '2024-03-05'"))
    assert "make_date" in plan.split("PartitionFilters:")[1].split("PushedFilters:")[0]
