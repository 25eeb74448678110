"""Tests for shuffle counts and partition sizes when processing the feeds."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridhouse.analytics import generation, load_series
from gridhouse.feeds import ACTUAL_LOAD, GENERATION
from gridhouse.functions.time import HOUR, SECOND, utc_day
from gridhouse.learning import shapes
from gridhouse.named_queries import named_queries
from gridhouse.operators import tasks
from gridhouse.operators.current import current_readings, current_rows
from gridhouse.plans import models, propagation
from gridhouse.quality import deliveries, gates, model_rules, series
from gridhouse.session import materialize
from gridhouse.sources import partitions
from gridhouse.sources.dataset import Dataset
from gridhouse.sources.landing import source_view
from tests.compare import assert_same_rows
from tests.samples import parse_ts, landed, make_landed_row, write_dataset

START = parse_ts("2024-03-01")
HOURLY_ROWS = [
    make_landed_row("DE", START + hour * HOUR, hour) for hour in range(2_400)
]


def make_source_view(spark, rows):
    return source_view(landed(spark, ACTUAL_LOAD, rows), ACTUAL_LOAD)


def get_max_partition_row_count(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def views(spark):
    """Hourly load whose first reading is duplicated a day later and revised the day after."""
    late_rows = [
        make_landed_row("DE", START, n, imported=START + 24 * (n + 1) * HOUR)
        for n in (0, 1)
    ]
    return {ACTUAL_LOAD: make_source_view(spark, HOURLY_ROWS + late_rows)}


@pytest.fixture
def stages_of(capsys):
    """A function that splits a physical plan at shuffle boundaries. The scan stage comes last."""

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split(" Exchange ")

    return explain


@pytest.fixture
def written(monkeypatch):
    """The DataFrame each table was last rebuilt from, keyed by table name."""
    dfs_by_table = {}

    def spy_overwrite(df, folder, *args):
        dfs_by_table[folder.path.split("/")[-2]] = df
        partitions.overwrite_folder(df, folder, *args)

    monkeypatch.setattr("gridhouse.sources.warehouse.overwrite_folder", spy_overwrite)
    return dfs_by_table


@pytest.mark.parametrize("flooded", [[START], [None], [START, None]])
def test_skewed_days_are_preaggregated_without_data_loss(spark, stages_of, flooded):
    rows = [*HOURLY_ROWS, make_landed_row(None, None, None, imported=START)]
    rows += [
        make_landed_row("FR", ts, n % 3, imported=START)
        for ts in flooded
        for n in range(3_000)
    ]
    df = make_source_view(spark, rows)
    staged_df = models.staged(df, ACTUAL_LOAD)
    assert "HashAggregate" in stages_of(staged_df)[-1]
    assert Counter(staged_df.collect()) == Counter(
        df.drop("import_date").distinct().collect()
    )


def test_partitions_scale_with_day_count_and_skewed_day_is_split(spark, monkeypatch):
    monkeypatch.setattr(tasks, "_VALUES_PER_TASK", 400)
    assert (
        get_max_partition_row_count(
            tasks.by_day(make_source_view(spark, HOURLY_ROWS), lambda df: df)
        )
        <= 6 * 24
    )
    skewed_df = make_source_view(
        spark, [make_landed_row("DE", START + n * SECOND, n) for n in range(800)]
    )
    assert (
        get_max_partition_row_count(
            tasks.by_day(skewed_df.repartition(8), lambda df: df)
        )
        < 200
    )


def test_staging_diff_is_computed_per_day(spark, stages_of):
    before_df, after_df = (
        make_source_view(spark, rows).drop("import_date")
        for rows in (HOURLY_ROWS[:9], HOURLY_ROWS[2:12])
    )
    diff_df = propagation.diff_staging(before_df, after_df)
    assert "HashAggregate" not in stages_of(diff_df)[-1]
    assert list(map(tuple, diff_df.collect())) == [(START.date(), 3, 2, 7)]


def test_unique_rule_uses_one_shuffle_and_no_join(spark, warehouse, stages_of):
    duplicate_rows = [make_landed_row(code, START, 7) for code in ("DE", None, None)]
    violations_df = model_rules.unique_rule("any").violations(
        make_source_view(spark, HOURLY_ROWS + duplicate_rows), warehouse
    )
    final_stage, _ = stages_of(violations_df)
    assert "Join" not in final_stage
    assert sorted(row.actual_load for row in violations_df.collect()) == [0, 7]


def test_run_detection_partitions_scale_with_input_size(spark, stages_of, monkeypatch):
    rows = [
        make_landed_row(f"A{n // 12}", START + n % 12 * HOUR, n // 6)
        for n in range(2_400)
    ]
    readings_df = materialize(make_source_view(spark, rows))
    expected = series.find_stuck_runs(readings_df).toArrow()
    monkeypatch.setattr(
        tasks, "_FILE_BYTES_PER_TASK", tasks.input_bytes(readings_df) // 100
    )
    runs_df = series.find_stuck_runs(readings_df)
    assert ["REPARTITION_BY_NUM" in stage for stage in stages_of(runs_df)] == [
        False,
        True,
        True,
    ]
    assert expected.num_rows == 400 and get_max_partition_row_count(runs_df) <= 20
    assert_same_rows(runs_df, expected)


def test_duplicate_key_rules_share_one_shuffle(views, stages_of):
    report_df = gates.find_duplicate_keys(views)
    assert len(stages_of(report_df)) == 2
    actual = {
        (row.rule_name, row.row_count, row.variants) for row in report_df.collect()
    }
    assert actual == {("ts", 3, 2), ("country_ts", 3, 2)}


def test_late_arrivals_shuffles_deliveries_once(views, stages_of):
    report_df = deliveries.late_arrivals(views)
    assert len(stages_of(report_df)) == 3
    actual = sorted(tuple(row)[1:] for row in report_df.collect())
    assert actual == [(0, len(HOURLY_ROWS), 0, 0), (1, 0, 1, 0), (2, 0, 0, 1)]


def test_current_readings_use_small_day_aligned_partitions(views, monkeypatch):
    monkeypatch.setattr(tasks, "_VALUES_PER_TASK", 400)
    readings_df = current_readings(views[ACTUAL_LOAD], ACTUAL_LOAD)
    assert get_max_partition_row_count(readings_df) <= 6 * 24
    counts_df = readings_df.groupBy(utc_day(), F.spark_partition_id()).count()
    assert [row["count"] for row in counts_df.collect()] == [24] * 100


def test_duplicate_series_hashing_partitions_scale_with_input_size(
    spark, stages_of, monkeypatch
):
    duplicate_series = [
        make_landed_row("FR", START + hour * HOUR, hour) for hour in range(24)
    ]
    readings_df = materialize(make_source_view(spark, HOURLY_ROWS + duplicate_series))
    scan_stages = []

    def spy_materialize(df):
        scan_stages.append(stages_of(df)[-1])
        return materialize(df)

    monkeypatch.setattr(
        tasks, "_FILE_BYTES_PER_TASK", tasks.input_bytes(readings_df) // 100
    )
    monkeypatch.setattr(shapes, "materialize", spy_materialize)
    groups = set(
        map(tuple, shapes.group_areas_with_duplicate_series(readings_df).collect())
    )
    assert groups == {("DE", "DE", 2), ("FR", "DE", 2)}
    assert (
        "REPARTITION_BY_NUM" in scan_stages[0] and "HashAggregate" not in scan_stages[0]
    )


@pytest.mark.parametrize(
    "name",
    [
        "hourly_load_filled",
        "marginal_emissions",
        "pumped_storage_phases",
        "wind_solar_accuracy",
    ],
)
def test_queries_repartition_by_day_before_sorting(spark, odd_dir, stages_of, name):
    stages = stages_of(named_queries()[name](spark, odd_dir))
    assert any(
        stage.startswith(f"hashpartitioning({tasks.DAY_KEY}") for stage in stages
    )
    assert not any("row_number(), 1, Partial" in stage for stage in stages)


def test_hourly_wind_repartitions_generation_before_sorting(
    spark, odd_dir, stages_of, monkeypatch
):
    stages = []
    original_correlations = generation.lagged_correlations

    def spy_correlations(hourly_df, lags):
        stages.extend(stages_of(hourly_df))
        return original_correlations(hourly_df, lags)

    monkeypatch.setattr(generation, "lagged_correlations", spy_correlations)
    named_queries()["wind_correlation"](spark, odd_dir)
    assert stages and not any("row_number(), 1, Partial" in stage for stage in stages)


def test_wind_swap_detection_repartitions_feeds_before_sorting(
    spark, odd_dir, written, stages_of
):
    named_queries()["repair_wind_labels"](spark, odd_dir)
    stages = stages_of(written["wind_label_verdicts"])
    assert not any("Broadcast" in stage for stage in stages)
    assert not any("row_number(), 1, Partial" in stage for stage in stages)


def test_completeness_shuffles_timestamps_once_and_ignores_duplicates(views, stages_of):
    report_df = deliveries.feed_completeness(views)
    assert len(stages_of(report_df)) == 3
    day_counts = Counter(tuple(row)[3:] for row in report_df.collect())
    assert day_counts == {(24, 24, 3_600_000_000): 100}


def test_date_clustered_feed_is_landed_without_shuffle(
    spark, tmp_path, stages_of, monkeypatch
):
    stages, original_conf = [], spark.conf.getAll

    def spy_append(df, *args):
        stages.extend(stages_of(df))
        partitions.append_partitions(df, *args)

    monkeypatch.setattr("gridhouse.sources.landing.append_partitions", spy_append)
    dataset = Dataset(
        spark,
        write_dataset(
            tmp_path, {"raw_actual_load": HOURLY_ROWS[:72] + HOURLY_ROWS[:1]}
        ),
    )
    landing = dataset.scratch_landing([ACTUAL_LOAD])
    assert len(stages) == 1 and spark.conf.getAll == original_conf
    assert_same_rows(landing.view(ACTUAL_LOAD), dataset.view(ACTUAL_LOAD))


def test_unclustered_dates_and_large_partitions_require_shuffle(spark, monkeypatch):
    df = make_source_view(spark, HOURLY_ROWS)
    assert tasks.can_write_without_shuffle(df, "import_date")
    assert not tasks.can_write_without_shuffle(df.repartition(8), "import_date")
    monkeypatch.setattr(tasks, "_VALUES_PER_WRITER", 400)
    assert not tasks.can_write_without_shuffle(df.coalesce(1), "import_date")


def test_with_small_scans_preserves_other_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    assert (
        tasks.with_small_scans(session).conf.getAll
        == session.conf.getAll | tasks._SMALL_SCAN_CONFIG
    )


def make_multi_area_readings(feed, num_days):
    """Generate six readings per day for each of 40 areas, separated by three-hour gaps."""
    measure_indices = range(1, len(feed.measures) + 1)
    return [
        make_landed_row(
            code,
            START + hour * HOUR,
            *((area + hour * n) % 17 for n in measure_indices),
        )
        for area, code in enumerate(
            f"{country}_{n}" for country in ("DE", "FR") for n in range(20)
        )
        for hour in range(0, 24 * num_days, 4)
    ]


def test_large_days_are_resampled_in_balanced_partitions(
    spark, tmp_path, stages_of, monkeypatch
):
    dataset = Dataset(
        spark,
        write_dataset(
            tmp_path, {"raw_actual_load": make_multi_area_readings(ACTUAL_LOAD, 10)}
        ),
    )
    expected = load_series.resample_hourly(dataset.readings()).toArrow()
    file_bytes = tasks.input_bytes(dataset.view(ACTUAL_LOAD))
    monkeypatch.setattr(tasks, "_VALUES_PER_TASK", 1_000)
    monkeypatch.setattr(tasks, "_FILE_BYTES_PER_TASK", file_bytes // 100)
    readings_df = dataset.readings()
    filled_df = load_series.resample_hourly(readings_df)
    assert get_max_partition_row_count(readings_df) < 40 * 6
    assert ["REPARTITION_BY_NUM" in stage for stage in stages_of(filled_df)] == [
        False,
        True,
        True,
    ]
    assert_same_rows(filled_df, expected)


def test_hot_key_on_large_day_marks_only_its_area_as_skewed(spark, monkeypatch):
    monkeypatch.setattr(tasks, "_VALUES_PER_TASK", 100_000)
    rows = make_multi_area_readings(ACTUAL_LOAD, 2)
    mark_regular, mark_skewed = (
        lambda df, x=x: df.withColumn("crowded", F.lit(x)) for x in (False, True)
    )
    partitioned_df = tasks.by_day(
        make_source_view(spark, rows + rows[:1] * 2_000),
        mark_regular,
        mark_skewed,
        "country_code",
    )
    assert Counter(row.crowded for row in partitioned_df.collect()) == {
        True: 2_006,
        False: len(rows) - 6,
    }


def test_hourly_wind_reuses_partitioning_for_large_days(
    spark, tmp_path, stages_of, monkeypatch
):
    data_dir = write_dataset(
        tmp_path, {"raw_generation": make_multi_area_readings(GENERATION, 6)}
    )
    expected = named_queries()["wind_correlation"](spark, data_dir).toArrow()
    monkeypatch.setattr(tasks, "_VALUES_PER_TASK", 3_200)
    correlations_df = named_queries()["wind_correlation"](spark, data_dir)
    stages = stages_of(correlations_df)
    (area_shuffle,) = (
        stage for stage in stages[1:] if "country_code" in stage.splitlines()[0]
    )
    assert "REPARTITION_BY_NUM" in area_shuffle
    assert not any(GENERATION.measures[-1] in stage for stage in stages)
    assert sorted(expected["lag_hours"].to_pylist()) == [0, 0, 12, 12, 24, 24]
    assert_same_rows(correlations_df, expected)


def test_pruning_trailing_measures_preserves_current_values(spark):
    padding = [0] * (len(GENERATION.measures) - 3)
    rows = [
        make_landed_row("DE", START, *x, *padding)
        for x in [(1, 9, 9), (2, None, 9), (2, 1, 0)]
    ]
    rows += [
        make_landed_row("FR", START, 1, 1, value, *padding) for value in (None, 1, 2)
    ]
    pruned_feed = GENERATION.through(GENERATION.measures[1])
    source_df = source_view(landed(spark, GENERATION, rows), GENERATION)
    expected_df = current_rows(source_df, GENERATION).select(
        *pruned_feed.staged_columns
    )
    assert_same_rows(current_rows(source_df, pruned_feed), expected_df)


def test_storage_phases_prune_columns_and_repartition_before_sorting(
    spark, tmp_path, stages_of, monkeypatch
):
    data_dir = write_dataset(
        tmp_path, {"raw_generation": make_multi_area_readings(GENERATION, 3) * 2}
    )
    expected_df = generation.pumped_storage_phases(
        Dataset(spark, data_dir).current(GENERATION)
    )
    monkeypatch.setattr(tasks, "_VALUES_PER_TASK", 2_000)
    phases_df = named_queries()["pumped_storage_phases"](spark, data_dir)
    stages = stages_of(phases_df)
    assert "Sort" not in stages[-1] and not any("nuclear" in stage for stage in stages)
    assert_same_rows(phases_df, expected_df)
