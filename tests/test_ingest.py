"""Tests for response ingestion: snapshot replacement, partition isolation and crash recovery."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gridhouse import Landing
from gridhouse.feeds import (
    ACTUAL_LOAD,
    FEEDS,
    GENERATION,
    LOAD_FORECAST,
    WIND_SOLAR_SWAPPED,
    WIND_SOLAR_FORECAST,
)
from gridhouse.plans.compaction import compact_landing
from gridhouse.plans.ingest import (
    backfill_missing_days,
    ingest,
    rejected_responses_table,
)
from gridhouse.sources import partitions
from tests.samples import parse_ts, data_file_mtimes, make_response, responses

MARCH_8 = date(2024, 3, 8)
MARCH_9 = date(2024, 3, 9)


def collect_load_rows(landing):
    rows = landing.read(ACTUAL_LOAD).collect()
    return sorted((row.day, row.country_code, row.actual_load) for row in rows)


@pytest.fixture(params=[1, 16], ids="{}_buckets".format)
def two_days(spark, tmp_path, request):
    landing = Landing(spark, str(tmp_path), buckets=request.param)
    initial_df = responses(
        spark,
        make_response(1, "DE", MARCH_8, [1]),
        make_response(2, "DE", MARCH_9, [2, 3], fetched_hour=12),
        make_response(3, "FR", MARCH_9, [4]),
    )
    ingest(initial_df, landing, ACTUAL_LOAD)
    return landing


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_feed_without_files_reads_as_empty(landing, feed):
    assert landing.read(feed).schema == feed.landed_schema
    assert landing.view(feed).count() == 0


def test_newer_smaller_snapshot_replaces_only_matching_country_and_day(spark, two_days):
    other_partition = f"{two_days.root.path}/actual_load/year=2024/month=03/day=08"
    mtimes_before = data_file_mtimes(other_partition)
    newer_df = responses(spark, make_response(4, "de", MARCH_9, [9], fetched_hour=18))
    for _ in range(2):
        ingest(newer_df, two_days, ACTUAL_LOAD)
        assert collect_load_rows(two_days) == [(8, "DE", 1), (9, "FR", 4), (9, "de", 9)]
    assert mtimes_before and data_file_mtimes(other_partition) == mtimes_before


@pytest.mark.parametrize("two_days", [16], indirect=True)
@pytest.mark.parametrize("compacted", [False, True], ids=["daily", "compacted"])
def test_snapshot_replacement_rewrites_only_affected_bucket(spark, two_days, compacted):
    if compacted:
        compact_landing(two_days, ACTUAL_LOAD, date(2024, 4, 1))
    mtimes_before = data_file_mtimes(two_days.root.path)
    # An existing directory keeps its bucket count, even if a later job configures a different one.
    reopened = Landing(spark, two_days.root.path, buckets=3)
    ingest(
        responses(spark, make_response(4, "de", MARCH_9, [9], fetched_hour=18)),
        reopened,
        ACTUAL_LOAD,
    )
    assert collect_load_rows(reopened) == [(8, "DE", 1), (9, "FR", 4), (9, "de", 9)]
    mtimes_after = data_file_mtimes(reopened.root.path)
    (removed,), (added,) = (
        mtimes_before.items() - mtimes_after.items(),
        mtimes_after.items() - mtimes_before.items(),
    )
    assert Path(removed[0]).parent == Path(added[0]).parent
    rewritten_codes = pq.ParquetFile(Path(reopened.root.path, added[0])).read()[
        "country_code"
    ]
    assert sorted(rewritten_codes.to_pylist()) == (
        ["DE", "de"] if compacted else ["de"]
    )


def test_stale_failed_and_empty_responses_do_not_modify_files(spark, two_days):
    mtimes_before = data_file_mtimes(two_days.root.path)
    ignored_df = responses(
        spark,
        make_response(20, "DE", MARCH_9, [7], fetched_hour=6),
        make_response(21, "FR", MARCH_9, [], failure="timeout"),
        make_response(22, "DE", MARCH_8, []),
    )
    ingest(ignored_df, two_days, ACTUAL_LOAD)
    assert data_file_mtimes(two_days.root.path) == mtimes_before


@pytest.mark.parametrize("two_days", [1], indirect=True)
def test_interrupted_partition_overwrite_recovers_other_areas(
    spark, two_days, monkeypatch
):
    def truncate_partition_and_fail(df, folder, *_):
        empty_df = df.limit(0).drop("year", "month", "day")
        empty_df.write.mode("overwrite").parquet(
            f"{folder.path}/year=2024/month=03/day=09"
        )
        raise InterruptedError

    newer_df = responses(spark, make_response(4, "DE", MARCH_9, [9], fetched_hour=18))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(partitions, "overwrite_partitions", truncate_partition_and_fail)
        ingest(newer_df, two_days, ACTUAL_LOAD)
    with pytest.raises(partitions.UnfinishedRewriteError):
        collect_load_rows(two_days)

    ingest(newer_df, two_days, ACTUAL_LOAD)
    assert collect_load_rows(two_days) == [(8, "DE", 1), (9, "DE", 9), (9, "FR", 4)]

    # The staged rewrite has completed, so recovery must not replay it over later writes.
    ingest(
        responses(spark, make_response(23, "FR", MARCH_9, [5])), two_days, ACTUAL_LOAD
    )
    partitions.recover_rewrites(two_days.folder(ACTUAL_LOAD))
    assert collect_load_rows(two_days) == [(8, "DE", 1), (9, "DE", 9), (9, "FR", 5)]


def test_ingest_filters_by_logical_date_and_country(spark, landing):
    responses_df = responses(
        spark,
        make_response(1, "DE", MARCH_8, [1]),
        make_response(2, "DE", MARCH_9, [2]),
        make_response(3, "FR", MARCH_9, [3]),
    )
    ingest(
        responses_df, landing, ACTUAL_LOAD, logical_dates=[MARCH_9], countries=["de"]
    )
    assert collect_load_rows(landing) == [(9, "DE", 2)]


@pytest.mark.parametrize(
    ("feed", "winds"), [(WIND_SOLAR_FORECAST, (1, 2)), (WIND_SOLAR_SWAPPED, (2, 1))]
)
def test_day_ahead_forecast_is_partitioned_by_logical_date(spark, landing, feed, winds):
    response = make_response(1, "DE", date(2023, 12, 31), [0], WIND_SOLAR_FORECAST)
    ingest(responses(spark, response), landing, feed)
    assert landing.read(feed).collect() == [
        (parse_ts("2024-01-01"), "DE", 0, *winds, 2023, 12, 31)
    ]


def test_response_missing_columns_is_rejected_once_and_older_one_is_ingested(
    spark, landing
):
    responses_df = responses(
        spark,
        make_response(1, "DE", MARCH_9, [100], GENERATION, headers=["any"] * 20),
        make_response(2, "DE", MARCH_9, [200], GENERATION, headers=["any"] * 18),
    )
    for _ in range(2):
        ingest(responses_df, landing, GENERATION)
    assert landing.read(GENERATION).select(*GENERATION.measures).collect() == [
        (*range(100, 119),)
    ]
    assert rejected_responses_table(landing, GENERATION).read().collect() == [
        (2, "DE", MARCH_9, 18)
    ]


def test_backfill_loads_only_missing_days_within_lookback_window(spark, landing):
    def make_forecast(response_id, code, day):
        return make_response(
            response_id, code, date(2024, 3, day), [response_id], LOAD_FORECAST
        )

    ingest(responses(spark, make_forecast(1, "DE", 9)), landing, LOAD_FORECAST)
    mtimes_before = data_file_mtimes(landing.root.path)
    responses_df = responses(
        spark,
        make_forecast(2, "de", 9),
        make_forecast(3, "FR", 9),
        make_forecast(4, "FR", 8),
        make_forecast(5, "FR", 7),
        make_forecast(6, "FR", 10),
    )
    backfill_missing_days(
        responses_df, landing, as_of=date(2024, 3, 10), lookback_days=2
    )
    mtimes_after = data_file_mtimes(landing.root.path)
    assert mtimes_before.items() <= mtimes_after.items()
    assert sorted(
        row.forecasted_load for row in landing.read(LOAD_FORECAST).collect()
    ) == [1, 3, 4]

    backfill_missing_days(
        responses_df, landing, as_of=date(2024, 3, 10), lookback_days=2
    )
    assert data_file_mtimes(landing.root.path) == mtimes_after
