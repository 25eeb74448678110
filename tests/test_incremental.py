"""Tests for incremental and streaming jobs: partition isolation, out-of-order data and restarts."""

from __future__ import annotations

from datetime import date

import pytest

from gridhouse import Landing
from gridhouse.feeds import ACTUAL_LOAD, GENERATION, LOAD_FORECAST, WIND_SOLAR_FORECAST
from gridhouse.plans.incremental import CurrentLoad, IncrementalForecastFact
from gridhouse.plans.ingest import backfill_missing_days, ingest, landed_snapshots
from gridhouse.sources.landing import source_view
from gridhouse.sources.warehouse import BY_DAY
from gridhouse.streaming import queries, readings
from gridhouse.streaming.responses import FetchOutagesJob, LandingJob
from tests.samples import (
    parse_ts,
    data_file_mtimes,
    landed,
    make_landed_row,
    make_response,
    responses,
)

MARCH_8 = parse_ts("2024-03-08 12:00")
MARCH_9 = parse_ts("2024-03-09 12:00")
LATE = date(2024, 3, 30)

STREAM_JOBS = {
    queries.stream_landing: lambda warehouse: LandingJob(
        Landing(warehouse.spark, warehouse.root.path)
    ),
    queries.stream_fetch_outages: FetchOutagesJob,
    queries.stream_staging: lambda warehouse: readings.StagingJob(
        warehouse, GENERATION
    ),
    queries.stream_hourly_load: readings.HourlyLoadJob,
    queries.stream_forecast_fact: readings.CurrentForecastJob,
    queries.stream_forecast_alerts: readings.ForecastAlertsJob,
}


def view(spark, feed, *rows):
    return source_view(landed(spark, feed, rows), feed)


def get_partition_files(table, day):
    files = data_file_mtimes(
        f"{table.current_build().folder.path}/partition_day={day.date()}"
    )
    assert files
    return files


def test_late_wind_forecast_replaces_null_padded_row_after_restart(
    spark, landing, warehouse, monkeypatch
):
    load_rows = [make_landed_row("DE", ts, 100) for ts in (MARCH_8, MARCH_9)]
    wind_row = make_landed_row("DE", MARCH_8, 1, 2, 3, imported=LATE)
    landing.append(LOAD_FORECAST, landed(spark, LOAD_FORECAST, load_rows))
    landing.append(WIND_SOLAR_FORECAST, landed(spark, WIND_SOLAR_FORECAST, [wind_row]))
    fact = IncrementalForecastFact(warehouse)
    fact.advance(landing, through=MARCH_9.date())
    unaffected_files = get_partition_files(fact.table, MARCH_9)

    def interrupt_overwrite(rows, emptied):
        raise InterruptedError

    monkeypatch.setattr(fact.table, "overwrite", interrupt_overwrite)
    with pytest.raises(InterruptedError):
        fact.advance(landing)
    assert fact.applied_imports.read().dropna(subset="version").count() == 2

    IncrementalForecastFact(warehouse).advance(landing)
    assert fact.table.read().orderBy("ts").collect() == [
        ("DE", MARCH_8, 100, 1, 2, 3),
        ("DE", MARCH_9, 100, None, None, None),
    ]
    assert get_partition_files(fact.table, MARCH_9) == unaffected_files
    assert fact.applied_imports.read().count() == 3

    mtimes_before_rerun = data_file_mtimes(fact.table.folder.path)
    IncrementalForecastFact(warehouse).advance(landing)
    assert data_file_mtimes(fact.table.folder.path) == mtimes_before_rerun


def test_new_rows_for_processed_import_date_update_fact_table(
    spark, landing, warehouse
):
    def make_forecast_df(response_id, code, *values):
        return responses(
            spark,
            make_response(response_id, code, MARCH_8.date(), values, LOAD_FORECAST),
        )

    def update_and_collect():
        fact = IncrementalForecastFact(warehouse)
        fact.advance(landing)
        return sorted(fact.table.read().select("country_code", "load").collect())

    ingest(make_forecast_df(1, "DE", 1, 2), landing, LOAD_FORECAST)
    assert update_and_collect() == [("DE", 1), ("DE", 2)]
    backfill_missing_days(make_forecast_df(2, "FR", 3), landing, MARCH_9.date())
    assert update_and_collect() == [("DE", 1), ("DE", 2), ("FR", 3)]
    ingest(make_forecast_df(3, "DE", 4), landing, LOAD_FORECAST)
    assert update_and_collect() == [("DE", 4), ("FR", 3)]


def test_log_compaction_merges_files_and_removes_duplicates(spark, warehouse):
    log = warehouse.table("log", BY_DAY)
    for value in (1, 1, 2):
        log.append(view(spark, ACTUAL_LOAD, make_landed_row("DE", MARCH_8, value)))
        log.compact_log([MARCH_8.date()], max_appends=2)
    assert len(get_partition_files(log, MARCH_8)) == 1
    assert sorted(row.actual_load for row in log.read().collect()) == [1, 2]


def test_upsert_does_not_overwrite_newer_records_with_older_ones(spark, warehouse):
    current = CurrentLoad(warehouse)
    newer_rows = [
        make_landed_row("DE", MARCH_8, 1, imported=LATE),
        make_landed_row("DE", MARCH_9, 5),
    ]
    older_rows = [
        make_landed_row("DE", MARCH_8, 2),
        make_landed_row("FR", MARCH_8, None),
    ]
    current.upsert("newer", view(spark, ACTUAL_LOAD, *newer_rows))
    unaffected_files = get_partition_files(current.table, MARCH_9)
    for _ in range(2):
        current.upsert("older", view(spark, ACTUAL_LOAD, *older_rows))
    merged_df = current.table.read([MARCH_8.date()])
    assert merged_df.collect() == [("DE", MARCH_8, 1, MARCH_8.date(), LATE)]
    assert get_partition_files(current.table, MARCH_9) == unaffected_files
    assert current.rejected.read().select("country_code", "batch").collect() == [
        ("FR", "older")
    ]


def test_late_successful_fetch_splits_outage(spark, warehouse):
    def make_fetch_response(hour, failure):
        return make_response(hour, "DE", date(2024, 3, 8), [], failure=failure)

    def collect_outages():
        outages_df = job.table.read().select(
            "first_response_id", "failures", "recovered_at"
        )
        return outages_df.orderBy("first_response_id").collect()

    job = FetchOutagesJob(warehouse)
    job.apply(
        job.prepare(
            responses(
                spark, *(make_fetch_response(hour, "down") for hour in (1, 23, 30, 80))
            )
        ),
        0,
    )
    assert collect_outages() == [(1, 4, None)]
    job.apply(job.prepare(responses(spark, make_fetch_response(25, None))), 1)
    assert collect_outages() == [(1, 2, parse_ts("2024-03-09 01:00")), (30, 2, None)]

    mtimes_before = data_file_mtimes(job.table.folder.path)
    job.apply(
        job.prepare(
            responses(spark, make_response(99, "FR", date(2024, 3, 8), [], failure="x"))
        ),
        2,
    )
    assert collect_outages()[2:] == [(99, 1, None)]
    assert (
        mtimes_before
        and mtimes_before.items() < data_file_mtimes(job.table.folder.path).items()
    )
