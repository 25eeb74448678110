"""Tests for data quality gates, downstream table rebuilds and the resulting SQL views."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from gridhouse.feeds import ACTUAL_LOAD, FEEDS, FORECAST_FEEDS
from gridhouse.functions.time import HOUR, SECOND
from gridhouse.plans import dictionary, queries
from gridhouse.plans.compaction import compact_landing
from gridhouse.plans.forecast_chain import run_forecast_pipeline
from gridhouse.plans.ingest import ingest
from gridhouse.quality import gates
from gridhouse.sources.landing import source_view
from gridhouse.sources.names import CatalogEntry
from gridhouse.sources.warehouse import Table
from tests.samples import (
    parse_ts,
    landed,
    make_landed_row,
    readings,
    make_response,
    responses,
)

NOON = parse_ts("2016-03-09 12:00")


@pytest.fixture
def healthy(spark, landing):
    """A landing zone with one row per feed for each of two areas."""
    for feed in FEEDS:
        rows = [
            make_landed_row(code, NOON, *[100] * len(feed.measures))
            for code in ("DE", "FR")
        ]
        landing.append(feed, landed(spark, feed, rows))
    return landing


def test_freshness_thresholds_are_inclusive(spark):
    source_df = source_view(
        landed(spark, ACTUAL_LOAD, [make_landed_row("DE", NOON, 1)]), ACTUAL_LOAD
    )
    ages = [-HOUR, 24 * HOUR, 24 * HOUR + SECOND, 48 * HOUR, 48 * HOUR + SECOND]
    report_df = gates.freshness(
        {ACTUAL_LOAD: source_df}, [parse_ts("2016-03-09") + age for age in ages]
    )
    statuses = [row.status for row in report_df.orderBy("as_of").collect()]
    assert statuses == ["pass", "pass", "warn", "warn", "error"]
    assert gates.has_failed(report_df)
    assert not gates.has_failed(report_df.filter("status != 'error'"))


@pytest.mark.parametrize("stopped_at", ["stg_wind_solar_forecast", "fct_forecast"])
def test_interrupted_forecast_pipeline_recovers_on_rerun(
    spark, landing, warehouse, monkeypatch, stopped_at
):
    original_rebuild = Table.rebuild

    def fail_on_target_table(table, *args, **kwargs):
        if table.folder.path.endswith(stopped_at):
            raise InterruptedError
        return original_rebuild(table, *args, **kwargs)

    response_rows = [
        make_response(n, "DE", NOON.date(), [10 * n], feed)
        for n, feed in enumerate(FORECAST_FEEDS, 1)
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "rebuild", fail_on_target_table)
        run_forecast_pipeline(responses(spark, *response_rows), landing, warehouse)
    report_df = run_forecast_pipeline(
        responses(spark, *response_rows), landing, warehouse
    )
    expected = [
        ("consumption", 10),
        ("solar", 20),
        ("wind_offshore", 21),
        ("wind_onshore", 22),
    ]
    assert sorted(report_df.collect()) == [
        ("de", parse_ts("2016-03-10"), *pair) for pair in expected
    ]


def test_forecast_report_is_sorted_and_registered_as_view(spark, odd_dir):
    rows = queries.forecast_by_type(spark, odd_dir).collect()
    sort_keys = [(row.ts is not None, row.ts or NOON, row.type) for row in rows]
    assert sort_keys == sorted(sort_keys)
    assert spark.sql("SELECT * FROM vw_forecast_by_type").collect() == rows
