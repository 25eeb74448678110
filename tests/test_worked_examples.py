"""Tests for report queries on small datasets with hand-calculated expected results."""

from __future__ import annotations

from datetime import date

import pytest

from gridhouse.analytics.queries import marginal_emissions
from gridhouse.feeds import GENERATION
from gridhouse.functions.time import DAY, HOUR, MICROSECOND
from gridhouse.plans.queries import ingest_generation_by_label
from gridhouse.quality import queries as quality
from tests.samples import (
    GENERATION_LABELS,
    parse_ts,
    make_landed_row,
    make_response,
    write_dataset,
)

START = parse_ts("2024-03-01")
SOLAR_INDEX = GENERATION.measures.index("solar_actual_aggregated")


@pytest.fixture
def result_of(spark, tmp_path):
    return lambda query, **tables: query(
        spark, write_dataset(tmp_path, tables)
    ).collect()


def make_generation_row(country_code, ts, values_by_index):
    return make_landed_row(
        country_code, ts, *map(values_by_index.get, range(len(GENERATION.measures)))
    )


def test_interval_change_dates_are_correct_with_long_intervals_and_gaps(result_of):
    def make_day_rows(country_code, day_number, num_intervals, missing_hours=()):
        timestamps = (
            START + (day_number - 1) * DAY + i * DAY / num_intervals
            for i in range(num_intervals)
        )
        return [
            make_landed_row(country_code, ts, 1)
            for ts in timestamps
            if ts.hour not in missing_hours
        ]

    rows = (
        make_day_rows("DE", 1, 24)
        + make_day_rows("DE", 2, 12)
        + make_day_rows("DE", 3, 12)
    )
    rows += (
        make_day_rows("FR", 1, 24)
        + make_day_rows("FR", 2, 96, missing_hours=[5])
        + make_day_rows("FR", 3, 96)
    )
    rows += (
        make_day_rows("FI", 1, 24)
        + make_day_rows("FI", 2, 24, missing_hours=range(1, 23))
        + make_day_rows("FI", 3, 24)
    )
    hour_micros = HOUR // MICROSECOND
    expected_dates = (date(2024, 3, 1), date(2024, 3, 2))
    assert sorted(
        result_of(quality.reporting_interval_changes, raw_actual_load=rows)
    ) == [
        ("actual_load", "DE", *expected_dates, hour_micros, 2 * hour_micros),
        ("actual_load", "FR", *expected_dates, hour_micros, hour_micros // 4),
    ]


def test_detects_column_shifts_in_both_directions_unless_solar_is_missing(result_of):
    generation_by_country = {
        "DE": {SOLAR_INDEX: 95},
        "FR": {SOLAR_INDEX + 1: 90},
        "FI": {SOLAR_INDEX - 1: 110},
        "SE": {0: 900},
    }
    result = result_of(
        quality.generation_column_shifts,
        raw_generation=[
            make_generation_row(country_code, START, values)
            for country_code, values in generation_by_country.items()
        ],
        raw_wind_solar_forecast=[
            make_landed_row(country_code, START, 100, 0, 0)
            for country_code in generation_by_country
        ],
    )
    offsets = {row.country_code: row.column_offset for row in result}
    assert offsets == {"DE": 0, "FR": 1, "FI": -1, "SE": None}


def test_ingest_maps_reordered_column_subset_by_label(result_of):
    headers = [GENERATION_LABELS[SOLAR_INDEX], "Unknown", GENERATION_LABELS[0]]
    response = make_response(1, "DE", START.date(), [10], GENERATION, headers=headers)
    result = result_of(ingest_generation_by_label, responses=[response])
    assert result == [make_generation_row("DE", START, {SOLAR_INDEX: 10, 0: 12})]


def test_each_snapshot_is_compared_with_previous_by_fetch_time(result_of):
    def make_snapshot(response_id, hour, values, **options):
        return make_response(
            response_id, "DE", START.date(), values, fetched_hour=hour, **options
        )

    responses = [
        make_snapshot(3, 1, [1, 2, 3]),
        *[make_snapshot(1, 2, [1, 9, None, 4])] * 2,
        make_snapshot(2, 4, []),
    ]
    result = result_of(
        quality.snapshot_changes,
        responses=[*responses, make_snapshot(4, 3, [], failure="x")],
    )
    assert {row.response_id: row[2:] for row in result} == {
        3: (None, 3, 0, 0, 0),
        1: (3, 1, 1, 1, 1),
        2: (1, 0, 3, 0, 0),
    }
    assert len(result) == 3


def test_detects_skipped_and_repeated_runs(result_of):
    start_hours_by_job = {
        "actual_load": [6, 12, 18, 24, 29.9],
        "generation": [6, 18, 24],
        "cleanup": [99],
    }
    job_starts = [
        (job, START + hours * HOUR)
        for job, start_hours in start_hours_by_job.items()
        for hours in start_hours
    ]
    runs = [
        (run_id, job, "", started_at, "DE")
        for run_id, (job, started_at) in enumerate(job_starts)
    ]
    run_installations = [(run[0], 7) for run in runs]
    result = result_of(
        quality.skipped_runs, scheduled_runs=runs, run_installations=run_installations
    )
    assert sorted(row[1:6] for row in result) == [
        ("actual_load", START + DAY, START.date(), "repeated", 2),
        ("forecasts", START + 30 * HOUR, START.date(), "skipped", 0),
        ("generation", START + 12 * HOUR, START.date(), "skipped", 0),
    ]


def test_marginal_emissions_weights_generation_deltas_and_excludes_spikes(result_of):
    # The first two measures have emission factors of 9 and 18. The last hour is a spike.
    hourly_generation = [
        {0: 100, 1: 50},
        {0: 110, 1: 50, 2: 7},
        {0: 110, 1: 70},
        {0: 900, 1: 70},
    ]
    rows = [
        make_generation_row("DE", START + (i - 1) * HOUR, values)
        for i, values in enumerate(hourly_generation)
    ]
    expected_factor = (10 * 90 + 20 * 360) / (10**2 + 20**2)
    assert result_of(marginal_emissions, raw_generation=rows) == [
        ("DE", START.date(), 2, expected_factor)
    ]
