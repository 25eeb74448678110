"""Tests for compaction, retention, repair and reading externally written files."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from gridhouse import Landing
from gridhouse.feeds import ACTUAL_LOAD, GENERATION, WIND_SOLAR_FORECAST
from gridhouse.functions.time import DAY, HOUR
from gridhouse.plans import compaction, generation_repair, wind_repair
from gridhouse.plans.ingest import ingest
from gridhouse.plans.queries import compact_landing
from gridhouse.sources import folders, partitions
from gridhouse.sources.mixed_files import read_mixed_files
from gridhouse.sources.names import CatalogEntry
from gridhouse.sources.warehouse import BY_DAY
from tests.compare import assert_same_rows, run_sql
from tests.samples import (
    GENERATION_LABELS,
    parse_ts,
    data_file_mtimes,
    landed,
    make_landed_row,
    readings,
    make_response,
    responses,
)

FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (2, 3, 4))


@pytest.fixture
def landing(spark, tmp_path):
    """A landing zone with a single bucket, so each day is written to one file."""
    return Landing(spark, str(tmp_path / "landing"), buckets=1)


@pytest.fixture
def three_months(spark, landing):
    """Land and return four days of rows for each of three months, with nulls and duplicates."""
    rows = [
        make_landed_row(code, parse_ts(f"{month}T00") + day * DAY + hour * HOUR, value)
        for month in (FEBRUARY, MARCH, APRIL)
        for day in range(4)
        for hour in range(3)
        for code, value in (("DE", 1), ("DE", 1), ("FR", None), (None, 2))
    ]
    landing.append(ACTUAL_LOAD, landed(spark, ACTUAL_LOAD, rows))
    return landed(spark, ACTUAL_LOAD, rows)


def get_monthly_file_counts(landing):
    file_stats = compaction.file_stats_by_month(landing, ACTUAL_LOAD)
    return [file_stats[month].count for month in (FEBRUARY, MARCH, APRIL)]


@pytest.mark.parametrize(("target_bytes", "files"), [(2**28, 1), (1, 3)])
def test_compaction_preserves_rows_and_skips_open_month(
    landing, three_months, target_bytes, files
):
    open_month_path = f"{landing.root.path}/actual_load/year=2024/month=04"
    mtimes_before = data_file_mtimes(open_month_path)
    as_of = date(2024, 4, 30)
    compacted_months = compaction.compact_landing(
        landing, ACTUAL_LOAD, as_of, target_bytes
    )
    assert compacted_months == [FEBRUARY, MARCH]
    assert get_monthly_file_counts(landing) == [files, files, 4]
    assert data_file_mtimes(open_month_path) == mtimes_before
    assert_same_rows(landing.read(ACTUAL_LOAD), three_months)
    assert compaction.compact_landing(landing, ACTUAL_LOAD, as_of) == []


def test_compacted_files_cover_contiguous_days_regardless_of_input_splits(
    spark, landing, three_months
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    compaction.compact_landing(
        Landing(session, landing.root.path), ACTUAL_LOAD, MARCH, 1
    )
    files = Path(landing.root.path).glob("*/*/month=02/*.parquet")
    days_per_file = (
        sorted(set(pq.ParquetFile(file).read()["day"].to_pylist())) for file in files
    )
    assert sorted(days_per_file) == [[1, 2], [3], [4]]


def test_compaction_keeps_original_files_on_row_mismatch(
    landing, three_months, monkeypatch
):
    mtimes_before = data_file_mtimes(landing.root.path)
    original = compaction._dealt_into_files
    monkeypatch.setattr(
        compaction, "_dealt_into_files", lambda *args: original(*args).fillna(0.0)
    )
    with pytest.raises(compaction.CompactionError):
        compaction.compact_landing(landing, ACTUAL_LOAD, APRIL)
    assert data_file_mtimes(landing.root.path) == mtimes_before


def test_interrupted_compaction_recovers_on_rerun(landing, three_months, monkeypatch):
    original_overwrite = partitions.overwrite_folder

    def fail_during_march_write(df, folder, *args):
        is_march = folder.path.endswith("month=03")
        original_overwrite(df.limit(0) if is_march else df, folder, *args)
        if is_march:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(partitions, "overwrite_folder", fail_during_march_write)
        compaction.compact_landing(landing, ACTUAL_LOAD, APRIL)
    compaction.compact_landing(landing, ACTUAL_LOAD, APRIL)
    assert get_monthly_file_counts(landing) == [1, 1, 4]
    assert_same_rows(landing.read(ACTUAL_LOAD), three_months)


def test_country_day_can_be_replaced_after_compaction(spark, landing, three_months):
    compaction.compact_landing(landing, ACTUAL_LOAD, APRIL)
    late_df = responses(
        spark, make_response(1, "DE", MARCH, [9]), make_response(2, "DE", APRIL, [9])
    )
    ingest(late_df, landing, ACTUAL_LOAD)
    unchanged_df = three_months.where(
        "NOT (month > 2 AND day = 1 AND country_code <=> 'DE')"
    )
    new_rows = [
        make_landed_row("DE", parse_ts(f"{month}T00"), 9) for month in (MARCH, APRIL)
    ]
    assert_same_rows(
        landing.read(ACTUAL_LOAD),
        unchanged_df.union(landed(spark, ACTUAL_LOAD, new_rows)),
    )
    assert get_monthly_file_counts(landing) == [1, 1, 4]


def test_late_rows_are_appended_to_compacted_month(spark, landing, three_months):
    compaction.compact_landing(landing, ACTUAL_LOAD, APRIL)
    late_df = landed(
        spark,
        ACTUAL_LOAD,
        [make_landed_row("FI", parse_ts(f"{day}T00"), 3) for day in (MARCH, APRIL)],
    )
    landing.append(ACTUAL_LOAD, late_df)
    assert landing.daily_months(ACTUAL_LOAD) == {APRIL}
    assert_same_rows(landing.read(ACTUAL_LOAD), three_months.union(late_df))


def test_compaction_report_matches_input(spark, odd_dir):
    report_df = compact_landing(spark, odd_dir)
    expected_sql = """
        SELECT year, month, month < 4 AS compacted, count(*) AS row_count,
               count(DISTINCT day) AS import_days, sum(actual_load) AS load_sum,
               import_days AS files_before, if(month < 4, 1, import_days) AS files_after
        FROM raw_actual_load GROUP BY year, month
    """
    assert_same_rows(report_df, run_sql(expected_sql, odd_dir))


def test_retention_drops_only_expired_day_partitions(spark, warehouse):
    timestamps = [
        parse_ts("2024-03-19 23:59:59"),
        parse_ts("2024-03-20"),
        parse_ts("2024-05-01"),
        None,
    ]
    df = readings(spark, [("DE", ts, 1) for ts in timestamps])
    as_of = date(2024, 4, 3)
    table = warehouse.table("load", BY_DAY).rebuild(df).rebuild(df)
    mtimes_before = data_file_mtimes(warehouse.root.path)

    assert table.expire(as_of) == table.limit_age(None, as_of) == []
    assert table.limit_age(14, as_of) == [date(2024, 3, 19)]
    assert table.limit_age(14, as_of) == table.expire(MARCH) == []
    retained_mtimes = {
        path: mtime for path, mtime in mtimes_before.items() if "2024-03-19" not in path
    }
    assert data_file_mtimes(warehouse.root.path) == retained_mtimes
    assert {row.ts for row in table.read().collect()} == set(timestamps[1:])
    assert table.current_build().row_count == 3

    warehouse.table("load", BY_DAY).rebuild(df).append(df)
    assert {row.ts for row in table.read().collect()} == set(timestamps[1:])
    assert not any(
        "2024-03-19" in path for path in data_file_mtimes(warehouse.root.path)
    )
    assert warehouse.table("load").expire(as_of + DAY) == [date(2024, 3, 20)]


def test_shifted_generation_column_repair_is_idempotent(
    spark, landing, warehouse, tmp_path
):
    ts = parse_ts("2024-03-01")
    values = list(range(1, 20))
    labels = GENERATION_LABELS
    headers_by_country = {
        "DE": labels,
        "FR": ["Extra", *labels],
        "FI": [*labels[1:], "Extra"],
    }
    response_rows = [
        make_response(i, code, MARCH, [0], GENERATION, headers=headers)
        for i, (code, headers) in enumerate(
            [("fr", labels), *headers_by_country.items()]
        )
    ]
    rows = [
        make_landed_row(code, ts, *values) for code in ("DE", "fr", "FI", "SE", None)
    ]
    labelled_feed, source_df = replace(GENERATION, labels=tuple(labels)), landed(
        spark, GENERATION, rows
    )
    for target in (landing, Landing(spark, str(tmp_path / "again"))):
        generation_repair.repair_generation_columns(
            source_df,
            responses(spark, *response_rows),
            labelled_feed,
            warehouse,
            target,
        )
        source_df = target.read(GENERATION, provenance=True)
        assert {
            row.country_code: (list(row[2:21]), row.repaired)
            for row in source_df.collect()
        } == {
            "fr": ([*values[1:], None], True),
            "FI": ([None, *values[:-1]], True),
            **dict.fromkeys(("DE", "SE", None), (values, False)),
        }
        unmapped_df = warehouse.read(generation_repair.UNMAPPED_VALUES_TABLE).select(
            "country_code", "header", "value"
        )
        assert sorted(unmapped_df.collect()) == [
            ("FI", "Extra", 19),
            ("fr", "Extra", 1),
        ]


def test_wind_label_repair_is_idempotent(spark, landing, warehouse):
    ts = parse_ts("2024-03-09")
    forecasts = [
        make_landed_row("DE", ts, 0, 90, 10),
        make_landed_row("FR", ts, 0, 10, 90),
    ]
    generation = [make_landed_row(code, ts, *[88] * 19) for code in ("DE", "FR")]
    input_dfs = landed(spark, WIND_SOLAR_FORECAST, forecasts), landed(
        spark, GENERATION, generation
    )
    for _ in range(2):
        wind_repair.repair_wind_labels(*input_dfs, warehouse, landing)
    repaired_df = landing.read(WIND_SOLAR_FORECAST).select(
        "wind_offshore", "wind_onshore"
    )
    assert repaired_df.collect() == [(10, 90)] * 2
    swap_flags_df = warehouse.read(wind_repair.WIND_SWAP_TABLE).select(
        "country_code", "exchanged"
    )
    assert dict(swap_flags_df.collect()) == {"DE": True, "FR": False}


@pytest.mark.parametrize("dates", [1, 2, 4])
def test_mixed_schema_files_are_read_with_declared_schema(spark, tmp_path, dates):
    root = tmp_path / "from other tools"
    berlin_ts = pd.to_datetime(["2024-01-01 01:00"]).tz_localize("Europe/Berlin")
    pre_epoch_ts = pd.to_datetime(["1969-12-31 23:59:59.999999999"])
    variants = {
        "zoned": {"ts": berlin_ts, "actual_load": [float("nan")]},
        "nanos": {"Actual_Load": [5], "TS": pre_epoch_ts, "note": ["extra"]},
        "millis": {"ts": berlin_ts.as_unit("ms"), "actual_load": [None]},
        "legacy": {"ts": berlin_ts},
    }
    import_dates = {
        name: date(2024, 1, min(i, dates)) for i, name in enumerate(variants, start=1)
    }
    for name, columns in variants.items():
        day_dir = Path(root, f"{import_dates[name]:year=%Y/month=%m/day=%d}")
        day_dir.mkdir(parents=True, exist_ok=True)
        pdf = pd.DataFrame(columns).assign(country_code=name)
        pdf.to_parquet(
            day_dir / f"{name}.parquet",
            use_deprecated_int96_timestamps=name == "legacy",
        )
    new_year = parse_ts("2024-01-01")
    expected = [
        make_landed_row(
            "nanos",
            parse_ts("1969-12-31 23:59:59.999999"),
            5,
            imported=import_dates["nanos"],
        ),
        *(
            make_landed_row(x, new_year, None, imported=import_dates[x])
            for x in ("zoned", "millis", "legacy")
        ),
    ]
    df = read_mixed_files(spark, str(root), ACTUAL_LOAD)
    assert_same_rows(df, landed(spark, ACTUAL_LOAD, expected))
    assert read_mixed_files(spark, str(tmp_path / "missing"), ACTUAL_LOAD).count() == 0
