"""Test mergeable sketches against exact results on inputs that exceed sketch capacity."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridhouse import ACTUAL_LOAD
from gridhouse.analytics import queries, sketches
from gridhouse.functions.time import SECOND, utc_day
from tests.compare import run_sql
from tests.samples import parse_ts, readings


@pytest.fixture(scope="module")
def rows():
    loads = np.random.default_rng(1).lognormal(size=60_000)
    de_rows = [
        ("DE", parse_ts("2024-02-10") + 60 * n * SECOND, n / 9999 + x)
        for n, x in enumerate(loads)
    ]
    return [*de_rows, ("FR", parse_ts("2024-02-10"), -1.0)]


def test_quantile_rank_error_is_within_one_percent(spark, warehouse, rows):
    sketches_df = warehouse.store(
        "sketches", sketches.build_monthly_load_sketches(readings(spark, rows))
    )
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 30_000
    result = sketches.estimate_load_quantiles(sketches_df).collect()
    assert len(result) == 5 * 4
    for code, period, pct, row_count, estimate in result:
        loads = np.array(
            [x for c, ts, x in rows if c == code and period in ("all", str(ts)[:7])]
        )
        assert row_count == len(loads)
        assert (loads < estimate).mean() <= (pct + 1) / 100
        assert (loads <= estimate).mean() >= (pct - 1) / 100


def test_key_imported_on_two_dates_is_counted_once(spark, rows):
    import_dates = F.explode(F.array(utc_day(), F.date_add(utc_day(), 1)))
    df = readings(spark, rows).withColumn("import_date", import_dates)
    result_df = sketches.estimate_distinct_readings(
        sketches.build_daily_key_sketches({ACTUAL_LOAD: df})
    )
    overall = result_df.filter("period = 'all'").first()
    assert overall.row_count == 2 * len(rows)
    assert overall.distinct_keys == pytest.approx(len(rows), rel=0.05)


def test_approx_distinct_readings_on_edge_case_data(spark, odd_dir):
    exact_sql = """
        SELECT period, count(*), count(DISTINCT (country_code, ts))
        FROM raw_generation, unnest([printf('%d-%02d', year, month), 'all']) AS _(period)
        WHERE country_code IS NOT NULL AND ts IS NOT NULL GROUP BY period
    """
    expected = {
        period: (row_count, pytest.approx(key_count, rel=0.05))
        for period, row_count, key_count in map(
            dict.values, run_sql(exact_sql, odd_dir).to_pylist()
        )
    }
    result_df = queries.approx_distinct_readings(spark, odd_dir).filter(
        "source = 'generation'"
    )
    assert {row.period: row[2:] for row in result_df.collect()} == expected
