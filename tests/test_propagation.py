"""Tests for incremental propagation of new fetches to fact tables, including failure recovery."""

from __future__ import annotations

import pytest

from gridhouse.feeds import ACTUAL_LOAD
from gridhouse.functions.time import DAY
from gridhouse.plans import models, propagation
from gridhouse.plans.compaction import compact_landing
from tests.samples import (
    parse_ts,
    data_file_mtimes,
    landed,
    make_landed_row,
    make_response,
    responses,
)

TODAY = parse_ts("2024-03-09")


@pytest.fixture
def refetch(spark, landing):
    """A response replacing a DE import that also contained earlier days and a null timestamp."""
    rows = [
        make_landed_row("DE", TODAY - days * DAY, days, imported=TODAY)
        for days in range(3)
    ]
    rows += [
        make_landed_row("DE", None, 5, imported=TODAY),
        make_landed_row("DE", TODAY - DAY, 1),
    ]
    rows += [make_landed_row("FR", TODAY - 4 * DAY, 4, imported=TODAY)]
    landing.append(ACTUAL_LOAD, landed(spark, ACTUAL_LOAD, rows))
    return responses(spark, make_response(1, "DE", TODAY.date(), [9]))


def assert_changes_propagated(warehouse):
    for table_name in ("stg_actual_load", "fct_actual_load"):
        assert sorted(
            row.actual_load for row in warehouse.read(table_name).collect()
        ) == [1, 4, 9]


def get_partition_file_mtimes(warehouse, day=""):
    file_mtimes = data_file_mtimes(warehouse.root.path).items()
    return {
        path: mtime for path, mtime in file_mtimes if f"partition_day={day}" in path
    }


def test_rerun_recovers_from_failure_before_fact_write(
    landing, warehouse, refetch, monkeypatch
):
    original_replace_days = propagation.replace_days

    def fail_on_fact_table(table, df, days):
        if table.folder.path.endswith(models.LOAD_FACT.name):
            raise InterruptedError
        original_replace_days(table, df, days)

    propagation.sync_warehouse(landing, warehouse)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(propagation, "replace_days", fail_on_fact_table)
        propagation.propagate_fetches(refetch, landing, warehouse, [ACTUAL_LOAD])
    propagation.propagate_fetches(refetch, landing, warehouse, [ACTUAL_LOAD])
    assert_changes_propagated(warehouse)
