"""Test each named query against its reference SQL on typical, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from gridhouse.named_queries import named_queries
from gridhouse.plain_sql import get_plain_sql
from tests.compare import assert_same_rows, run_sql

QUERIES = named_queries()


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "empty_dir"])
def outcomes(request, spark):
    """Run the selected queries and return the dataset directory and a future per query.

    Job scheduling overhead dominates on tables this small, so the queries run concurrently.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
        and item.callspec.params["outcomes"] == request.param
    ]
    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in selected_names
        }
    return data_dir, futures


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_reference_sql(name, outcomes, odd_dir):
    data_dir, futures = outcomes
    actual = futures[name].result()
    if data_dir == odd_dir:
        assert actual.num_rows > 0
    if reference_sql := get_plain_sql(QUERIES[name]):
        assert_same_rows(actual, run_sql(reference_sql, data_dir))


@pytest.mark.parametrize(
    "other",
    [
        {"key": ["a", "a"], "value": [1.0, 2.0]},
        {"key": ["a", None], "value": [1.0, 2.001]},
        {"key": ["a", None], "value": [1.0, None]},
        {"key": ["a", None], "value": [2.0, 1.0]},
        {"key": ["a", None], "value": [1, 2]},
        {"key": ["a"], "value": [1.0]},
    ],
)
def test_assert_same_rows_detects_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows(
            pa.table({"key": ["a", None], "value": [1.0, 2.0]}), pa.table(other)
        )
