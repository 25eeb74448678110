"""Helpers for comparing Spark results with DuckDB queries over the same dataset folder."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from gridhouse.sources.dataset import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB with the dataset's tables as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-9
    )


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (
            field.name,
            field.type.value_type if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    """Convert to pandas, casting non-float columns to strings and sorting by those first."""
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    pdf = table.select(float_cols).to_pandas()
    for name in set(table.column_names) - set(float_cols):
        column = table[name]
        strings = (
            map(str, column.to_pylist()) if pa.types.is_list(column.type) else None
        )
        pdf[name] = list(strings) if strings else column.cast(pa.string()).to_pandas()
    sort_cols = sorted(table.column_names, key=lambda name: name in float_cols)
    return pdf[sort_cols].sort_values(sort_cols, ignore_index=True)
