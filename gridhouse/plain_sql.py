"""Reference DuckDB SQL for the named queries.

The SQL is written for clarity rather than scale, and the tests compare each query against it.
A query's SQL lives in `sql/<query name>.sql` in the query's own package. It references dataset
tables by name, and may use the tables defined in `sources/sql/common_tables.sql`.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def get_plain_sql(query: Callable) -> str | None:
    """Return the full reference SQL for a query function, or None if it has no SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    sql_path = package and files(package) / "sql" / f"{query.__name__}.sql"
    if not sql_path or not sql_path.is_file():
        return None
    common_path = files("gridhouse.sources") / "sql" / "common_tables.sql"
    return f"{common_path.read_text('utf-8')}SELECT * FROM (\n{sql_path.read_text('utf-8')})"
