"""Register folders in the catalog. Marker files track the entries so writers can refresh them."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from gridhouse.sources.folders import Folder
from gridhouse.sources.partitions import NULL_PARTITION

_MARKER_PREFIX = "_published-"
_FOLDER_PROPERTY = "gridhouse.folder"


@dataclass(frozen=True)
class CatalogEntry:
    """The catalog name, description and column comments of a table or view."""

    text: str
    description: str = ""
    comments: Mapping[str, str] = field(default_factory=dict)

    def commented(self, column: str, data_type: str = "") -> str:
        """Return a column's DDL definition, including its comment if it has one."""
        comment = (
            f"COMMENT {quote_sql_string(self.comments[column])}"
            if column in self.comments
            else ""
        )
        return f"`{column}` {data_type} {comment}"


def quote_sql_string(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def write_publish_marker(folder: Folder, entry: CatalogEntry) -> None:
    """Write a marker file recording that the folder is published as `entry`."""
    if not folder.holds(_MARKER_PREFIX + entry.text):
        folder.write_marker(_MARKER_PREFIX + entry.text, {})


def list_published_entries(folder: Folder) -> list[tuple[CatalogEntry, str]]:
    """Return (entry, path) for each published catalog entry that still points into the folder."""
    spark, entries = folder.spark, []
    for marker in folder.glob(f"{_MARKER_PREFIX}*"):
        table = marker.removeprefix(_MARKER_PREFIX)
        if spark.catalog.tableExists(table):
            metadata = json.loads(
                spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0]
            )
            path = metadata.get("table_properties", {}).get(_FOLDER_PROPERTY)
            if f"{path}/".startswith(f"{folder.qualified_path}/"):
                comments = {
                    c["name"]: c["comment"]
                    for c in metadata["columns"]
                    if "comment" in c
                }
                entries.append(
                    (CatalogEntry(table, metadata.get("comment", ""), comments), path)
                )
    return entries


def create_external_table(
    entry: CatalogEntry,
    folder: Folder,
    schema: StructType,
    partition_by: Sequence[str],
    partitions: Sequence[str],
) -> None:
    """Create or replace an external table over the given partitions of a folder.

    The table is built under a staging name and then renamed, so readers never see a partial table.
    """
    spark = folder.spark
    exists = spark.catalog.tableExists(entry.text)
    if exists and spark.catalog.getTable(entry.text).tableType != "EXTERNAL":
        raise ValueError(f"{entry.text} is not an external table")
    folder.make()
    staging_table = f"{entry.text}_{uuid.uuid4().hex[:8]}"
    path = quote_sql_string(folder.qualified_path)
    columns = ", ".join(
        entry.commented(column.name, column.dataType.simpleString())
        for column in schema
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE {staging_table} ({columns}) USING parquet {partition_clause} LOCATION {path} "
        f"COMMENT {quote_sql_string(entry.description)} TBLPROPERTIES ('{_FOLDER_PROPERTY}' = {path})"
    )
    add_partitions(staging_table, folder, partitions)
    spark.sql(f"DROP TABLE IF EXISTS {entry.text}")
    spark.sql(f"ALTER TABLE {staging_table} RENAME TO {entry.text}")


def add_partitions(table: str, folder: Folder, partitions: Sequence[str]) -> None:
    """Register partitions such as `year=2024/month=03` and refresh the table's cached file listing."""

    def to_spec(partition: str) -> str:
        pairs = (segment.split("=") for segment in partition.split("/"))
        values = (
            f"{key} = {'NULL' if value == NULL_PARTITION else quote_sql_string(value)}"
            for key, value in pairs
        )
        return f"PARTITION ({', '.join(values)}) LOCATION {quote_sql_string(f'{root}/{partition}')}"

    root = folder.qualified_path
    if partitions:
        folder.spark.sql(
            f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(map(to_spec, partitions))}"
        )
    folder.spark.catalog.refreshTable(table)


def create_or_replace_view(
    spark: SparkSession, entry: CatalogEntry, query: str
) -> None:
    """Create or replace a view with the entry's description and column comments."""
    columns = ", ".join(map(entry.commented, spark.sql(query).columns))
    spark.sql(
        f"CREATE OR REPLACE VIEW {entry.text} ({columns}) "
        f"COMMENT {quote_sql_string(entry.description)} AS {query}"
    )


def create_range_function(spark: SparkSession, relation: str, query: str) -> None:
    """Register `query` as the table function `<relation>_between(start_ts, end_ts)`.

    Spark resolves table functions only in the current namespace, so callers must `USE` it first.
    """
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {relation}_between"
        "(start_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ) "
        f"RETURNS TABLE COMMENT 'The rows from start_ts up to but excluding end_ts' RETURN {query}"
    )
