"""Read landing folders containing mixed-schema files written by other tools.

These files differ in column order, case and count, which Spark resolves by name. They also differ
in type: pandas writes nanosecond timestamps and stores whole-number measures as integers, and
Spark can read neither with the declared schema. Executors therefore inspect each Parquet footer
first. Dates whose files share the same column types are grouped by those types and scanned by
Spark; files for other dates are converted individually with Arrow on the executors. Only one row
per date is collected to the driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructField

from gridhouse.feeds import DATE_PARTITION_COLUMNS, Feed
from gridhouse.functions.keys import logical_date
from gridhouse.functions.time import EPOCH, MICROSECOND, instant, interval
from gridhouse.operators.frames import union_all
from gridhouse.session import register_pickle_by_value
from gridhouse.sources.folders import Folder
from gridhouse.sources.landing import list_files

register_pickle_by_value(__name__)

_TIME_UNITS = ("ms", "us", "ns")


class MixedSchemaReader:
    """Reads a feed's date-partitioned folder whose files may have different schemas.

    Attributes:
        row_counts: Row count per logical date, taken from the Parquet footers.
    """

    def __init__(self, folder: Folder, feed: Feed) -> None:
        self.folder, self.feed = folder, feed
        self._files = list_files(folder).select("path", *DATE_PARTITION_COLUMNS)
        self._uniform: dict[tuple[str, ...], list[str]] = defaultdict(list)
        self._mixed: list[str] = []
        self.row_counts: dict[date, int] = defaultdict(int)
        for day, path, stored_types, is_uniform, row_count in self._survey().collect():
            (self._uniform[tuple(stored_types)] if is_uniform else self._mixed).append(
                path
            )
            self.row_counts[day] += row_count

    def read(self) -> DataFrame:
        """Read all rows with the declared column names, order and types.

        Columns match by name, ignoring case. Extra columns are dropped and missing ones are null.
        """
        scans = [self.folder.spark.read.schema(self.feed.landed_schema).parquet()]
        scans += [
            self._scan(stored_types, paths)
            for stored_types, paths in self._uniform.items()
        ]
        return union_all([*scans, self._convert()] if self._mixed else scans)

    def _survey(self) -> DataFrame:
        declared_types = {
            field.name: field.dataType.simpleString() for field in self.feed.file_schema
        }

        def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                metadata = [
                    _read_types_and_row_count(path, declared_types)
                    for path in batch["path"].to_pylist()
                ]
                stored_types, row_counts = map(pa.array, zip(*metadata, strict=True))
                yield batch.append_column("form", stored_types).append_column(
                    "size", row_counts
                )

        schema = (
            "path string, year int, month int, day int, form array<string>, size bigint"
        )
        return (
            self._files.mapInArrow(read_footers, schema)
            .groupBy(logical_date(), _parent_path())
            .agg(F.min("form"), F.min("form") == F.max("form"), F.sum("size"))
        )

    def _scan(self, stored_types: tuple[str, ...], paths: list[str]) -> DataFrame:
        columns = list(zip(self.feed.file_schema, stored_types, strict=True))
        read_types = {
            field.name: "bigint" if dtype in _TIME_UNITS else dtype
            for field, dtype in columns
        }
        read_types |= dict.fromkeys(DATE_PARTITION_COLUMNS, "int")
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in read_types.items()
        )
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        df = reader.parquet(*paths, pathGlobFilter="*.parquet")
        return df.select(
            *(_cast_to_declared_type(*column) for column in columns),
            *DATE_PARTITION_COLUMNS,
        )

    def _convert(self) -> DataFrame:
        schema = to_arrow_schema(self.feed.landed_schema)

        def conform_to_schema(batch: pa.RecordBatch, file_info: dict) -> pa.RecordBatch:
            columns = dict.fromkeys(schema.names, pa.nulls(len(batch)))
            columns |= {name.lower(): batch[name] for name in batch.column_names}
            columns |= {
                name: pa.repeat(file_info[name], len(batch))
                for name in DATE_PARTITION_COLUMNS
            }
            return pa.record_batch(
                [
                    _cast_arrow_column(columns[field.name], field.type)
                    for field in schema
                ],
                schema,
            )

        def convert_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for file_info in (row for batch in batches for row in batch.to_pylist()):
                with _open_parquet_file(file_info["path"]) as reader:
                    for data_batch in reader.iter_batches():
                        yield conform_to_schema(data_batch, file_info)

        mixed_files_df = self._files.where(_parent_path().isin(self._mixed))
        return mixed_files_df.mapInArrow(convert_files, self.feed.landed_schema)


def read_mixed_files(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read a feed's folder, conforming every file to the declared schema."""
    return MixedSchemaReader(Folder(spark, path), feed).read()


def arrow_location(hadoop_path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    uri = hadoop_path.removeprefix("file:").replace("s3a://", "s3://", 1)
    return pyarrow.fs.FileSystem.from_uri(uri)


def _parent_path() -> Column:
    return F.regexp_replace("path", "/[^/]*$", "")


def _open_parquet_file(path: str) -> pq.ParquetFile:
    file_system, arrow_path = arrow_location(path)
    return pq.ParquetFile(arrow_path, filesystem=file_system)


def _read_types_and_row_count(
    path: str, declared_types: dict[str, str]
) -> tuple[list[str], int]:
    """Return each declared column's stored type (SQL type or timestamp unit) and the row count."""
    with _open_parquet_file(path) as reader:
        parquet_schema = reader.schema
        row_count = reader.metadata.num_rows
    legacy_timestamps = {
        column.path for column in parquet_schema if column.physical_type == "INT96"
    }
    stored_types = dict(declared_types)
    for field in parquet_schema.to_arrow_schema():
        if field.name.lower() in declared_types:
            is_legacy = field.name in legacy_timestamps
            stored_types[field.name.lower()] = (
                "timestamp" if is_legacy else _stored_type_name(field.type)
            )
    return list(stored_types.values()), row_count


def _stored_type_name(arrow_type: pa.DataType) -> str:
    if pa.types.is_timestamp(arrow_type):
        return arrow_type.unit
    # Parquet stores null-typed columns as 32-bit integers.
    return (
        "int"
        if pa.types.is_null(arrow_type)
        else from_arrow_type(arrow_type).simpleString()
    )


def _cast_arrow_column(values: pa.Array, declared_type: pa.DataType) -> pa.Array:
    """Cast an Arrow column to its declared type, mirroring `_cast_to_declared_type`."""
    if pa.types.is_timestamp(values.type) and values.type.unit == "ns":
        values = pc.floor_temporal(values.cast(pa.timestamp("ns")), unit="microsecond")
    return values.cast(declared_type, safe=False)


def _cast_to_declared_type(field: StructField, stored_type: str) -> Column:
    """Cast a column to its declared type. Timestamps become UTC, floored to the microsecond."""
    value = F.col(field.name)
    if stored_type == "timestamp":
        micros = F.unix_micros(value)
    elif stored_type == "ms":
        micros = value * 1000
    elif stored_type == "us":
        micros = value
    elif stored_type == "ns":
        micros = F.call_function("div", value - F.pmod(value, 1000), F.lit(1000))
    else:
        return value.cast(field.dataType).alias(field.name)
    return (instant(EPOCH) + interval(MICROSECOND) * micros).alias(field.name)
