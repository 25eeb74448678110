"""Tests for warehouse table storage layout and atomic rebuilds."""

from __future__ import annotations

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gridhouse.functions.time import HOUR
from gridhouse.plans import models
from gridhouse.session import create_scratch_folder
from gridhouse.sources.folders import Folder, TemporaryFolder
from gridhouse.sources.warehouse import (
    BY_DAY,
    BY_DAY_ORDERED,
    UNPARTITIONED,
    collect_distinct_days,
)
from tests.samples import parse_ts, data_file_mtimes, readings


def make_hourly_readings(spark, start, hours):
    rows = [("DE", parse_ts(start) + hour * HOUR, hour) for hour in range(hours)]
    random.Random(1).shuffle(rows)
    return readings(spark, rows)


def test_rebuild_overwrites_table_and_drops_stale_partitions(spark, warehouse):
    table = warehouse.table("load", BY_DAY)
    for start, hours in (("2024-03-01", 72), ("2024-03-05", 30), ("2024-03-02", 1)):
        table.rebuild(make_hourly_readings(spark, start, hours))
        assert table.read().count() == table.current_build().row_count == hours
    table.rebuild(table.read().limit(0))
    assert table.read().collect() == []
    assert table.read().columns == ["country_code", "ts", "actual_load"]


def test_failed_rebuild_preserves_previous_build(spark, warehouse):
    table = warehouse.table("load", BY_DAY)
    table.rebuild(make_hourly_readings(spark, "2024-03-01", 5)).rebuild(
        make_hourly_readings(spark, "2024-03-01", 3)
    )
    failing_expr = F.raise_error(F.col("country_code")).cast("double")
    with pytest.raises(PySparkException):
        table.rebuild(table.read().withColumn("actual_load", failing_expr))
    assert table.read().count() == 3
    assert (
        table.rebuild(make_hourly_readings(spark, "2024-03-01", 4)).read().count() == 4
    )


def test_read_raises_if_table_was_never_built(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read("nothing")


def test_facts_are_partitioned_by_day_and_sorted_within_files(spark, warehouse):
    table = warehouse.table("load", BY_DAY_ORDERED).rebuild(
        make_hourly_readings(spark, "2024-03-30", 72)
    )
    files = list(Path(table.current_build().folder.path).rglob("*.parquet"))
    assert len(files) == 3
    for file in files:
        timestamps = pq.ParquetFile(file).read()["ts"].to_pylist()
        assert timestamps == sorted(timestamps)
        assert {f"partition_day={ts.date()}" for ts in timestamps} == {file.parent.name}


def test_date_dimension_is_partitioned_by_month(spark, warehouse):
    table = models.calendar_table(warehouse).rebuild(
        models.build_dim_date(spark, date(2016, 6, 1))
    )
    assert len(data_file_mtimes(table.folder.path)) == 12
    first_row = table.read().orderBy("date").first()
    assert first_row == (parse_ts("2016-01-01"), 1, "January", "Jan", 1, 2016, "Q1", 53)
    assert models.build_dim_date(spark, date(2015, 12, 31)).count() == 0


def test_read_range_prunes_partitions_outside_range(spark, warehouse):
    table = warehouse.table("load", BY_DAY_ORDERED).rebuild(
        make_hourly_readings(spark, "2024-03-01", 96)
    )
    build_dir = Path(table.current_build().folder.path)
    # Corrupt the partitions on either side of the range so the read fails unless they are pruned.
    for file in build_dir.glob("partition_day=2024-03-0[14]/*.parquet"):
        file.write_bytes(b"not a Parquet file")
    rows = table.read_range(
        parse_ts("2024-03-02 22:00"), parse_ts("2024-03-04 00:00")
    ).collect()
    assert sorted(row.actual_load for row in rows) == list(range(46, 72))
    tz_offset_rows = table.read_range(
        parse_ts("2024-03-03 00:00+01:00"), parse_ts("2024-03-03 02:00+01:00")
    ).collect()
    assert sorted(row.actual_load for row in tz_offset_rows) == [47, 48]
    assert (
        table.read_range(parse_ts("2024-03-03"), parse_ts("2024-03-02")).collect() == []
    )


def test_append_new_is_idempotent(spark, warehouse):
    table = warehouse.table("load", BY_DAY)
    ts = parse_ts("2024-03-01")
    df = readings(
        spark, [("DE", ts, None), ("DE", ts, None), ("DE", ts, 1), ("DE", None, 1)]
    )
    for _ in range(2):
        table.append_new(df, collect_distinct_days(df))
        assert table.read().count() == 3


@pytest.mark.parametrize(
    "layout", [BY_DAY, UNPARTITIONED], ids=["by_day", "unpartitioned"]
)
def test_merge_preserves_existing_rows_including_null_timestamps(
    spark, warehouse, layout
):
    existing_df = readings(spark, [("DE", parse_ts("2024-03-01"), 1), ("DE", None, 2)])
    table = warehouse.table("load", layout).rebuild(existing_df)
    incoming_df = readings(spark, [("DE", None, 2), ("FR", None, 3)])
    table.merge(
        incoming_df, collect_distinct_days(incoming_df), lambda df: df.distinct()
    )
    assert sorted(row.actual_load for row in table.read().collect()) == [1, 2, 3]


def test_append_does_not_commit_task_output_from_killed_job(spark, warehouse):
    table = warehouse.table("load").rebuild(
        make_hourly_readings(spark, "2024-03-01", 1)
    )
    orphaned_task_dir = (
        f"{table.current_build().folder.path}/_temporary/0/task_1_0001_m_000000"
    )
    make_hourly_readings(spark, "2024-03-02", 1).write.parquet(orphaned_task_dir)
    table.append_new(make_hourly_readings(spark, "2024-03-02", 1))
    assert table.read().count() == 2


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    first_path = create_scratch_folder(session, "test").path
    second_path = create_scratch_folder(session, "test").path
    assert first_path != second_path
    assert Path(first_path).parent == Path(second_path).parent == tmp_path


def test_temporary_folder_rejects_existing_directory(spark, tmp_path):
    (tmp_path / "precious").mkdir()
    with pytest.raises(FileExistsError):
        TemporaryFolder(Folder(spark, str(tmp_path)), "precious")
