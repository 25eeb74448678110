"""Partitioning helpers that keep task size bounded as the input grows.

Spark sizes tasks by compressed bytes. Readings compress so well that one task can hold millions of
rows, and needs many times its input size in memory to sort or group them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridhouse.functions.time import utc_day
from gridhouse.sources.folders import input_bytes

DAY_KEY = "day_of_ts"

Job = Callable[[DataFrame], DataFrame]

_VALUES_PER_TASK = 8_000_000
# Approximate per-row memory overhead of a sort or hash table, measured in column values.
_ROW_OVERHEAD = 10
_TASKS_PER_SKEWED_DAY = 4
_MIN_SKEW_THRESHOLD = 1_000
# Hash partitioning is balanced only if each task gets roughly this many days or more.
_WHOLE_DAYS_PER_TASK = 16
_FILE_BYTES_PER_TASK = 3 << 20
_VALUES_PER_WRITER = 64_000_000
_SMALL_SCAN_CONFIG = {
    "spark.sql.files.maxPartitionBytes": "6m",
    "spark.sql.files.openCostInBytes": "192k",
}


def by_day(
    df: DataFrame, job: Job, skew_job: Job | None = None, series: str | None = None
) -> DataFrame:
    """Run a job that processes each UTC day independently, using one shuffle for all its steps.

    The job receives the rows partitioned by day, with the day added as `DAY_KEY`. Its aggregations
    and windows need no further shuffle if they include that column, which is dropped at the end.

    Row counts per day are collected first; the date range bounds their number. Skewed days that are
    too large for one task, e.g. due to mass duplicates, go to `skew_job` (default: `job`) without
    repartitioning, so Spark reduces them map-side and then shuffles by the job's full keys.

    If the job also processes each value of a string column independently, pass it as `series`.
    When days are large, rows are then partitioned by day and series to keep task size bounded. Skew
    is then detected per series-day; each skewed key would fill a task, so there are few. If there
    are none, a downstream aggregation by series and `utc_day()` also reuses this partitioning.
    """
    day = F.col(DAY_KEY)
    dated_df = df.withColumn(DAY_KEY, utc_day())
    skew_key = F.unix_date(day)
    day_counts = dict(dated_df.groupBy(skew_key).count().collect())
    cores = df.sparkSession.sparkContext.defaultParallelism
    rows_per_task = _VALUES_PER_TASK // (len(df.columns) + _ROW_OVERHEAD)
    rows_per_core = max(_MIN_SKEW_THRESHOLD, sum(day_counts.values()) // cores + 1)
    skew_threshold = min(_TASKS_PER_SKEWED_DAY * rows_per_task, rows_per_core)
    by_series = (
        series
        and max(day_counts.values(), default=0) * _WHOLE_DAYS_PER_TASK > rows_per_task
    )
    skewed_counts = {
        key: count for key, count in day_counts.items() if count > skew_threshold
    }
    if skewed_counts and by_series:
        skew_key = F.concat_ws(" ", skew_key.cast("string"), series)
        skewed_counts = dict(
            dated_df.groupBy(skew_key)
            .count()
            .filter(F.col("count") > skew_threshold)
            .collect()
        )
    unskewed_count = sum(day_counts.values()) - sum(skewed_counts.values())
    num_partitions = max(2, unskewed_count // min(rows_per_task, rows_per_core) + 1)

    def run_partitioned(unskewed_df: DataFrame) -> DataFrame:
        if not by_series:
            return job(unskewed_df.repartition(num_partitions, day)).drop(DAY_KEY)
        # Repartition by the expression, because Spark loses a partitioning whose column is dropped.
        partitioned_df = unskewed_df.repartition(num_partitions, utc_day(), series)
        return job(partitioned_df.withColumn(DAY_KEY, utc_day())).drop(DAY_KEY)

    if not skewed_counts:
        return run_partitioned(dated_df)
    in_skewed_keys = skew_key.isin(skewed_counts.keys() - {None})
    is_skewed = F.when(skew_key.isNull(), None in skewed_counts).otherwise(
        in_skewed_keys
    )
    skewed_result = (skew_job or job)(dated_df.filter(is_skewed)).drop(DAY_KEY)
    return run_partitioned(dated_df.filter(~is_skewed)).unionByName(skewed_result)


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by `keys` for grouping or sorting, with one partition per few MB of input files.

    If that gives fewer partitions than cores, return `df` unchanged and leave the shuffle to Spark.
    """
    num_partitions = input_bytes(df) // _FILE_BYTES_PER_TASK
    is_small = num_partitions < df.sparkSession.sparkContext.defaultParallelism
    return df if is_small else df.repartition(num_partitions, *keys)


def with_small_scans(spark: SparkSession) -> SparkSession:
    """Clone the session with scan partitions of a few MB, so tasks can sort without spilling."""
    session = spark.newSession()
    for name, value in (
        spark.conf.getAll | _SMALL_SCAN_CONFIG
    ).items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def can_write_without_shuffle(df: DataFrame, *keys: str) -> bool:
    """Return whether `df` can be written partitioned by `keys` without a shuffle.

    Each task sorts its rows and writes one file per output partition it touches. So no task may be
    too large, and the file count may be at most twice what input sorted by `keys` could produce.
    """
    num_files, num_folders, num_tasks, max_task_rows = (
        df.select(F.spark_partition_id().alias("task"), *keys)
        .groupBy("task", *keys)
        .count()
        .withColumn("held", F.sum("count").over(Window.partitionBy("task")))
        .agg(
            F.count("*"),
            F.count_distinct(*keys),
            F.count_distinct("task"),
            F.max("held"),
        )
        .first()
    )
    fits_in_memory = (max_task_rows or 0) * (
        len(df.columns) + _ROW_OVERHEAD
    ) <= _VALUES_PER_WRITER
    return fits_in_memory and num_files <= 2 * (num_folders + num_tasks)
