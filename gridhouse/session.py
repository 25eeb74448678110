"""SparkSession setup and helpers for materializing DataFrames and running concurrent jobs."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridhouse.sources.folders import Folder, TemporaryFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# In local mode, listing files on the driver is faster than launching listing tasks, tasks are cheap
# enough to spread small shuffles over all cores, and throughput matters more than GC pauses.
_LOCAL_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If omitted, `master` comes from the cluster configuration."""
    builder = SparkSession.builder.appName("gridhouse").config(map=_SETTINGS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=_LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


def create_scratch_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    """Create a folder that is accessible to all executors and deleted on application exit.

    It is created under `spark.checkpoint.dir`, which may be unset only in local mode.
    """
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder shared by all executors."
            )
        base_dir = tempfile.gettempdir()
    return Folder(spark, base_dir).make_temporary(f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write `df` as Parquet to `folder` (a scratch folder by default) and read it back.

    This truncates the lineage, survives executor loss and gives the planner an accurate size.
    """
    spark = df.sparkSession
    path = f"{(folder or create_scratch_folder(spark, 'step')).path}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `df` for a `with` block, then clean up so long-running jobs don't leak files."""
    folder = create_scratch_folder(df.sparkSession, "step")
    try:
        yield materialize(df, folder)
    finally:
        folder.discard()


class IterationCheckpointer:
    """Checkpoints each step of an iterative computation, retaining only the latest checkpoint."""

    def __init__(self, prefix: str) -> None:
        self._purpose = prefix
        self._folder: TemporaryFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize `df` and delete the previous checkpoint, making its DataFrame unreadable."""
        folder = create_scratch_folder(df.sparkSession, self._purpose)
        checkpointed_df = materialize(df, folder)
        if self._folder:
            self._folder.discard()
        self._folder = folder
        return checkpointed_df


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark job per item concurrently, so stragglers don't idle the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_parallel_jobs(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run several independent Spark jobs concurrently."""
    return map_concurrently(spark, lambda job: job(), jobs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as a run report or model coefficients."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors don't need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
