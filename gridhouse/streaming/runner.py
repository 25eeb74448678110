"""Run a streaming job over files arriving in an input folder."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gridhouse.sources.folders import Folder


class StreamJob(Protocol):
    """A job that consumes one or more streams.

    Attributes:
        inputs: The declared schema of each stream, keyed by its input subfolder name.
    """

    inputs: Mapping[str, StructType | str]

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Combine the streams, given in `inputs` order, into the one that `apply` processes."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the job's tables. Must be idempotent: batches may be retried."""


def start(
    spark: SparkSession,
    job: StreamJob,
    input_dir: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    max_batch_bytes: int | None = None,
) -> StreamingQuery:
    """Start a job, or resume it from its checkpoint.

    Args:
        spark: The Spark session.
        job: The job to run.
        input_dir: A folder with a subfolder of Parquet files per input. Each file is read once, so
            updated data needs a new file name.
        checkpoint_dir: A folder on shared storage dedicated to this job.
        trigger_interval: An interval such as '5 minutes'; None to process available data and stop.
        max_batch_bytes: Approximate batch size limit per input, used to split up a backlog.
    """
    streams = []
    for name, schema in job.inputs.items():
        folder = Folder(spark, input_dir) / name
        folder.make()
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
        if max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        streams.append(reader.parquet(folder.path))
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        job.prepare(*streams)
        .writeStream.foreachBatch(job.apply)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
