"""Replay stored tables through a streaming job for backfills or testing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhouse.operators.frames import union_all
from gridhouse.session import map_concurrently, create_scratch_folder
from gridhouse.streaming.runner import StreamJob, start


def replay(
    spark: SparkSession,
    job: StreamJob,
    tables: Mapping[str, DataFrame],
    arrival: Column,
    num_waves: int = 3,
) -> None:
    """Deliver tables to a temporary input folder in increments (waves), running a job after each.

    The job stops after processing each wave and resumes from its checkpoint for the next, just
    as it does when a scheduler starts it every few hours.

    Args:
        spark: The Spark session.
        job: The job to run.
        tables: The DataFrame for each of the job's inputs, keyed by input name.
        arrival: A non-null numeric column; rows with smaller values are delivered earlier.
        num_waves: The number of deliveries, each covering an equal range of `arrival`.
    """
    root = create_scratch_folder(spark, "replay")
    arrivals_df = union_all(df.select(arrival.alias("at")) for df in tables.values())
    min_arrival, max_arrival = arrivals_df.agg(F.min("at"), F.max("at")).first()
    bucket = F.width_bucket(arrival, F.lit(min_arrival), F.lit(max_arrival), num_waves)
    wave_col = F.least(F.coalesce(bucket, F.lit(1)), F.lit(num_waves))

    def stage_input(name: str) -> None:
        df = tables[name]
        staging_folder = root / f"waiting/{name}"
        df.withColumn("wave", wave_col).write.partitionBy("wave").parquet(
            staging_folder.path
        )
        if not staging_folder.holds("wave=*"):
            # Write an empty file for an empty input so that the job still creates its tables.
            df.write.parquet(f"{staging_folder.path}/wave=1")
        (root / f"inbox/{name}").make()

    map_concurrently(spark, stage_input, job.inputs)
    for wave in range(1, num_waves + 1):
        for wave_dir in (root / "waiting").glob(f"*/wave={wave}"):
            root.rename(f"waiting/{wave_dir}", f"inbox/{wave_dir}")
        start(
            spark, job, f"{root.path}/inbox", f"{root.path}/checkpoint"
        ).awaitTermination()
