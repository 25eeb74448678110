"""Partitioned Parquet writes that can be retried after an interruption.

Assumes a single writer per folder at a time.
"""

from __future__ import annotations

import secrets
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from gridhouse.sources.folders import Folder, TemporaryFolder

# Spark's placeholder for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
FILE_NO = "file_no"

_REWRITE_PREFIX = "_rewrite-"
_READY_MARKER = "_ready.json"
_FINISHED_MARKER = "_finished.json"


class UnfinishedRewriteError(RuntimeError):
    """Raised when a folder has a pending rewrite, so a read could miss partitions."""


def rebalance_by_partition(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows by the partition columns to reduce the number of output files.

    Unlike `repartition`, a rebalance splits a partition that is too large for one task.
    """
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def sorted_writer(
    rows: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a partitioned writer that sorts each file by `sort_by` and uses Zstandard compression."""
    if sort_by:
        rows = rows.sortWithinPartitions(*partition_by, *sort_by)
    return rows.write.option("compression", "zstd").partitionBy(*partition_by)


def append_partitions(
    rows: DataFrame,
    folder: Folder,
    partition_by: Sequence[str],
    sort_by: Sequence[str] = (),
) -> None:
    """Append `rows` to their partitions."""
    # Hadoop commits all completed task output under the application attempt ID. With the default
    # ID, that would include output from a previously killed job and duplicate its rows.
    attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
    writer = sorted_writer(rows, partition_by, sort_by)
    writer.mode("append").options(**attempt_options).parquet(folder.path)


def overwrite_partitions(
    rows: DataFrame,
    folder: Folder,
    partition_by: Sequence[str],
    sort_by: Sequence[str] = (),
) -> None:
    """Overwrite only the partitions present in `rows`, using dynamic partition overwrite.

    `rows` must not be read from `folder`, because a retry has to recompute them.
    """
    writer = sorted_writer(rows, partition_by, sort_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        folder.path
    )


def overwrite_folder(
    rows: DataFrame,
    folder: Folder,
    partition_by: Sequence[str],
    sort_by: Sequence[str] = (),
) -> None:
    """Overwrite the entire folder. `rows` must not be read from `folder`."""
    writer = sorted_writer(rows, partition_by, sort_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        folder.path
    )


def rewrite_partitions(
    rows: DataFrame,
    folder: Folder,
    partition_by: Sequence[str],
    sort_by: Sequence[str] = (),
) -> None:
    """Overwrite partitions with rows derived from those same partitions.

    Spark deletes the old partition just before moving the new one into place. A failure between
    those steps would lose data, so the new rows are first staged alongside the folder's data.
    `recover_rewrites` commits the staged rows if this call is interrupted.
    """
    _rewrite(
        rows, folder, {"partition_by": list(partition_by), "sort_by": list(sort_by)}
    )


def rewrite_subfolder(
    rows: DataFrame,
    folder: Folder,
    subfolder: str,
    files: int,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
    verify: Callable[[DataFrame], None],
) -> None:
    """Rewrite a whole subfolder, possibly with a new layout, staging as `rewrite_partitions` does.

    `files` is the number of output files, and the `FILE_NO` column assigns each row to one.
    `verify` receives the staged rows and may raise to abort the rewrite.
    """
    layout = {"partition_by": list(partition_by), "sort_by": list(sort_by)}
    _rewrite(rows, folder, layout | {"subfolder": subfolder, "files": files}, verify)


def recover_rewrites(folder: Folder) -> bool:
    """Complete pending rewrites from an interrupted run and return whether there were any."""
    pending = _unfinished(folder)
    for staging_folder in pending:
        staged_df = folder.spark.read.parquet(f"{staging_folder.path}/rows")
        _overwrite_target(
            staged_df, folder, **staging_folder.read_marker(_READY_MARKER)
        )
        staging_folder.write_marker(_FINISHED_MARKER, {})
    return bool(pending)


def require_no_pending_rewrites(folder: Folder) -> None:
    """Raise if a rewrite is in progress or was interrupted. Call this before reading the folder."""
    if _unfinished(folder):
        raise UnfinishedRewriteError(f"A rewrite of {folder.path} has not finished")


def _unfinished(folder: Folder) -> list[Folder]:
    markers = folder.glob(f"{_REWRITE_PREFIX}*/{_READY_MARKER}")
    ready_folders = (folder / marker.split("/")[0] for marker in markers)
    return [
        staging_folder
        for staging_folder in ready_folders
        if not staging_folder.holds(_FINISHED_MARKER)
    ]


def _rewrite(
    rows: DataFrame,
    folder: Folder,
    write_options: dict,
    verify: Callable[[DataFrame], None] | None = None,
) -> None:
    staging_folder = TemporaryFolder(folder, f"{_REWRITE_PREFIX}{uuid.uuid4().hex}")
    try:
        rows.write.parquet(f"{staging_folder.path}/rows")
        staged_df = folder.spark.read.schema(rows.schema).parquet(
            f"{staging_folder.path}/rows"
        )
        if verify:
            verify(staged_df)
    except Exception:
        staging_folder.discard()
        raise
    staging_folder.write_marker(_READY_MARKER, write_options)
    _overwrite_target(staged_df, folder, **write_options)
    staging_folder.discard(_READY_MARKER)


def _overwrite_target(
    rows: DataFrame,
    folder: Folder,
    partition_by: list[str],
    sort_by: list[str],
    subfolder: str | None = None,
    files: int | None = None,
) -> None:
    if subfolder:
        repartitioned_df = rows.repartitionById(files, FILE_NO).drop(FILE_NO)
        overwrite_folder(repartitioned_df, folder / subfolder, partition_by, sort_by)
    else:
        overwrite_partitions(rows, folder, partition_by, sort_by)
