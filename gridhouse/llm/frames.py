"""DataFrame utilities shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridhouse.session import create_scratch_folder
from gridhouse.sources.folders import Folder

# Writes a DataFrame to storage and reads it back, so that it is computed only once.
Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROWS_PER_SAMPLE = 1_000


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def select_id_and_bytes(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and the bytes of `text`, to avoid conflicts with other columns."""
    return docs.select(F.col("doc_id").cast("long"), encode_utf8("text").alias("text"))


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def stored(rows: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Materialize `rows` in shared scratch storage and clean up the upstream shuffle files.

    Shuffle files are as large as the corpus itself, and Spark would otherwise keep them until its
    next garbage collection.
    """
    spark = rows.sparkSession
    path = f"{(folder or create_scratch_folder(spark, 'corpus')).path}/rows"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        if previous_setting != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def interim_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a materializer whose tables are deleted when the `with` block exits, even on error."""
    folder = create_scratch_folder(spark, purpose)
    table_ids = count()
    try:
        yield lambda rows: stored(rows, folder / str(next(table_ids)))
    finally:
        folder.discard()


def find_frequent_keys(
    rows: DataFrame, key: str, threshold: int, materialize: Materializer = stored
) -> DataFrame:
    """Return the values of `key` that occur in more than `threshold` rows, reading only `key`.

    The result is materialized so that Spark broadcasts it only if it is small, and skips the join
    if it is empty.
    """
    counts = rows.groupBy(key).count()
    return materialize(
        counts.filter(F.col("count") > threshold).select(key).hint("rebalance")
    )


def deduplicate_texts(texts: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the distinct (`doc_id`, `text`) pairs, dropping rows with a null id.

    Texts are compared only for ids that occur more than once.
    """
    valid_texts = texts.filter(F.col("doc_id").isNotNull())
    duplicate_ids = find_frequent_keys(valid_texts, "doc_id", 1, materialize)
    deduplicated = valid_texts.join(duplicate_ids, "doc_id", "semi").distinct()
    return valid_texts.join(duplicate_ids, "doc_id", "anti").union(deduplicated)


def with_shuffled_row_number(
    rows: DataFrame, group_col: str, key_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col`, a zero-based row number per group in deterministic pseudo-random order.

    Rows are ordered by a hash of `key_cols`, with a hash of the whole row as the tiebreaker. Each
    group is split into hash ranges that are numbered independently and offset by the sizes of the
    preceding ranges, so no task sorts an entire group or hot key. The numbering doesn't depend on
    partitioning or retries. `rows` is scanned several times, but only once with all its columns
    unless there is a hot key.
    """
    hash_prefix = F.shiftright("draw", 63 - get_shuffle_partitions(rows).bit_length())
    range_key = F.struct(
        F.col("row")[group_col].alias("group"), hash_prefix.alias("bits")
    )
    keyed = _drawn(rows.drop(output_col), key_cols).withColumn("range", range_key)
    range_sizes = keyed.groupBy("range").agg(F.sum("copies").alias("size"))
    cumulative_size = F.sum("size").over(
        Window.partitionBy("range.group").orderBy("range.bits")
    )
    range_offsets = range_sizes.withColumn("shift", cumulative_size - F.col("size"))
    range_window = Window.partitionBy("range").orderBy("draw", "content")
    running_count = F.sum("copies").over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    row_numbers = F.explode(
        F.sequence(F.col("stop") - F.col("copies"), F.col("stop") - 1)
    )
    positioned = keyed.join(range_offsets, "range").withColumn(
        "stop", F.col("shift") + running_count
    )
    return positioned.select("row.*", row_numbers.alias(output_col))


def _drawn(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each `row` with its `content` hash, sort key (`draw`) and row count (`copies`).

    The sort key is a hash of `key_cols`. To avoid skew, rows with a hot key are hashed by content
    instead, and their exact duplicates are collapsed into counted runs of bounded size.
    """
    # Spark cannot hash maps, so cast columns that contain them to strings.
    hashable_cols = [
        F.col("row")[column].cast("string") if "map<" in dtype else F.col("row")[column]
        for column, dtype in rows.dtypes
    ]
    keyed = rows.select(F.struct("*").alias("row"), F.xxhash64(*key_cols).alias("draw"))
    keyed = keyed.withColumn(
        "content", F.xxhash64(*hashable_cols, *map(F.isnull, hashable_cols))
    )
    hot_keys = find_frequent_keys(keyed, "draw", _ROWS_PER_SAMPLE)
    run_starts = F.sequence(F.lit(0), F.col("count") - 1, F.lit(_ROWS_PER_SAMPLE))
    hot_key_runs = (
        keyed.join(hot_keys, "draw", "semi")
        .groupBy("row", "content")
        .count()
        .withColumn("start", F.explode(run_starts))
        .withColumn("draw", F.xxhash64("content", "start"))
        .withColumn(
            "copies", F.least(F.col("count") - F.col("start"), F.lit(_ROWS_PER_SAMPLE))
        )
    )
    unskewed_rows = keyed.join(hot_keys, "draw", "anti").withColumn("copies", F.lit(1))
    return unskewed_rows.unionByName(hot_key_runs.drop("count", "start"))
