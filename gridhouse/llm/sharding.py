"""Sharding by jump consistent hashing (Lamping and Veach 2014).

A row's shard depends only on its key and the shard count, with no hash ring or lookup table. Adding
shards moves rows only to the new shards, and only as many as are needed to rebalance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from gridhouse.llm.frames import with_shuffled_row_number

# The multiplier of the algorithm's linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit integer key to a shard ID in [0, `num_shards`). Null keys are treated as 0."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")

    @F.arrow_udf("int")
    def jump_hash_udf(keys: pa.Array) -> pa.Array:
        state = keys.fill_null(0).to_numpy().astype(np.uint64)
        shard_ids = np.zeros(len(state), np.int32)
        active = np.arange(len(state))
        while active.size:
            state = state * _MULTIPLIER + np.uint64(1)
            next_shard = (shard_ids[active] + 1) * (
                2.0**31 / ((state >> np.uint64(33)) + 1.0)
            )
            in_range = next_shard < num_shards
            active, state = active[in_range], state[in_range]
            shard_ids[active] = next_shard[in_range]
        return pa.array(shard_ids)

    return jump_hash_udf(key.cast("long"))


def compute_shard_id(df: DataFrame, num_shards: int, key: str = "doc_id") -> Column:
    """Return an expression for each row's shard ID. Non-integer keys are hashed first."""
    is_integer = isinstance(df.schema[key].dataType, IntegralType)
    return jump_hash(F.col(key) if is_integer else F.xxhash64(key), num_shards)


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add `shard` and `slot`, a contiguous zero-based row number per shard, shuffled by `doc_id`.

    All rows and columns are preserved regardless of text, but existing `shard` or `slot` columns
    are replaced. Rows with equal keys, including null, share a shard and get distinct,
    deterministic slots. No single task numbers an entire shard, so this tolerates any skew from
    hot keys, repeated IDs or duplicate rows.
    """
    sharded_df = df.withColumn("shard", compute_shard_id(df, num_shards, key))
    return with_shuffled_row_number(sharded_df, "shard", ["doc_id"], "slot")


def find_rows_to_reshard(
    sharded_df: DataFrame, num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding to `num_shards`, with their `new_shard`."""
    resharded_df = sharded_df.withColumn(
        "new_shard", compute_shard_id(sharded_df, num_shards, key)
    )
    return resharded_df.filter(F.col("new_shard") != F.col("shard"))


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_block: int = 50_000
) -> None:
    """Write Parquet to a new directory, partitioned by `shard`, with each file sorted by `slot`.

    Each shard is distributed across write tasks in blocks of `rows_per_block` consecutive slots.
    """
    blocks_df = sharded_df.repartition("shard", F.floor(F.col("slot") / rows_per_block))
    blocks_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
