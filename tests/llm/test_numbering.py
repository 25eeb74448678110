"""Test contiguous row numbering within groups when many rows share an ID."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridhouse.llm.frames import with_shuffled_row_number


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that skew is visible in small shuffles."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


def test_numbering_of_duplicate_ids_is_independent_of_input_order(spark):
    def collect_numbered_rows(input_df):
        content = F.create_map(F.lit("n"), "id").alias("content")
        docs = input_df.select(
            (F.col("id") % 3).alias("doc_id"), content, F.lit(0).alias("shard")
        )
        return (
            with_shuffled_row_number(docs, "shard", ["doc_id"], "slot")
            .orderBy("slot")
            .collect()
        )

    assert collect_numbered_rows(spark.range(0, 60, 1, 1)) == collect_numbered_rows(
        spark.range(59, -1, -1, 1)
    )


@pytest.mark.parametrize("doc_id, texts", [(None, 90_000), (7, 90_000), (7, 1)])
def test_hot_key_is_spread_across_partitions(spark, uncoalesced, doc_id, texts):
    docs = spark.range(90_000).select(
        F.when(F.col("id") > 10_100, F.lit(doc_id))
        .otherwise(F.col("id"))
        .alias("doc_id"),
        (F.col("id") % texts).cast("string").alias("text"),
        F.lit(0).alias("shard"),
    )
    numbered = with_shuffled_row_number(docs, "shard", ["doc_id"], "slot")
    result = numbered.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.slot for row in result) == list(range(90_000))
    assert Counter(row[:3] for row in result) == Counter(map(tuple, docs.collect()))
    assert max(Counter(row.task for row in result).values()) < 30_000
