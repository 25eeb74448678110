"""Test jump consistent hashing against a scalar reference implementation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridhouse.llm import sharding
from tests.llm.samples import create_documents_df


def scalar_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    ordered = rows.sort_values("slot")
    assert (ordered.slot == ordered.groupby("shard").cumcount()).all()


@pytest.mark.parametrize("shards", [1, 24, 100_000])
def test_shards_match_scalar_reference(spark, shards):
    ids = [*range(-50, 900), 2**63 - 1, -(2**63), 5, 5, None, None]
    docs = create_documents_df(
        spark, [(n, None if n == 5 else "x") for n in ids], "slot", "row", "count"
    )
    sharded = sharding.assign_shards(docs, shards)
    rows = sharded.collect()
    assert len(rows) == len(ids) and {row.row for row in rows} == {"in the way"}
    assert all(row.shard == scalar_jump_hash(row.doc_id or 0, shards) for row in rows)
    assert_contiguous_slots(sharded.toPandas())


def test_resharding_moves_rows_proportionally_to_new_shards_only(spark):
    sharded = sharding.assign_shards(spark.range(30_000).toDF("doc_id"), 24)
    moved_counts = dict(
        sharding.find_rows_to_reshard(sharded, 26)
        .groupBy("new_shard")
        .count()
        .collect()
    )
    assert moved_counts == pytest.approx({24: 30_000 / 26, 25: 30_000 / 26}, rel=0.1)


def test_hot_key_is_written_to_one_shard_without_data_loss(spark, tmp_path):
    source = F.when(F.col("doc_id") % 3 == 0, "hot").otherwise(
        F.col("doc_id").cast("string")
    )
    docs = spark.range(3_000).toDF("doc_id").withColumn("source", source)
    sharding.write_shards(
        sharding.assign_shards(docs, 4, "source"), str(tmp_path / "out"), 100
    )
    rows = spark.read.parquet(str(tmp_path / "out")).toPandas()
    assert len(rows) == 3_000 and rows[rows.source == "hot"].shard.nunique() == 1
    assert_contiguous_slots(rows)


def test_empty_input(spark):
    assert sharding.assign_shards(create_documents_df(spark, []), 24).count() == 0
