"""Cluster near-duplicates from LSH band buckets, using star graphs as candidate edges.

Instead of all pairs, a bucket of n documents yields n - 1 candidate edges, from its smallest ID
(the hub) to each other member (a spoke). After verification, nearly every bucket is one connected
component. In the remaining buckets, each member outside the largest component becomes the hub of
another star, with edges only to members of other components. Two similar documents that share a
bucket therefore always end up in the same component.

Candidates are verified in tiles of bounded size. A tile emits only edges that merge two components.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridhouse.llm.arrays import lengths_to_offsets, get_lengths
from gridhouse.llm.frames import Materializer, deduplicate_texts, interim_tables
from gridhouse.operators.components import connected_components
from gridhouse.operators.frames import prepare_for_skew_join

# Given a tile's texts, returns a function mapping (hub index, spoke indices) to a match mask.
MatcherFactory = Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]]

TILE_BYTES = 2 << 20
_ROW_BYTES = 200


def cluster_near_duplicates(
    texts: DataFrame,
    sketches: DataFrame,
    comparer: MatcherFactory,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return `sketches` with `component_id` (the cluster's smallest ID) and a `kept` flag.

    `texts` has `doc_id` and `text`. `sketches` has `doc_id`, the text size `n_bytes`, a `digest`
    that is equal only for texts the comparer cannot distinguish, and the bucket keys in `buckets`,
    which is null for documents excluded from matching. `sketches` is scanned several times. All
    temporary copies of the texts are cleaned up before returning.
    """
    eligible = sketches.filter(
        F.col("doc_id").isNotNull() & F.col("buckets").isNotNull()
    )
    with interim_tables(texts.sparkSession, "stars") as materialize:
        components = _find_duplicate_components(
            texts, eligible, comparer, tile_bytes, materialize
        )
    labelled = _with_root(sketches, components).withColumnRenamed(
        "root", "component_id"
    )
    return labelled.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def keep_cluster_representatives(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Drop the documents that `clusters` marks as duplicates.

    Among rows sharing a non-null `doc_id`, keep the one whose text sorts first.
    """
    duplicate_ids = clusters.filter(~F.col("kept")).select("doc_id")
    keyed_docs = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.struct("*").alias("row")
    )
    representatives = (
        keyed_docs.join(duplicate_ids, "doc_id", "anti")
        .withColumn(
            "copy",
            F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text")),
        )
        .filter("copy = 1")
    )
    return representatives.select("row.*").union(docs.filter(F.col("doc_id").isNull()))


def _find_duplicate_components(
    texts: DataFrame,
    sketches: DataFrame,
    comparer: MatcherFactory,
    tile_bytes: int,
    materialize: Materializer,
) -> DataFrame:
    """Find components of exact and verified near-duplicates, comparing one text per digest."""
    canonical_ids = prepare_for_skew_join(
        sketches.groupBy("digest").agg(F.min("doc_id").alias("other"))
    )
    exact_matches = materialize(
        sketches.select("doc_id", "digest", "n_bytes", "buckets").join(
            canonical_ids, "digest"
        )
    )
    members = exact_matches.filter("doc_id = other").select(
        "doc_id", "n_bytes", F.explode("buckets").alias("bucket")
    )
    hubs = members.groupBy("bucket").agg(
        F.min("doc_id").alias("hub"), F.count("*").alias("size")
    )
    members = materialize(
        members.join(prepare_for_skew_join(hubs.filter("size > 1")), "bucket")
    )
    candidate_ids = members.select("doc_id").distinct()
    texts = materialize(
        deduplicate_texts(texts, materialize).join(candidate_ids, "doc_id", "semi")
    )
    verify = partial(
        _verify_candidates, texts=texts, comparer=comparer, tile_bytes=tile_bytes
    )

    edges = exact_matches.select("doc_id", "other").union(
        verify(_build_initial_stars(members))
    )
    components = connected_components(edges)
    remaining_stars = materialize(
        _build_remaining_stars(members.filter("size > 2 AND doc_id != hub"), components)
    )
    if remaining_stars.isEmpty():
        return components
    return connected_components(components.union(verify(remaining_stars)))


def _with_root(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("root", F.coalesce("root", "doc_id"))


def _build_initial_stars(members: DataFrame) -> DataFrame:
    """Build one star per hub, merging all buckets that share that hub."""
    stars = members.select(F.col("hub").alias("group"), "doc_id", "n_bytes").distinct()
    doc_id = F.col("doc_id")
    return stars.withColumns(
        {
            "root": doc_id,
            "is_hub": doc_id == F.col("group"),
            "buckets": F.array("group"),
        }
    )


def _build_remaining_stars(spokes: DataFrame, components: DataFrame) -> DataFrame:
    """Build stars for buckets that still span several components, grouped by the largest one."""
    spokes = _with_root(spokes, components)
    largest_root = F.max_by("root", F.struct("count", F.bitwise_not("root"))).alias(
        "group"
    )
    component_sizes = spokes.groupBy("bucket", "root").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        largest_root, F.count("*").alias("classes")
    )
    return (
        spokes.join(prepare_for_skew_join(bucket_stats.filter("classes > 1")), "bucket")
        .groupBy("group", "doc_id", "n_bytes", "root")
        .agg(F.collect_set("bucket").alias("buckets"))
        .withColumn("is_hub", F.col("root") != F.col("group"))
    )


def _verify_candidates(
    stars: DataFrame, texts: DataFrame, comparer: MatcherFactory, tile_bytes: int
) -> DataFrame:
    """Return each group's verified edges. A tile pairs a block of hubs with a block of spokes."""

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("n_bytes") + _ROW_BYTES)) / tile_bytes
        )

    def build_tile_ids(
        count_col: str, to_tile_id: Callable[[Column], Column]
    ) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col(count_col) - 1), to_tile_id)

    block_counts = stars.groupBy("group").agg(
        count_blocks(F.col("is_hub")).alias("hub_blocks"),
        count_blocks(F.lit(True)).alias("ray_blocks"),
    )
    grid_width = F.col("ray_blocks")
    hub_block, spoke_block = (
        F.pmod(F.xxhash64("doc_id"), n) for n in ("hub_blocks", "ray_blocks")
    )
    spoke_tiles = build_tile_ids(
        "hub_blocks", lambda block: block * grid_width + spoke_block
    )
    hub_tiles = build_tile_ids(
        "ray_blocks", lambda block: hub_block * grid_width + block
    )
    tile_ids = F.when(F.col("is_hub"), F.array_union(spoke_tiles, hub_tiles)).otherwise(
        spoke_tiles
    )
    return (
        stars.join(prepare_for_skew_join(block_counts), "group")
        .join(texts, "doc_id")
        .withColumn("tile", F.explode(tile_ids))
        .withColumn(
            "hub_here", F.col("is_hub") & (F.expr("tile div ray_blocks") == hub_block)
        )
        .withColumn("ray_here", F.col("tile") % grid_width == spoke_block)
        .drop("hub_blocks", "ray_blocks", "n_bytes")
        .groupBy("group", "tile")
        .applyInArrow(
            lambda tile: _verify_tile(tile, comparer), "doc_id long, other long"
        )
    )


def _verify_tile(tile: pa.Table, comparer: MatcherFactory) -> pa.Table:
    doc_ids, roots, is_hub, in_hub_block, in_spoke_block = (
        tile[name].to_numpy().copy()
        for name in ("doc_id", "root", "is_hub", "hub_here", "ray_here")
    )
    bucket_keys, bucket_idx = np.unique(
        pc.list_flatten(tile["buckets"]).to_numpy(), return_inverse=True
    )
    offsets = lengths_to_offsets(get_lengths(tile["buckets"]))
    is_match = comparer(tile["text"].to_pylist())
    edges = [np.empty((2, 0), np.int64)]
    for hub in np.flatnonzero(in_hub_block):
        is_hub_bucket = np.zeros(len(bucket_keys), bool)
        is_hub_bucket[bucket_idx[offsets[hub] : offsets[hub + 1]]] = True
        shares_bucket = np.logical_or.reduceat(is_hub_bucket[bucket_idx], offsets[:-1])
        # Compare each pair of hubs only once, from the hub with the smaller ID.
        is_candidate = in_spoke_block & (~is_hub | (doc_ids > doc_ids[hub]))
        spokes = np.flatnonzero(shares_bucket & is_candidate & (roots != roots[hub]))
        matched_roots = np.unique(roots[spokes[is_match(hub, spokes)]])
        if matched_roots.size:
            edges.append(
                np.stack([matched_roots, np.full_like(matched_roots, roots[hub])])
            )
            roots[np.isin(roots, matched_roots)] = roots[hub]
    return pa.table(list(np.hstack(edges)), ["doc_id", "other"])
