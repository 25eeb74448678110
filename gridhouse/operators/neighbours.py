"""Approximate nearest neighbours with an inverted file (Jégou, Douze and Schmid 2011).

The space is partitioned into cells around centroids sampled from the points. Oversized cells are
split recursively, so neither cell size nor centroids per cell grow with the data. Each point is
indexed in its nearest cell and probes its few nearest cells. The returned distances are exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridhouse.session import (
    IterationCheckpointer,
    materialize,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

# Maximum number of centroids used to split one cell.
FAN_OUT = 1_024
# Cells with more indexed points than this are split. Cells that stay large, e.g. because many
# queries probe them, are processed in tiles of about this many indexed and this many query points.
TILE_POINTS = 2_048


def nearest_neighbours(
    points: DataFrame, k: int, num_probes: int = 5, tile_points: int = TILE_POINTS
) -> DataFrame:
    """Find each point's approximate `k` nearest other points, or fewer only if fewer exist.

    Args:
        points: A unique `id` of any orderable type and a `vector`. It is read several times.
        k: The number of neighbours per point.
        num_probes: The number of cells probed per split level. Higher values trade speed for recall.
        tile_points: See `TILE_POINTS`.

    Returns:
        `id`, 1-based `rank`, `neighbour` and their Euclidean `distance`.
    """
    points = points.select("id", "vector")
    # At most k + 1 identical vectors can appear in a result. Index only those, but query them all.
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    indexed = (
        points.withColumn("copy_no", row_number)
        .filter(F.col("copy_no") <= k + 1)
        .drop("copy_no")
    )
    combined = indexed.withColumn("searches", F.lit(False)).union(
        points.withColumn("searches", F.lit(True))
    )
    # No cell is empty, so k + 1 cells always hold k other points.
    assigned = assign_cells(combined, max(num_probes, k + 1), tile_points)

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k + 1)

    id_type = points.schema["id"].dataType.simpleString()
    distance_window = Window.partitionBy("id").orderBy("distance", "neighbour")
    return (
        _split_into_tiles(assigned, tile_points)
        .groupBy("cell", "filed_part", "searching_part")
        .applyInArrow(search, f"id {id_type}, neighbour {id_type}, distance double")
        .filter(F.col("id") != F.col("neighbour"))
        .select(
            "id",
            F.row_number().over(distance_window).alias("rank"),
            "neighbour",
            "distance",
        )
        .filter(F.col("rank") <= k)
    )


def assign_cells(
    points: DataFrame, num_probes: int, cell_points: int, fan_out: int = FAN_OUT
) -> DataFrame:
    """Assign indexed points to their nearest `cell`, and query points (`searches`) to several.

    Cells are split until none has more than `cell_points` distinct indexed points. Each split level
    adds boundaries that may hide a neighbour, so it allows each query `num_probes` more cells.
    """
    checkpointer = IterationCheckpointer("cells")
    assigned = checkpointer.advance(
        points.withColumns({"cell": F.lit(0).cast("long"), "gap": F.lit(0.0)})
    )
    distance_window = Window.partitionBy("id", "searches").orderBy("gap", "cell")
    max_probes = 0
    while not (
        centroids := materialize(_sample_centroids(assigned, cell_points, fan_out))
    ).isEmpty():
        cells_to_split = centroids.select("cell", "parts").distinct()
        salted = assigned.join(cells_to_split, "cell").withColumn(
            "part", F.pmod(F.xxhash64("id"), "parts")
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
        replicated = centroids.select(
            F.col("cell").alias("parent"), "centre", "subcell", all_salts
        )
        reassigned = (
            salted.drop("parts")
            .groupBy("cell", "part")
            .cogroup(replicated.groupBy("parent", "part"))
            .applyInArrow(
                lambda left, right: _assign_subcells(left, right, num_probes),
                assigned.schema,
            )
        )
        ranked = reassigned.unionByName(
            assigned.join(cells_to_split, "cell", "left_anti")
        ).withColumn("probe", F.row_number().over(distance_window))
        max_probes += num_probes
        assigned = checkpointer.advance(
            ranked.filter(F.col("probe") <= max_probes).drop("probe")
        )
    return assigned.drop("gap")


def _sample_centroids(assigned: DataFrame, cell_points: int, fan_out: int) -> DataFrame:
    """Sample up to sqrt(n) distinct points per oversized cell, by hash to follow their density."""
    # Round first: centroids that differ only by floating-point noise would leave a cell empty.
    rounded = F.transform("vector", lambda value: F.rint(value * 1e6) / 1e6).alias(
        "centre"
    )
    distinct_points = (
        assigned.filter(~F.col("searches")).select("cell", rounded).distinct()
    )
    oversized_cells = (
        distinct_points.groupBy("cell").count().filter(F.col("count") > cell_points)
    )
    salt_counts = assigned.groupBy("cell").agg(
        F.ceil(F.count("*") / (8 * cell_points)).alias("parts")
    )
    hash_rank = F.row_number().over(
        Window.partitionBy("cell").orderBy(F.xxhash64("cell", "centre"))
    )
    sample_size = F.ceil(
        F.least(F.sqrt("count"), 4 * F.col("count") / cell_points, F.lit(fan_out))
    )
    # Pre-filter by hash so that only a few candidates per cell need ranking.
    is_candidate = F.pmod(F.xxhash64("cell", "centre"), "count") < 2 * sample_size + 64
    return (
        distinct_points.join(oversized_cells, "cell")
        .filter(is_candidate)
        .withColumn("draw", hash_rank)
        .filter(F.col("draw") <= sample_size)
        .join(salt_counts, "cell")
        .select("cell", "parts", "centre", F.xxhash64("cell", "draw").alias("subcell"))
    )


def _assign_subcells(
    points: pa.Table, centroids: pa.Table, num_probes: int
) -> pa.Table:
    """Assign indexed points to their nearest subcell, and queries to the `num_probes` nearest."""
    points = points.select(["id", "vector", "searches", "cell", "gap"])
    if not points:
        return points
    vectors, targets = (
        _to_matrix(x.combine_chunks()) for x in (points["vector"], centroids["centre"])
    )
    nearest = _nearest_indices(vectors, targets, num_probes)
    is_query = points["searches"].to_numpy()
    point_idx, probe_idx = np.nonzero(
        is_query[:, None] | (np.arange(nearest.shape[1]) == 0)
    )
    target_idx = nearest[point_idx, probe_idx]
    distances = np.linalg.norm(vectors[point_idx] - targets[target_idx], axis=1)
    expanded = points.drop_columns(["cell", "gap"]).take(point_idx)
    return expanded.append_column(
        "cell", centroids["subcell"].take(target_idx)
    ).append_column("gap", [distances])


def _split_into_tiles(assigned: DataFrame, tile_points: int) -> DataFrame:
    """Bucket each cell's indexed and query points, forming exactly one tile per bucket pair."""
    sides = {"filed": ~F.col("searches"), "searching": F.col("searches")}
    bucket_counts = assigned.groupBy("cell").agg(
        *(
            F.ceil(F.count_if(condition) / tile_points).alias(side)
            for side, condition in sides.items()
        )
    )

    def bucket_ids(side: str) -> Column:
        hash_bucket = F.array(F.pmod(F.xxhash64("id"), F.col(side)))
        return F.when(sides[side], hash_bucket).otherwise(
            F.sequence(F.lit(0), F.col(side) - 1)
        )

    tiled = assigned.join(bucket_counts.filter(F.least(*sides) > 0), "cell")
    for side in sides:
        tiled = tiled.withColumn(f"{side}_part", F.explode(bucket_ids(side)))
    return tiled.drop(*sides)


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    """Find the `k` nearest indexed points for each query point in a tile."""
    is_query = tile["searches"].to_numpy()
    query_points = tile.filter(is_query)
    indexed = tile.filter(~is_query)
    if not query_points or not indexed:
        empty_ids = tile["id"].slice(0, 0)
        return pa.table(
            {"id": empty_ids, "neighbour": empty_ids, "distance": np.empty(0)}
        )
    queries, targets = (
        _to_matrix(side["vector"].combine_chunks()) for side in (query_points, indexed)
    )
    nearest = _nearest_indices(queries, targets, k)
    query_idx = np.repeat(np.arange(len(queries)), nearest.shape[1])
    target_idx = nearest.ravel()
    return pa.table(
        {
            "id": query_points["id"].take(query_idx),
            "neighbour": indexed["id"].take(target_idx),
            "distance": np.linalg.norm(
                queries[query_idx] - targets[target_idx], axis=1
            ),
        }
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _nearest_indices(queries: np.ndarray, targets: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each query's `k` nearest targets: closest first, the rest unsorted."""
    k = min(k, len(targets))
    half_squared_norms = (targets * targets).sum(axis=1) / 2
    chunks = np.array_split(queries, math.ceil(len(queries) / 256))
    top_k = (
        np.argpartition(half_squared_norms - chunk @ targets.T, (0, k - 1))[
            :, :k
        ].copy()
        for chunk in chunks
    )
    return np.concatenate(list(top_k))
