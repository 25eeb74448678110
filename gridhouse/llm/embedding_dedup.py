"""Exact near-duplicate detection for embeddings using dual cover tree traversal.

Each label has one tree, whose upper levels are stored as DataFrames. Spark splits every node with
more than `block_rows` vectors and joins the candidate node pairs with their children. A pair is
pruned when the covering radii prove that none of its vectors match, and linked in bulk when they
prove that all do. The remaining pairs of leaf blocks are traversed within tasks.

Pruning effectiveness depends on the data. No exact bound helps when vectors are spread uniformly
over many dimensions; the cost is then quadratic in a label's size, but still spread across tasks.
"""

from __future__ import annotations

from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from gridhouse.llm.arrays import list_array
from gridhouse.llm.cover_tree import (
    RESOLUTION,
    CoverTree,
    build_levels,
    cosine_to_distance,
    normalize_vectors,
    build_greedy_net,
    link_trees,
)
from gridhouse.llm.frames import Materializer, interim_tables, stored
from gridhouse.operators.components import connected_components
from gridhouse.operators.frames import prepare_for_skew_join

_FAN_OUT = 16
_SAMPLE_ROWS = 256
# A point is a distinct vector within a label. It carries the minimum `vec_id` and the row count
# (`weight`) of its duplicates, plus a hash (`tag`) to distinguish vectors that share an id.
_POINT_COLUMNS = "vec_id", "tag", "weight", "vector"


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.98, block_rows: int = 1_500
) -> DataFrame:
    """Link vectors with the same `label` and a cosine similarity of at least `threshold`.

    Similarity is computed in double precision. Returns one row per input row with `vec_id`,
    `n_links` (the number of other rows directly linked to it), `component_id` (the minimum id in
    its connected component) and `kept` (true for that minimum id).

    A row has no links if its id, label or `embedding` is null, or if the vector is empty, all zero,
    or contains a null or non-finite value. Rows with a null id are kept with a null component.
    Vectors of different dimensions never link. Duplicate rows link to each other, rows with the
    same id share a component, and other columns are ignored. All intermediate copies of the vectors
    are deleted before returning.
    """
    if block_rows < 1 or not -1 <= threshold <= 1:
        raise ValueError("A block needs a row, and the threshold must lie in [-1, 1].")
    vector = F.col("embedding")
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & F.forall(vector, lambda value: F.abs(value) < float("inf"))
        & F.exists(vector, lambda value: value != 0)
    ).eqNullSafe(True)
    rows = embeddings.select(F.col("vec_id").cast("long"), "label", "embedding")
    vectors = rows.filter(is_valid).withColumnRenamed("embedding", "vector")
    with interim_tables(embeddings.sparkSession, "cover-trees") as materialize:
        link_counts, components = _link_vectors(
            vectors, threshold, block_rows, materialize
        )
    component_id = F.coalesce("root", "vec_id")
    return (
        link_counts.union(rows.filter(~is_valid).select("vec_id", F.lit(0)))
        .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "vec_id",
            "n_links",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
    )


def _link_vectors(
    vectors: DataFrame, threshold: float, block_rows: int, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row link counts (`vec_id`, `n_links`) and the connected components.

    Neither result depends on the tables written by `materialize`, so those can be deleted.
    """
    points = materialize(
        vectors.groupBy("label", "vector")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("weight"))
        .withColumn("tag", F.xxhash64("label", "vector"))
    )
    row_to_point = materialize(
        vectors.withColumnRenamed("vec_id", "copy")
        .join(points, ["label", "vector"])
        .select("copy", "vec_id", "tag")
    )
    matches, node_edges = _traverse(points, threshold, block_rows, materialize)
    edges = row_to_point.select("copy", "vec_id").union(
        matches.select("vec_id", "linked")
    )
    # Subtract 1 because every point matches itself.
    point_totals = matches.groupBy("vec_id", "tag").agg(
        (F.sum("partners") - 1).alias("n_links")
    )
    link_counts = row_to_point.join(
        prepare_for_skew_join(point_totals), ["vec_id", "tag"]
    )
    link_counts = stored(link_counts.select(F.col("copy").alias("vec_id"), "n_links"))
    return link_counts, connected_components(edges.union(node_edges))


def _traverse(
    points: DataFrame, threshold: float, block_rows: int, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return matches (`vec_id`, `tag`, `partners`, `linked`) and id edges for bulk-linked nodes.

    Summing `partners` over a point's matches gives the total weight within the threshold. Each
    `linked` value is an id in the point's connected component.
    """
    root_id = F.sha2(F.to_json(F.struct("label", F.size("vector"))), 224)
    points = points.select(*_POINT_COLUMNS, root_id.alias("node"))
    # Root nodes are centred at the origin, so every unit vector is at distance 1.
    roots = _compute_node_stats(
        points.withColumns({"parent": F.col("node"), "gap": F.lit(1.0)})
    )
    nodes = materialize(roots.withColumn("centre", F.array(F.lit(0.0))))
    pairs = nodes.select(F.col("node").alias("left"), F.col("node").alias("right"))
    leaf_blocks, bulk_pairs = [], []
    while True:
        pairs = materialize(_refine_node_pairs(pairs, nodes, threshold))
        bulk_pairs.append(pairs.filter("all_close"))
        pairs = pairs.filter("NOT all_close").select("left", "right")
        oversized_nodes = nodes.filter(F.col("size") > block_rows)
        if oversized_nodes.isEmpty():
            break
        leaf_blocks.append(points.join(oversized_nodes, "node", "anti"))
        points, children = _split_oversized_nodes(
            points, oversized_nodes, block_rows, materialize
        )
        leaf_nodes = nodes.filter(F.col("size") <= block_rows).withColumn(
            "parent", F.col("node")
        )
        nodes = materialize(children.unionByName(leaf_nodes))
    points = reduce(DataFrame.unionByName, leaf_blocks, points)
    bulk_pairs = reduce(DataFrame.union, bulk_pairs)
    matches = _traverse_blocks(points, pairs, threshold).union(
        _propagate_ancestor_links(points, bulk_pairs)
    )
    return materialize(matches), bulk_pairs.select("left_first", "right_first")


def _list_array_to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _compute_node_stats(points: DataFrame, *keys: str) -> DataFrame:
    """Compute each node's covering radius, point count, total weight and minimum id."""
    return points.groupBy("node", "parent", *keys).agg(
        F.max("gap").alias("radius"),
        F.count("*").alias("size"),
        F.sum("weight").alias("weight"),
        F.min("vec_id").alias("first"),
    )


def _split_oversized_nodes(
    points: DataFrame,
    oversized_nodes: DataFrame,
    block_rows: int,
    materialize: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Split oversized nodes, returning their reassigned points and the new child nodes.

    A few centres more than half the node's radius apart are selected from a sample, and each point
    is assigned to the nearest. Points within half the radius form that centre's child node. The
    rest form a sibling node that later levels cover, which keeps the fan-out bounded.
    """

    def select_centres(sample: pa.Table) -> pa.Table:
        radius = sample["radius"][0].as_py()
        size = sample["size"][0].as_py()
        candidates = normalize_vectors(
            _list_array_to_matrix(sample.sort_by("draw")["vector"])
        )
        net = (centre for centre, _ in build_greedy_net(candidates, radius / 2))
        max_centres = min(_FAN_OUT, 2 * size // block_rows)
        selected = list(
            islice(net if radius > RESOLUTION else range(len(candidates)), max_centres)
        )
        centre_cols = {
            "place": np.arange(len(selected)),
            "centre": _matrix_to_list_array(candidates[selected]),
        }
        parent_cols = {
            name: sample[name][: len(selected)] for name in ("parent", "size")
        }
        return pa.table(parent_cols | centre_cols)

    def assign_to_centres(partition: pa.Table, centre_table: pa.Table) -> pa.Table:
        assignments = np.empty(0, np.int64)
        distances = np.empty(0)
        if len(partition):
            vectors = normalize_vectors(_list_array_to_matrix(partition["vector"]))
            centres = _list_array_to_matrix(centre_table.sort_by("place")["centre"])
            # Assign points pseudo-randomly when they are too close to separate by distance.
            is_separable = partition["radius"][0].as_py() > RESOLUTION
            nearest = (vectors @ centres.T).argmax(axis=1)
            hashes = partition["draw"].to_numpy() >> 32
            assignments = nearest if is_separable else hashes % len(centres)
            distances = np.linalg.norm(vectors - centres[assignments], axis=1)
        return partition.append_column("place", [assignments]).append_column(
            "gap", [distances]
        )

    num_partitions = F.ceil(F.col("size") / (8 * block_rows))
    members = (
        points.join(oversized_nodes.select("node", "radius", "size"), "node")
        .withColumnRenamed("node", "parent")
        .withColumn("draw", F.xxhash64("parent", "vec_id", "tag"))
        .withColumn("part", F.pmod("draw", num_partitions))
    )
    node_centres = materialize(
        members.filter(F.pmod("draw", "size") < _SAMPLE_ROWS)
        .groupBy("parent")
        .applyInArrow(
            select_centres, "parent string, size long, place long, centre array<double>"
        )
    )
    replicated_centres = node_centres.withColumn(
        "part", F.explode(F.sequence(F.lit(0), num_partitions - 1))
    )
    schema = members.withColumns(
        {"place": F.col("part"), "gap": F.col("radius")}
    ).schema
    is_outside = F.col("gap") > F.col("radius") / 2
    child_id = F.concat_ws("/", "parent", 2 * F.col("place") + is_outside.cast("int"))
    assigned = materialize(
        members.groupBy("parent", "part")
        .cogroup(replicated_centres.groupBy("parent", "part"))
        .applyInArrow(assign_to_centres, schema.toNullable())
        .select(*_POINT_COLUMNS, child_id.alias("node"), "parent", "place", "gap")
    )
    children = _compute_node_stats(assigned, "place").join(
        node_centres.drop("size"), ["parent", "place"]
    )
    return assigned.select(*_POINT_COLUMNS, "node"), children.drop("place")


def _refine_node_pairs(
    pairs: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Expand candidate pairs into child pairs and prune those that cannot contain a match.

    `all_close` marks the pairs whose points are all guaranteed to match.
    """

    def select_children(side: str) -> DataFrame:
        return nodes.select(
            F.col("parent").alias(side), F.struct("*").alias(f"{side}_child")
        )

    left = F.col("left_child")
    right = F.col("right_child")
    squared_diffs = F.zip_with(
        left.centre, right.centre, lambda x, y: (x - y) * (x - y)
    )
    excess_distance = F.sqrt(
        F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    ) - float(cosine_to_distance(threshold))
    margin = left.radius + right.radius + RESOLUTION
    return (
        pairs.join(select_children("left"), "left")
        .join(select_children("right"), "right")
        .filter((F.col("left") != F.col("right")) | (left.node <= right.node))
        .filter(excess_distance <= margin)
        .select(
            left.node.alias("left"),
            right.node.alias("right"),
            (excess_distance <= -margin).alias("all_close"),
            left.weight.alias("left_weight"),
            right.weight.alias("right_weight"),
            left.first.alias("left_first"),
            right.first.alias("right_first"),
        )
    )


def _explode_pair_nodes(pairs: DataFrame) -> DataFrame:
    """Explode each pair into one row per `node`. A self-pair produces a single row."""
    return pairs.withColumn(
        "node", F.explode(F.array_distinct(F.array("left", "right")))
    )


def _propagate_ancestor_links(points: DataFrame, bulk_pairs: DataFrame) -> DataFrame:
    """Return the matches that points inherit from their bulk-linked ancestor nodes."""

    def get_other_side(field: str) -> Column:
        is_left = F.col("node") == F.col("left")
        return F.when(is_left, F.col(f"right_{field}")).otherwise(
            F.col(f"left_{field}")
        )

    node_matches = (
        _explode_pair_nodes(bulk_pairs)
        .groupBy("node")
        .agg(
            F.sum(get_other_side("weight")).alias("partners"),
            F.min(get_other_side("first")).alias("linked"),
        )
    )
    segments = F.split("node", "/")
    ancestor_ids = F.transform(
        segments, lambda _, depth: F.array_join(F.slice(segments, 1, depth + 1), "/")
    )
    ancestors = points.select("vec_id", "tag", F.explode(ancestor_ids).alias("node"))
    return ancestors.join(prepare_for_skew_join(node_matches), "node").select(
        "vec_id", "tag", "partners", "linked"
    )


def _traverse_blocks(
    points: DataFrame, pairs: DataFrame, threshold: float
) -> DataFrame:
    """Build each block's cover tree once, then run a dual-tree traversal on each pair of blocks."""

    def build_tree(block: pa.Table) -> pa.Table:
        block = block.sort_by("tag")
        levels = _matrix_to_list_array(
            build_levels(normalize_vectors(_list_array_to_matrix(block["vector"])))
        )
        return block.append_column("place", [np.arange(len(block))]).append_column(
            "levels", levels
        )

    def traverse_pair(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_right", "ascending"), ("place", "ascending")])
        left_count = len(tile) - int(tile["is_right"].to_numpy().sum())
        sides = tile[:left_count], tile[left_count:] if left_count < len(tile) else tile
        left, right = (
            CoverTree(
                _list_array_to_matrix(side["vector"]),
                side["weight"].to_numpy(),
                _list_array_to_matrix(side["levels"]),
            )
            for side in sides
        )
        match_weights, components = (
            result[: len(tile)] for result in link_trees(left, right, threshold)
        )
        match_cols = {
            "partners": match_weights,
            "linked": tile["vec_id"].take(components),
        }
        return pa.table(
            {"vec_id": tile["vec_id"], "tag": tile["tag"]} | match_cols
        ).filter(match_weights > 0)

    schema = (
        points.schema.toNullable()
        .add("place", "long")
        .add("levels", ArrayType(IntegerType()))
    )
    trees = points.groupBy("node").applyInArrow(build_tree, schema)
    is_right = (F.col("node") != F.col("left")).alias("is_right")
    return (
        trees.join(_explode_pair_nodes(pairs), "node")
        .select("left", "right", is_right, *_POINT_COLUMNS, "place", "levels")
        .groupBy("left", "right")
        .applyInArrow(
            traverse_pair, "vec_id long, tag long, partners long, linked long"
        )
    )
