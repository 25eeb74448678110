"""Connected components by alternating star contractions (Kiveris et al. 2014).

The number of iterations is logarithmic in the path length, the edge count never grows, and
high-degree nodes are only ever aggregated or joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.operators.frames import prepare_for_skew_join
from gridhouse.session import IterationCheckpointer


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `input_edges` holds undirected edges as two columns of the same orderable type.
    """
    endpoints = F.greatest(*input_edges.columns).alias("node"), F.least(
        *input_edges.columns
    ).alias("root")
    checkpointer = IterationCheckpointer("components")
    edges = checkpointer.advance(
        input_edges.select(*endpoints).filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpointer.advance(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy("node").agg(F.min("root").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with its minimum neighbour, if that is smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(node.alias("node"), F.col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    return (
        edges.unpivot([], ["node", "root"], "side", "name")
        .groupBy("name")
        .agg(
            F.count("*").alias("edges"),
            F.bool_or(F.col("side") == "node").alias("points_down"),
        )
        .filter(F.col("points_down") & (F.col("edges") > 1))
        .isEmpty()
    )
