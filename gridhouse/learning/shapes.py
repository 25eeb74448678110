"""Daily load shapes: similarity search, clustering and duplicate series detection across areas."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridhouse.functions.measures import sum_measures
from gridhouse.functions.time import utc_day
from gridhouse.operators.components import connected_components
from gridhouse.operators.current import group_by_area_day
from gridhouse.operators.neighbours import nearest_neighbours
from gridhouse.operators.tasks import spread
from gridhouse.session import materialize
from gridhouse.sources.warehouse import Warehouse

TYPICAL_SHAPES_TABLE = "typical_load_shapes"

_DAY_KEY = ["country_code", "utc_day"]
_HOURS = range(24)
# Distances below this threshold are treated as floating-point error.
_SHAPE_TOLERANCE = 1e-12


def compute_daily_shapes(readings: DataFrame, max_load_ratio: float = 3) -> DataFrame:
    """Compute the `shape` per area and UTC day: the 24 hourly loads normalized by their mean.

    To exclude gaps and spikes, a day is kept only if every hour has a positive load and the ratio
    of the highest to the lowest hourly load is at most `max_load_ratio`.
    """
    load, hour = F.col("actual_load"), F.col("hour")
    loads = {f"hour_{h}": F.avg(F.when(hour == h, load)) for h in _HOURS}
    min_load = F.least(*loads)
    max_load = F.greatest(*loads)
    return (
        group_by_area_day(readings.withColumn("hour", F.hour("ts")))
        .agg(*(mean.alias(name) for name, mean in loads.items()))
        .dropna()
        .filter((min_load > 0) & (max_load <= max_load_ratio * min_load))
        .withColumn("mean", sum_measures(loads) / len(loads))
        .select(
            *_DAY_KEY,
            F.array(*(F.col(name) / F.col("mean") for name in loads)).alias("shape"),
        )
    )


def find_similar_days(shapes: DataFrame, k: int = 3) -> DataFrame:
    """Find each day's `k` nearest neighbours by shape, across all areas and dates."""
    points = materialize(
        shapes.select(F.struct(*_DAY_KEY).alias("id"), F.col("shape").alias("vector"))
    )
    return nearest_neighbours(points, k).select(
        "id.*",
        F.col("rank").alias("match_rank"),
        F.col("neighbour.country_code").alias("match_code"),
        F.col("neighbour.utc_day").alias("match_day"),
        "distance",
    )


def fit_typical_shapes(
    shapes: DataFrame, warehouse: Warehouse, clusters: int = 6
) -> DataFrame:
    """Cluster the daily shapes with k-means and write the centroids to `typical_load_shapes`.

    Returns each day with its `cluster_no` and its `distance` to that cluster's centroid.
    """
    points = materialize(shapes)
    assignments = reseed_empty_clusters(_k_means(points, clusters), clusters)
    centroid_table = warehouse.table(TYPICAL_SHAPES_TABLE).rebuild(
        _compute_centroids(assignments)
    )
    return assignments.join(centroid_table.read(), "cluster_no").select(
        *_DAY_KEY, "cluster_no", _shape_distance(F.col("mean_shape")).alias("distance")
    )


def assign_typical_shapes(shapes: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Assign new days to the nearest stored centroid, returning `cluster_no` and `distance`."""
    centroids = {
        row.cluster_no: row.mean_shape
        for row in warehouse.read(TYPICAL_SHAPES_TABLE).collect()
    }
    if not centroids:
        raise ValueError("No typical shapes have been learned")
    return _assign_nearest_centroid(shapes, centroids).drop("shape")


def reseed_empty_clusters(assignments: DataFrame, clusters: int) -> DataFrame:
    """Reseed empty clusters where possible and return each day's `shape` and `cluster_no`.

    An empty cluster is reseeded with the day farthest from its nearest centroid, then k-means
    iterations continue until the centroids converge.
    """
    shapes, prev_centroids = assignments.select(*_DAY_KEY, "shape"), None
    while True:
        centroids = {
            row.cluster_no: row.mean_shape
            for row in _compute_centroids(assignments).collect()
        }
        if 0 < len(centroids) < clusters:
            farthest = (
                _assign_nearest_centroid(shapes, centroids)
                .orderBy(F.desc("distance"), *_DAY_KEY)
                .first()
            )
            if farthest.distance > _SHAPE_TOLERANCE:
                centroids[min(set(range(clusters)) - set(centroids))] = farthest[
                    "shape"
                ]
                prev_centroids = {}
        if prev_centroids is None or all(
            label in prev_centroids
            and math.dist(centroid, prev_centroids[label]) <= _SHAPE_TOLERANCE
            for label, centroid in centroids.items()
        ):
            return assignments
        assignments, prev_centroids = (
            _assign_nearest_centroid(shapes, centroids),
            centroids,
        )


def group_areas_with_duplicate_series(
    readings: DataFrame, min_distinct_values: int = 12
) -> DataFrame:
    """Transitively group areas that publish identical readings on at least one UTC day.

    Returns each area with its `group_code` (the smallest code in its group) and `group_size`. Days
    with fewer than `min_distinct_values` distinct values are ignored, as they could match by
    chance. Days are compared by row count and an order-independent 128-bit digest. For each
    matching day, an area gets an edge only to the smallest area code with the same readings.
    """
    digest_salts = {"left_digest": 1, "right_digest": 2}
    signature_cols = ["utc_day", "readings", *digest_salts]
    value_key = [*_DAY_KEY, "actual_load"]
    repartitioned = spread(readings.withColumn("utc_day", utc_day()), *value_key)
    value_digests = repartitioned.groupBy(*value_key).agg(
        F.count("*").alias("readings"),
        *(
            F.bit_xor(F.xxhash64(F.lit(salt), "ts", "actual_load")).alias(name)
            for name, salt in digest_salts.items()
        ),
    )
    daily_digests = materialize(
        value_digests.groupBy(*_DAY_KEY).agg(
            F.count("*").alias("distinct_values"),
            F.sum("readings").alias("readings"),
            *(F.bit_xor(name).alias(name) for name in digest_salts),
        )
    )
    candidates = daily_digests.filter(F.col("distinct_values") >= min_distinct_values)
    duplicates = (
        candidates.groupBy(*signature_cols)
        .agg(F.min("country_code").alias("smallest_code"), F.count("*").alias("areas"))
        .filter(F.col("areas") > 1)
    )
    edges = candidates.join(duplicates, signature_cols).select(
        "country_code", "smallest_code"
    )
    roots = connected_components(edges).toDF("country_code", "root")
    sizes = roots.groupBy(F.col("root").alias("group_code")).agg(
        F.count("*").alias("others")
    )
    return (
        daily_digests.select("country_code")
        .distinct()
        .join(roots, "country_code", "left")
        .withColumn("group_code", F.coalesce("root", "country_code"))
        .join(sizes, "group_code", "left")
        .fillna({"others": 0})
        .select("country_code", "group_code", (F.col("others") + 1).alias("group_size"))
    )


def _k_means(points: DataFrame, clusters: int) -> DataFrame:
    """Fit k-means and return the points with their assigned `cluster_no`."""
    if points.isEmpty():
        return points.withColumn("cluster_no", F.lit(0))
    vectors = points.withColumn("features", array_to_vector(F.col("shape")))
    # Use one initialization step per cluster so that even very rare shapes get a centroid.
    k_means = KMeans(
        predictionCol="cluster_no", k=clusters, initSteps=clusters, maxIter=100, seed=0
    )
    return k_means.fit(vectors).transform(vectors)


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("cluster_no").agg(
        F.count("*").alias("days"),
        F.array(*(F.avg(F.col("shape")[hour]) for hour in _HOURS)).alias("mean_shape"),
    )


def _assign_nearest_centroid(
    shapes: DataFrame, centroids: dict[int, list[float]]
) -> DataFrame:
    """Assign each day to its nearest centroid, adding `cluster_no` and `distance`."""
    candidates = [
        F.struct(
            _shape_distance(F.lit(centroid)).alias("distance"),
            F.lit(label).alias("cluster_no"),
        )
        for label, centroid in centroids.items()
    ]
    nearest = shapes.withColumn("nearest", F.array_min(F.array(*candidates)))
    return nearest.select(*_DAY_KEY, "nearest.cluster_no", "nearest.distance", "shape")


def _shape_distance(other: Column) -> Column:
    squared_diffs = F.zip_with("shape", other, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
