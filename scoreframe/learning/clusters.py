"""Deterministic k-means clustering whose result depends only on the input points.

MLlib's k-means initialises from a partitioning-dependent sample and may leave clusters empty. Here
the centroids are initialised on a coarse grid of the points, and empty clusters are reseeded at the
points farthest from their centroids. Each iteration is one aggregation that returns k rows.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    sqrt,
    stddev_pop,
    struct,
    width_bucket,
)

Centroids = list[list[float]]

# Maximum iterations on the grid. The initial centroids only need to be approximate.
_GRID_STEPS = 200

# Number of grid cells per axis, and their total span in standard deviations.
_GRID_CELLS = 40
_GRID_SPAN = 6

# Round centroids to this many decimals to mask differences from floating-point summation order.
_DECIMALS = 12

# Points within this squared distance of their centroid cannot be separated by rounded centroids.
_MIN_SQUARED_DISTANCE = 1e-20


def assign_clusters(
    df: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    order_by: str,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add ``cluster`` and ``distance``, the distance from each point to its cluster mean.

    Produces ``k`` clusters unless there are fewer distinct points, numbered from 1 by their mean of
    the ``order_by`` feature. ``tolerance`` is the maximum fraction of rows that may be closer to
    another cluster's mean. Grid initialisation is suitable for up to three or four features.
    """
    points = df.select(*feature_cols).persist()
    try:
        centroids, means = _fit_kmeans(points, feature_cols, k, tolerance)
    finally:
        points.unpersist()
    sorted_indices = sorted(
        range(len(means)),
        key=lambda i: (means[i][feature_cols.index(order_by)], means[i]),
    )
    cluster_ids = [sorted_indices.index(i) + 1 for i in range(len(means))]
    index = col("_index")
    clustered_df = df.withColumn(
        "_index", _nearest_centroid(feature_cols, centroids)["index"]
    ).withColumns(
        {
            "cluster": lit(cluster_ids).cast("array<int>")[index],
            "distance": sqrt(_squared_distances(feature_cols, means)[index]["gap"]),
        }
    )
    return clustered_df.drop("_index")


def _fit_kmeans(
    points: DataFrame, feature_cols: Sequence[str], k: int, tolerance: float
) -> tuple[Centroids, Centroids]:
    """Return the centroids used to assign the points, and the means of the resulting clusters."""
    n_points, centroids = _init_centroids(points, feature_cols, k)
    if not n_points:
        return [], []
    point = array(*feature_cols)
    aggregations = [
        array(*map(avg, feature_cols)).alias("mean"),
        count_if(col("index") != col("before")).alias("moved"),
        F.max(struct("gap", point.alias("point"))).alias("worst"),
        ((F.min(point) != F.max(point)) & (F.max("gap") > _MIN_SQUARED_DISTANCE)).alias(
            "divisible"
        ),
    ]
    prev_centroids = None
    while True:
        prev_index = _nearest_centroid(feature_cols, prev_centroids or centroids)[
            "index"
        ].alias("before")
        nearest = _nearest_centroid(feature_cols, centroids).alias("now")
        assigned_df = points.select("*", prev_index, nearest).select("*", "now.*")
        clusters = sorted(assigned_df.groupBy("index").agg(*aggregations).collect())
        if (
            prev_centroids
            and sum(cluster.moved for cluster in clusters) <= tolerance * n_points
        ):
            return prev_centroids, centroids
        active_centroids = [centroids[cluster["index"]] for cluster in clusters]
        means = _round_centroids([cluster.mean for cluster in clusters])
        outliers = sorted(
            (cluster.worst for cluster in clusters if cluster.divisible), reverse=True
        )
        new_seeds = [outlier.point for outlier in outliers[: k - len(clusters)]]
        prev_centroids, centroids = (
            None if new_seeds else active_centroids
        ), means + new_seeds


def _init_centroids(
    points: DataFrame, feature_cols: Sequence[str], k: int
) -> tuple[int, Centroids]:
    """Return the point count and up to k initial centroids, fitted on a grid of bounded size."""
    feature_stats = points.agg(
        *[struct(avg(feature), stddev_pop(feature)) for feature in feature_cols]
    ).first()
    if feature_stats[0][0] is None:
        return 0, []
    buckets = []
    for feature, (mean, stddev) in zip(feature_cols, _round_centroids(feature_stats)):
        half_span = (stddev or 1) * _GRID_SPAN / 2
        buckets.append(
            width_bucket(
                feature, lit(mean - half_span), lit(mean + half_span), _GRID_CELLS
            )
        )
    grid = points.groupBy(*buckets).agg(count("*"), *map(avg, feature_cols)).toArrow()
    grid = np.column_stack(grid.columns[len(feature_cols) :]).round(_DECIMALS)
    grid = grid[np.lexsort([*grid.T, grid[:, 1:].sum(axis=1)])]
    counts, cell_means = grid[:, 0], grid[:, 1:]

    labels = ((counts.cumsum() - counts / 2) * k // counts.sum()).astype(int)
    for _ in range(_GRID_STEPS):
        masks = [labels == label for label in np.unique(labels)]
        centroids = np.array(
            [np.average(cell_means[m], axis=0, weights=counts[m]) for m in masks]
        )
        prev_labels, labels = labels, ((cell_means[:, None] - centroids) ** 2).sum(
            axis=2
        ).argmin(axis=1)
        if (prev_labels == labels).all():
            break
    return int(counts.sum()), _round_centroids(centroids.tolist())


def _squared_distances(feature_cols: Sequence[str], centroids: Centroids) -> Column:
    """Return an array of (squared distance, index) structs, one per centroid."""
    distance_sql = " + ".join(
        f"pow(`{feature}` - centre[{i}], 2)" for i, feature in enumerate(feature_cols)
    )
    centroids_sql = f"from_json('{json.dumps(centroids)}', 'array<array<double>>')"
    return expr(
        f"transform({centroids_sql}, (centre, i) -> named_struct('gap', {distance_sql}, 'index', i))"
    )


def _nearest_centroid(feature_cols: Sequence[str], centroids: Centroids) -> Column:
    return array_min(_squared_distances(feature_cols, centroids))


def _round_centroids(centroids: Centroids) -> Centroids:
    return [[round(value, _DECIMALS) for value in centroid] for centroid in centroids]
