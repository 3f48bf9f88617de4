"""Deterministic k-means for low-dimensional data.

MLlib's k-means samples its initial centres per partition, so its clusters depend on the partitioning.
This implementation initialises from a histogram of the points and uses exact sums in Lloyd's algorithm.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    element_at,
    floor,
    lit,
    struct,
)

from emberlog.plans.lineage import materialize
from emberlog.plans.sizing import collect_metadata

_HISTOGRAM_CELLS = 10_000
_INIT_ATTEMPTS = 10
_INIT_ITERATIONS = 50


def k_means(
    points: DataFrame, features: Sequence[str], k: int, tolerance: float = 0.02
) -> DataFrame:
    """Cluster the points, adding `cluster_no` (1-based, ordered by centre) and the cluster's `centre`.

    Produces `k` non-empty clusters, or one per distinct point if there are fewer. Each centre is the
    mean of its cluster, and no point is closer to another centre by more than twice the `tolerance`.
    """
    points = materialize(points)
    centres = _init_centres(points, features, k)
    while True:
        nearest = _nearest_centre(centres, features)
        clusters = (
            points.withColumn("_nearest", nearest)
            .groupBy("_nearest.number")
            .agg(
                _centroid(features).alias("centre"),
                F.max(array("_nearest.distance", *features)).alias("outlier"),
                (F.min(array(*features)) != F.max(array(*features))).alias("can_split"),
            )
            .collect()
        )
        clusters.sort(key=lambda cluster: cluster.centre)
        outliers = [cluster.outlier for cluster in clusters if cluster.can_split]
        extra_centres = [max(outliers)[1:]] if outliers and len(clusters) < k else []
        shifts = (
            np.linalg.norm(centres[cluster.number] - cluster.centre)
            for cluster in clusters
        )
        if not extra_centres and all(shift <= tolerance for shift in shifts):
            break
        centres = np.array([cluster.centre for cluster in clusters] + extra_centres)

    cluster_ids = lit([cluster.number for cluster in clusters]).cast("array<int>")
    means = lit([cluster.centre for cluster in clusters]).cast("array<array<double>>")
    assigned = points.withColumn(
        "cluster_no", array_position(cluster_ids, nearest["number"]).cast("int")
    )
    return assigned.withColumn("centre", element_at(means, col("cluster_no")))


def _nearest_centre(centres: np.ndarray, features: Sequence[str]) -> Column:
    """Return a struct with the squared `distance` to the nearest centre and its index, `number`."""
    candidates = []
    for index, centre in enumerate(centres.tolist()):
        distance = sum(
            (col(feature) - coord) ** 2
            for feature, coord in zip(features, centre, strict=True)
        )
        candidates.append(
            struct(distance.alias("distance"), lit(index).alias("number"))
        )
    return array_min(array(*candidates))


def _centroid(features: Sequence[str]) -> Column:
    sums = [
        F.sum(col(feature).cast("decimal(28,14)")).cast("double")
        for feature in features
    ]
    return array(*[total / count("*") for total in sums])


def _init_centres(points: DataFrame, features: Sequence[str], k: int) -> np.ndarray:
    """Run weighted k-means several times on a fixed-size histogram and return the best centres."""
    extents = points.agg(
        *[F.max(feature) - F.min(feature) for feature in features]
    ).first()
    if not any(extents):
        return np.zeros((1, len(features)))
    cell_width = max(extents) / _HISTOGRAM_CELLS ** (1 / len(features))
    grid = points.groupBy(*[floor(col(feature) / cell_width) for feature in features])
    histogram = grid.agg(_centroid(features).alias("mean"), count("*").alias("weight"))
    cells = sorted(
        collect_metadata(histogram.select("mean", "weight"), "histogram cells")
    )
    means, weights = (np.array(column, float) for column in zip(*cells, strict=True))
    rng = np.random.default_rng(0)
    candidates = [
        _weighted_k_means(means, weights, k, rng) for _ in range(_INIT_ATTEMPTS)
    ]
    return min(
        candidates,
        key=lambda centres: weights @ _squared_distances(means, centres).min(axis=1),
    )


def _weighted_k_means(
    means: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centres = np.empty((0, means.shape[1]))
    sampling_weights = weights
    while len(centres) < k and sampling_weights.any():
        centres = np.vstack(
            [centres, rng.choice(means, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared_distances(means, centres).min(axis=1)
    for _ in range(_INIT_ITERATIONS):
        assignments = _squared_distances(means, centres).argmin(axis=1)
        member_weights = weights * (assignments == np.unique(assignments)[:, None])
        centres = member_weights @ means / member_weights.sum(axis=1, keepdims=True)
    return centres


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres) ** 2).sum(axis=2)
