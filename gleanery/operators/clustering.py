"""K-means clustering on a few numeric columns, with deterministic initialisation."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.workspace import materialize

# Grid cell width near the mean, in standard deviations. Doubled until at most MAX_CELLS are occupied.
MIN_CELL_SIZE = 1 / 32
MAX_CELLS = 20_000
NUM_RESTARTS = 20
# Centroids have converged once they move by less than this many standard deviations.
CONVERGENCE_TOLERANCE = 1e-3


def _standardise_features(df: DataFrame, features: Sequence[str]) -> Column:
    """Return the features as an array of z-scores; a constant feature becomes 0."""
    moments = [
        F.struct(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name)))
        for name in features
    ]
    scaled = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(features, df.agg(*moments).first())
    ]
    return F.array(*scaled)


def _means_by(points: DataFrame, key: Column, num_dims: int) -> DataFrame:
    means = [F.avg(F.col("_point")[dim]) for dim in range(num_dims)]
    return points.groupBy(key).agg(F.count("*"), *means)


def _summarise_by_grid_cell(
    points: DataFrame, num_dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin points on an asinh-scaled grid and return the mean and count of each non-empty cell."""
    cell_size = MIN_CELL_SIZE
    while True:
        cell = F.transform("_point", lambda value: F.floor(F.asinh(value) / cell_size))
        cells = _means_by(points, cell, num_dims).take(MAX_CELLS + 1)
        if len(cells) <= MAX_CELLS:
            summary = np.array([row[1:] for row in sorted(cells)]).reshape(
                -1, 1 + num_dims
            )
            return summary[:, 1:], summary[:, 0]
        cell_size *= 2


def _init_centroids(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the lowest-cost centroids from several k-means++ runs, weighted by row count."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)

    def run_k_means() -> np.ndarray:
        centroids = rng.choice(points, 1, p=weights / weights.sum())
        while len(centroids) < k:
            costs = weights * squared_distances(centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=costs / costs.sum())]
            )
        labels = squared_distances(centroids).argmin(axis=1)
        while True:
            member_weights = weights * (labels == np.arange(k)[:, None])
            updated = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            )
            labels = squared_distances(updated).argmin(axis=1)
            if (
                len(np.unique(labels)) < k
                or np.abs(updated - centroids).max() < CONVERGENCE_TOLERANCE
            ):
                return centroids
            centroids = updated

    runs = (run_k_means() for _ in range(NUM_RESTARTS))
    return min(
        runs, key=lambda centroids: weights @ squared_distances(centroids).min(axis=1)
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the squared distance (`gap`) and index (`number`) of the centroid nearest `_point`."""

    def squared_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"pow(_point[{dim}] - {coord!r}D, 2)" for dim, coord in enumerate(centroid)
        )

    candidates = [
        f"struct({squared_distance_sql(c)} gap, {i} number)"
        for i, c in enumerate(centroids.tolist())
    ]
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _cluster_means(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return the mean of each non-empty cluster, in the order of `centroids`."""
    cluster_stats = _means_by(
        points, _nearest_centroid(centroids)["number"], centroids.shape[1]
    ).collect()
    return np.array([mean for _, _, *mean in sorted(cluster_stats)])


def _farthest_points(points: DataFrame, k: int) -> np.ndarray:
    """Select up to `k` distinct points by farthest-first traversal."""
    selected = [points.agg(F.min("_point")).first()[0]]
    while len(selected) < k:
        candidate = F.struct(_nearest_centroid(np.array(selected))["gap"], "_point")
        squared_distance, point = points.agg(F.max(candidate)).first()[0]
        if not squared_distance:
            break
        selected.append(point)
    return np.array(selected)


def k_means(
    df: DataFrame, features: Sequence[str], k: int, output_col: str
) -> DataFrame:
    """Add each row's cluster ID as `output_col`, numbered from 1 by the first feature's mean.

    Features must be non-null and are standardised. The result has `k` non-empty clusters unless
    there are fewer distinct points. A single random initialisation often merges two true clusters
    and splits a third, so the initial centroids are the best of many cheap runs on a grid summary
    of all rows. Lloyd's algorithm then refines them on the full data until convergence.
    """
    df = materialize(df)
    points = df.withColumn("_point", _standardise_features(df, features))
    cell_means, cell_counts = _summarise_by_grid_cell(points, len(features))
    if not len(cell_means):
        return df.withColumn(output_col, F.lit(None).cast("int"))
    if len(cell_means) < k:
        centroids = _farthest_points(points, k)
    else:
        centroids = _init_centroids(cell_means, cell_counts, k)
    means = _cluster_means(points, centroids)
    while (
        len(means) == len(centroids)
        and np.abs(means - centroids).max() >= CONVERGENCE_TOLERANCE
    ):
        updated = _cluster_means(points, means)
        if len(updated) < len(means):
            break
        centroids, means = means, updated
    cluster_ids = np.argsort(np.lexsort(means.T[::-1])) + 1
    cluster_id = F.get(
        F.lit(cluster_ids.tolist()), _nearest_centroid(centroids)["number"]
    )
    return points.withColumn(output_col, cluster_id).drop("_point")
