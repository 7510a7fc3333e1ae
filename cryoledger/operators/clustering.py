"""Weighted k-means whose result does not depend on how the points are partitioned.

MLlib's k-means initializes its centres by sampling partitions and may return fewer than k clusters.
This implementation initializes from a hash-based sample, uses exact sums and reseeds empty
clusters. Each iteration is one Spark aggregation that returns k rows.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INIT_SAMPLE_SIZE = 1_000
_INIT_ITERATIONS = 50


class KMeansResult(NamedTuple):
    """A fitted model: points are assigned to the nearest of ``centres``; ``means`` are per cluster."""

    features: Sequence[str]
    centres: np.ndarray
    means: np.ndarray

    def cluster(self) -> Column:
        """Return each point's zero-based cluster ID."""
        return F.expr(f"{_nearest_centre_sql(self.features, self.centres)}.cluster")

    def distance(self, cluster_col: str) -> Column:
        """Return each point's Euclidean distance to the mean of the cluster in ``cluster_col``."""
        distances_sql = ", ".join(_squared_distances_sql(self.features, self.means))
        return F.expr(f"sqrt(array({distances_sql})[{cluster_col}])")


def k_means(
    points: DataFrame, features: Sequence[str], k: int, tolerance: float = 0.005
) -> KMeansResult:
    """Fit k clusters to distinct ``points`` with a ``weight`` column, or one per point if fewer.

    Converges once at most a ``tolerance`` fraction of the weight is closer to another cluster's
    mean than to its own. ``points`` is scanned in every iteration, so materialize it first.
    """
    sample, weights = _priority_sample(points, features)
    if not len(sample):
        origin = np.zeros((1, len(features)))
        return KMeansResult(features, origin, origin)

    prev_centres = None
    centres = _init_centres(sample, weights, min(k, len(sample)))
    while True:
        clusters = _summarize_clusters(
            points, features, centres, centres if prev_centres is None else prev_centres
        )
        total_weight, moved_weight = (
            sum(cluster[name] for cluster in clusters) for name in ("weight", "moved")
        )
        if prev_centres is not None and moved_weight <= tolerance * total_weight:
            return KMeansResult(features, prev_centres, centres)
        means = np.array([cluster["sums"] for cluster in clusters], dtype=float)
        means /= [[cluster["weight"]] for cluster in clusters]
        if len(means) == len(centres):
            prev_centres, centres = centres, means
        else:
            outlier = max(cluster["farthest"] for cluster in clusters)[1:]
            prev_centres = None
            centres = np.vstack([means, *[outlier] * (len(centres) - len(means))])


def _squared_distances_sql(features: Sequence[str], centres: np.ndarray) -> list[str]:
    return [
        " + ".join(
            f"pow({name} - ({value!r}D), 2)" for name, value in zip(features, centre)
        )
        for centre in centres.tolist()
    ]


def _nearest_centre_sql(features: Sequence[str], centres: np.ndarray) -> str:
    candidates_sql = ", ".join(
        f"struct({distance} AS distance, {cluster_id} AS cluster)"
        for cluster_id, distance in enumerate(_squared_distances_sql(features, centres))
    )
    return f"array_min(array({candidates_sql}))"


def _summarize_clusters(
    points: DataFrame,
    features: Sequence[str],
    centres: np.ndarray,
    prev_centres: np.ndarray,
) -> list:
    """Collect each cluster's total weight, newly assigned weight, feature sums and farthest point."""
    sums_sql = ", ".join(
        f"sum(CAST({name} AS decimal(18, 14)) * weight)" for name in features
    )
    clusters = (
        points.selectExpr(
            "*",
            f"{_nearest_centre_sql(features, centres)} AS nearest",
            f"{_nearest_centre_sql(features, prev_centres)}.cluster AS previous_cluster",
        )
        .groupBy("nearest.cluster")
        .agg(
            F.expr("sum(weight) AS weight"),
            F.expr("sum(IF(nearest.cluster = previous_cluster, 0, weight)) AS moved"),
            F.expr(f"array({sums_sql}) AS sums"),
            F.expr(f"max(struct(nearest.distance, {', '.join(features)})) AS farthest"),
        )
    )
    return sorted(clusters.collect())


def _priority_sample(
    points: DataFrame, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Draw a bounded sample reweighted to represent all points (Duffield, Lund and Thorup, 2007)."""
    uniform = (F.pmod(F.xxhash64(*features), 2**30) + 1) / 2**30
    ranked = points.select(
        (F.col("weight") / uniform).alias("priority"), "weight", *features
    )
    top_rows = (
        ranked.orderBy(F.desc("priority"), *features).limit(_INIT_SAMPLE_SIZE).collect()
    )
    sample = np.array(top_rows, dtype=float).reshape(-1, len(ranked.columns))
    min_weight = sample[-1, 0] if len(sample) == _INIT_SAMPLE_SIZE else 0
    return sample[:, 2:], np.maximum(sample[:, 1], min_weight)


def _init_centres(sample: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Seed k centres farthest-first and refine them on the sample, avoiding most full scans."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((sample[:, None] - centres) ** 2).sum(axis=2)

    centres = sample[:1].copy()
    while len(centres) < k:
        centres = np.vstack(
            [
                centres,
                sample[np.argmax(weights * squared_distances(centres).min(axis=1))],
            ]
        )
    for _ in range(_INIT_ITERATIONS):
        assignments = squared_distances(centres).argmin(axis=1)
        for cluster_id in np.unique(assignments):
            mask = assignments == cluster_id
            centres[cluster_id] = np.average(
                sample[mask], axis=0, weights=weights[mask]
            )
    return centres
