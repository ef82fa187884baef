"""Deterministic k-means clustering that is independent of input partitioning.

MLlib samples its initial centroids per partition, so its result depends on the input layout.
Here Lloyd's algorithm is initialized with quantile buckets of the feature sum, and each iteration
is a single aggregation that returns ``k`` rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsift.functions.vectors import linear_score, squared_distance

Point = list[float]

# Floating-point summation order varies between runs; round to keep fits reproducible.
_DECIMALS = 9

# Round the feature sums so that the initial quantiles are computed over few distinct values.
_CUT_DECIMALS = 3


@dataclass(frozen=True)
class Clustering:
    """Fitted k-means model.

    Rows are assigned to the nearest of ``seeds``; ``centres`` holds the resulting cluster means.
    """

    features: Sequence[str]
    seeds: Sequence[Point]
    centres: Sequence[Point]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's ``cluster`` ID and Euclidean ``distance`` to that cluster's centroid.
        Cluster IDs are ordered by the sum of the centroid's coordinates."""
        ordered = sorted(self.centres, key=lambda centroid: (sum(centroid), centroid))
        ids = F.lit([ordered.index(centroid) for centroid in self.centres]).cast(
            "array<int>"
        )
        distances = _squared_distances(self.features, self.centres)
        nearest = F.col("cluster")
        return df.withColumn(
            "cluster", _nearest_centroid_index(self.features, self.seeds)
        ).withColumns(
            {
                "cluster": F.get(ids, nearest),
                "distance": F.sqrt(F.get(distances, nearest)),
            }
        )


def fit_clusters(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    tolerance: float = 0.02,
    max_steps: int = 100,
) -> Clustering:
    """Fit k-means on a materialized DataFrame.

    Converges when the fraction of reassigned rows is at most ``tolerance``. Returns fewer than
    ``k`` clusters only if there are fewer than ``k`` distinct rows. Raises ``RuntimeError`` if it
    does not converge within ``max_steps`` iterations.
    """
    feature_sum = F.round(linear_score(features, [1.0] * len(features)), _CUT_DECIMALS)
    quantiles = df.agg(
        F.percentile(feature_sum, [(i + 1) / k for i in range(k)])
    ).first()[0]
    if quantiles is None:
        return Clustering(features, [], [])
    cluster = sum(
        ((feature_sum > quantile).cast("int") for quantile in quantiles), F.lit(0)
    )
    centroids, _ = _compute_centroids(df, features, cluster, cluster)
    seeds: list[Point] = []

    for _ in range(max_steps):
        candidates = _fill_missing_centroids(df, features, centroids, k)
        nearest = _nearest_centroid_index(features, candidates)
        means, reassigned_fraction = _compute_centroids(df, features, nearest, cluster)
        if len(seeds) == len(candidates) and reassigned_fraction <= tolerance:
            return Clustering(features, seeds, list(centroids.values()))
        seeds = [candidates[cluster_id] for cluster_id in means]
        centroids = means
        cluster = nearest
    raise RuntimeError(f"the clusters have not settled after {max_steps} steps")


def _compute_centroids(
    df: DataFrame, features: Sequence[str], cluster: Column, previous_cluster: Column
) -> tuple[dict[int, Point], float]:
    """Return the centroid of each non-empty cluster and the fraction of reassigned rows."""
    mean = F.array(*(F.round(F.avg(name), _DECIMALS) for name in features))
    stats = (
        df.withColumn("cluster", cluster)
        .groupBy("cluster")
        .agg(
            mean.alias("mean"),
            F.count("*").alias("n"),
            F.count_if(F.col("cluster") != previous_cluster).alias("moved"),
        )
        .collect()
    )
    reassigned_fraction = sum(row.moved for row in stats) / sum(row.n for row in stats)
    return {row.cluster: row.mean for row in sorted(stats)}, reassigned_fraction


def _fill_missing_centroids(
    df: DataFrame, features: Sequence[str], centroids: dict[int, Point], k: int
) -> list[Point]:
    """Return up to ``k`` centroids, reseeding empty clusters by farthest-point selection."""
    points = list(centroids.values())
    while len(points) < k:
        min_distance = F.array_min(_squared_distances(features, points))
        distance, point = df.agg(
            F.max(F.struct(min_distance, F.array(*features)))
        ).first()[0]
        if distance <= len(features) * 10 ** (-2 * _DECIMALS):
            break
        points.append(point)
    return points


def _squared_distances(features: Sequence[str], points: Sequence[Point]) -> Column:
    return F.array(*(squared_distance(features, point) for point in points)).cast(
        "array<double>"
    )


def _nearest_centroid_index(
    features: Sequence[str], centroids: Sequence[Point]
) -> Column:
    distances = _squared_distances(features, centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
