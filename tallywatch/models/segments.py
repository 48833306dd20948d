"""Behavioural segmentation: k-means on each user's views, likes and messages sent and received."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.operators.audience import user_actions
from tallywatch.session import run_concurrently
from tallywatch.storage import materialize

USAGE_COLUMNS = ("views", "likes", "messages_sent", "messages_received")
# k-means can converge to a poor local optimum, so keep the best of several restarts.
NUM_RESTARTS = 3

Point = Sequence[float]


def user_segments(
    feed: DataFrame, messages: DataFrame, k: int = 5, seed: int = 1
) -> DataFrame:
    """Return each user's four all-time counts and ``segment``, numbered from least to most active.

    Clustering runs on log-transformed counts. Many users have identical counts, so points are
    deduplicated and weighted by their number of users.
    """
    counts = (F.count_if(F.col("metric") == name).alias(name) for name in USAGE_COLUMNS)
    users = materialize(
        user_actions(feed, messages).groupBy("user_id").agg(*counts), "usage"
    )
    points = materialize(users.groupBy(*USAGE_COLUMNS).count(), "points")
    centroids = sorted(_fit_centroids(points, k, seed), key=sum)
    return users.withColumn("segment", _nearest_centroid(centroids)["segment"])


def _fit_centroids(points: DataFrame, k: int, seed: int) -> list[Point]:
    """Return the centroids of ``k`` non-empty clusters, or fewer if there are fewer points."""
    vectors = points.withColumn("features", F.array(*_log_features()))
    if len(first_rows := vectors.take(k + 1)) <= k:
        return [row.features for row in first_rows] or [[0.0] * len(USAGE_COLUMNS)]

    def fit(run_seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=k, seed=run_seed, weightCol="count", initSteps=k, maxIter=100, tol=3e-3
        )
        return kmeans.fit(vectors)

    models = run_concurrently(
        points.sparkSession, fit, range(seed, seed + NUM_RESTARTS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]
    while True:
        # k-means can leave a cluster empty. Reseed it with the point farthest from its centroid.
        farthest_by_segment = dict(
            vectors.select(F.inline(F.array(_nearest_centroid(centroids))), "features")
            .groupBy("segment")
            .agg(F.max(F.struct("distance", "features")))
            .collect()
        )
        centroids = [centroids[segment] for segment in sorted(farthest_by_segment)]
        distance, point = max(farthest_by_segment.values())
        if len(centroids) == k or distance < 1e-24:
            return centroids
        centroids.append(point)


def _log_features() -> list[Column]:
    """Return the log-transformed counts, coalesced only because k-means needs a non-nullable schema."""
    return [F.coalesce(F.log1p(name), F.lit(0.0)) for name in USAGE_COLUMNS]


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its index, ``segment``."""
    candidates = (
        F.struct(
            sum((x - c) * (x - c) for x, c in zip(_log_features(), centroid)).alias(
                "distance"
            ),
            F.lit(segment).alias("segment"),
        )
        for segment, centroid in enumerate(centroids)
    )
    return F.array_min(F.array(*candidates))
