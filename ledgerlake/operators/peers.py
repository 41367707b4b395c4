"""Cluster company-years by financial structure, regardless of declared sector."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    greatest,
    least,
    lit,
    max_by,
    sqrt,
    struct,
    when,
)

from ledgerlake.concurrency import run_concurrently
from ledgerlake.functions.amounts import null_to_zero, ratio
from ledgerlake.schemas import PERIOD_KEY
from ledgerlake.sources.scratch import materialize

# Feature name -> the column divided by total assets to compute it.
FEATURES = {
    "current_share": "current_assets",
    "short_debt_share": "current_liabilities",
    "equity_share": "equity",
    "turnover": "revenue",
}
FEATURE_CLIP_LIMIT = 2.0
CLUSTER = "cluster_id"


def build_structure_features(figures: DataFrame) -> DataFrame:
    """Build features per validated period, clipped so that a unit error can't form its own cluster."""
    assets = col("total_assets")
    lower = lit(-FEATURE_CLIP_LIMIT)
    upper = lit(FEATURE_CLIP_LIMIT)
    return figures.filter(col("validated") & (assets > 0)).select(
        *PERIOD_KEY,
        *(
            greatest(
                lower, least(upper, null_to_zero(ratio(col(source_col), assets)))
            ).alias(name)
            for name, source_col in FEATURES.items()
        ),
    )


def assign_peer_clusters(
    points: DataFrame, num_clusters: int = 8, num_restarts: int = 6
) -> DataFrame:
    """Assign each point a k-means ``cluster_id`` and its ``distance`` to the cluster centroid.

    No cluster is empty. With fewer distinct points than ``num_clusters``, each gets its own cluster.
    """
    points = materialize(points, "peer-points")
    k = points.select(*FEATURES).distinct().limit(num_clusters).count()
    if k < 2:
        return _with_distance(points.withColumn(CLUSTER, lit(0)))

    vectors = points.withColumn("features", array_to_vector(array(*FEATURES)))
    fit_tasks = [partial(_fit_kmeans, vectors, k, seed) for seed in range(num_restarts)]
    best_model = min(
        run_concurrently(points.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    assignments = best_model.transform(vectors).drop("features")
    return _with_distance(fill_empty_clusters(assignments, k))


def fill_empty_clusters(assignments: DataFrame, num_clusters: int) -> DataFrame:
    """Fill each empty cluster with the point farthest from its centroid.

    Points are only taken from clusters with more than one distinct point.
    """
    used_ids = {
        row[CLUSTER]
        for row in assignments.select(CLUSTER).distinct().take(num_clusters)
    }
    point = array(*FEATURES)
    for cluster_id in sorted(set(range(num_clusters)) - used_ids):
        candidates = _with_cluster_means(assignments).filter("divisible")
        outlier = candidates.agg(max_by(point, struct("distance", point))).first()[0]
        new_cluster = when(point == lit(outlier), cluster_id).otherwise(col(CLUSTER))
        assignments = assignments.withColumn(CLUSTER, new_cluster)
    return assignments


def _fit_kmeans(vectors: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Fit k-means to convergence, which is guaranteed because every iteration lowers the cost."""
    kmeans = KMeans(
        k=num_clusters, seed=seed, predictionCol=CLUSTER, maxIter=2**31 - 1, tol=1e-9
    )
    return kmeans.fit(vectors)


def _with_distance(assignments: DataFrame) -> DataFrame:
    return _with_cluster_means(assignments).select(*assignments.columns, "distance")


def _with_cluster_means(assignments: DataFrame) -> DataFrame:
    centroids = assignments.groupBy(CLUSTER).agg(
        struct(*(avg(name).alias(name) for name in FEATURES)).alias("mean"),
        greatest(*(F.min(name) < F.max(name) for name in FEATURES)).alias("divisible"),
    )
    squared_distance = sum((col(name) - col("mean")[name]) ** 2 for name in FEATURES)
    # One row per cluster, so the broadcast is bounded by the number of clusters.
    return assignments.join(broadcast(centroids), CLUSTER).withColumn(
        "distance", sqrt(squared_distance)
    )
