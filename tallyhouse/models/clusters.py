"""Behavioural customer segmentation using k-means on recency, frequency and revenue (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.customers import buyer_profiles
from tallyhouse.runtime import cached
from tallyhouse.schema import SalesTables

FEATURE_COLUMNS = ("recency_days", "total_orders", "total_revenue")
MIN_TASKS = 8
BUYERS_PER_TASK = 1_000_000
MAX_FIT_ATTEMPTS = 5


def customer_clusters(tables: SalesTables, k: int = 5, seed: int = 42) -> DataFrame:
    """Return each buyer's profile and `cluster`, numbered from 0 by ascending centroid revenue."""
    buyers = buyer_profiles(tables)
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in FEATURE_COLUMNS
    ]
    buyer_count, *stats = buyers.agg(
        F.count("*"), *map(_mean_and_stddev, log_features)
    ).first()
    if not buyer_count:
        return buyers.withColumn("cluster", F.lit(0).cast("bigint"))

    scaled = (
        (col - mean) / (stddev or 1.0)
        for col, (mean, stddev) in zip(log_features, stats)
    )
    features = array_to_vector(F.array(*scaled))
    # K-means is seeded per partition, so partition and sort by feature value for reproducibility.
    points = (
        buyers.groupBy(*FEATURE_COLUMNS)
        .count()
        .repartition(max(MIN_TASKS, buyer_count // BUYERS_PER_TASK), *FEATURE_COLUMNS)
        .sortWithinPartitions(*FEATURE_COLUMNS)
        .select("count", features.alias("features"))
    )
    with cached(points):
        model = _fit_kmeans(points, k, seed)

    centroids = [tuple(reversed(centroid)) for centroid in model.clusterCenters()]
    cluster_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(buyers.withColumn("features", features)).select(
        *buyers.columns,
        F.get(cluster_ids, F.col("prediction")).cast("bigint").alias("cluster"),
    )


def _mean_and_stddev(value: Column) -> Column:
    """Return [mean, stddev], rounded because a float sum's last digits depend on partitioning."""
    return F.array(F.round(F.avg(value), 9), F.round(F.stddev_pop(value), 9))


def _fit_kmeans(points: DataFrame, k: int, seed: int) -> KMeansModel:
    """Fit weighted k-means, retrying with a new seed if a cluster is missing or empty."""
    expected_clusters = min(k, points.count())
    for attempt in range(MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=k, seed=seed + attempt, weightCol="count", maxIter=100, tol=0.01
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == expected_clusters:
            return model
    raise ArithmeticError(
        f"A cluster was left empty from each of {MAX_FIT_ATTEMPTS} starts."
    )
