"""K-means clustering of customers on standardised recency, log frequency and log monetary value."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerloom.session import run_concurrently
from ledgerloom.sources.scratch import checkpoint

NUM_CLUSTERS = 5

_FEATURE_EXPRS = (
    "double(recency_days)",
    "log1p(frequency)",
    "log1p(greatest(monetary, 0))",
)
_SEEDS = (1, 2, 3)


def cluster_customers(
    features: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Assign each customer the ``cluster_id`` of its nearest centroid.

    Cluster 0 is the most recently active. ``features`` should be materialized.
    """
    customers = features.select("customer_id", "recency_days", "frequency", "monetary")
    scaled_exprs = _standardise_features(customers)
    if not scaled_exprs:
        return customers.withColumn("cluster_id", lit(0))
    return customers.withColumn(
        "cluster_id",
        _nearest_centroid(
            scaled_exprs, _fit_centroids(customers, scaled_exprs, num_clusters)
        ),
    )


def _standardise_features(customers: DataFrame) -> list[str]:
    """Return a z-score SQL expression for each feature, skipping constant features."""
    stats = customers.selectExpr(
        *(
            f"struct(avg({expr}), stddev_pop({expr}), min({expr}) < max({expr}))"
            for expr in _FEATURE_EXPRS
        )
    ).first()
    return [
        f"({expr} - {mean}D) / {stddev}D"
        for expr, (mean, stddev, varies) in zip(_FEATURE_EXPRS, stats)
        if varies
    ]


def _fit_centroids(
    customers: DataFrame, scaled_exprs: Sequence[str], num_clusters: int
) -> list[list[float]]:
    """Fit k-means per seed on distinct points, weighted by customer count, and return the best model's centroids."""
    point_counts = customers.groupBy(
        F.expr(f"array({', '.join(scaled_exprs)}) AS point")
    ).count()
    points = checkpoint(
        point_counts.select(array_to_vector(col("point")).alias("features"), "count")
    )
    estimators = [
        KMeans(k=num_clusters, seed=seed, weightCol="count", maxIter=60, tol=0.005)
        for seed in _SEEDS
    ]
    models = run_concurrently(
        customers.sparkSession,
        *(partial(estimator.fit, points.frame) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _nearest_centroid(
    scaled_exprs: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    distances = (
        " + ".join(
            f"pow({expr} - {coord}D, 2)" for expr, coord in zip(scaled_exprs, centroid)
        )
        for centroid in centroids
    )
    candidates = ", ".join(
        f"struct({distance} AS distance, {index} AS id)"
        for index, distance in enumerate(distances)
    )
    return F.expr(f"array_min(array({candidates})).id")
