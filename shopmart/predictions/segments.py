"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    expr,
    lit,
    rint,
)

from shopmart.session import map_concurrently
from shopmart.sources.scratch import materialized

# Frequency and monetary value are heavy-tailed, so they are log-transformed.
FEATURE_EXPRESSIONS = [
    "double(recency_days)",
    "log1p(frequency)",
    "log1p(greatest(monetary, 0))",
]

CELLS_PER_STDDEV = 8
# K-means can converge to a poor local optimum, so keep the best of this many runs.
NUM_KMEANS_RUNS = 3


def with_segments(customers: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Add each customer's `segment`, numbered from 0 by ascending mean monetary value.

    K-means needs dozens of iterations, so it is fitted on fine grid cells weighted by customer
    count. Customers are only scanned to standardize features, build the grid and assign segments.
    """
    features = _standardize_features(customers)
    distances = [
        sum(
            F.pow(feature - coordinate, 2)
            for feature, coordinate in zip(features, centroid, strict=True)
        )
        for centroid in _fit_centroids(customers, features, num_segments, seed)
    ]
    nearest = array_position(array(*distances), array_min(array(*distances))) - 1
    return customers.withColumn("segment", nearest.cast("int"))


def _standardize_features(customers: DataFrame) -> list[Column]:
    stats = customers.selectExpr(
        *[
            f"array(avg({feature}), stddev_pop({feature}))"
            for feature in FEATURE_EXPRESSIONS
        ]
    )
    return [
        (expr(feature) - (mean or 0.0)) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(
            FEATURE_EXPRESSIONS, stats.first(), strict=True
        )
    ]


def _fit_centroids(
    customers: DataFrame, features: Sequence[Column], num_segments: int, seed: int
) -> list[list[float]]:
    grid = customers.groupBy(
        *[rint(feature * CELLS_PER_STDDEV) for feature in features]
    ).agg(array(*map(avg, features)).alias("mean"), count(lit(1)).alias("weight"))
    with materialized(
        grid.select("mean", "weight").sortWithinPartitions("mean")
    ) as cells:
        centroids = [cell.mean for cell in cells.take(num_segments + 1)]
        if len(centroids) > num_segments:
            training_df = cells.withColumn("features", array_to_vector("mean"))
            estimators = [
                KMeans(
                    k=num_segments,
                    seed=seed + run,
                    weightCol="weight",
                    maxIter=60,
                    tol=0.005,
                )
                for run in range(NUM_KMEANS_RUNS)
            ]
            models = map_concurrently(
                cells.sparkSession, lambda kmeans: kmeans.fit(training_df), estimators
            )
            best_model = min(models, key=lambda model: model.summary.trainingCost)
            centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]
    return sorted(centroids, key=lambda centroid: centroid[-1]) or [
        [0.0] * len(features)
    ]
