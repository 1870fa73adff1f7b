"""K-means clustering of cities by climate."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.operators.frames import drop_null_rows
from isotherm.operators.quality import DEFAULT_RULES
from isotherm.workspace import materialize

FEATURES = ("avg_temp", "stddev_temp", "avg_humidity")

# Differences beyond this many decimals are floating-point noise from summation order.
_DECIMALS = 9
_MAX_STARTS = 10
_MAX_UNEXPLAINED_VARIANCE_RATIO = 0.5


def cluster_climates(silver: DataFrame, k: int = 4, min_rows: int = 20) -> DataFrame:
    """Return each city's `FEATURES` and `cluster`, clustering on the standardized features."""
    city_features = materialize(
        drop_null_rows(silver, "city", "humidity")
        .filter(DEFAULT_RULES.in_range())
        .groupBy("city")
        .agg(
            F.avg("temperature").alias("avg_temp"),
            F.stddev_pop("temperature").alias("stddev_temp"),
            F.avg("humidity").alias("avg_humidity"),
            F.count("*").alias("rows"),
        )
        .filter(F.col("rows") >= min_rows)
    )
    points = _with_standardized_features(city_features)
    distinct_points = sorted(
        row.point for row in points.select("point").distinct().take(k + 1)
    )
    if len(distinct_points) <= k:
        centroids = F.lit(distinct_points).cast("array<array<double>>")
        cluster_id = F.array_position(centroids, F.col("point")) - 1
        clustered = points.withColumn("cluster", cluster_id.cast("int"))
    else:
        vectors = points.withColumn("features", array_to_vector(F.col("point")))
        clustered = _fit_kmeans(vectors, k).transform(vectors)
    return clustered.select("city", *FEATURES, "cluster")


def _with_standardized_features(cities: DataFrame) -> DataFrame:
    values = [F.round(name, _DECIMALS) for name in FEATURES]
    moments = cities.agg(
        *(F.array(F.avg(value), F.stddev_pop(value)) for value in values)
    ).first()
    z_scores = (
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, (mean, stddev) in zip(values, moments)
    )
    return cities.withColumn("point", F.array(*z_scores))


def _fit_kmeans(vectors: DataFrame, k: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with a new seed on empty clusters or a high cost."""
    (total_ss,) = vectors.agg(
        F.sum(F.aggregate("point", F.lit(0.0), lambda acc, x: acc + x * x))
    ).first()
    candidates = []
    for seed in range(_MAX_STARTS):
        kmeans = KMeans(k=k, predictionCol="cluster", maxIter=300, tol=1e-6, seed=seed)
        model = kmeans.fit(vectors)
        sizes, cost = model.summary.clusterSizes, model.summary.trainingCost
        num_empty = k - sum(size > 0 for size in sizes)
        if not num_empty and cost <= _MAX_UNEXPLAINED_VARIANCE_RATIO * total_ss:
            return model
        candidates.append((num_empty, cost, seed, model))
    return min(candidates)[-1]
