"""K-means clustering of satellites by behaviour."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.kernels import TIE_TOLERANCE
from skyledger.functions.values import dot_product, is_finite
from skyledger.session import run_concurrently
from skyledger.sources.scratch import stage

_FEATURES = ("avg_voltage", "voltage_stddev", "avg_signal_dbm", "signal_stddev")
_RESTARTS = 4
_POINTS_PER_TASK = 100_000


def cluster_by_behaviour(
    readings: DataFrame, num_clusters: int = 4, min_signals: int = 20
) -> DataFrame:
    """Cluster satellites by the standardised mean and standard deviation of their voltage and signal.

    Clusters are numbered from 1 in ascending order of voltage.
    """
    profiles = stage(
        readings.groupBy("satellite_id")
        .agg(
            F.avg("battery_voltage").alias("avg_voltage"),
            F.stddev_samp("battery_voltage").alias("voltage_stddev"),
            F.avg("signal_dbm").alias("avg_signal_dbm"),
            F.stddev_samp("signal_dbm").alias("signal_stddev"),
            F.count("signal_dbm").alias("signals"),
        )
        .where(F.col("signals") >= min_signals)
    )
    points = profiles.withColumn("point", _standardise_features(profiles))
    diffs = [
        F.zip_with("point", F.lit(centroid), lambda a, b: a - b)
        for centroid in _fit_best_centroids(points, num_clusters)
    ]
    squared_distances = F.array(*[dot_product(diff, diff) for diff in diffs])
    nearest_cluster = F.array_position(
        squared_distances, F.array_min(squared_distances)
    ).cast("int")
    return points.select(
        "satellite_id", *_FEATURES, nearest_cluster.alias("cluster_no")
    )


def _standardise_features(profiles: DataFrame) -> Column:
    """Return the features as an array of z-scores. Constant features and non-finite values map to 0."""
    finite_values = [F.when(is_finite(name), F.col(name)) for name in _FEATURES]
    stats = profiles.agg(
        *[F.struct(F.avg(value), F.stddev_pop(value)) for value in finite_values]
    ).first()
    z_scores = [
        (
            F.zeroifnull((value - mean) / stddev)
            if stddev and TIE_TOLERANCE < stddev < math.inf
            else F.lit(0.0)
        )
        for value, (mean, stddev) in zip(finite_values, stats, strict=True)
    ]
    return F.array(*z_scores)


def _fit_best_centroids(points: DataFrame, num_clusters: int) -> list[list[float]]:
    """Run k-means with several seeds and return the centroids with the lowest training cost."""
    count, max_z_score = points.agg(F.count("*"), F.max(F.array_max("point"))).first()
    # If all points are identical they standardise to zero, and k-means needs at least two distinct points.
    if not max_z_score:
        return [[0.0] * len(_FEATURES)]
    # Seeded sampling is reproducible only if every run sees the same rows in the same order and partitions.
    vectors = (
        points.repartition(1 + math.ceil(count / _POINTS_PER_TASK), "satellite_id")
        .sortWithinPartitions("satellite_id")
        .select(array_to_vector("point").alias("features"))
        .persist()
    )

    def fit_kmeans(seed: int) -> tuple[float, list[list[float]]]:
        model = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=1e-3).fit(vectors)
        return model.summary.trainingCost, sorted(
            centroid.tolist() for centroid in model.clusterCenters()
        )

    try:
        return min(run_concurrently(points.sparkSession, fit_kmeans, range(_RESTARTS)))[
            1
        ]
    finally:
        vectors.unpersist()
