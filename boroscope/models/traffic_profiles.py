"""Cluster traffic counters by their daily volume profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from boroscope.traffic.readings import quarter_to_hour
from boroscope.workspace import run_concurrently, materialize_with_metrics

HOURS_PER_DAY = 24


def cluster_profiles(
    readings: DataFrame, clusters: int = 4, restarts: int = 4
) -> DataFrame:
    """Return ``peak_hour``, ``cluster`` and ``distance`` for counters with data for all 24 hours.

    A profile is the 24 hourly means normalised by their sum, so roads with the same daily pattern
    cluster together regardless of volume. K-means can waste a cluster on a single outlier, so it
    is run with several seeds and the lowest-cost model is used. ``distance`` is the Euclidean
    distance to the cluster centroid.
    """
    profiles, metrics = materialize_with_metrics(
        _build_daily_profiles(readings), differ=F.min("shares") != F.max("shares")
    )
    # Spark's k-means fails with fewer than two distinct points.
    if not metrics["differ"]:
        clustered = profiles.withColumn("cluster", lit(0))
    else:
        estimators = (
            KMeans(k=clusters, seed=seed, maxIter=100, predictionCol="cluster")
            for seed in range(restarts)
        )
        models = run_concurrently(
            readings.sparkSession, lambda kmeans: kmeans.fit(profiles), estimators
        )
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            profiles
        )

    centroids = clustered.groupBy("cluster").agg(
        Summarizer.mean(col("features")).alias("centre")
    )
    squared_diffs = zip_with(
        "shares",
        vector_to_array(col("centre")),
        lambda x, mean: (x - mean) * (x - mean),
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is only one centroid per cluster.
    return clustered.join(broadcast(centroids), "cluster").select(
        "id", "peak_hour", "cluster", distance.alias("distance")
    )


def _build_daily_profiles(readings: DataFrame) -> DataFrame:
    shares = transform("hours", lambda hour: hour["mean"] / col("total"))
    return (
        readings.groupBy("id", quarter_to_hour(col("quarter")).alias("hour"))
        .agg(avg("volume").alias("mean"))
        .groupBy("id")
        .agg(
            sort_array(collect_list(struct("hour", "mean"))).alias("hours"),
            F.sum("mean").alias("total"),
        )
        .filter((size("hours") == HOURS_PER_DAY) & (col("total") > 0))
        .select(
            "id",
            (array_position("hours.mean", array_max("hours.mean")) - 1)
            .cast("int")
            .alias("peak_hour"),
            shares.alias("shares"),
        )
        .withColumn("features", array_to_vector(col("shares")))
    )
