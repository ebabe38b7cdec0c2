"""Cluster feeds by their hour-of-day activity profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbylens.operators.records import count_distinct_lines_partial
from lobbylens.sources.scratch import materialize

_HOURS = range(24)
_MAX_ATTEMPTS = 20


def daily_profiles(readings: DataFrame) -> DataFrame:
    """Return the peak hour and the 24 max-normalised hourly means of each feed with any players."""
    histogram = count_distinct_lines_partial(
        readings, ["feed", F.hour("ts").alias("hour"), "players"]
    )
    hourly = histogram.groupBy("feed", "hour").agg(
        (F.sum(F.col("players") * F.col("lines")) / F.sum("lines")).alias("mean")
    )
    mean_by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "mean")))
    means = F.array(*[F.coalesce(mean_by_hour[hour], F.lit(0.0)) for hour in _HOURS])
    max_mean = F.col("top")
    return (
        hourly.groupBy("feed")
        .agg(means.alias("means"), F.max("mean").alias("top"))
        .filter(max_mean > 0)
        .select(
            "feed",
            (F.array_position("means", max_mean) - 1).cast("int").alias("peak_hour"),
            F.transform("means", lambda mean: mean / max_mean).alias("profile"),
        )
    )


def _assign_clusters(profiles: DataFrame, k: int) -> DataFrame:
    """Add a ``cluster`` column using k-means, retrying with a new seed if any cluster is empty."""
    k = profiles.select("profile").distinct().limit(k).count()
    if k < 2:
        return profiles.withColumn("cluster", F.lit(0))
    points = profiles.withColumn("features", array_to_vector("profile"))
    weighted_points = materialize(points.groupBy("features").count())
    for seed in range(_MAX_ATTEMPTS):
        kmeans = KMeans(
            k=k, seed=seed, maxIter=100, weightCol="count", predictionCol="cluster"
        )
        model = kmeans.fit(weighted_points)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(points)
    raise RuntimeError(f"k-means did not find {k} clusters in {_MAX_ATTEMPTS} attempts")


def cluster_feed_rhythms(readings: DataFrame, k: int = 4) -> DataFrame:
    """Assign each feed to one of ``k`` clusters and compute its distance from the centroid."""
    assignments = _assign_clusters(materialize(daily_profiles(readings)), k)
    centroids = assignments.groupBy("cluster").agg(
        F.array(*[F.avg(F.col("profile")[hour]) for hour in _HOURS]).alias("centre")
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda value, mean: (value - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there are at most ``k`` centroids.
    return assignments.join(F.broadcast(centroids), "cluster").select(
        "feed", "peak_hour", "cluster", distance.alias("distance")
    )
