"""Cluster devices into segments by the time of day at which they first open the app."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import clock
from footfall.schemas import DEVICE_DAY_KEY
from footfall.storage.scratch import ScratchDirectory

SEGMENT_SCHEMA = "segment int, devices bigint, mean_profile array<double>"

NUM_SEGMENTS = 4
DAY_PARTS = 6

_MAX_ITERATIONS = 200
_SEEDS = range(5)


def usage_profiles(writes: DataFrame) -> DataFrame:
    """Compute each device's ``active_days`` and the share that start in each UTC day part."""
    day_part = F.floor(clock.to_local_hour(F.min("ts")) * DAY_PARTS / 24)
    shares = (F.count_if(F.col("part") == n) / F.count("*") for n in range(DAY_PARTS))
    return (
        writes.groupBy(*DEVICE_DAY_KEY)
        .agg(day_part.alias("part"))
        .groupBy("mid")
        .agg(F.count("*").alias("active_days"), F.array(*shares).alias("profile"))
    )


def assign_segments(profiles: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Assign each device a ``segment`` using k-means.

    Most devices share their profile with many others, so the model is fitted on distinct
    profiles, weighted by device count.
    """
    features = array_to_vector(F.col("profile"))
    with ScratchDirectory(profiles.sparkSession, "segments") as scratch:
        profile_counts = scratch.materialize(profiles.groupBy("profile").count())
        num_clusters = min(num_segments, profile_counts.count())
        if num_clusters < 2:
            return profiles.withColumn("segment", F.lit(0))
        for seed in _SEEDS:
            kmeans = KMeans(
                k=num_clusters, weightCol="count", seed=seed, maxIter=_MAX_ITERATIONS
            )
            model = kmeans.fit(profile_counts.withColumn("features", features))
            # Poor initialisation can leave a cluster empty; if so, retry with the next seed.
            if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
                break
    assignments = model.transform(profiles.withColumn("features", features))
    return assignments.select(*profiles.columns, F.col("prediction").alias("segment"))


def describe_segments(assignments: DataFrame) -> DataFrame:
    """Return the device count and mean profile of each segment."""
    centroid = F.array(*(F.avg(F.col("profile")[n]) for n in range(DAY_PARTS)))
    return assignments.groupBy("segment").agg(
        F.count("*").alias("devices"), centroid.alias("mean_profile")
    )


def with_centroid_distance(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each device with the squared distance from its profile to its segment's centroid."""
    distance = sum(
        (F.col("profile")[n] - F.col("mean_profile")[n]) ** 2 for n in range(DAY_PARTS)
    )
    # Safe to broadcast: there is only one row per segment.
    joined = assignments.join(F.broadcast(centroids), "segment")
    return joined.select("mid", "active_days", "segment", distance.alias("distance"))
