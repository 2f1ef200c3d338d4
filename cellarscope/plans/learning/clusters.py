"""Cluster batches by attenuation over their first six days: slow, stuck, normal and fast."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from cellarscope.functions.brewing import attenuation_percent
from cellarscope.functions.clock import DAY, micros_between, floor_div
from cellarscope.plans.batches import get_batch_readings
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.files import materialize
from cellarscope.sources.sensors import PILL

PROFILE_DAYS = 6
NUM_CLUSTERS = 4

# K-means has converged once at most this fraction of the batches would be reassigned.
CONVERGENCE_THRESHOLD = 0.005


def gravity_curve_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Return each batch's attenuation profile, k-means cluster and distance to its centroid.

    Clusters are numbered from slowest to fastest. They are initialized from the quartiles of total
    attenuation rather than at random, so the result is deterministic. Each iteration is one
    aggregation, and only the four centroids are collected to the driver.
    """
    profiles = materialize(build_attenuation_profiles(Catalog.of(spark, source)))
    total_attenuation = aggregate("profile", lit(0.0), lambda acc, x: acc + x)
    probabilities = [i / NUM_CLUSTERS for i in range(1, NUM_CLUSTERS)]
    (quantiles,) = profiles.agg(
        percentile_approx(total_attenuation, probabilities)
    ).first()
    assignment = sum(
        ((total_attenuation > quantile).cast("int") for quantile in quantiles or []),
        lit(0),
    )

    centroids, _ = _compute_centroids(profiles, assignment, assignment)
    # Every reassignment lowers the sum of squared distances, so the loop always converges.
    while centroids:
        reseeded_centroids = _reseed_empty_clusters(profiles, list(centroids.values()))
        next_assignment = _nearest_centroid(reseeded_centroids)
        next_centroids, reassigned_fraction = _compute_centroids(
            profiles, next_assignment, assignment
        )
        if reassigned_fraction <= CONVERGENCE_THRESHOLD and len(
            reseeded_centroids
        ) == len(centroids):
            break
        assignment, centroids = next_assignment, next_centroids

    ranked_ids = sorted(
        centroids, key=lambda cluster_id: (centroids[cluster_id].sum(), cluster_id)
    )
    cluster_structs = (
        when(
            assignment == cluster_id,
            struct(
                lit(rank).alias("cluster"), lit(centroids[cluster_id]).alias("centre")
            ),
        )
        for rank, cluster_id in enumerate(ranked_ids)
    )
    null_cluster = lit(None).cast("struct<cluster: int, centre: array<double>>")
    return profiles.withColumn(
        "place", coalesce(*cluster_structs, null_cluster)
    ).select(
        "batch_id",
        "profile",
        "place.cluster",
        sqrt(_squared_distance(col("place.centre"))).alias("distance"),
    )


def build_attenuation_profiles(catalog: Catalog) -> DataFrame:
    """Return attenuation on days 2-6 relative to day 1, for batches with gravity on all six."""
    day = floor_div(micros_between("start_date", "time_utc"), DAY)
    first_day, *later_days = day_columns = [f"day_{i}" for i in range(PROFILE_DAYS)]
    return (
        get_batch_readings(catalog, PILL)
        .withColumn("day", day)
        .filter(col("day") < PROFILE_DAYS)
        .groupBy("batch_id")
        .agg(
            *(
                avg(when(col("day") == i, col("gravity_sg"))).alias(name)
                for i, name in enumerate(day_columns)
            )
        )
        .dropna()
        .filter(col(first_day) > 1)
        .select(
            "batch_id",
            array(*(attenuation_percent(first_day, name) for name in later_days)).alias(
                "profile"
            ),
        )
    )


def _squared_distance(centre: Column) -> Column:
    diffs = zip_with("profile", centre, lambda x, y: x - y)
    return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)


def _centroid_distances(centroids: list[np.ndarray]) -> Column:
    return transform(array(*map(lit, centroids)), _squared_distance)


def _nearest_centroid(centroids: list[np.ndarray]) -> Column:
    distances = _centroid_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _compute_centroids(
    profiles: DataFrame, assignment: Column, previous_assignment: Column
) -> tuple[dict[int, np.ndarray], float]:
    """Return each cluster's centroid and the fraction of batches that were reassigned."""
    mean_profile = array(*(avg(col("profile")[day]) for day in range(PROFILE_DAYS - 1)))
    cluster_stats = (
        profiles.withColumns({"number": assignment, "before": previous_assignment})
        .groupBy("number")
        .agg(
            mean_profile.alias("mean"),
            count("*").alias("size"),
            count_if(col("number") != col("before")).alias("moved"),
        )
        .collect()
    )
    reassigned_fraction = sum(row["moved"] for row in cluster_stats) / max(
        sum(row["size"] for row in cluster_stats), 1
    )
    return {
        row["number"]: np.array(row["mean"]) for row in sorted(cluster_stats)
    }, reassigned_fraction


def _reseed_empty_clusters(
    profiles: DataFrame, centroids: list[np.ndarray]
) -> list[np.ndarray]:
    """Reseed empty clusters with the profiles farthest from their nearest centroid.

    Stops early if every profile already coincides with a centroid.
    """
    while len(centroids) < NUM_CLUSTERS:
        min_distance = array_min(_centroid_distances(centroids))
        (farthest,) = (
            profiles.filter(min_distance > 1e-18)
            .agg(F.max(struct(min_distance, "profile")))
            .first()
        )
        if farthest is None:
            break
        centroids = [*centroids, np.array(farthest["profile"])]
    return centroids
