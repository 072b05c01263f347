"""Cluster reservoir subsystems by their seasonal level profiles."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_size,
    avg,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from macrofeeds.plans.histories.levels import SERIES_KEYS, get_daily_levels
from macrofeeds.plans.histories.stored import LEVEL_HISTORY
from macrofeeds.session import materialize
from macrofeeds.workspace import Workspace

NUM_CLUSTERS = 4
MONTHS_PER_YEAR = 12
CONVERGENCE_TOLERANCE = 1e-9
CENTROIDS_SCHEMA = "cluster int, centre array<double>, n_members long"

Centroids = list[list[float]]


def build_seasonal_profiles(history: DataFrame) -> DataFrame:
    """Return the mean-centred monthly average levels of each series that has all twelve months."""
    centred = transform("levels", lambda level: level - col("mean"))
    return (
        get_daily_levels(history)
        .groupBy(*SERIES_KEYS, F.month("day").alias("month"))
        .agg((avg("hundredths") / 100).alias("level"))
        .groupBy(*SERIES_KEYS)
        .agg(sort_array(collect_list(struct("month", "level"))).level.alias("levels"))
        .where(array_size("levels") == MONTHS_PER_YEAR)
        .withColumn(
            "mean",
            aggregate("levels", lit(0.0), lambda acc, x: acc + x) / MONTHS_PER_YEAR,
        )
        .select(*SERIES_KEYS, centred.alias("profile"))
    )


def _assign_clusters(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    """Add each profile's nearest `cluster` and the Euclidean `distance` to its centroid."""

    def distance_to_centroid(centroid: Column, cluster: Column) -> Column:
        squared_diffs = zip_with("profile", centroid, lambda a, b: (a - b) * (a - b))
        distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
        return struct(distance.alias("distance"), cluster.alias("cluster"))

    nearest = array_min(
        transform(lit(centroids).cast("array<array<double>>"), distance_to_centroid)
    )
    return profiles.withColumn("nearest", nearest).select(
        *profiles.columns, "nearest.*"
    )


def _aggregate_clusters(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("cluster").agg(
        array(*[avg(col("profile")[month]) for month in range(MONTHS_PER_YEAR)]).alias(
            "centre"
        ),
        count("*").alias("n_members"),
        F.max(struct("distance", "profile")).alias("farthest"),
    )


def _initial_centroids(profiles: DataFrame) -> Centroids:
    """Return MLlib's k-means centroids, or the distinct profiles if there are too few to fit."""
    distinct_profiles = [
        row.profile
        for row in profiles.select("profile").distinct().take(NUM_CLUSTERS + 1)
    ]
    if len(distinct_profiles) <= NUM_CLUSTERS:
        return distinct_profiles
    vectors = profiles.select(array_to_vector("profile").alias("features"))
    model = KMeans(
        k=NUM_CLUSTERS, seed=1, initSteps=5, maxIter=300, tol=CONVERGENCE_TOLERANCE
    ).fit(vectors)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _refine_centroids(profiles: DataFrame, centroids: Centroids) -> Centroids:
    """Iterate k-means until each centroid is the mean of its members, reseeding empty clusters.

    MLlib guarantees neither convergence nor non-empty clusters, though its result usually passes
    on the first iteration.
    """
    while centroids:
        clusters = sorted(
            _aggregate_clusters(_assign_clusters(profiles, centroids)).collect()
        )
        updated = [cluster.centre for cluster in clusters]
        distance, outlier = max(cluster.farthest for cluster in clusters)
        if len(updated) < NUM_CLUSTERS and distance > CONVERGENCE_TOLERANCE:
            updated.append(outlier)
        elif (
            len(updated) == len(centroids)
            and max(map(math.dist, updated, centroids)) <= CONVERGENCE_TOLERANCE
        ):
            break
        centroids = updated
    return centroids


def reservoir_season_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group subsystems into four k-means clusters by seasonal profile and write the centroids."""
    workspace = Workspace(spark, data_dir, out_dir)
    profiles = materialize(build_seasonal_profiles(LEVEL_HISTORY.read(workspace)))
    assignments = _assign_clusters(
        profiles, _refine_centroids(profiles, _initial_centroids(profiles))
    )
    workspace.table("reservoir_season_clusters/centres", CENTROIDS_SCHEMA).replace(
        _aggregate_clusters(assignments)
    )
    seasonal_range = array_max("profile") - array_min("profile")
    return assignments.select(
        *SERIES_KEYS, seasonal_range.alias("swing"), "cluster", "distance"
    )


JOBS = (reservoir_season_clusters,)
