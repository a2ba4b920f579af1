"""Cluster areas into peer groups by age structure, so that panel measures can be compared fairly."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, when

from carepanel.functions.measures import row_sum
from carepanel.functions.sql import literal
from carepanel.operators.relational import aggregate_by, with_columns
from carepanel.plans.geography.populations import (
    AGE_BANDS,
    BAND_METRIC,
    age_band_shares,
)
from carepanel.workspace import run_concurrently, materialise

NUM_PEER_GROUPS = 3

# K-means can converge to a poor local optimum, so several seeds are run concurrently.
NUM_KMEANS_RUNS = 8


def build_age_profiles(shares: DataFrame) -> DataFrame:
    """Collect each area's age band shares for the latest year into a ``profile``, dropping incomplete profiles."""
    band_exprs = ", ".join(
        f"max(value) FILTER (WHERE metric = {literal(BAND_METRIC.format(band))})"
        for band in AGE_BANDS
    )
    yearly_profiles = materialise(
        aggregate_by(shares, ["org", "year"], profile=f"array({band_exprs})")
    )
    latest_year = yearly_profiles.selectExpr("coalesce(max(year), -1)").first()[0]
    return yearly_profiles.filter(
        f"year = {latest_year} AND org IS NOT NULL AND size(array_compact(profile)) = {len(AGE_BANDS)}"
    )


def _fit_best_kmeans(profiles: DataFrame, num_groups: int) -> DataFrame:
    """Assign each profile a ``cluster`` using the lowest-cost model of several k-means runs."""
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    fit_tasks = (
        partial(KMeans(k=num_groups, seed=seed, maxIter=100, tol=1e-9).fit, features_df)
        for seed in range(NUM_KMEANS_RUNS)
    )
    best_model = min(
        run_concurrently(features_df.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features_df).select(
        *profiles.columns, col("prediction").alias("cluster")
    )


def _with_centroid_distances(clustered: DataFrame) -> DataFrame:
    band_indices = range(len(AGE_BANDS))
    centroids = aggregate_by(
        clustered,
        ["cluster"],
        peer_group="min(org)",
        centre=f"array({', '.join(f'avg(profile[{i}])' for i in band_indices)})",
        is_mixed="min(profile) != max(profile)",
    )
    squared_distance = row_sum(
        [f"pow(profile[{i}] - centre[{i}], 2)" for i in band_indices]
    )
    # Safe to broadcast: there is one centroid per cluster, regardless of the number of areas.
    return with_columns(
        clustered.join(broadcast(centroids), "cluster"),
        distance=f"sqrt({squared_distance})",
    )


def fill_empty_clusters(clustered: DataFrame, num_groups: int) -> DataFrame:
    """Seed each empty ``cluster`` with the profile farthest from its centroid.

    Profiles are only taken from clusters that have more than one distinct profile.
    """
    for cluster_index in range(
        clustered.select("cluster").distinct().count(), num_groups
    ):
        farthest = (
            _with_centroid_distances(clustered)
            .filter("is_mixed")
            .selectExpr("max(struct(distance, profile)).profile")
        )
        is_farthest = col("profile") == lit(farthest.first()[0])
        clustered = clustered.withColumn(
            "cluster",
            when(is_farthest, num_groups + cluster_index).otherwise(col("cluster")),
        )
    return clustered


def assign_peer_groups(
    profiles: DataFrame, num_groups: int = NUM_PEER_GROUPS
) -> DataFrame:
    """Return each area's ``peer_group``, labelled by its lowest ``org`` code, and its distance to the centroid."""
    num_groups = profiles.select("profile").distinct().limit(num_groups).count()
    clustered = (
        _fit_best_kmeans(profiles, num_groups)
        if num_groups > 1
        else profiles.withColumn("cluster", lit(0))
    )
    return _with_centroid_distances(fill_empty_clusters(clustered, num_groups)).select(
        "org", "year", "peer_group", "distance"
    )


def area_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster areas into three peer groups with a similar age structure."""
    return assign_peer_groups(build_age_profiles(age_band_shares(spark, data_dir)))
