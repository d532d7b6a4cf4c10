"""Cluster zipcodes by their hour-of-day incident distribution."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenlake.functions.incidents import has_valid_zipcode
from sirenlake.jobs import job
from sirenlake.plans.staging import read_incidents
from sirenlake.schema import OPENED_AT, TOTAL
from sirenlake.session import run_concurrently
from sirenlake.storage.scratch import observe_row_count, materialize

_HOURS = range(24)


def build_hourly_profiles(incidents: DataFrame, min_incidents: int = 10) -> DataFrame:
    """Return each valid zipcode's incident count and ``profile``, the share opened in each hour."""
    shares_sql = ", ".join(
        f"sum(if(hour = {hour}, count, 0)) / sum(count)" for hour in _HOURS
    )
    return (
        incidents.where(F.col(OPENED_AT).isNotNull())
        .groupBy("zipcode", F.hour(OPENED_AT).alias("hour"))
        .count()
        .where(has_valid_zipcode())
        .groupBy("zipcode")
        .agg(
            F.sum("count").alias(TOTAL), F.expr(f"array({shares_sql})").alias("profile")
        )
        .where(F.col(TOTAL) >= min_incidents)
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Cluster profiles with k-means, keeping the lowest-cost model of ``num_runs`` seeded runs.

    Returns each zipcode's ``cluster_no`` and its ``distance`` from the cluster centroid.
    The input is bounded at 100,000 zipcodes, regardless of the number of incidents.
    """
    observed_df, observation = observe_row_count(profiles)
    profiles = materialize(observed_df).withColumn(
        "features", array_to_vector(F.col("profile"))
    )
    if observation.get["rows"]:
        # The default block solver fails when there are fewer distinct profiles than clusters.
        k_means = KMeans(
            k=num_clusters, predictionCol="cluster_no", maxIter=100, solver="row"
        )
        models = run_concurrently(
            profiles.sparkSession,
            *(
                partial(k_means.fit, profiles, {k_means.seed: seed})
                for seed in range(num_runs)
            ),
        )
        clustered_df = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(profiles)
    else:
        clustered_df = profiles.withColumn("cluster_no", F.lit(0))

    centroid = F.avg("share").over(Window.partitionBy("cluster_no", "hour"))
    return (
        clustered_df.select("*", F.posexplode("profile").alias("hour", "share"))
        .withColumn("offset", F.col("share") - centroid)
        .groupBy("zipcode", TOTAL, "cluster_no")
        .agg(F.sqrt(F.sum(F.col("offset") ** 2)).alias("distance"))
    )


def rhythm_clusters(incidents: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster zipcodes using the profiles from :func:`build_hourly_profiles`."""
    return cluster_profiles(build_hourly_profiles(incidents), num_clusters)


@job
def cluster_zipcode_rhythms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zipcodes by hourly demand profile so that similar ones can share a shift plan."""
    return rhythm_clusters(read_incidents(spark, data_dir, through="zipcode"))
