"""Classify stations, such as traffic or evening heating sites, by clustering diurnal profiles."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, avg, col, count, lit, size, transform

from smogmill.functions.instants import HOURS_PER_DAY, utc_hour
from smogmill.functions.lists import collect_in_order
from smogmill.plans.series import filter_microgram_rows, filter_in_range_readings
from smogmill.session import materialize
from smogmill.sources.tables import read_table

# k-means|| tends to give a single outlier station its own cluster, so also try random initialization.
KMEANS_INITIALIZATIONS = [
    (mode, seed) for mode in ("k-means||", "random") for seed in range(5)
]
MIN_PARTITIONS = 4
PROFILES_PER_PARTITION = 100_000


def build_diurnal_profiles(
    readings: DataFrame, parameter: str = "pm10", min_readings: int = 7
) -> DataFrame:
    """Return each well-covered station's 24 means by UTC hour, normalized by their average."""
    total = aggregate("means", lit(0.0), lambda acc, mean: acc + mean)
    return (
        filter_in_range_readings(filter_microgram_rows(readings, [parameter]))
        .groupBy("station_id", utc_hour(col("measure_date")).alias("hour"))
        .agg(avg("value").alias("mean"), count("*").alias("readings"))
        .filter(col("readings") >= min_readings)
        .groupBy("station_id")
        .agg(collect_in_order(col("mean"), col("hour")).alias("means"))
        .withColumn("level", total / HOURS_PER_DAY)
        .filter((size("means") == HOURS_PER_DAY) & (col("level") > 0))
        .withColumn("profile", transform("means", lambda mean: mean / col("level")))
        .select("station_id", "profile")
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign each profile a ``cluster`` using the lowest-cost of several concurrent k-means fits.

    Initialization samples each partition, so partitioning and row order must depend only on the
    data. This makes the assignments reproducible on any Spark cluster.
    """
    profiles = materialize(profiles)
    profile_count = profiles.count()
    if profile_count == 0:
        return profiles.withColumn("cluster", lit(0))
    num_partitions = MIN_PARTITIONS + profile_count // PROFILES_PER_PARTITION
    features_df = materialize(
        profiles.repartition(num_partitions, "station_id").sortWithinPartitions(
            "station_id"
        )
    ).withColumn("features", array_to_vector(col("profile")))
    with ThreadPoolExecutor(len(KMEANS_INITIALIZATIONS)) as pool:
        futures = []
        for mode, seed in KMEANS_INITIALIZATIONS:
            kmeans = KMeans(k=num_clusters, initMode=mode, seed=seed, maxIter=100)
            fit = inheritable_thread_target(profiles.sparkSession)(kmeans.fit)
            futures.append(pool.submit(fit, features_df))
    best_model = min(
        (future.result() for future in futures),
        key=lambda model: model.summary.trainingCost,
    )
    return (
        best_model.setPredictionCol("cluster").transform(features_df).drop("features")
    )


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations by diurnal pm10 profile, whose peak hours indicate traffic or heating.

    Returns one row per station with at least seven readings for every hour of the day, with its 24
    normalized means and its ``cluster``, from 0 to 3.
    """
    return cluster_profiles(
        build_diurnal_profiles(read_table(spark, data_dir, "measurements"))
    )
