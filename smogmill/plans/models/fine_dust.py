"""Estimation of pm25 from pm10 where pm25 isn't measured."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    try_divide,
)

from smogmill.functions.instants import utc_midnight
from smogmill.plans.trends.hourly import pivot_hourly_pollutants
from smogmill.session import materialize
from smogmill.sources.tables import read_table

HOLDOUT_START = datetime.date(2024, 4, 1)

# Fallback pm25/pm10 ratio when there is no training data.
TYPICAL_PM25_RATIO = 0.6
# Hourly ratios outside these bounds indicate a faulty sensor and are clamped.
RATIO_BOUNDS = (0.05, 1.5)
# Weight of the network-wide prior; a station's own ratio dominates beyond this many hours.
PRIOR_HOURS = 6


def estimate_pm25(
    readings: DataFrame, start: datetime.date = HOLDOUT_START
) -> DataFrame:
    """Estimate hourly pm25 from ``start`` on as pm10 times a ratio fitted on earlier data.

    A station's ratio is the geometric mean of its hourly ratios, which is robust to spikes. It is
    shrunk towards the network-wide ratio, so new and unseen stations also get a stable estimate.
    """
    is_training = col("measure_date") < utc_midnight(lit(start))
    pollutants = ("pm10", "pm25")
    min_ratio, max_ratio = map(lit, RATIO_BOUNDS)
    log_ratio = log(least(greatest(col("pm25") / col("pm10"), min_ratio), max_ratio))
    station_stats = materialize(
        pivot_hourly_pollutants(readings.filter(is_training), pollutants)
        .filter((col("pm10") > 0) & col("pm25").isNotNull())
        .groupBy("station_id")
        .agg(count("*").alias("hours"), F.sum(log_ratio).alias("log_shares"))
    )
    mean_log_ratio = try_divide(F.sum("log_shares"), F.sum("hours"))
    prior_log_ratio = station_stats.agg(
        coalesce(mean_log_ratio, log(lit(TYPICAL_PM25_RATIO)))
    ).first()[0]
    shrunk_log_ratio = (col("log_shares") + PRIOR_HOURS * prior_log_ratio) / (
        col("hours") + PRIOR_HOURS
    )
    estimate = col("pm10") * exp(coalesce(shrunk_log_ratio, lit(prior_log_ratio)))
    return (
        pivot_hourly_pollutants(readings.filter(~is_training), pollutants)
        .filter(col("pm10").isNotNull())
        .join(station_stats, "station_id", "left")
        .select("station_id", "hour_start", *pollutants, estimate.alias("estimate"))
    )


def pm25_from_pm10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pm25 for stations and hours that have only pm10 measurements.

    Trains on data before April 2024. Returns each later hour that has a pm10 value, with its
    ``estimate`` and, for comparison, any measured pm25.
    """
    return estimate_pm25(read_table(spark, data_dir, "measurements"))
