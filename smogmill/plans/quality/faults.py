"""Detect sensor faults that pass the range check, and estimate robust background levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from smogmill.operators.clipping import sigma_clip
from smogmill.operators.outliers import find_mad_outliers
from smogmill.operators.timeseries import find_constant_runs
from smogmill.plans.series import filter_in_range_readings
from smogmill.sources.schemas import SERIES_KEY
from smogmill.sources.tables import read_table


def find_stuck_sensor_runs(readings: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find runs of identical in-range values in each series; time gaps don't end a run."""
    runs = find_constant_runs(
        filter_in_range_readings(readings),
        SERIES_KEY,
        "measure_date",
        "value",
        min_readings,
    )
    return runs.select(
        *SERIES_KEY,
        "first_instant",
        "last_instant",
        "value",
        col("length").alias("readings"),
    )


def find_spikes(
    readings: DataFrame, threshold: float = 10, min_readings: int = 24
) -> DataFrame:
    """Find in-range readings over ``threshold`` median absolute deviations from the series median.

    Series with fewer than ``min_readings`` readings or zero median absolute deviation are skipped.
    """
    in_range_readings = filter_in_range_readings(readings).select(
        *SERIES_KEY, "measure_date", "value"
    )
    score = (col("value") - col("median_value")) / col("mad")
    return find_mad_outliers(
        in_range_readings, SERIES_KEY, threshold, min_readings
    ).withColumn("score", score)


def compute_background_levels(readings: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute each series' mean after sigma clipping until no outliers remain."""
    return sigma_clip(
        filter_in_range_readings(readings), SERIES_KEY, sigmas
    ).withColumnsRenamed(
        {
            "total": "readings",
            "steps": "rounds",
            "mean": "clipped_mean",
            "greatest": "max_kept",
        }
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck sensors, which report plausible but constant values.

    Returns one row per run of six or more identical in-range readings in a series.
    """
    return find_stuck_sensor_runs(read_table(spark, data_dir, "measurements"))


def robust_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect readings that pass the range check but are extreme outliers for their sensor.

    Returns one row per reading over ten median absolute deviations from the median of a series with
    at least 24 readings; ``score`` is that signed distance.
    """
    return find_spikes(read_table(spark, data_dir, "measurements"))


def sigma_clipped_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a background level per series that is robust to pollution episodes and faults.

    Returns one row per series, with the count, mean and maximum of the readings retained by
    iterative three-sigma clipping, and the number of iterations.
    """
    return compute_background_levels(read_table(spark, data_dir, "measurements"))
