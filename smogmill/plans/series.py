"""Filtering and resampling helpers shared by the analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, when

from smogmill.functions.instants import HOURS_PER_DAY, epoch_hour, utc_day, utc_hour
from smogmill.functions.pollutants import is_micrograms
from smogmill.functions.values import in_range

POLLUTANT_KEY = ("station_id", "parameter")


def filter_in_range_readings(readings: DataFrame) -> DataFrame:
    """Return the readings whose value is within the valid range."""
    return readings.filter(in_range(col("value")))


def filter_microgram_rows(
    df: DataFrame, parameters: Sequence[str] | None = None
) -> DataFrame:
    """Keep readings or daily rows in µg/m³ for ``parameters`` (default: any non-null one)."""
    parameter = col("parameter")
    parameter_filter = (
        parameter.isNotNull() if parameters is None else parameter.isin(*parameters)
    )
    return df.filter(is_micrograms(col("unit")) & parameter_filter)


def compute_hourly_values(
    readings: DataFrame, keys: Sequence[str] = POLLUTANT_KEY
) -> DataFrame:
    """Compute the mean ``value`` of in-range readings per key and ``hour`` since the Unix epoch."""
    return (
        filter_in_range_readings(readings)
        .groupBy(*keys, epoch_hour(col("measure_date")).alias("hour"))
        .agg(avg("value").alias("value"))
    )


def collect_hourly_means_by_day(
    readings: DataFrame, keys: Sequence[str] = POLLUTANT_KEY
) -> DataFrame:
    """Aggregate in-range readings into an array of 24 hourly ``means`` per key and UTC ``day``.

    Hours without readings are null. Grouping by hour would not reduce data from hourly sensors,
    whereas grouping by day lets partial aggregation combine 24 rows into one before the shuffle.
    """
    timestamp = col("measure_date")
    hourly_means = (
        avg(when(col("hour") == hour, col("value"))) for hour in range(HOURS_PER_DAY)
    )
    return (
        filter_in_range_readings(readings)
        .withColumns({"day": utc_day(timestamp), "hour": utc_hour(timestamp)})
        .groupBy(*keys, "day")
        .agg(array(*hourly_means).alias("means"))
    )


def compute_daily_values(
    daily_averages: DataFrame, keys: Sequence[str] = POLLUTANT_KEY
) -> DataFrame:
    """Average in-range daily rows into one ``day_value`` per key and day.

    A station rename can split a day across several rows. After this step a series has at most one
    row per day, so windows partitioned by series stay bounded in size.
    """
    return (
        daily_averages.filter(in_range(col("avg_value")))
        .groupBy(*keys, "day")
        .agg(avg("avg_value").alias("day_value"))
    )
