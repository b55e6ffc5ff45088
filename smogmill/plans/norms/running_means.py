"""Rolling means for the eight-hour and 24-hour guidelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lead, least, sequence, when

from smogmill.functions.instants import MICROS_PER_DAY, hour_start, utc_day
from smogmill.functions.pollutants import (
    GUIDELINE_LEVELS,
    OZONE_MIN_HOURS,
    OZONE_WINDOW_HOURS,
)
from smogmill.operators.timeseries import trailing_mean
from smogmill.plans.series import (
    compute_hourly_values,
    filter_microgram_rows,
    filter_in_range_readings,
)
from smogmill.sources.schemas import SERIES_KEY
from smogmill.sources.tables import read_table


def compute_ozone_8h_daily_max(readings: DataFrame) -> DataFrame:
    """Compute each station-day's maximum mean over well-covered eight-hour windows ending that day."""
    station_window = Window.partitionBy("station_id").orderBy("hour")
    rolling_window = station_window.rangeBetween(
        1 - OZONE_WINDOW_HOURS, Window.currentRow
    )
    hour = col("hour")
    # A window may also end in an hour with no data, as long as enough of its hours have a value.
    last_end = least(
        lead(hour).over(station_window) - 1,
        hour + (OZONE_WINDOW_HOURS - OZONE_MIN_HOURS),
    )
    return (
        compute_hourly_values(filter_microgram_rows(readings, ["o3"]), ["station_id"])
        .withColumn("last_end", last_end)
        .withColumn("end", explode(sequence(hour, "last_end")))
        .withColumns(
            {"hour": col("end"), "value": when(col("end") == hour, col("value"))}
        )
        .withColumns(
            {
                "hours": count("value").over(rolling_window),
                "mean": avg("value").over(rolling_window),
            }
        )
        .filter(col("hours") >= OZONE_MIN_HOURS)
        .groupBy("station_id", utc_day(hour_start(hour)).alias("day"))
        .agg(count("*").cast("int").alias("spans"), F.max("mean").alias("max_8h"))
        .withColumn("exceeded", col("max_8h") > GUIDELINE_LEVELS["o3"])
    )


def compute_rolling_24h_means(readings: DataFrame) -> DataFrame:
    """Compute each series' trailing 24-hour mean at every in-range reading."""
    in_range_readings = filter_in_range_readings(readings)
    means = trailing_mean(
        in_range_readings, SERIES_KEY, "measure_date", "value", MICROS_PER_DAY
    )
    return means.withColumnsRenamed({"count": "readings", "mean": "mean_24h"})


def ozone_8h_daily_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ozone with its guideline, which is defined on eight-hour means.

    Returns one row per station and UTC day, with the maximum mean over windows that end on that day
    and have data for at least six hours.
    """
    return compute_ozone_8h_daily_max(read_table(spark, data_dir, "measurements"))


def rolling_24h_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means over 24 hours, the averaging period of the so2 and co guidelines.

    Returns one row per in-range reading, with the count and mean of the readings in its series that
    are less than 24 hours older, including the reading itself.
    """
    return compute_rolling_24h_means(read_table(spark, data_dir, "measurements"))
