"""Comparison of each station's readings with those of nearby stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, get, try_divide, when

from smogmill.functions.instants import utc_day
from smogmill.operators.nearby_medians import middles_within
from smogmill.operators.quantiles import value_counts
from smogmill.plans.series import filter_microgram_rows, filter_in_range_readings
from smogmill.plans.spatial.sites import get_station_positions
from smogmill.session import materialize
from smogmill.sources.tables import read_table


def compute_neighbour_deviations(
    readings: DataFrame,
    catalogue: DataFrame,
    parameter: str = "pm10",
    radius_km: float = 10,
    min_neighbours: int = 2,
) -> DataFrame:
    """Compare each station's daily mean with the exact median of other stations within the radius.

    The values within the radius include the station's own. Excluding it shifts the median by at
    most one rank, so the three middle values are enough to compute the leave-one-out median.
    """
    station_value = col("day_value")
    station_days = materialize(
        filter_in_range_readings(filter_microgram_rows(readings, [parameter]))
        .groupBy("station_id", utc_day(col("measure_date")).alias("day"))
        .agg(avg("value").alias("day_value"))
        .join(get_station_positions(catalogue), "station_id")
    )
    median_candidates = middles_within(
        value_counts(station_days, ["position", "day"], station_value),
        ["day"],
        radius_km,
    )

    def get_middle_excluding_self(index: Column | int) -> Column:
        value = get("middles", index)
        return when(value < station_value, value).otherwise(get("middles", index + 1))

    lower = get_middle_excluding_self(0)
    upper = get_middle_excluding_self((col("total") % 2).cast("int"))
    return (
        station_days.join(
            median_candidates.filter(col("total") > min_neighbours), ["position", "day"]
        )
        .select(
            "station_id",
            "day",
            station_value,
            (col("total") - 1).cast("int").alias("neighbours"),
            ((lower + upper) / 2).alias("neighbour_median"),
        )
        .withColumn("ratio", try_divide(station_value, "neighbour_median"))
    )


def neighbour_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect local pollution sources and sensor drift by comparing pm10 with stations within 10 km.

    Returns one row per station-day with at least two such neighbours, including the neighbour
    median and the station's ``ratio`` to it.
    """
    return compute_neighbour_deviations(
        read_table(spark, data_dir, "measurements"),
        read_table(spark, data_dir, "location_records"),
    )
