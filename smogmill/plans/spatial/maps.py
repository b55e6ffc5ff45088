"""Spatial interpolation of pollution onto a regular grid, including cells without a station."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    avg,
    col,
    cos,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    sin,
    trunc,
)

from smogmill.functions.geo import EARTH_RADIUS_KM, great_circle_km
from smogmill.plans.series import compute_daily_values, filter_microgram_rows
from smogmill.plans.spatial.sites import get_location_coordinates
from smogmill.sources.tables import read_table

# Clamp distances to this minimum so a station at a cell's centre does not get infinite weight.
MIN_DISTANCE_KM = 1


def interpolate_monthly_grid(
    daily_averages: DataFrame,
    catalogue: DataFrame,
    radius_km: float = 25,
    cells_per_degree: int = 10,
) -> DataFrame:
    """Interpolate station means per parameter, month and cell, weighted by inverse square distance.

    Stations with identical coordinates are pre-aggregated. Each location is then exploded into the
    cells within its radius, which avoids a join against the grid and lets cells near many stations
    be partially aggregated before the shuffle.
    """
    station_coordinates = get_location_coordinates(catalogue).withColumn(
        "station_id", col("id").cast("string")
    )
    location_totals = (
        compute_daily_values(filter_microgram_rows(daily_averages))
        .groupBy("station_id", "parameter", trunc("day", "month").alias("month"))
        .agg(avg("day_value").alias("mean"))
        .join(station_coordinates, "station_id")
        .groupBy("parameter", "month", "latitude", "longitude")
        .agg(count("*").alias("stations"), F.sum("mean").alias("total"))
    )
    weight = F.pow(greatest("km", lit(MIN_DISTANCE_KM)), -2)
    return (
        _explode_cells_within_radius(location_totals, radius_km, cells_per_degree)
        .groupBy("parameter", "month", "cell_y", "cell_x")
        .agg(
            F.sum("stations").alias("stations"),
            (F.sum(weight * col("total")) / F.sum(weight * col("stations"))).alias(
                "estimate"
            ),
            F.min("km").alias("nearest_km"),
        )
    )


def _explode_cells_within_radius(
    locations: DataFrame, radius_km: float, cells_per_degree: int
) -> DataFrame:
    """Return one row per location and cell centre within the radius, with the distance ``km``."""
    latitude = col("latitude")
    longitude = col("longitude")
    angular_radius = radius_km / EARTH_RADIUS_KM
    cell_latitude = (col("cell_y") + 0.5) / cells_per_degree
    half_grid_width = 180 * cells_per_degree

    def to_cell_index(degrees: Column) -> Column:
        return floor(degrees * cells_per_degree).cast("int")

    south = greatest(
        to_cell_index(latitude - math.degrees(angular_radius)),
        lit(-half_grid_width // 2),
    )
    north = least(
        to_cell_index(latitude + math.degrees(angular_radius)),
        lit(half_grid_width // 2 - 1),
    )
    # The spherical law of cosines gives the longitude range within the radius for each grid row.
    lat_rad = radians(latitude)
    cell_lat_rad = radians(cell_latitude)
    cos_lon_delta = (math.cos(angular_radius) - sin(lat_rad) * sin(cell_lat_rad)) / (
        cos(lat_rad) * cos(cell_lat_rad)
    )
    lon_delta = F.degrees(acos(greatest(least(cos_lon_delta, lit(1)), lit(-1))))
    west = to_cell_index(longitude - lon_delta)
    east = least(to_cell_index(longitude + lon_delta), west + 2 * half_grid_width - 1)
    cell_centre = (cell_latitude, (col("cell_x") + 0.5) / cells_per_degree)
    return (
        locations.withColumn("cell_y", explode(sequence(south, north)))
        .withColumn("cell_x", explode(sequence(west, east)))
        .withColumn(
            "cell_x",
            pmod(col("cell_x") + half_grid_width, 2 * half_grid_width)
            - half_grid_width,
        )
        .withColumn("km", great_circle_km((latitude, longitude), cell_centre))
        .filter(col("km") <= radius_km)
    )


def monthly_pollution_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly level of each pollutant on a 0.1-degree grid.

    Returns one row per parameter, month and cell with ``stations`` within 25 km of its centre,
    including the ``estimate`` and the distance to the nearest station. Cell indices are latitude
    and longitude in tenths of a degree, rounded down.
    """
    return interpolate_monthly_grid(
        read_table(spark, data_dir, "daily_averages"),
        read_table(spark, data_dir, "location_records"),
    )
