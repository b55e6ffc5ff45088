"""Station positions and the grouping of co-located catalogue ids into physical sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from smogmill.functions.geo import is_valid_coordinate, to_cartesian
from smogmill.operators.components import with_component
from smogmill.operators.proximity import build_proximity_edges
from smogmill.operators.sizing import materialize_lookup
from smogmill.plans.catalogue.crawls import get_latest_records
from smogmill.session import materialize
from smogmill.sources.tables import read_table


def get_location_coordinates(catalogue: DataFrame) -> DataFrame:
    """Return the latest valid ``latitude`` and ``longitude`` for each ``id``."""
    has_valid_coordinates = is_valid_coordinate(
        col("coordinates.latitude"), col("coordinates.longitude")
    )
    return get_latest_records(
        catalogue.filter(has_valid_coordinates), "coordinates"
    ).select("id", "coordinates.*")


def get_location_positions(catalogue: DataFrame) -> DataFrame:
    """Return :func:`get_location_coordinates` converted to a Cartesian ``position``."""
    position = to_cartesian(col("latitude"), col("longitude"))
    return get_location_coordinates(catalogue).select("id", position.alias("position"))


def get_station_positions(catalogue: DataFrame) -> DataFrame:
    """Return :func:`get_location_positions` keyed by ``station_id``, the readings' join key."""
    positions = get_location_positions(catalogue)
    return positions.select(col("id").cast("string").alias("station_id"), "position")


def group_colocated_sites(catalogue: DataFrame, radius_km: float = 0.2) -> DataFrame:
    """Group ids into sites using connected components, linking ids at most ``radius_km`` apart."""
    points = materialize(
        get_location_positions(catalogue).withColumnRenamed("id", "node")
    )
    nodes = catalogue.select(col("id").alias("node")).distinct()
    node_components = materialize(
        with_component(nodes, build_proximity_edges(points, radius_km))
    )
    sites = node_components.groupBy("component").agg(
        F.min("node").alias("site_id"), count("*").alias("site_size")
    )
    site_assignments = node_components.join(materialize_lookup(sites), "component")
    return site_assignments.select(col("node").alias("id"), "site_id", "site_size")


def colocated_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify catalogue ids that belong to the same physical site.

    Returns one row per id. Ids within 200 metres of each other are grouped transitively, with the
    smallest id as ``site_id``. An id without a position forms its own site.
    """
    return group_colocated_sites(read_table(spark, data_dir, "location_records"))
