"""Geospatial helpers using Earth-centred Cartesian ``struct<x, y, z>`` coordinates in kilometres.

Chord length increases monotonically with great-circle distance, and a 3D grid needs no special
cases for the poles or the antimeridian.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    cos,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def build_axis_struct(component_fn: Callable[[str], Column]) -> Column:
    """Build a struct with one field per axis."""
    return struct(*(component_fn(axis).alias(axis) for axis in AXES))


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Return whether the latitude and longitude, in degrees, are within their valid ranges."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def to_cartesian(latitude: Column, longitude: Column) -> Column:
    """Convert latitude and longitude in degrees to Cartesian coordinates."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    cos_lat = cos(lat_rad)
    unit_vector = {
        "x": cos_lat * cos(lon_rad),
        "y": cos_lat * sin(lon_rad),
        "z": sin(lat_rad),
    }
    return build_axis_struct(lambda axis: unit_vector[axis] * EARTH_RADIUS_KM)


def chord_km(great_circle_km: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return (
        2
        * EARTH_RADIUS_KM
        * math.sin(min(great_circle_km / EARTH_RADIUS_KM, math.pi) / 2)
    )


def great_circle_km(
    point_a: tuple[Column, Column], point_b: tuple[Column, Column]
) -> Column:
    """Return the haversine distance between two (latitude, longitude) pairs given in degrees."""
    lat_a, lon_a, lat_b, lon_b = map(radians, (*point_a, *point_b))
    lon_term = cos(lat_a) * cos(lat_b) * sin((lon_a - lon_b) / 2) ** 2
    haversine = least(sin((lat_a - lat_b) / 2) ** 2 + lon_term, lit(1))
    return 2 * EARTH_RADIUS_KM * asin(sqrt(haversine))


def within(point_a: Column, point_b: Column, radius_km: float) -> Column:
    """Return whether two Cartesian points are within a great-circle distance of ``radius_km``."""
    return _is_within_radius(lambda axis: point_a[axis] - point_b[axis], radius_km)


def boxes_within_distance(
    box_a: tuple[Column, Column], box_b: tuple[Column, Column], radius_km: float
) -> Column:
    """Return whether two (min, max) bounding boxes may contain points at most ``radius_km`` apart."""
    (min_a, max_a), (min_b, max_b) = box_a, box_b

    def get_axis_gap(axis: str) -> Column:
        return greatest(min_a[axis] - max_b[axis], min_b[axis] - max_a[axis], lit(0))

    return _is_within_radius(get_axis_gap, radius_km)


def box_within_radius(
    box: tuple[Column, Column], centre: Column, radius_km: float
) -> Column:
    """Return whether a bounding box lies entirely within ``radius_km`` of ``centre``."""
    box_min, box_max = box
    return _is_within_radius(
        lambda axis: greatest(
            centre[axis] - box_min[axis], box_max[axis] - centre[axis]
        ),
        radius_km,
    )


def _is_within_radius(offset_fn: Callable[[str], Column], radius_km: float) -> Column:
    return (
        sum(delta * delta for delta in map(offset_fn, AXES)) <= chord_km(radius_km) ** 2
    )
