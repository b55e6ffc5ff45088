"""Spatial analyses based on the distance between stations."""

from smogmill.plans.spatial.maps import monthly_pollution_map
from smogmill.plans.spatial.neighbours import neighbour_deviation
from smogmill.plans.spatial.sites import colocated_site_groups
from smogmill.plans.spatial.smog import regional_smog_events

__all__ = [
    "colocated_site_groups",
    "monthly_pollution_map",
    "neighbour_deviation",
    "regional_smog_events",
]
