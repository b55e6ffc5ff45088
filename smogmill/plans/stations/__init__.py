"""Station jobs: discovery, station lists, history and settings."""

from smogmill.plans.stations.discovery import station_discovery
from smogmill.plans.stations.history import (
    latest_readings,
    station_history_read,
    station_name_history,
)
from smogmill.plans.stations.lists import (
    station_csv_parse,
    station_id_sets,
    station_list_parse,
)
from smogmill.plans.stations.settings import locality_limits_merge, settings_merge

__all__ = [
    "latest_readings",
    "locality_limits_merge",
    "settings_merge",
    "station_csv_parse",
    "station_discovery",
    "station_history_read",
    "station_id_sets",
    "station_list_parse",
    "station_name_history",
]
