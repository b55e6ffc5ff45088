"""Models for estimation, forecasting and station clustering."""

from smogmill.plans.models.fine_dust import pm25_from_pm10
from smogmill.plans.models.forecasts import exceedance_warning, next_day_forecast
from smogmill.plans.models.profiles import station_profile_clusters

__all__ = [
    "exceedance_warning",
    "next_day_forecast",
    "pm25_from_pm10",
    "station_profile_clusters",
]
