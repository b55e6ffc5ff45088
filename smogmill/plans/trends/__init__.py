"""Hourly, monthly and yearly trend analyses, per series and across the network."""

from smogmill.plans.trends.hourly import (
    hourly_gap_fill,
    hourly_wide_table,
    pollutant_correlation,
)
from smogmill.plans.trends.long_term import (
    cumulative_exposure,
    seasonal_trend_fit,
    year_over_year_change,
)
from smogmill.plans.trends.network import (
    approx_active_stations,
    approx_value_quantiles,
    locality_rollup,
    weekly_hour_profile,
    worst_stations_monthly,
)

__all__ = [
    "approx_active_stations",
    "approx_value_quantiles",
    "cumulative_exposure",
    "hourly_gap_fill",
    "hourly_wide_table",
    "locality_rollup",
    "pollutant_correlation",
    "seasonal_trend_fit",
    "weekly_hour_profile",
    "worst_stations_monthly",
    "year_over_year_change",
]
