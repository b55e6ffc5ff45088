"""Compare readings and daily means with air-quality guideline levels."""

from smogmill.plans.norms.exceedance import (
    annual_norm_compliance,
    dominant_pollutant,
    exceedance_episodes,
    norm_exceedance_days,
)
from smogmill.plans.norms.running_means import ozone_8h_daily_max, rolling_24h_mean

__all__ = [
    "annual_norm_compliance",
    "dominant_pollutant",
    "exceedance_episodes",
    "norm_exceedance_days",
    "ozone_8h_daily_max",
    "rolling_24h_mean",
]
