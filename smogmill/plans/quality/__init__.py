"""Data quality checks for the stored readings."""

from smogmill.plans.quality.audits import (
    co_range_losses,
    daily_completeness,
    outlier_audit,
    reading_gaps,
    refetch_ranges,
    station_day_checksums,
)
from smogmill.plans.quality.faults import (
    robust_spikes,
    sigma_clipped_means,
    stuck_sensor_runs,
)

__all__ = [
    "co_range_losses",
    "daily_completeness",
    "outlier_audit",
    "reading_gaps",
    "refetch_ranges",
    "robust_spikes",
    "sigma_clipped_means",
    "station_day_checksums",
    "stuck_sensor_runs",
]
