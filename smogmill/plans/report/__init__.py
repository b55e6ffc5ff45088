"""The dated report: chart-ready series, HTML charts and extracts."""

from smogmill.plans.report.charts import station_chart_pages
from smogmill.plans.report.extracts import (
    report_sorted_export,
    report_station_parameter_grid,
    report_unit_audit,
    short_list_series,
)
from smogmill.plans.report.series import station_report

__all__ = [
    "report_sorted_export",
    "report_station_parameter_grid",
    "report_unit_audit",
    "short_list_series",
    "station_chart_pages",
    "station_report",
]
