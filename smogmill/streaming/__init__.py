"""Structured Streaming jobs on the live feed. Each processes all available data, then stops."""

from smogmill.streaming.daily import stream_daily_average
from smogmill.streaming.dust_pairs import stream_pm_pairs
from smogmill.streaming.ingest import stream_ingest, stream_latest_state
from smogmill.streaming.ozone import stream_ozone_alerts
from smogmill.streaming.uptime import stream_uptime_sessions

__all__ = [
    "stream_daily_average",
    "stream_ingest",
    "stream_latest_state",
    "stream_ozone_alerts",
    "stream_pm_pairs",
    "stream_uptime_sessions",
]
