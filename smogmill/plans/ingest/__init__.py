"""Jobs that ingest feed records and history pages into the readings table and monitor ingestion."""

from smogmill.plans.ingest.checkpoints import (
    checkpoint_advance,
    checkpoint_audit,
    checkpoint_restore,
    checkpoint_rewind,
)
from smogmill.plans.ingest.feed import feed_validation
from smogmill.plans.ingest.incremental import (
    incremental_ingest,
    ingest_station_instant_key,
)
from smogmill.plans.ingest.load import create_and_load_tables
from smogmill.plans.ingest.monitoring import (
    feed_corrections,
    feed_late_arrivals,
    feed_value_counts,
    ingest_run_metrics,
    ingest_skipped_readings,
)
from smogmill.plans.ingest.pages import (
    ingest_page_plan,
    ingest_resume_points,
    page_backfill_ingest,
    page_json_query,
)
from smogmill.plans.ingest.periods import period_durations

__all__ = [
    "checkpoint_advance",
    "checkpoint_audit",
    "checkpoint_restore",
    "checkpoint_rewind",
    "create_and_load_tables",
    "feed_corrections",
    "feed_late_arrivals",
    "feed_validation",
    "feed_value_counts",
    "incremental_ingest",
    "ingest_page_plan",
    "ingest_resume_points",
    "ingest_run_metrics",
    "ingest_skipped_readings",
    "ingest_station_instant_key",
    "page_backfill_ingest",
    "page_json_query",
    "period_durations",
]
