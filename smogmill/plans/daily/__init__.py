"""Jobs that compute and maintain the daily table and orchestrate the daily pipeline."""

from smogmill.plans.daily.averages import (
    daily_average,
    daily_average_common_unit,
    daily_average_local_day,
    daily_average_station_day_key,
)
from smogmill.plans.daily.cycle import first_run_from_catalogue, scheduled_cycle
from smogmill.plans.daily.exchange import daily_csv_exchange
from smogmill.plans.daily.upkeep import (
    daily_average_touched_days,
    daily_average_upsert,
    daily_table_reconcile,
)

__all__ = [
    "daily_average",
    "daily_average_common_unit",
    "daily_average_local_day",
    "daily_average_station_day_key",
    "daily_average_touched_days",
    "daily_average_upsert",
    "daily_csv_exchange",
    "daily_table_reconcile",
    "first_run_from_catalogue",
    "scheduled_cycle",
]
