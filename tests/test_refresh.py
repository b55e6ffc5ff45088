"""Tests for shuffle and join behaviour in the incremental refresh of daily averages."""

import pytest

from smogmill.operators import sizing
from smogmill.plans.daily import upkeep
from smogmill.sources.warehouse import DAILY
from tests.samples import reading
from tests.support import as_tuples, create_df, get_physical_plan

HOURLY_READINGS = [
    reading(f"2024-04-01 {hour:02d}:00", float(hour)) for hour in range(24)
]


def refresh_and_collect(warehouse, stored_rows, incoming_rows):
    daily_table = warehouse.table("counted", DAILY.extended("readings"))
    input_dfs = (
        create_df(warehouse.spark, "measurements", rows)
        for rows in (stored_rows, incoming_rows)
    )
    upkeep.refresh_touched_days(daily_table, *input_dfs)
    return as_tuples(daily_table.read(), "parameter", "name", "avg_value", "readings")


@pytest.fixture
def shuffles(monkeypatch):
    """Capture the keys and partition count of each shuffle in the plan for the refreshed means."""
    shuffle_lines = []
    original_materialize = upkeep.materialize

    def materialize_spy(df):
        shuffle_lines.extend(
            line for line in get_physical_plan(df).splitlines() if "hashpart" in line
        )
        return original_materialize(df)

    monkeypatch.setattr(upkeep, "materialize", materialize_spy)
    return shuffle_lines


def test_refresh_joins_readings_without_shuffling_by_timestamp(warehouse, shuffles):
    assert refresh_and_collect(
        warehouse, HOURLY_READINGS[:16], HOURLY_READINGS[8:]
    ) == [("pm10", "One", 11.5, 24)]
    assert len(shuffles) == 3
    assert not any(
        "isnull(" in line or "coalesce(measure_date" in line for line in shuffles
    )


def test_shuffle_partition_count_scales_with_incoming_rows(
    warehouse, shuffles, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_SORT", 2)
    assert refresh_and_collect(warehouse, HOURLY_READINGS, HOURLY_READINGS) == [
        ("pm10", "One", 11.5, 24)
    ]
    assert shuffles and all(", 24)" in line for line in shuffles)


def test_refresh_distinguishes_null_from_empty_string_and_counts_duplicates(warehouse):
    first_ts = "1970-01-01 00:00"
    second_ts = "1970-01-01 01:00"
    stored_rows = [
        reading(first_ts, 1.0, parameter=None),
        reading(first_ts, 2.0, parameter=""),
        *2 * [reading(first_ts, 3.0)],
        reading(second_ts, 4.0),
        reading(second_ts, 5.0, station_id=None),
    ]
    incoming_rows = [
        reading(first_ts, 10.0, parameter=None, name=None),
        *2 * [reading(second_ts, 20.0, parameter="")],
        reading(first_ts, 30.0),
        reading(second_ts, None),
    ]
    assert refresh_and_collect(warehouse, stored_rows, incoming_rows) == [
        (None, None, 10, 1),
        ("", "One", 14, 3),
        ("pm10", "One", 30, 2),
    ]


def test_refresh_handles_empty_stored_or_incoming_rows(warehouse):
    assert refresh_and_collect(warehouse, HOURLY_READINGS, []) == []
    assert refresh_and_collect(warehouse, [], HOURLY_READINGS) == [
        ("pm10", "One", 11.5, 24)
    ]
