"""Factory functions for sample test data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tests.support import MICROGRAMS, at, create_df, parse_date


def reading(timestamp: str, value: float | None = 1.0, **changes: object) -> dict:
    """Build a readings table row, defaulting to pm10 at station 1."""
    row = {
        "station_id": "1",
        "name": "One",
        "value": value,
        "measure_date": at(timestamp),
    }
    return row | {"unit": MICROGRAMS, "parameter": "pm10"} | changes


def daily_row(day: str, value: float | None = 1.0, **changes: object) -> dict:
    """Build a daily averages table row, defaulting to pm10 at station 1."""
    row = {"station_id": "1", "name": "One", "day": parse_date(day), "avg_value": value}
    return row | {"unit": MICROGRAMS, "parameter": "pm10"} | changes


def make_payload(utc: str, value: object, parameter: str = "pm10") -> dict:
    """Build the nested reading payload used by the feed and the history pages."""
    return {
        "value": value,
        "parameter": {"name": parameter, "units": MICROGRAMS},
        "period": {"datetime_from": {"utc": utc}},
    }


def make_feed_record(
    record_id: int,
    utc: str,
    value: str,
    station_id: str = "1",
    parameter: str = "pm10",
    fetched: str = "2024-04-08 12:00",
) -> dict:
    """Build a feed record with its envelope fields and reading payload."""
    envelope = {
        "record_id": record_id,
        "station_id": station_id,
        "fetched_at": at(fetched),
    }
    return envelope | make_payload(utc, value, parameter)


def stations(spark: SparkSession) -> DataFrame:
    """Create a stations DataFrame with IDs 1 and 2."""
    return create_df(
        spark, "station_id string, name string", [("1", "One"), ("2", "Two")]
    )
