"""Parsing of the measurement period strings in feed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from smogmill.functions.durations import DurationUnits
from smogmill.operators.rows import raise_if_any
from smogmill.operators.sizing import materialize_lookup
from smogmill.sources.tables import read_table


def parse_measurement_periods(
    feed: DataFrame,
    output_units: Sequence[str] = ("seconds", "hours", "days"),
    units: DurationUnits = DurationUnits(),
    strict: bool = False,
) -> DataFrame:
    """Parse each record's period into milliseconds and each of ``output_units``.

    Unparseable durations yield nulls, or raise if ``strict``. Each distinct string is parsed once.
    """
    duration_text = col("duration")
    duration_ms = col("milliseconds")
    periods = feed.select("record_id", "period.duration")
    distinct_durations = periods.select(duration_text).dropna().distinct()
    parsed = distinct_durations.withColumn(
        "milliseconds", units.milliseconds(duration_text)
    )
    if strict:
        raise_if_any(
            parsed.filter(duration_ms.isNull()).select(duration_text),
            "a duration is unreadable",
        )
    converted = parsed.withColumns(
        {unit: units.convert(duration_ms, unit) for unit in output_units}
    )
    return (
        periods.distinct()
        .join(materialize_lookup(converted), "duration", "left")
        .drop("duration")
    )


def period_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn measuring periods such as ``59mins 60secs`` into numbers.

    One row per ``record_id``, in milliseconds, seconds, hours and days; all null if the text is
    missing or unreadable.
    """
    return parse_measurement_periods(read_table(spark, data_dir, "feed_records"))
