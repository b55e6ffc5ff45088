"""Timestamp parsing, formatting and bucketing.

Day and hour boundaries use epoch arithmetic, so they are independent of the session time zone.
"""

import operator
from collections.abc import Iterable
from functools import reduce
from itertools import chain, pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    format_string,
    from_utc_timestamp,
    lit,
    pmod,
    substring,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

# Initial watermark for stations without a checkpoint. Earlier history is never fetched.
HISTORY_START = "2016-01-01T00:00:00Z"

_DATETIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_ISO_TIMESTAMP_PATTERN = _DATETIME_PATTERN + r"(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?\z"
_WATERMARK_PATTERN = _DATETIME_PATTERN + r"Z\z"


def history_start() -> Column:
    """Return :data:`HISTORY_START` as a timestamp column."""
    return lit(HISTORY_START).cast("timestamp")


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Returns null if invalid."""
    has_offset = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    text_with_offset = when(has_offset, text).otherwise(concat(text, lit("Z")))
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), text_with_offset.try_cast("timestamp")
    )


def parse_watermark(text: Column) -> Column:
    """Parse a checkpoint watermark in ``yyyy-MM-ddTHH:mm:ssZ`` format. Returns null if invalid."""
    return when(text.rlike(_WATERMARK_PATTERN), text.try_cast("timestamp"))


def format_watermark(timestamp: Column) -> Column:
    """Format a timestamp as a checkpoint watermark, truncated to whole seconds."""
    second_of_day = pmod(unix_seconds(timestamp), SECONDS_PER_DAY)
    return format_string(
        "%sT%02d:%02d:%02dZ",
        utc_day(timestamp).cast("string"),
        floor(second_of_day / SECONDS_PER_HOUR),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )


def truncate_to_seconds(timestamp: Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    return timestamp_seconds(unix_seconds(timestamp))


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def epoch_hour(timestamp: Column) -> Column:
    """Convert a timestamp to hours since the Unix epoch, rounded down."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def hour_start(hour_number: Column) -> Column:
    """Return the start timestamp of an hour returned by :func:`epoch_hour`."""
    return timestamp_seconds(hour_number * SECONDS_PER_HOUR)


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return pmod(epoch_hour(timestamp), HOURS_PER_DAY).cast("int")


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column) -> Column:
    """Return the start timestamp of a UTC date."""
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def build_day_range_filter(
    timestamp: Column, epoch_days: Iterable[int], max_ranges: int = 16
) -> Column:
    """Build a Parquet pushdown predicate covering the given UTC days since the Unix epoch.

    Only the largest gaps are excluded to keep the predicate small, so other days may also match.
    """
    days = sorted(epoch_days)
    if not days:
        return lit(False)
    gaps = [
        (day + 1, next_day) for day, next_day in pairwise(days) if next_day > day + 1
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    boundary_days = sorted([days[0], days[-1] + 1, *chain(*largest_gaps)])
    bounds = [timestamp_seconds(lit(day * SECONDS_PER_DAY)) for day in boundary_days]
    predicates = (
        (timestamp >= start) & (timestamp < end)
        for start, end in zip(bounds[::2], bounds[1::2])
    )
    return reduce(operator.or_, predicates)


def local_day(timestamp: Column, timezone: str) -> Column:
    """Return the local date of a timestamp in ``timezone``."""
    return utc_day(
        timestamp if timezone == "UTC" else from_utc_timestamp(timestamp, timezone)
    )


def local_day_hours(day: Column, timezone: str) -> Column:
    """Return the number of hours in a calendar day in ``timezone`` (23 or 25 on DST transitions)."""
    start, end = (
        to_utc_timestamp(utc_midnight(day + offset), timezone) for offset in (0, 1)
    )
    return (micros_between(start, end) / MICROS_PER_HOUR).cast("int")
