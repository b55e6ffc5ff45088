"""Numeric parsing and range validation for measurement values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import isnan, when

from smogmill.functions.text import WHITESPACE

# Inclusive bounds for valid readings. Values outside them are treated as sensor faults.
MIN_VALID_VALUE = 0
MAX_VALID_VALUE = 1000

# Sentinel values that instruments report when no measurement is available.
FAULT_CODES = (-999, 9999)

RANGE_STATUSES = ("kept", "too_low", "too_high", "nan_values", "null_values")

_NUMBER_PATTERN = r"[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf)|nan"
_PADDED_NUMBER_PATTERN = (
    rf"(?i)\A[{WHITESPACE}]*+(?:{_NUMBER_PATTERN})[{WHITESPACE}]*+\z"
)


def parse_number(text: Column, data_type: str = "float") -> Column:
    """Parse decimal or scientific notation, ``nan`` or ``±inf``, ignoring padding; null if invalid."""
    return when(text.rlike(_PADDED_NUMBER_PATTERN), text.try_cast(data_type))


def in_range(
    value: Column,
    low: Column | float = MIN_VALID_VALUE,
    high: Column | float = MAX_VALID_VALUE,
) -> Column:
    """Check ``low <= value <= high``. Null and NaN (which Spark sorts above all numbers) never pass."""
    # Parquet orders -0.0 below 0, so a lower bound of 0 would prune data whose only match is -0.0.
    return value.between(
        -0.0 if not isinstance(low, Column) and low == 0 else low, high
    )


def get_range_status(
    value: Column, low: float = MIN_VALID_VALUE, high: float = MAX_VALID_VALUE
) -> Column:
    """Return ``kept`` if the value passes the range check, otherwise the rejection reason."""
    return (
        when(value.isNull(), "null_values")
        .when(isnan(value), "nan_values")
        .when(value < low, "too_low")
        .when(value > high, "too_high")
        .otherwise("kept")
    )
