"""Human-readable durations such as ``59mins 60secs`` or ``1d -23h``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    create_map,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    try_element_at,
    when,
)

# Aliases for each unit symbol. Each alias is also accepted with a plural "s".
UNIT_ALIASES = {
    "ms": ("millisecond", "msecond", "msec"),
    "s": ("second", "sec"),
    "m": ("minute", "min"),
    "h": ("hour",),
    "d": ("day",),
    "w": ("week",),
    "mo": ("month",),
    "y": ("year",),
}
DECIMALS = 12

_MILLIS_PER_DAY = 86_400_000.0


@dataclass(frozen=True)
class DurationUnits:
    """Time unit conversions with configurable month and year lengths."""

    month_days: float = 30
    year_days: float = 365

    def __post_init__(self) -> None:
        if self.month_days <= 0 or self.year_days <= 0:
            raise ValueError("months and years must have a positive number of days")

    def milliseconds(self, text: Column) -> Column:
        """Parse a duration string into milliseconds by summing its signed terms.

        Returns zero for a blank string or ``0``, and null if any term cannot be parsed.
        """
        millis_by_unit = create_map(
            *(lit(part) for item in self._lengths().items() for part in item)
        )

        def add_term(total: Column, term: Column) -> Column:
            quantity = regexp_extract(term, r"^(-?\d++)[a-z]++\z", 1).try_cast("double")
            return total + quantity * try_element_at(
                millis_by_unit, ltrim(term, lit("-0123456789"))
            )

        terms = regexp_extract_all(text, lit(r"\S+"), 0)
        return when(text == "0", 0.0).otherwise(aggregate(terms, lit(0.0), add_term))

    def convert(self, milliseconds: Column, unit: str) -> Column:
        """Convert milliseconds to ``unit``, specified by its symbol or any alias."""
        millis_by_unit = self._lengths()
        if unit not in millis_by_unit:
            raise ValueError(f"unknown time unit {unit!r}")
        return F.round(milliseconds / millis_by_unit[unit], DECIMALS)

    def _lengths(self) -> dict[str, float]:
        millis_by_symbol = {
            "ms": 1.0,
            "s": 1000.0,
            "m": 60_000.0,
            "h": 3_600_000.0,
            "d": _MILLIS_PER_DAY,
            "w": 7 * _MILLIS_PER_DAY,
            "mo": self.month_days * _MILLIS_PER_DAY,
            "y": self.year_days * _MILLIS_PER_DAY,
        }
        return millis_by_symbol | {
            alias + suffix: millis_by_symbol[symbol]
            for symbol, aliases in UNIT_ALIASES.items()
            for alias in aliases
            for suffix in ("", "s")
        }
