"""Air-quality guideline levels and pollutant unit conversions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

# WHO guideline levels in µg/m³ and their averaging periods.
GUIDELINES = {
    "pm25": (5.0, "annual"),
    "pm10": (15.0, "annual"),
    "o3": (100.0, "8h"),
    "no2": (10.0, "annual"),
    "so2": (40.0, "24h"),
    "co": (4000.0, "24h"),
}
POLLUTANTS = tuple(GUIDELINES)
GUIDELINE_LEVELS = {pollutant: level for pollutant, (level, _) in GUIDELINES.items()}
ANNUAL_POLLUTANTS = tuple(
    name for name, (_, period) in GUIDELINES.items() if period == "annual"
)

# Maximum plausible values in µg/m³ where the default upper bound is below the guideline level.
MAX_VALUE_OVERRIDES = {"co": 50_000}

# An eight-hour ozone average is valid only if at least six of its hours have data.
OZONE_WINDOW_HOURS = 8
OZONE_MIN_HOURS = 6

# Spellings of micrograms per cubic metre: with the micro sign, with Greek mu, and in ASCII.
MICROGRAM_UNITS = ("µg/m³", "μg/m³", "ug/m3")
MILLIGRAM_UNIT = "mg/m³"

# Conversion factors from ppb and ppm to micrograms per cubic metre, at 25 °C.
MICROGRAMS_PER_PPB = {"o3": 1.96, "no2": 1.88, "so2": 2.62, "co": 1.145}
MICROGRAMS_PER_PPM = {"o3": 1960.0, "no2": 1880.0, "so2": 2620.0, "co": 1145.0}


def get_guideline_level(parameter: Column) -> Column:
    """Look up the guideline level by exact parameter name. Returns null if there is none."""
    return _lookup_by_parameter(parameter, GUIDELINE_LEVELS)


def is_micrograms(unit: Column) -> Column:
    """Return whether the unit is a known spelling of µg/m³, the unit used by the guidelines."""
    return unit.isin(*MICROGRAM_UNITS)


def micrograms_factor(parameter: Column, unit: Column) -> Column:
    """Return the factor that converts a reading to µg/m³, or null if no conversion is known."""
    return (
        when(is_micrograms(unit), 1.0)
        .when(unit == MILLIGRAM_UNIT, 1000.0)
        .when(unit == "ppb", _lookup_by_parameter(parameter, MICROGRAMS_PER_PPB))
        .when(unit == "ppm", _lookup_by_parameter(parameter, MICROGRAMS_PER_PPM))
    )


def _lookup_by_parameter(parameter: Column, lookup: Mapping[str, float]) -> Column:
    return coalesce(*(when(parameter == name, value) for name, value in lookup.items()))
