"""Row-wise reshaping and validation helpers that do not shuffle."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    map_entries,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import MapType

from smogmill.errors import DataValidationError
from smogmill.functions.matching import NameMatch

PREVIEW_ROWS = 5

log = logging.getLogger(__name__)


def select_evaluated_once(
    rows: DataFrame, *cols: Column | str, **expensive: Column
) -> DataFrame:
    """Select ``cols`` and the named ``expensive`` columns, evaluating the latter once per row.

    Catalyst inlines a projected expression into every downstream filter that uses it. Wrapping
    it in a single-row generator prevents a parser from being re-run for each reference.
    """
    computed = struct(*(column.alias(name) for name, column in expensive.items()))
    return rows.select(*cols, inline(array(computed)))


def keep_columns(rows: DataFrame, match: NameMatch) -> DataFrame:
    """Keep only the columns whose names match."""
    return rows.drop(*(name for name in rows.columns if not match.accepts(name)))


def remove_columns(rows: DataFrame, match: NameMatch) -> DataFrame:
    """Drop the columns whose names match."""
    return rows.drop(*filter(match.accepts, rows.columns))


def explode_variants(
    label: str, variants: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Generate one row per variant, with its name in ``label`` followed by its columns."""
    structs = (
        struct(
            lit(name).alias(label),
            *(value.alias(key) for key, value in columns.items()),
        )
        for name, columns in variants.items()
    )
    return inline(array(*structs))


def explode_nested(rows: DataFrame, **levels: Column) -> DataFrame:
    """Explode array columns in order; a later array may reference earlier exploded elements.

    Each level adds its element under its name, and the element's 1-based position as ``<name>_no``.
    Independent arrays give their Cartesian product; an empty or null array gives no rows. A map
    is exploded into its ``key`` and ``value`` pairs, in key order.
    """
    if not levels:
        raise ValueError("give at least one list to expand")
    for name, items in levels.items():
        position_col = f"{name}_no"
        if name in rows.columns or position_col in rows.columns:
            raise ValueError(f"the level name {name!r} is already taken")
        if isinstance(rows.select(items).schema[0].dataType, MapType):
            items = sort_array(map_entries(items))
        rows = rows.select("*", posexplode(items).alias(position_col, name))
        rows = rows.withColumn(position_col, col(position_col) + 1)
    return rows


def raise_if_any(invalid_df: DataFrame, message: str) -> None:
    """Raise :class:`DataValidationError` with an example row if ``invalid_df`` is not empty."""
    example = invalid_df.first()
    if example is not None:
        raise DataValidationError(f"{message}, such as {example.asDict()}")


def is_preview_enabled() -> bool:
    """Return whether :func:`log_preview` will compute rows at the current log level."""
    return log.isEnabledFor(logging.INFO)


def log_preview(rows: DataFrame, title: str) -> None:
    """Log the first few rows at INFO level."""
    if is_preview_enabled():
        lines = (str(row.asDict()) for row in rows.take(PREVIEW_ROWS))
        log.info("%s:\n%s", title, "\n".join(lines))
