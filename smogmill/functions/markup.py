"""Build HTML and SVG strings from columns."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, replace

_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}


def escape_markup(text: Column) -> Column:
    """Escape text for use in element content and double-quoted attributes."""
    for character, entity in _ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def render_template(template: str, **values: Column | float) -> Column:
    """Replace each ``{name}`` placeholder with its value. Returns null if any of them is null."""
    parts = []
    for literal, name, _, _ in string.Formatter().parse(template):
        parts.append(lit(literal))
        if name:
            parts.append(lit(values[name]).cast("string"))
    return concat(*parts)
