"""Strict JSON parsing and type-checked access to variant fields."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    schema_of_variant,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructType

from smogmill.functions.lists import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "timeZone": "UTC",
}

# The end-of-document sentinel is random so that input data cannot spoof it.
_END_MARKER = uuid.uuid4().hex


def parse_record(text: Column, schema: StructType | str) -> Column:
    """Parse a JSON object with the given schema, setting only the mismatched fields to null."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_json_array(text: Column, fields: str) -> Column:
    """Parse an array of structs, or return null unless the text is exactly one complete JSON array.

    An element or field that doesn't match ``fields`` becomes null without affecting the others.
    """
    variant_result = _parse_variant_strict(text, f"array<struct<{fields}>>")
    # The variant parser is several times faster but rejects duplicate keys, so fall back to from_json.
    elements = _parse_document_strict(text, "array<string>", [_END_MARKER])
    return coalesce(
        variant_result, transform(elements, lambda item: parse_record(item, fields))
    )


def parse_json_entries(text: Column) -> Column:
    """Return ordered key-value pairs, or null unless the text is exactly one complete JSON object."""
    return map_entries(
        _parse_document_strict(text, "map<string, string>", {"end": _END_MARKER})
    )


def if_string(member: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(member) == "STRING", member.try_cast("string"))


def if_number(member: Column) -> Column:
    """Return the variant's value as a double if it is a JSON number, otherwise null."""
    type_name = substring_index(schema_of_variant(member), "(", 1)
    return when(
        type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), member.try_cast("double")
    )


def _wrap_with_sentinel(text: Column, sentinel: object) -> Column:
    """Wrap the document and ``sentinel`` in a JSON array. Spark stops after the first complete value,
    so a sentinel at index 1 confirms that the document is not truncated and has no trailing data.
    """
    return concat(lit("["), text, lit(f",{json.dumps(sentinel)}]"))


def _parse_variant_strict(text: Column, data_type: str) -> Column:
    def extract_document(wrapped: Column) -> Column:
        is_complete = try_variant_get(wrapped, "$[1]", "string") == _END_MARKER
        return when(is_complete, try_variant_get(wrapped, "$[0]", data_type))

    return evaluate_once(
        try_parse_json(_wrap_with_sentinel(text, _END_MARKER)), extract_document
    )


def _parse_document_strict(
    text: Column, data_type: str, sentinel: list | dict
) -> Column:
    def extract_document(wrapped: Column) -> Column:
        is_complete = to_json(get(wrapped, 1)) == json.dumps(sentinel, separators=",:")
        return when(is_complete, get(wrapped, 0))

    return evaluate_once(
        parse_record(_wrap_with_sentinel(text, sentinel), f"array<{data_type}>"),
        extract_document,
    )
