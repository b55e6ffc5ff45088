"""Dictionaries represented as ordered ``array<struct<key, value>>`` columns.

Unlike Spark maps, these preserve order and allow the duplicate and null keys found in raw data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    get,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from smogmill.functions.lists import evaluate_once
from smogmill.functions.matching import NameMatch


def make_pair(key: Column, value: Column) -> Column:
    """Build a key-value struct."""
    return struct(key.alias("key"), value.alias("value"))


def drop_null_keys(pairs: Column) -> Column:
    """Drop pairs with a null key. Returns an empty array for null input."""
    return coalesce(F.filter(pairs, lambda entry: entry["key"].isNotNull()), array())


def last_per_key(pairs: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Group pairs by a non-null key, returning each ``key``, its ``last`` pair and count (``uses``).

    Groups are returned in order of first occurrence. Grouping is sort-based, so the cost is
    O(n log n) in the array length.
    """

    def add_sort_keys(entry: Column, position: Column) -> Column:
        return struct(
            key_fn(entry).alias("key"), position.alias("place"), entry.alias("pair")
        )

    def group_by_key(sorted_entries: Column) -> Column:
        def find_boundaries(step: int) -> Column:
            def get_boundary_index(item: Column, index: Column) -> Column:
                return when(
                    ~item["key"].eqNullSafe(get(sorted_entries, index + step)["key"]),
                    index,
                )

            return array_compact(transform(sorted_entries, get_boundary_index))

        def build_group(start: Column, end: Column) -> Column:
            return struct(
                sorted_entries[start]["place"].alias("place"),
                sorted_entries[start]["key"].alias("key"),
                sorted_entries[end]["pair"].alias("last"),
                (end - start + 1).alias("uses"),
            )

        return sort_array(
            zip_with(find_boundaries(-1), find_boundaries(1), build_group)
        )

    return evaluate_once(sort_array(transform(pairs, add_sort_keys)), group_by_key)


def deduplicate_keys(pairs: Column) -> Column:
    """Deduplicate pairs by key, keeping each key's first position and last value."""
    return last_per_key(drop_null_keys(pairs), lambda entry: entry["key"])["last"]


def keep_keys(pairs: Column, matcher: NameMatch) -> Column:
    """Keep only the pairs whose key matches."""
    return F.filter(pairs, lambda entry: matcher(entry["key"]))


def remove_keys(pairs: Column, matcher: NameMatch) -> Column:
    """Remove the pairs whose key matches or is null."""
    return F.filter(pairs, lambda entry: ~matcher(entry["key"]))


def rename_key(key: Column, mode: str, rules: Sequence[tuple[str, str]]) -> Column:
    """Replace the entire key using the first matching ``(target, new_key)`` rule, if any."""
    if not rules or not all(new_key for _, new_key in rules):
        raise ValueError("renaming needs one or more rules, each with a new key")
    renames = (
        when(NameMatch(mode, [target])(key), new_key) for target, new_key in rules
    )
    return coalesce(*renames, key)
