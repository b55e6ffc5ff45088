"""Order-preserving operations on array columns. Elements are compared with null-safe equality."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_intersect,
    array_union,
    coalesce,
    collect_list,
    concat,
    exists,
    flatten,
    get,
    size,
    sort_array,
    struct,
    transform,
)

Combiner = Callable[[Column, Column], Column]

# Strings that represent null elements in manually edited lists.
NULL_STRINGS = ("None", "null")


def _remove_items(items: Column, excluded: Column) -> Column:
    return F.filter(
        items, lambda item: ~exists(excluded, lambda other: other.eqNullSafe(item))
    )


def _symmetric_difference(left: Column, right: Column) -> Column:
    return concat(array_except(left, right), array_except(right, left))


SET_OPERATIONS: Mapping[str, Combiner] = {
    "union": array_union,
    "intersect": array_intersect,
    "difference": array_except,
    "symmetric_difference": _symmetric_difference,
}

# The _rp suffix means "remove present": drop older elements that also appear in the newer list.
MERGE_MODES: Mapping[str, Combiner] = {
    "replace": lambda older, newer: newer,
    "keep": lambda older, newer: older,
    "append": lambda older, newer: concat(older, newer),
    "prepend": lambda older, newer: concat(newer, older),
    "append_rp": lambda older, newer: concat(_remove_items(older, newer), newer),
    "prepend_rp": lambda older, newer: concat(newer, _remove_items(older, newer)),
}


def combine_lists(lists: Column, operation: str) -> Column:
    """Apply a set operation from left to right over an array of lists.

    The result is deduplicated in order of first occurrence. A single list is returned unchanged.
    """
    return _reduce_lists(lists, SET_OPERATIONS, operation)


def merge_lists(lists: Column, mode: str) -> Column:
    """Merge an array of lists, ordered oldest first, using one of :data:`MERGE_MODES`."""
    return _reduce_lists(lists, MERGE_MODES, mode)


def flatten_lists(nested: Column, depth: int = 1) -> Column:
    """Flatten ``depth`` levels of nested string arrays, dropping nulls and :data:`NULL_STRINGS`."""
    for _ in range(depth):
        nested = flatten(array_compact(nested))
    return coalesce(F.filter(nested, lambda item: ~item.isin(*NULL_STRINGS)), array())


def collect_in_order(item: Column, sort_key: Column) -> Column:
    """Collect a group's items in ascending ``sort_key`` order. Use only for groups of bounded size."""
    return sort_array(
        collect_list(struct(sort_key.alias("order"), item.alias("item")))
    )["item"]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once even if ``func`` reuses it."""
    return transform(array(value), func)[0]


def _reduce_lists(
    lists: Column, combiners: Mapping[str, Combiner], operation: str
) -> Column:
    if operation not in combiners:
        raise ValueError(
            f"unknown list operation {operation!r}; choose from {tuple(combiners)}"
        )
    combine = combiners[operation]
    tail = F.slice(lists, 2, size(lists))
    return aggregate(tail, get(lists, 0), lambda acc, items: combine(acc, items))
