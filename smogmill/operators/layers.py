"""Merging named configuration layers, each a list or a map, in name order."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    inline,
    lit,
    sort_array,
    split,
    struct,
    when,
)

from smogmill.functions.lists import collect_in_order
from smogmill.functions.pairs import drop_null_keys, make_pair
from smogmill.operators.keyed import join_on_keys, get_latest_per_key
from smogmill.operators.ordering import with_preceding_aggregates
from smogmill.operators.rows import explode_nested, raise_if_any
from smogmill.session import materialize

OVERRIDE_POLICIES = ("error", "warn", "ignore")

_INITIAL_ENTRY_SCHEMA = "struct<section string, setting string, value string>"

log = logging.getLogger(__name__)


def merge_layers(
    layers: DataFrame, keys: Sequence[str], on_override: str = "error"
) -> DataFrame:
    """Merge each group's ``list_value`` or ``map_value`` in order of ``name`` (unique per group).

    ``kind`` is ``list`` or ``map`` if all layers have that type, otherwise ``invalid``. Lists are
    concatenated into ``merged_list``. ``merged_map`` holds the last value of each key, and
    ``overrides`` counts the entries that changed an earlier value. ``on_override`` controls
    whether overrides raise an error, log a warning or are ignored.
    """
    has_list = col("list_value").isNotNull()
    has_map = col("map_value").isNotNull()
    group_kinds = layers.groupBy(*keys).agg(
        F.count("*").cast("int").alias("layers"),
        when(bool_and(has_list & ~has_map), "list")
        .when(bool_and(has_map & ~has_list), "map")
        .otherwise("invalid")
        .alias("kind"),
    )
    list_groups = group_kinds.filter(col("kind") == "list")
    merged_lists = (
        join_on_keys(layers.filter(has_list), list_groups, keys, "left_semi")
        .groupBy(*keys)
        .agg(
            flatten(collect_in_order(col("list_value"), col("name"))).alias(
                "merged_list"
            )
        )
    )
    is_map = col("kind") == "map"
    merged = join_on_keys(
        join_on_keys(group_kinds, merged_lists, keys, "left"),
        _merge_maps(layers, keys),
        keys,
        "left",
    ).withColumns(
        {
            "merged_map": when(is_map, coalesce("merged_map", array())),
            "overrides": when(is_map, coalesce("overrides", lit(0))),
        }
    )
    return _apply_override_policy(merged, keys, on_override)


def merge_nested_maps(
    layers: DataFrame,
    groups: DataFrame,
    order_by: Sequence[str],
    defaults: Mapping[str, Mapping[str, str]],
    on_override: str = "error",
) -> DataFrame:
    """Merge each group's ``map_value`` layers, sorted by ``order_by``, over nested ``defaults``.

    Keys are split at the first dot, and keys without a dot are skipped. Returns one row per
    ``section`` and ``setting`` for each row of ``groups``, with the final ``value``, the
    ``order_by`` columns of the layer that set it (null for a default) and the ``overrides`` count.
    """
    key, keys = col("entry.key"), groups.columns
    section, setting = (split(key, r"\.", 2)[part] for part in (0, 1))
    entries = (
        explode_nested(layers, entry=drop_null_keys(col("map_value")))
        .filter(key.contains("."))
        .withColumns({"section": section, "setting": setting})
        .select(*keys, "section", "setting", "entry.value", *order_by, "entry_no")
    )
    default_entries = [
        struct(*map(lit, (name, *setting))).cast(_INITIAL_ENTRY_SCHEMA)
        for name, settings in defaults.items()
        for setting in settings.items()
    ]
    if default_entries:
        defaults_df = groups.select("*", inline(array(default_entries)))
        entries = entries.unionByName(defaults_df, allowMissingColumns=True)
    setting_key = [*keys, "section", "setting"]
    merged = _get_last_values(entries, setting_key, [*order_by, "entry_no"]).drop(
        "entry_no"
    )
    return _apply_override_policy(merged, setting_key, on_override)


def _apply_override_policy(
    merged: DataFrame, keys: Sequence[str], on_override: str
) -> DataFrame:
    if on_override not in OVERRIDE_POLICIES:
        raise ValueError(
            f"unknown policy {on_override!r}; choose from {OVERRIDE_POLICIES}"
        )
    if on_override == "ignore":
        return merged
    merged = materialize(merged)
    overridden = merged.filter(col("overrides") > 0).select(*keys, "overrides")
    if on_override == "error":
        raise_if_any(overridden, "a layer overrides an earlier value")
    elif count := overridden.count():
        log.warning("layers override earlier values in %d merged settings", count)
    return merged


def _get_last_values(
    entries: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's last entry, with the number of ``overrides`` that changed its ``value``."""
    with_previous = with_preceding_aggregates(
        entries, keys, order_by, previous=(F.max, struct(*order_by, "value"))
    )
    previous = col("previous")
    is_override = previous.isNotNull() & ~previous["value"].eqNullSafe(col("value"))
    return get_latest_per_key(
        with_previous, keys, order_by, overrides=count_if(is_override)
    ).drop("previous")


def _merge_maps(layers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each group's map layers, collecting only the last value of each map key."""
    order_by = ["name", "entry_no"]
    entries = explode_nested(layers, entry=drop_null_keys(col("map_value"))).select(
        *keys, *order_by, "entry.*"
    )
    return (
        _get_last_values(entries, [*keys, "key"], order_by)
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(make_pair(col("key"), col("value")))).alias(
                "merged_map"
            ),
            F.sum("overrides").cast("int").alias("overrides"),
        )
    )
