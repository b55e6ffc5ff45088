"""Effective station configuration, merged from named configuration layers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from smogmill.functions.matching import NameMatch
from smogmill.functions.values import MAX_VALID_VALUE, MIN_VALID_VALUE
from smogmill.operators.layers import merge_layers, merge_nested_maps
from smogmill.operators.rows import raise_if_any, explode_variants
from smogmill.operators.sizing import materialize_lookup
from smogmill.plans.catalogue.crawls import get_latest_records
from smogmill.session import materialize
from smogmill.sources.tables import read_table

LAYER_PATTERNS = {
    "suffix": NameMatch("ends_with", ["__parameters"]),
    "prefix": NameMatch("starts_with", ["limits_"]),
    "regex": NameMatch("search", ["site|region"]),
}

INITIAL_LIMITS = {"all": {"min": str(MIN_VALID_VALUE), "max": str(MAX_VALID_VALUE)}}


def merge_settings(
    settings: DataFrame, patterns: Mapping[str, NameMatch], on_override: str = "error"
) -> DataFrame:
    """For each station and pattern, merge the layers whose names match the pattern."""
    match_conditions = {
        label: {"selected": matcher(col("name"))} for label, matcher in patterns.items()
    }
    matching_layers = settings.select(
        "*", explode_variants("pattern", match_conditions)
    ).filter("selected")
    return merge_layers(matching_layers, ["station_id", "pattern"], on_override)


def merge_group_limits(
    settings: DataFrame,
    catalogue: DataFrame,
    group_by: Sequence[str] = ("country_id", "locality"),
    pattern: NameMatch = LAYER_PATTERNS["prefix"],
    initial: Mapping[str, Mapping[str, str]] = INITIAL_LIMITS,
    on_override: str = "error",
    strict: bool = False,
) -> DataFrame:
    """Merge the matching map layers of all stations in a group, ordered by station and layer name.

    The group key is the ``group_by`` fields of the station's latest catalogue record, or nulls if
    it has none. Matching layers that are not maps are skipped, or raise an error with ``strict``.
    """
    station_groups = get_latest_records(catalogue, *group_by)
    station_groups = station_groups.select(
        col("id").cast("string").alias("station_id"), *group_by
    )
    layers = settings.withColumnRenamed("name", "layer")
    layers_with_group = materialize(
        layers.join(materialize_lookup(station_groups), "station_id", "left")
    )
    matching_layers = layers_with_group.filter(pattern(col("layer")))
    is_map = col("map_value").isNotNull() & col("list_value").isNull()
    merge_order = ["station_id", "layer"]
    groups = layers_with_group.select(*group_by).distinct()
    if strict:
        raise_if_any(
            matching_layers.filter(~is_map).select(merge_order),
            "a selected layer is no map",
        )
    merged = merge_nested_maps(
        matching_layers.filter(is_map), groups, merge_order, initial, on_override
    )
    setting_number = row_number().over(
        Window.partitionBy(*group_by).orderBy("section", "setting")
    )
    return merged.select(
        *group_by,
        "section",
        "setting",
        setting_number.alias("setting_no"),
        "value",
        *merge_order,
        "overrides",
    )


def locality_limits_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each locality's effective limits by merging the limits of its stations.

    Returns one row per locality, section and setting, with the valid value range as the default.
    ``station_id`` and ``layer`` identify the last writer, and ``overrides`` counts value changes.
    """
    return merge_group_limits(
        read_table(spark, data_dir, "station_settings"),
        read_table(spark, data_dir, "location_records"),
        on_override="ignore",
    )


def settings_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's effective configuration by merging its layers.

    Returns one row per station and pattern in :data:`LAYER_PATTERNS`. Lists are concatenated and
    maps are merged in layer name order; mixing the two is ``invalid``. Overrides are counted but
    do not raise an error.
    """
    settings = read_table(spark, data_dir, "station_settings")
    return merge_settings(settings, LAYER_PATTERNS, on_override="ignore")
