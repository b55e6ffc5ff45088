"""Location tag and flag transformations, within a record and across crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat, max_by, size

from smogmill.functions.lists import (
    MERGE_MODES,
    collect_in_order,
    combine_lists,
    flatten_lists,
    merge_lists,
)
from smogmill.operators.rows import explode_nested, explode_variants
from smogmill.sources.tables import read_table


def collect_tag_lists(catalogue: DataFrame) -> DataFrame:
    """Collect each location's tag arrays into ``lists``, ordered by crawl.

    Only the latest record per crawl is used, so the array size is bounded by the number of crawls.
    """
    return (
        catalogue.groupBy("id", "crawl")
        .agg(max_by("tags", "entry_id").alias("tags"))
        .filter(col("tags").isNotNull())
        .groupBy("id")
        .agg(collect_in_order(col("tags"), col("crawl")).alias("lists"))
    )


def compute_tag_set_operations(catalogue: DataFrame) -> DataFrame:
    """Apply order-preserving set operations to each location's tag lists."""
    tag_lists = col("lists")
    return collect_tag_lists(catalogue).select(
        "id",
        size(tag_lists).alias("lists"),
        combine_lists(tag_lists, "union").alias("tags_union"),
        combine_lists(tag_lists, "intersect").alias("tags_intersect"),
        combine_lists(tag_lists, "difference").alias("tags_difference"),
        combine_lists(tag_lists, "symmetric_difference").alias("tags_symmetric"),
    )


def merge_tags(catalogue: DataFrame) -> DataFrame:
    """Merge each location's tag lists, returning one row per location and merge mode."""
    tags_by_mode = {
        mode: {"tags": merge_lists(col("lists"), mode)} for mode in MERGE_MODES
    }
    return collect_tag_lists(catalogue).select(
        "id", explode_variants("mode", tags_by_mode)
    )


def explode_record_labels(catalogue: DataFrame) -> DataFrame:
    """Explode each record's tags, then its sensor flags, into one numbered ``label`` per row."""
    flag_lists = coalesce("sensors.flags", array())
    labels = flatten_lists(concat(array("tags"), flag_lists))
    return explode_nested(catalogue, label=labels).select(
        "entry_id", "label_no", "label"
    )


def location_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's tags across crawls to show which are stable and which change.

    Returns one row per id that has tags, with the union, intersection, difference and symmetric
    difference of its tag lists, in order of first appearance.
    """
    return compute_tag_set_operations(read_table(spark, data_dir, "location_records"))


def location_merge_tag_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each location's tags merged across crawls under every merge mode.

    Returns one row per id and ``mode``: replace, keep, append or prepend. The last two also have
    variants that drop duplicate tags from the older list.
    """
    return merge_tags(read_table(spark, data_dir, "location_records"))


def location_flags_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each catalogue record's tags and sensor flags into one searchable label column.

    Returns one row per label, numbered in order. Nulls and the strings "None" and "null" are
    dropped.
    """
    return explode_record_labels(read_table(spark, data_dir, "location_records"))
