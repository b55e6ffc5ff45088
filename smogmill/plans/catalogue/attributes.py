"""Read, filter, rename and patch the free-form key-value attributes of locations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_append, array_distinct, col, inline, lit, size

from smogmill.functions.matching import NameMatch
from smogmill.functions.pairs import (
    deduplicate_keys,
    keep_keys,
    drop_null_keys,
    last_per_key,
    make_pair,
    remove_keys,
    rename_key,
)
from smogmill.operators.patches import apply_patches
from smogmill.operators.rows import raise_if_any, explode_variants
from smogmill.plans.catalogue.crawls import get_latest_records
from smogmill.session import materialize
from smogmill.sources.tables import read_table

KEY_FILTERS = (
    NameMatch("equal", ["operator", "power"]),
    NameMatch("starts_with", ["site_", "tmp_"]),
    NameMatch("ends_with", ["_m"]),
    NameMatch("regex", ["cal[0-9]+_"]),
)

RENAME_RULES = {
    "equal": [("operator", "owner"), ("power", "supply")],
    "starts_with": [("site_h", "height"), ("site_", "site")],
    "ends_with": [("height_m", "height"), ("_m", "metres")],
    "regex": [("cal[0-9]+", "gain")],
}


def build_attribute_maps(catalogue: DataFrame) -> DataFrame:
    """Build a dictionary of each record's attributes and name, and count the overwritten pairs."""
    pairs = array_append(
        drop_null_keys(col("attributes")), make_pair(lit("name"), col("name"))
    )
    return catalogue.select(
        "entry_id",
        deduplicate_keys(pairs).alias("dictionary"),
        (size(pairs) - size(array_distinct(pairs["key"]))).alias("overwritten"),
    )


def split_attributes(catalogue: DataFrame, matchers: Sequence[NameMatch]) -> DataFrame:
    """Split each record's attributes, per matcher, into matching (``kept``) and ``remaining``."""
    attributes = col("attributes")
    splits = {
        matcher.mode: {
            "kept": keep_keys(attributes, matcher),
            "remaining": remove_keys(attributes, matcher),
        }
        for matcher in matchers
    }
    if not matchers or len(splits) < len(matchers):
        raise ValueError("give one match for each mode to be used")
    with_attributes = catalogue.filter(attributes.isNotNull())
    return with_attributes.select("entry_id", explode_variants("mode", splits))


def rename_attributes(
    catalogue: DataFrame, rules: Mapping[str, Sequence[tuple[str, str]]]
) -> DataFrame:
    """Rename keys using each mode's ordered rules, keeping the last pair when keys collide."""
    if not rules:
        raise ValueError("give the rules of at least one mode")

    def apply_rules(mode: str) -> Column:
        pairs = drop_null_keys(col("attributes"))
        return last_per_key(
            pairs, lambda entry: rename_key(entry["key"], mode, rules[mode])
        )

    variants = explode_variants(
        "mode", {mode: {"groups": apply_rules(mode)} for mode in rules}
    )
    return (
        catalogue.select("entry_id", variants)
        .select("entry_id", "mode", inline("groups"))
        .select(
            "entry_id",
            "mode",
            col("key").alias("new_key"),
            col("last.key").alias("old_key"),
            "last.value",
            col("uses").alias("sources"),
        )
    )


def patch_locations(
    catalogue: DataFrame, patches: DataFrame, strict: bool = False
) -> DataFrame:
    """Patch each location's latest attributes. If ``strict``, raise when any patch fails."""
    latest_records = get_latest_records(catalogue, "attributes")
    documents = latest_records.withColumn(
        "attributes", deduplicate_keys(col("attributes"))
    )
    patched = apply_patches(documents, patches.withColumnRenamed("location_id", "id"))
    if strict:
        patched = materialize(patched)
        raise_if_any(patched.filter(col("status") != "ok"), "a patch cannot be applied")
    return patched


def attribute_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each catalogue record's attribute keys.

    Returns one row per record. Its name is appended to ``dictionary`` as the last entry, and
    ``overwritten`` counts the pairs replaced by a later pair with the same key.
    """
    return build_attribute_maps(read_table(spark, data_dir, "location_records"))


def attribute_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select or drop the attributes that match :data:`KEY_FILTERS`.

    Returns one row per record and match ``mode``, with matching pairs in ``kept`` and the others
    in ``remaining``, both in their original order.
    """
    return split_attributes(
        read_table(spark, data_dir, "location_records"), KEY_FILTERS
    )


def attribute_key_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map attribute keys to canonical names using :data:`RENAME_RULES`.

    Returns one row per record, match ``mode`` and resulting key. When keys collide the last pair
    is kept, and ``sources`` counts all pairs mapped to that key.
    """
    return rename_attributes(
        read_table(spark, data_dir, "location_records"), RENAME_RULES
    )


def location_apply_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending patches to the locations' attributes.

    Returns one row per location. If all its patches succeed, the row has the resulting
    ``attributes``; otherwise it has none and identifies the first patch that failed.
    """
    return patch_locations(
        read_table(spark, data_dir, "location_records"),
        read_table(spark, data_dir, "location_patches"),
    )
