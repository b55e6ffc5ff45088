"""Compute and apply change sets between two snapshots of a keyed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    explode,
    first,
    lit,
    struct,
    when,
)

from smogmill.operators.keyed import join_on_keys


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the changes from ``old_df`` to ``new_df``: key, ``op``, ``field``, ``old``, ``new``.

    A key in only one snapshot produces an ``add`` or ``remove`` with the full record. A key in both
    produces one ``replace`` per changed field, with only that field populated in the records.
    """
    fields = [name for name in old_df.columns if name != key]
    before = col("old")
    after = col("new")
    field = col("field")
    op = (
        when(before.isNull(), "add").when(after.isNull(), "remove").otherwise("replace")
    )
    field_diffs = array(
        *(when(~before[name].eqNullSafe(after[name]), name) for name in fields)
    )
    changed_fields = when(op == "replace", array_compact(field_diffs)).otherwise(
        array(lit(None))
    )

    def mask_unchanged_fields(record: Column) -> Column:
        columns = (
            when(field.isNull() | (field == name), record[name]) for name in fields
        )
        return when(
            record.isNotNull(), struct(*(c.alias(n) for c, n in zip(columns, fields)))
        )

    joined_df = join_on_keys(
        old_df.select(key, struct(*fields).alias("old")),
        new_df.select(key, struct(*fields).alias("new")),
        [key],
        "full",
    )
    return joined_df.withColumn("field", explode(changed_fields)).select(
        key,
        op.alias("op"),
        field,
        mask_unchanged_fields(before).alias("old"),
        mask_unchanged_fields(after).alias("new"),
    )


def apply_changes(old_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Apply a :func:`diff_snapshots` change set to ``old_df`` and return the new snapshot."""
    fields = [name for name in old_df.columns if name != key]
    op = col("op")

    def aggregate_update(name: str) -> Column:
        # Wrap the value in a struct to distinguish "set to null" from "not set".
        sets_field = (op == "add") | (col("field") == name)
        return first(when(sets_field, struct(col("new")[name].alias("value"))), True)

    def apply_update(name: str) -> Column:
        update = col(f"_set_{name}")
        return (
            when(update.isNotNull(), update["value"]).otherwise(col(name)).alias(name)
        )

    updates_df = changes_df.groupBy(key).agg(
        bool_or(op == "remove").alias("_removed"),
        *(aggregate_update(name).alias(f"_set_{name}") for name in fields),
    )
    return (
        join_on_keys(old_df, updates_df, [key], "full")
        .filter(~col("_removed").eqNullSafe(True))
        .select(
            *(name if name == key else apply_update(name) for name in old_df.columns)
        )
    )
