"""Null-safe joins, merges and indexes by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from smogmill.functions.lists import MERGE_MODES, collect_in_order, merge_lists


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping one copy of each join key column.

    No broadcast hint is applied: Spark decides from the table sizes and otherwise shuffles both
    sides, splitting skewed partitions adaptively.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def get_latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    /,
    **aggregates: Column,
) -> DataFrame:
    """Return the last row per key by ``order_by`` (nulls sort first), plus any ``aggregates``.

    Uses an aggregate rather than a window, so a hot key is deduplicated before the shuffle. Ties
    are broken by the remaining columns, so a retried task picks the same row.
    """
    other_columns = [name for name in rows.columns if name not in (*keys, *order_by)]
    latest = rows.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_columns)).alias("_winner"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    columns = [name if name in keys else f"_winner.{name}" for name in rows.columns]
    return latest.select(*columns, *aggregates)


def merge_records(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    /,
    recursive: bool = False,
    list_mode: str = "replace",
    **aggregates: Column,
) -> DataFrame:
    """Merge each key's rows, taking the last non-null value of each field by ``order_by``.

    Structs are replaced whole unless ``recursive`` is set. Lists are merged according to
    ``list_mode``; only ``replace`` and ``keep`` avoid collecting all of a key's lists.
    """
    if list_mode not in MERGE_MODES:
        raise ValueError(
            f"unknown list mode {list_mode!r}; choose from {tuple(MERGE_MODES)}"
        )

    def merge_field(value: Column, data_type: DataType) -> Column:
        if recursive and isinstance(data_type, StructType):
            children = (
                merge_field(value[child.name], child.dataType).alias(child.name)
                for child in data_type
            )
            return when(count(value) > 0, struct(*children))
        sort_key = when(value.isNotNull(), struct(*order_by))
        if not isinstance(data_type, ArrayType) or list_mode == "replace":
            return max_by(value, sort_key)
        if list_mode == "keep":
            return min_by(value, sort_key)
        return merge_lists(array_compact(collect_in_order(value, sort_key)), list_mode)

    fields = [field for field in rows.schema if field.name not in (*keys, *order_by)]
    return rows.groupBy(*keys).agg(
        *(
            merge_field(col(field.name), field.dataType).alias(field.name)
            for field in fields
        ),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )


def build_unique_index(
    rows: DataFrame, scope: Sequence[str], key: str, row_id: str
) -> DataFrame:
    """Index ``row_id`` by ``key`` within each scope, flagging null and duplicate keys.

    ``status`` is ``missing`` for a null key, ``duplicate`` if its ``records`` count exceeds one,
    and ``ok`` otherwise. ``row_id`` is set only for ``ok`` keys; duplicates are never resolved.
    """
    status = (
        when(col(key).isNull(), "missing")
        .when(count("*") > 1, "duplicate")
        .otherwise("ok")
    )
    return rows.groupBy(*scope, key).agg(
        count("*").alias("records"),
        status.alias("status"),
        when(status == "ok", F.min(row_id)).alias(row_id),
    )
