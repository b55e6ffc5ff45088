"""Applying ordered patches to key-value documents, atomically per document.

Patches are not replayed sequentially, which would put a document's entire history in one task.
Up to the first failure, the keys that each patch sets or deletes are known in advance, so every
patch can independently look up the latest preceding write to the key it reads. Values propagated
through chains of copies are then resolved by pointer doubling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from smogmill.functions.pairs import make_pair
from smogmill.operators.keyed import get_latest_per_key
from smogmill.operators.ordering import with_preceding_aggregates
from smogmill.operators.rows import explode_variants
from smogmill.session import materialize

OPERATIONS = ("add", "remove", "replace", "copy", "move", "test")


def apply_patches(documents: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply each document's patches in ``patch_id`` order.

    ``documents`` has ``id`` and ``attributes`` (pairs with distinct non-null keys); a missing
    document starts empty. ``patches`` has ``id``, a unique ``patch_id``, ``op``, ``attr``,
    ``from_attr`` and ``value``. Returns one row per id with the ``status`` (``ok``, ``test_failed``
    or ``error``), the ``failed_patch_id`` and, on success, the ``attributes`` sorted by key.
    """
    write = struct(
        "patch_id",
        "step",
        (col("access") == "set").alias("exists"),
        "value",
        "copied_by",
    )
    accesses = materialize(
        with_preceding_aggregates(
            _build_key_accesses(documents, patches),
            ["id", "key"],
            ["patch_id", "step"],
            seen=(F.max, when(col("access") != "read", write)),
        )
    )
    reads = accesses.filter(col("access") == "read").select(
        "id",
        "patch_id",
        "op",
        col("value").alias("expected"),
        coalesce("seen.exists", lit(False)).alias("exists"),
        "seen.value",
        "seen.copied_by",
    )
    copies = _resolve_copied_values(reads.filter(col("op").isin("copy", "move")))

    writes = accesses.filter(col("access") != "read").drop("seen", "op")
    latest_writes = get_latest_per_key(writes, ["id", "key"], ["patch_id", "step"])
    results = (
        _follow_copy_references(latest_writes.filter(col("access") == "set"), copies)
        .groupBy("id")
        .agg(
            sort_array(collect_list(make_pair(col("key"), col("value")))).alias(
                "attributes"
            )
        )
    )
    ids = documents.select("id").unionByName(patches.select("id")).distinct()
    succeeded = col("status").isNull()
    return (
        ids.join(
            _find_first_failures(patches, _follow_copy_references(reads, copies)),
            "id",
            "left",
        )
        .join(results, "id", "left")
        .select(
            "id",
            coalesce("status", lit("ok")).alias("status"),
            "failed_patch_id",
            when(succeeded, coalesce("attributes", array())).alias("attributes"),
        )
    )


def _build_key_accesses(documents: DataFrame, patches: DataFrame) -> DataFrame:
    """Return one row for each read, delete and set of a key.

    Initial attributes are represented as sets with a null patch id. A set whose value comes from
    another key stores its own patch id in ``copied_by``.
    """
    op = col("op")
    attr = col("attr")
    source = col("from_attr")
    is_copy_or_move = op.isin("copy", "move")
    steps = {
        "read": {
            "step": lit(1),
            "key": when(is_copy_or_move, source).otherwise(attr),
            "happens": op != "add",
        },
        "delete": {
            "step": lit(2),
            "key": when(is_copy_or_move, source).otherwise(attr),
            "happens": op.isin("remove", "move"),
        },
        "set": {"step": lit(3), "key": attr, "happens": ~op.isin("remove", "test")},
    }
    patch_accesses = (
        patches.filter(op.isin(*OPERATIONS) & attr.isNotNull())
        .withColumn("copied_by", when(is_copy_or_move, col("patch_id")))
        .select(
            "id",
            "patch_id",
            "op",
            "value",
            "copied_by",
            explode_variants("access", steps),
        )
        .filter("happens")
        .drop("happens")
    )
    initial_entries = documents.select(
        "id", inline("attributes"), lit("set").alias("access")
    )
    return patch_accesses.unionByName(initial_entries, allowMissingColumns=True)


def _resolve_copied_values(reads: DataFrame) -> DataFrame:
    """Resolve the value of each copy or move. Each pass halves the length of unresolved chains."""
    copies = reads.select("patch_id", "value", "copied_by")
    while not copies.filter(col("copied_by").isNotNull()).isEmpty():
        copies = materialize(_follow_copy_references(copies, copies))
    return copies


def _follow_copy_references(df: DataFrame, copies: DataFrame) -> DataFrame:
    """Update rows that reference a copy with that copy's current ``value`` and ``copied_by``."""
    pointer = col("copied_by")
    dereferenced = (
        df.join(copies.toDF("_copy", "_value", "_copied_by"), pointer == col("_copy"))
        .withColumns({"value": col("_value"), "copied_by": col("_copied_by")})
        .select(df.columns)
    )
    return df.filter(pointer.isNull()).unionByName(dereferenced)


def _find_first_failures(patches: DataFrame, reads: DataFrame) -> DataFrame:
    is_test = col("op") == "test"
    is_well_formed = col("op").isin(*OPERATIONS) & col("attr").isNotNull()
    malformed = patches.filter(~is_well_formed.eqNullSafe(True)).select(
        "id", "patch_id", lit("error").alias("status")
    )
    failed_reads = reads.filter(
        ~col("exists") | (is_test & ~col("value").eqNullSafe(col("expected")))
    ).select(
        "id",
        "patch_id",
        when(is_test, "test_failed").otherwise("error").alias("status"),
    )
    return (
        malformed.unionByName(failed_reads)
        .groupBy("id")
        .agg(
            min_by("status", "patch_id").alias("status"),
            F.min("patch_id").alias("failed_patch_id"),
        )
    )
