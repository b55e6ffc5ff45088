"""Broadcast, repartitioning and skew-handling decisions based on measured data sizes."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, to_json
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from smogmill.operators.keyed import join_on_keys
from smogmill.session import SORT_PARTITION_CONF, materialize_with_metrics

MOST_BROADCAST_BYTES = 32 * 2**20

_BYTES_PER_ROW = 32

# Row limit (a few megabytes) for a group that is collected in a single task.
MAX_ROWS_PER_GROUP = 200_000

# Maximum number of hot keys to inline in a filter, so pushdown can skip other stations' data.
MOST_KEYS_IN_FILTER = 16

# Target rows per sort task, which take tens of megabytes in memory.
ROWS_PER_SORT = 250_000


def materialize_lookup(
    rows: DataFrame, most_bytes: int = MOST_BROADCAST_BYTES
) -> DataFrame:
    """Materialize the smaller side of a join, adding a broadcast hint only if it is small enough.

    Spark can't estimate the size of an aggregate, and finds out only after it has shuffled the
    large side too. A side larger than ``most_bytes`` is shuffled; materializing it lets Spark
    split the join's skewed partitions, which it can't do directly after an aggregate.
    """
    materialized, (size,) = materialize_with_metrics(
        rows, estimated_bytes(rows, rows.columns)
    )
    return broadcast_if_small(materialized, size, most_bytes)


def estimated_bytes(rows: DataFrame, columns: Iterable[str]) -> Column:
    """Return an aggregate that estimates the columns' size in bytes in a join's hash table."""

    def byte_length(name: str) -> Column:
        data_type = rows.schema[name].dataType
        if isinstance(data_type, (ArrayType, MapType, StructType)):
            return octet_length(to_json(name))
        return (
            octet_length(name)
            if isinstance(data_type, (BinaryType, StringType))
            else lit(0)
        )

    total = F.sum(
        _BYTES_PER_ROW + sum(8 + coalesce(byte_length(c), lit(0)) for c in columns)
    )
    return coalesce(total, lit(0))


def broadcast_if_small(
    rows: DataFrame, size: int, most_bytes: int = MOST_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the measured ``size`` is at most ``most_bytes``."""
    return broadcast(rows) if size <= most_bytes else rows


def split_skewed_groups(
    rows: DataFrame, keys: Sequence[str], most_rows: int = MAX_ROWS_PER_GROUP
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into the groups with at most ``most_rows`` rows and the skewed groups, if any.

    Counting requires an extra pass over the key columns of ``rows``.
    """
    group_sizes = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    hot, (count, size) = materialize_with_metrics(
        group_sizes.filter(col("_rows") > most_rows).select(*keys),
        F.count("*"),
        estimated_bytes(rows, keys),
    )
    if not count:
        return rows, None
    can_inline_keys = not any(
        isinstance(field.dataType, StructType) for field in hot.schema
    )
    if can_inline_keys and count <= MOST_KEYS_IN_FILTER:
        is_hot_key = reduce(operator.or_, map(_has_key, hot.collect()))
        return rows.filter(~is_hot_key), rows.filter(is_hot_key)
    hot = broadcast_if_small(hot, size)
    return join_on_keys(rows, hot, keys, "left_anti"), join_on_keys(
        rows, hot, keys, "left_semi"
    )


def repartition_if_few_splits(df: DataFrame) -> DataFrame:
    """Repartition text that is expensive to parse if too few splits would idle half the cores.

    An input that already has enough splits, as any large one does, is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def sort_settings(spark: SparkSession, count: int) -> dict[str, str]:
    """Return session defaults for a job that shuffles and sorts ``count`` rows.

    Scans are also split by row count, since a task that writes to many shuffle partitions
    buffers all of its input.
    """
    scan_partitions = max(
        _count_sort_tasks(count), spark.sparkContext.defaultParallelism
    )
    return {
        **SORT_PARTITION_CONF,
        "spark.sql.files.minPartitionNum": str(scan_partitions),
    }


def grouping_settings(spark: SparkSession, count: int) -> dict[str, str]:
    """Extend :func:`sort_settings` for an aggregate that sorts on both sides of its shuffle.

    Unlike a repartition, these settings preserve map-side partial aggregation of hot keys.
    """
    num_partitions = max(_count_sort_tasks(count), _get_shuffle_partitions(spark))
    return {
        **sort_settings(spark, count),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
    }


def repartition_for_sort(
    rows: DataFrame, count: int, columns: Sequence[str]
) -> DataFrame:
    """Range-partition about ``count`` rows by ``columns`` so each task can sort in memory.

    If the session's shuffle partition count is enough, Spark can still coalesce small partitions.
    """
    num_partitions = _count_sort_tasks(count)
    if num_partitions <= _get_shuffle_partitions(rows.sparkSession):
        return rows.repartitionByRange(*columns)
    return rows.repartitionByRange(num_partitions, *columns)


def _count_sort_tasks(count: int) -> int:
    return math.ceil(count / ROWS_PER_SORT)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _has_key(key: Row) -> Column:
    conditions = (col(name).eqNullSafe(value) for name, value in key.asDict().items())
    return reduce(operator.and_, conditions)
