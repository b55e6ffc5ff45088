"""Exact order statistics for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. Here values
are counted in narrow bins first; only the bins that contain a requested rank are then sorted.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    log2,
    shiftright,
    signum,
    sort_array,
    when,
)

from smogmill.functions.lists import evaluate_once
from smogmill.operators.keyed import join_on_keys

RankFunction = Callable[[Column], Column]

# A bin is about 1% wide, so it holds fewer than 200,000 distinct 32-bit floats.
BINS_PER_DOUBLING = 64
_BELOW_MIN_EXPONENT = -1075


def value_counts(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return each group's distinct values as ``value`` and their frequencies as ``weight``."""
    return df.groupBy(*keys, value.alias("value")).agg(count("*").alias("weight"))


def rank_for_percentile(percent: int) -> RankFunction:
    """Return a function giving the nearest rank, ``ceil(percent * n / 100)``, for ``n`` values."""
    return lambda total: ceil(total * percent / 100)


def get_values_at_ranks(
    counts: DataFrame, keys: Sequence[str], **ranks: RankFunction
) -> DataFrame:
    """Return each group's ``total`` weight and its value at each named rank (1-based, ascending).

    ``counts`` has finite ``value`` and ``weight`` columns, as returned by :func:`value_counts`,
    and is read twice. Each rank is a function of the group's total.
    """
    binned = counts.select(
        *keys, "value", "weight", log_bin_index(col("value")).alias("_band")
    )
    total = col("total")
    offset = col("_below")
    size = col("_size")
    bin_window = Window.partitionBy(*keys).orderBy("_band")
    group_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    contains_rank = (
        rank(total).between(offset + 1, offset + size) for rank in ranks.values()
    )
    target_bins = (
        binned.groupBy(*keys, "_band")
        .agg(F.sum("weight").alias("_size"))
        .withColumn("total", F.sum(size).over(group_window))
        .withColumn("_below", F.sum(size).over(bin_window) - size)
        .filter(reduce(operator.or_, contains_rank))
        .drop("_size")
    )
    value_window = Window.partitionBy(*keys, "_band").orderBy("value")
    rank_values = (
        F.min(when(col("_reached") >= rank(total), col("value"))).alias(name)
        for name, rank in ranks.items()
    )
    return (
        join_on_keys(binned, target_bins, [*keys, "_band"])
        .withColumn("_reached", offset + F.sum("weight").over(value_window))
        .groupBy(*keys, "total")
        .agg(*rank_values)
    )


def compute_medians(
    counts: DataFrame, keys: Sequence[str], name: str = "median"
) -> DataFrame:
    """Return each group's ``total`` weight and median (mean of the middle two for even totals)."""
    middle_values = get_values_at_ranks(
        counts,
        keys,
        _lower=rank_for_percentile(50),
        _upper=lambda total: floor(total / 2) + 1,
    )
    median = (col("_lower").cast("double") + col("_upper")) / 2
    return middle_values.select(*keys, "total", median.alias(name))


def array_median(values: Column) -> Column:
    """Return the median of a non-empty numeric array. Use only for groups known to be small."""

    def median_of_sorted(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        low = sorted_values[shiftright(size - 1, 1)]
        high = sorted_values[shiftright(size, 1)]
        return (low.cast("double") + high) / 2

    return evaluate_once(sort_array(values), median_of_sorted)


def log_bin_index(value: Column, bins_per_doubling: int = BINS_PER_DOUBLING) -> Column:
    """Return a value's log-scale bin index, which is monotonically non-decreasing in the value."""
    magnitude = floor((log2(F.abs(value)) - _BELOW_MIN_EXPONENT) * bins_per_doubling)
    return when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def log_bin_edge(index: Column, bins_per_doubling: int = BINS_PER_DOUBLING) -> Column:
    """Return the edge of a bin that is closest to zero."""
    return signum(index) * F.pow(
        2, F.abs(index) / bins_per_doubling + _BELOW_MIN_EXPONENT
    )
