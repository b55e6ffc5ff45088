"""Per-group outlier detection using the median absolute deviation (MAD)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, inline, struct, transform

from smogmill.operators.keyed import join_on_keys
from smogmill.operators.quantiles import array_median, compute_medians, value_counts
from smogmill.operators.rows import select_evaluated_once
from smogmill.operators.sizing import (
    MAX_ROWS_PER_GROUP,
    materialize_lookup,
    split_skewed_groups,
)
from smogmill.session import materialize


def find_mad_outliers(
    df: DataFrame,
    keys: Sequence[str],
    threshold: float,
    min_rows: int = 1,
    most_rows_in_task: int = MAX_ROWS_PER_GROUP,
) -> DataFrame:
    """Return rows whose finite ``value`` is over ``threshold`` times ``mad`` from ``median_value``.

    Both statistics are exact. Groups with fewer than ``min_rows`` rows or a MAD of zero yield no
    outliers. Non-skewed groups are collected and filtered in a single shuffle; skewed groups are
    never collected.
    """
    regular_df, skewed_df = split_skewed_groups(df, keys, most_rows_in_task)
    outliers = _find_outliers_in_memory(regular_df, keys, threshold)
    if skewed_df is not None:
        outliers = outliers.unionByName(
            _find_outliers_by_histogram(skewed_df, keys, threshold)
        )
    return outliers.filter(col("total") >= min_rows).select(
        *df.columns, "median_value", "mad"
    )


def _absolute_deviation(value: Column) -> Column:
    return F.abs(value - col("median_value"))


def _is_outlier(value: Column, threshold: float) -> Column:
    return (col("mad") > 0) & (_absolute_deviation(value) > threshold * col("mad"))


def _find_outliers_in_memory(
    df: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    record = struct(*(name for name in df.columns if name not in keys))
    groups = df.groupBy(*keys).agg(
        count("*").alias("total"), collect_list(record).alias("_members")
    )
    values = col("_members.value")
    with_median = select_evaluated_once(groups, "*", median_value=array_median(values))
    with_mad = select_evaluated_once(
        with_median, "*", mad=array_median(transform(values, _absolute_deviation))
    )
    outliers = F.filter("_members", lambda row: _is_outlier(row["value"], threshold))
    return with_mad.select(*keys, "total", "median_value", "mad", inline(outliers))


def _find_outliers_by_histogram(
    df: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    value = col("value")
    counts = materialize(value_counts(df, keys, value))
    medians = materialize_lookup(
        compute_medians(counts, keys, "median_value").drop("total")
    )
    deviations = join_on_keys(counts, medians, keys).withColumn(
        "value", _absolute_deviation(value)
    )
    group_stats = materialize_lookup(
        compute_medians(deviations, [*keys, "median_value"], "mad")
    )
    return join_on_keys(df, group_stats, keys).filter(_is_outlier(value, threshold))
