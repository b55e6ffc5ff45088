"""Sigma clipping: iteratively remove each group's outliers until none remain.

A non-skewed group is collected and clipped in a single task. A skewed group is summarised as a
histogram with narrow bins, and the bins are clipped the same way. The result is exact unless a
clipping bound falls inside a bin; such bins are then expanded into their distinct values and the
group is clipped again. A skewed group therefore takes two or three passes, regardless of the
number of clipping iterations.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    pandas_udf,
    sequence,
    struct,
    when,
)

from smogmill.operators.keyed import join_on_keys
from smogmill.operators.quantiles import log_bin_edge, log_bin_index, value_counts
from smogmill.operators.sizing import (
    MAX_ROWS_PER_GROUP,
    materialize_lookup,
    split_skewed_groups,
)
from smogmill.session import materialize

# At this resolution a bin holds under 12,000 distinct 32-bit floats, and 600,000 bins cover all floats.
BINS_PER_DOUBLING = 1024


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    sigmas: float = 3.0,
    most_rows_in_task: int = MAX_ROWS_PER_GROUP,
    bands_per_doubling: int = BINS_PER_DOUBLING,
) -> DataFrame:
    """Sigma-clip each group's ``value`` column, which must be finite, until convergence.

    Each iteration removes all values more than ``sigmas`` sample standard deviations from the
    mean. Returns ``total``, ``kept``, ``steps`` (the iterations that removed a value), and the
    ``mean`` and ``greatest`` of the remaining values.
    """
    if sigmas < 1:
        raise ValueError("clipping at less than one deviation can remove every value")
    regular_df, skewed_df = split_skewed_groups(df, keys, most_rows_in_task)
    collected = regular_df.groupBy(*keys).agg(collect_list("value").alias("_values"))
    clipped = _clip_collected_groups(
        collected.withColumn("_shapes", array()), keys, sigmas
    )
    if skewed_df is not None:
        clipped = clipped.unionByName(
            _clip_by_histogram(skewed_df, keys, sigmas, bands_per_doubling)
        )
    return clipped.drop("undecided")


def _clip_by_histogram(
    df: DataFrame, keys: Sequence[str], sigmas: float, bins_per_doubling: int
) -> DataFrame:
    value = col("value")
    weight = col("weight")
    bin_index = col("_band")
    counts = value_counts(df, keys, value.cast("double"))
    counts = materialize(
        counts.withColumn("_band", log_bin_index(value, bins_per_doubling))
    )

    # Offset values by the bin edge so the squares stay small enough to subtract accurately.
    edge = log_bin_edge(bin_index, bins_per_doubling)
    mean_offset = F.sum(weight * (value - edge)) / F.sum(weight)
    sum_squares = (
        F.sum(weight * (value - edge) * (value - edge))
        - F.sum(weight) * mean_offset * mean_offset
    )
    bin_min, bin_max = F.min(value), F.max(value)
    bin_mean = when(bin_min < bin_max, edge + mean_offset).otherwise(bin_min)
    bin_stats = array(
        F.sum(weight),
        bin_min,
        bin_max,
        when(bin_min < bin_max, sum_squares).otherwise(0),
    )
    bins = collect_list(struct("centre", "shape"))

    expanded_bins = counts.select(*keys, bin_index, lit(True).alias("_opened")).limit(0)
    while True:
        histograms = (
            join_on_keys(counts, expanded_bins, [*keys, "_band"], "left")
            .groupBy(*keys, bin_index, when(col("_opened"), value))
            .agg(bin_mean.alias("centre"), bin_stats.alias("shape"))
            .groupBy(*keys)
            .agg(
                bins["centre"].alias("_values"), flatten(bins["shape"]).alias("_shapes")
            )
        )
        clipped = materialize(_clip_collected_groups(histograms, keys, sigmas))
        boundary_bins = clipped.select(*keys, explode("undecided").alias("value"))
        if boundary_bins.isEmpty():
            return clipped
        # The exact bounds may differ slightly from the estimates, so expand adjacent bins too.
        nearby_bins = sequence(
            log_bin_index(value, bins_per_doubling) - 1,
            log_bin_index(value, bins_per_doubling) + 1,
        )
        bins_to_expand = boundary_bins.select(
            *keys, explode(nearby_bins).alias("_band"), lit(True).alias("_opened")
        )
        expanded_bins = materialize_lookup(
            expanded_bins.unionByName(bins_to_expand).distinct()
        )


def _clip_collected_groups(
    groups: DataFrame, keys: Sequence[str], sigmas: float
) -> DataFrame:
    clipped = _make_clip_function(sigmas)(
        "_values", col("_shapes").cast("array<double>")
    )
    return groups.select(*keys, clipped.alias("_clipped")).select(*keys, "_clipped.*")


def _make_clip_function(sigmas: float) -> Callable[..., Column]:
    """Build a pandas UDF that sigma-clips a group's raw values or histogram bin means.

    The UDF's second argument is empty for raw values. For a histogram it holds four statistics
    per bin: weight, minimum, maximum and sum of squared deviations from the bin mean.
    """

    def clip_group(values: np.ndarray, bin_stats: np.ndarray) -> tuple:
        ones = np.ones(len(values))
        bin_stats = (
            bin_stats.reshape(-1, 4).T
            if len(bin_stats)
            else (ones, values, values, 0 * ones)
        )
        # Sort so that floating-point sums do not depend on collection order.
        bins = np.vstack([values, *bin_stats])[:, np.argsort(values)]
        total = bins[1].sum()
        iterations = 0
        boundary_means = []
        while True:
            bin_means, weights, bin_mins, bin_maxes, sum_squares = bins
            retained_count = weights.sum()
            mean = (bin_means * weights).sum() / retained_count
            total_sum_squares = (weights * (bin_means - mean) ** 2 + sum_squares).sum()
            max_deviation = sigmas * math.sqrt(
                max(total_sum_squares, 0) / max(retained_count - 1, 1)
            )
            exceeds_bounds = (
                np.maximum(mean - bin_mins, bin_maxes - mean) > max_deviation
            )
            overlaps_bounds = (
                np.maximum(bin_mins - mean, mean - bin_maxes) <= max_deviation
            )
            boundary_means.extend(bin_means[exceeds_bounds & overlaps_bounds])
            is_inlier = np.abs(bin_means - mean) <= max_deviation
            if is_inlier.all():
                return (
                    int(total),
                    int(retained_count),
                    iterations,
                    mean,
                    bin_maxes[-1],
                    boundary_means,
                )
            bins = bins[:, is_inlier]
            iterations = iterations + 1

    @pandas_udf(
        "total long, kept long, steps int, mean double, greatest double, undecided array<double>"
    )
    def clip_groups(values: pd.Series, bin_stats: pd.Series) -> pd.DataFrame:
        columns = ["total", "kept", "steps", "mean", "greatest", "undecided"]
        return pd.DataFrame(map(clip_group, values, bin_stats), columns=columns)

    return clip_groups
