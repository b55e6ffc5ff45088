"""Runs, gaps and trailing means for time series with at most one row per timestamp.

A dense series is never sorted in a single task. Windows are partitioned by series and time
bucket, and only results that cross a bucket boundary are merged afterwards. With millisecond
timestamps, even the densest series has at most 86.4 million rows per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    date_add,
    explode,
    get,
    lag,
    lead,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from smogmill.functions.instants import (
    HOURS_PER_DAY,
    epoch_hour,
    hour_start,
    micros_between,
    utc_day,
    utc_midnight,
)
from smogmill.operators.ordering import with_preceding_aggregates
from smogmill.session import materialize

# Longer buckets replicate fewer rows into the next one; shorter ones split a dense series finer.
SPANS_PER_BUCKET = 3


def find_constant_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    min_length: int = 1,
) -> DataFrame:
    """Find maximal runs of consecutive rows with the same non-null value in ``value_col``.

    Returns the keys, the value, ``first_instant``, ``last_instant`` and ``length``.
    """
    daily_runs = _find_runs_within_days(df, keys, time_col, value_col, min_length)
    # Only a day's first and last runs can span days; the others stay partitioned by day.
    cross_day_window = Window.partitionBy(*keys, "_lane").orderBy("first_instant")
    continues_run = (lag(value_col).over(cross_day_window) == col(value_col)) & (
        lag("_day").over(cross_day_window) != col("_day")
    )
    return (
        daily_runs.withColumn("_lane", when(~col("_at_border"), col("_day")))
        .withColumn("_starts", when(continues_run, 0).otherwise(1))
        .withColumn("_run", F.sum("_starts").over(cross_day_window))
        .groupBy(*keys, "_lane", "_run", value_col)
        .agg(
            F.min("first_instant").alias("first_instant"),
            F.max("last_instant").alias("last_instant"),
            F.sum("length").alias("length"),
        )
        .filter(col("length") >= min_length)
        .drop("_lane", "_run")
    )


def find_gaps(
    df: DataFrame, keys: Sequence[str], time_col: str, threshold_micros: int
) -> DataFrame:
    """Find consecutive timestamps (``gap_start``, ``gap_end``) over ``threshold_micros`` apart."""
    by_day = Window.partitionBy(*keys, utc_day(col("gap_end"))).orderBy("gap_end")
    cross_day_window = Window.partitionBy(*keys).orderBy("gap_end")
    is_gap = micros_between(col("gap_start"), col("gap_end")) > threshold_micros
    return (
        df.select(*keys, col(time_col).alias("gap_end"))
        .withColumns(
            {
                "gap_start": lag("gap_end").over(by_day),
                "_next": lead("gap_end").over(by_day),
            }
        )
        .filter(is_gap | col("gap_start").isNull() | col("_next").isNull())
        .withColumn(
            "gap_start", coalesce("gap_start", lag("gap_end").over(cross_day_window))
        )
        .filter(is_gap)
        .select(*keys, "gap_start", "gap_end")
    )


def merge_intervals(
    df: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Merge each group's overlapping or adjacent intervals; ``parts`` counts those merged."""
    by_start = df.groupBy(*keys, start).agg(
        F.max(end).alias(end), F.count("*").alias("parts")
    )
    start_time = col(start)
    day = utc_day(col(start))
    with_max_end = with_preceding_aggregates(
        materialize(by_start), keys, [start], day, _reach=(F.max, col(end))
    )
    merged_start = when(
        col("_reach").isNull() | (start_time > col("_reach")), start_time
    )
    return (
        with_preceding_aggregates(
            materialize(with_max_end), keys, [start], day, _opened=(F.max, merged_start)
        )
        .groupBy(*keys, coalesce(merged_start, "_opened").alias(start))
        .agg(F.max(end).alias(end), F.sum("parts").alias("parts"))
    )


def trailing_total(aggregate: Column, window: WindowSpec, span: int) -> Column:
    """Compute a rolling sum or count over the rows less than ``span`` before the current row.

    ``window`` must be ordered by one numeric column. A sliding frame would re-aggregate the whole
    span for each row, whereas the difference of two running totals takes linear time.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expired_window = window.rangeBetween(Window.unboundedPreceding, -span)
    return aggregate.over(running_window) - coalesce(
        aggregate.over(expired_window), lit(0)
    )


def trailing_mean(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, span_micros: int
) -> DataFrame:
    """Compute the rolling ``count`` and ``mean`` over ``(time - span, time]`` for every row.

    Each time bucket is aggregated independently, with a copy of the previous bucket's last span.
    """
    micros = col("_micros")
    width = SPANS_PER_BUCKET * span_micros
    bucket = micros - pmod(micros, width)
    bucket_window = Window.partitionBy(*keys, "_stretch").orderBy(micros)
    count = trailing_total(F.count("*"), bucket_window, span_micros)
    total = trailing_total(F.sum(value_col), bucket_window, span_micros)
    return (
        df.select(*keys, value_col, unix_micros(time_col).alias("_micros"))
        .withColumn(
            "_stretch", explode(sequence(bucket, micros + span_micros, lit(width)))
        )
        .withColumns({"count": count, "_sum": total})
        .filter(micros >= col("_stretch"))
        .withColumns(
            {time_col: timestamp_micros(micros), "mean": col("_sum") / col("count")}
        )
        .select(*keys, time_col, "count", "mean")
    )


def interpolate_hourly_gaps(
    daily_df: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Explode each ``day``'s 24 hourly ``means`` into rows of ``hour_start`` and ``value``.

    Gaps of up to ``max_gap`` missing hours between two known values are linearly interpolated,
    including across midnight, and flagged as ``interpolated``.
    """
    if not 0 <= max_gap < HOURS_PER_DAY:
        raise ValueError("only gaps of less than a day can be bridged")
    series_window = Window.partitionBy(*keys).orderBy("day")
    has_next_day = lead("day").over(series_window) == date_add("day", 1)
    next_day_means = when(has_next_day, lead("means").over(series_window)).otherwise(
        array()
    )
    value, hour, distance, offset = map(col, ("value", "_hour", "_distance", "_ahead"))

    def value_after(hours: Column | int) -> Column:
        return get("_two_days", hour + hours)

    distances = (
        when(value_after(hours).isNotNull(), hours) for hours in range(1, max_gap + 2)
    )
    interpolated_value = value + (value_after(distance) - value) * offset / distance
    return (
        daily_df.withColumn("_two_days", concat("means", next_day_means))
        .select("*", posexplode("means").alias("_hour", "value"))
        .filter(value.isNotNull())
        .withColumn("_distance", coalesce(*distances, lit(1)))
        .withColumn("_ahead", explode(sequence(lit(0), distance - 1)))
        .select(
            *keys,
            hour_start(epoch_hour(utc_midnight(col("day"))) + hour + offset).alias(
                "hour_start"
            ),
            when(offset > 0, interpolated_value).otherwise(value).alias("value"),
            (offset > 0).alias("interpolated"),
        )
    )


def _find_runs_within_days(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, min_length: int
) -> DataFrame:
    """Find daily runs that reach ``min_length`` or touch a day boundary, using their endpoints."""
    by_day = Window.partitionBy(*keys, "_day").orderBy(time_col)
    prev_val = col("_before")
    next_val = col("_after")
    starts = ~prev_val.eqNullSafe(col(value_col))
    ends = ~next_val.eqNullSafe(col(value_col))
    at_boundary = prev_val.isNull() | next_val.isNull()
    is_candidate = (
        (starts | ends) if min_length <= 1 else (starts != ends) | at_boundary
    )

    def at_run_end(column: Column) -> Column:
        return when(ends, column).otherwise(lead(column).over(by_day))

    return (
        df.select(*keys, time_col, value_col, utc_day(col(time_col)).alias("_day"))
        .withColumns(
            {
                "_before": lag(value_col).over(by_day),
                "_after": lead(value_col).over(by_day),
                "_place": row_number().over(by_day),
            }
        )
        .filter(is_candidate)
        .select(
            *keys,
            "_day",
            value_col,
            starts.alias("_starts"),
            (at_boundary | at_run_end(at_boundary)).alias("_at_border"),
            col(time_col).alias("first_instant"),
            at_run_end(col(time_col)).alias("last_instant"),
            (at_run_end(col("_place")) - col("_place") + 1).alias("length"),
        )
        .filter(col("_starts") & (col("_at_border") | (col("length") >= min_length)))
    )
