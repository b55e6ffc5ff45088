"""Gap filling, pivoting and correlation of readings resampled to hourly means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    get,
    posexplode,
    stddev_pop,
    try_divide,
    when,
)

from smogmill.functions.instants import epoch_hour, hour_start
from smogmill.functions.pollutants import POLLUTANTS
from smogmill.operators.timeseries import interpolate_hourly_gaps
from smogmill.plans.series import (
    collect_hourly_means_by_day,
    filter_microgram_rows,
    filter_in_range_readings,
)
from smogmill.sources.schemas import SERIES_KEY
from smogmill.sources.tables import read_table


def filled_hours(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Return hourly means per series, interpolating gaps of up to ``max_gap_hours`` hours."""
    return interpolate_hourly_gaps(
        collect_hourly_means_by_day(readings, SERIES_KEY), SERIES_KEY, max_gap_hours
    )


def pivot_hourly_pollutants(
    readings: DataFrame, pollutants: tuple[str, ...] = POLLUTANTS
) -> DataFrame:
    """Pivot pollutant means in µg/m³ into columns, with one row per station and ``hour_start``."""
    hour_start_col = hour_start(epoch_hour(col("measure_date"))).alias("hour_start")
    mean_exprs = (
        avg(when(col("parameter") == name, col("value"))).alias(name)
        for name in pollutants
    )
    valid_readings = filter_in_range_readings(
        filter_microgram_rows(readings, pollutants)
    )
    return valid_readings.groupBy("station_id", hour_start_col).agg(*mean_exprs)


def compute_hourly_correlations(readings: DataFrame, min_hours: int = 24) -> DataFrame:
    """Compute the Pearson correlation per station and parameter pair over overlapping hours.

    Readings are pre-aggregated to one row per station, parameter and day, so the size of the
    self-join does not depend on a station's sampling frequency.
    """
    # Repartition before the self-join so that both sides reuse the same shuffle.
    means_by_day = collect_hourly_means_by_day(
        filter_microgram_rows(readings)
    ).repartition("station_id", "day")
    left, right = (
        means_by_day.withColumnsRenamed(
            {"parameter": f"parameter_{side}", "means": f"means_{side}"}
        )
        for side in "ab"
    )
    a, b = col("a"), col("b")

    def has_variance(value: Column) -> Column:
        return F.min(value) < F.max(value)

    pearson = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    return (
        left.join(right, ["station_id", "day"])
        .filter(col("parameter_a") < col("parameter_b"))
        .select("*", posexplode("means_a").alias("hour", "a"))
        .withColumn("b", get("means_b", "hour"))
        .filter(a.isNotNull() & b.isNotNull())
        .groupBy("station_id", "parameter_a", "parameter_b")
        .agg(
            count("*").alias("hours"),
            when(has_variance(a) & has_variance(b), pearson).alias("correlation"),
        )
        .filter(col("hours") >= min_hours)
    )


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to hourly means, for methods that need regular intervals.

    Returns one row per series and hour with readings, plus ``interpolated`` rows for gaps of up to
    six hours.
    """
    return filled_hours(read_table(spark, data_dir, "measurements"))


def hourly_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot pollutants into a wide table with one row per station and hour.

    Each pollutant column holds the hourly mean in µg/m³; ``fine_share`` is pm25 divided by pm10.
    """
    wide_df = pivot_hourly_pollutants(read_table(spark, data_dir, "measurements"))
    return wide_df.withColumn("fine_share", try_divide("pm25", "pm10"))


def pollutant_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each station's pollutants to identify possible common emission sources.

    Returns one row per station and parameter pair with at least 24 overlapping hours. The
    correlation is null if either parameter is constant.
    """
    return compute_hourly_correlations(read_table(spark, data_dir, "measurements"))
