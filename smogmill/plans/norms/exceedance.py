"""Compare daily values with the guideline levels shown in the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    dayofyear,
    greatest,
    lit,
    make_date,
    min_by,
    row_number,
    size,
    struct,
    trunc,
    unix_date,
    when,
    year,
)

from smogmill.functions.pollutants import (
    ANNUAL_POLLUTANTS,
    GUIDELINE_LEVELS,
    POLLUTANTS,
    get_guideline_level,
)
from smogmill.functions.values import in_range
from smogmill.plans.series import (
    POLLUTANT_KEY,
    compute_daily_values,
    filter_microgram_rows,
)
from smogmill.sources.tables import read_table


def compute_monthly_exceedances(daily: DataFrame) -> DataFrame:
    """Count exceedance days and find the earliest peak day per station, pollutant and month."""
    value = col("day_value")
    guideline = get_guideline_level(col("parameter"))
    return (
        compute_daily_values(filter_microgram_rows(daily, POLLUTANTS))
        .groupBy(*POLLUTANT_KEY, trunc("day", "month").alias("month"))
        .agg(
            guideline.alias("norm_value"),
            count("*").alias("days"),
            count_if(value > guideline).alias("days_above"),
            F.max(value).alias("worst_value"),
            min_by("day", struct(-value, "day")).alias("worst_day"),
        )
    )


def compute_annual_compliance(
    daily: DataFrame, min_coverage: float = 0.75
) -> DataFrame:
    """Compare each calendar year's mean with the annual guideline, if coverage is sufficient."""
    days_in_year = dayofyear(make_date("year", lit(12), lit(31)))
    compliance_status = (
        when(col("coverage") < min_coverage, "insufficient")
        .when(col("annual_mean") > get_guideline_level(col("parameter")), "exceeds")
        .otherwise("meets")
    )
    return (
        compute_daily_values(filter_microgram_rows(daily, ANNUAL_POLLUTANTS))
        .withColumn("year", year("day"))
        .groupBy(*POLLUTANT_KEY, "year")
        .agg(
            avg("day_value").alias("annual_mean"),
            (count("*") / days_in_year).alias("coverage"),
        )
        .withColumn("verdict", compliance_status)
    )


def find_exceedance_days(daily_values: DataFrame) -> DataFrame:
    """Return daily values above the guideline; consecutive days in a series share a ``streak`` ID."""
    series_window = Window.partitionBy(*POLLUTANT_KEY).orderBy("day")
    return daily_values.filter(
        col("day_value") > get_guideline_level(col("parameter"))
    ).withColumn("streak", unix_date("day") - row_number().over(series_window))


def find_exceedance_episodes(daily: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive exceedance days; a missing day ends a run."""
    return (
        find_exceedance_days(
            compute_daily_values(filter_microgram_rows(daily, POLLUTANTS))
        )
        .groupBy(*POLLUTANT_KEY, "streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("days"),
            avg("day_value").alias("mean_value"),
            F.max("day_value").alias("peak_value"),
        )
        .filter(col("days") >= min_days)
        .drop("streak")
    )


def find_dominant_pollutants(daily: DataFrame) -> DataFrame:
    """Find the pollutant with the highest ratio of daily value to guideline per station-day."""
    value = col("avg_value")
    parameter = col("parameter")
    ratios = (
        (avg(when(parameter == name, value)) / guideline).alias(name)
        for name, guideline in GUIDELINE_LEVELS.items()
    )
    max_ratio = greatest(*POLLUTANTS)
    non_null_ratios = array_compact(array(*POLLUTANTS))
    dominant_candidates = (
        when(col(name) == max_ratio, name) for name in sorted(POLLUTANTS)
    )
    return (
        filter_microgram_rows(daily.filter(in_range(value)), POLLUTANTS)
        .groupBy("station_id", "day")
        .agg(*ratios)
        .select(
            "station_id",
            "day",
            coalesce(*dominant_candidates).alias("parameter"),
            max_ratio.alias("ratio"),
            size(non_null_ratios).alias("pollutants"),
            size(F.filter(non_null_ratios, lambda ratio: ratio > 1)).alias(
                "pollutants_above"
            ),
        )
    )


def norm_exceedance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days per month on which each station exceeded a guideline.

    Returns one row per station, pollutant and month, with the number of measured days, the number
    of exceedance days and the peak day.
    """
    return compute_monthly_exceedances(read_table(spark, data_dir, "daily_averages"))


def annual_norm_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each station's annual guideline compliance for pm25, pm10 and no2.

    Returns one row per station, pollutant and year. ``verdict`` is ``meets`` or ``exceeds``, or
    ``insufficient`` if fewer than 75% of the days were measured.
    """
    return compute_annual_compliance(read_table(spark, data_dir, "daily_averages"))


def exceedance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes in which a station exceeds a guideline for three or more consecutive days.

    Returns one row per episode, with its dates, duration, mean and peak.
    """
    return find_exceedance_episodes(read_table(spark, data_dir, "daily_averages"))


def dominant_pollutant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the highest ratio of daily mean to guideline for each station-day.

    Each row also includes the dominant pollutant and the number of pollutants measured and above
    their guideline.
    """
    return find_dominant_pollutants(read_table(spark, data_dir, "daily_averages"))
