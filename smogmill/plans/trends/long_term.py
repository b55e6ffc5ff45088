"""Monthly and yearly trends for each daily series."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    datediff,
    hypot,
    lit,
    row_number,
    sin,
    trunc,
    try_divide,
    year,
)

from smogmill.operators.regression import fit_least_squares
from smogmill.plans.series import compute_daily_values
from smogmill.sources.schemas import SERIES_KEY
from smogmill.sources.tables import read_table

TREND_ORIGIN = datetime.date(2024, 1, 1)
DAYS_PER_YEAR = 365.25


def compute_cumulative_exposure(daily_averages: DataFrame) -> DataFrame:
    """Return daily values per series with their year-to-date running total and count."""
    ytd_window = Window.partitionBy(*SERIES_KEY, year("day")).orderBy("day")
    return compute_daily_values(daily_averages, SERIES_KEY).withColumns(
        {
            "running_total": F.sum("day_value").over(ytd_window),
            "days_so_far": row_number().over(ytd_window),
        }
    )


def compute_year_over_year_changes(
    daily_averages: DataFrame, min_days: int = 15
) -> DataFrame:
    """Compare monthly means year over year, for months with at least ``min_days`` days of data."""
    month = col("month")
    yoy_window = Window.partitionBy(*SERIES_KEY, F.month(month)).orderBy(year(month))
    return (
        compute_daily_values(daily_averages, SERIES_KEY)
        .groupBy(*SERIES_KEY, trunc("day", "month").alias("month"))
        .agg(
            count("*").cast("int").alias("days"), avg("day_value").alias("monthly_mean")
        )
        .filter(col("days") >= min_days)
        .withColumn(
            "previous_mean", F.max("monthly_mean").over(yoy_window.rangeBetween(-1, -1))
        )
        .withColumn("ratio", try_divide("monthly_mean", "previous_mean"))
    )


def fit_seasonal_trends(
    daily_averages: DataFrame, origin: datetime.date = TREND_ORIGIN, min_days: int = 365
) -> DataFrame:
    """Fit an intercept at ``origin``, a linear trend and an annual sinusoid to each series.

    Series with fewer than ``min_days`` days of data are dropped.
    """
    years = datediff("day", lit(origin)) / DAYS_PER_YEAR
    features = {
        "years": years,
        "sine": sin(math.tau * years),
        "cosine": cos(math.tau * years),
    }
    samples = compute_daily_values(daily_averages, SERIES_KEY).withColumns(features)
    return (
        fit_least_squares(samples, SERIES_KEY, "day_value", list(features))
        .filter(col("samples") >= min_days)
        .select(
            *SERIES_KEY,
            col("samples").cast("int").alias("days"),
            col("intercept").alias("base_level"),
            col("slope_years").alias("trend_per_year"),
            hypot("slope_sine", "slope_cosine").alias("amplitude"),
            "rmse",
        )
    )


def cumulative_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date cumulative exposure per station and pollutant.

    Returns one row per series and day with data. The running total and count reset every January.
    """
    return compute_cumulative_exposure(read_table(spark, data_dir, "daily_averages"))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each monthly mean with the same month of the previous year.

    Returns one row per series and month with at least 15 days of data. ``ratio`` is null if there
    is no qualifying month a year earlier.
    """
    return compute_year_over_year_changes(read_table(spark, data_dir, "daily_averages"))


def seasonal_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the seasonally adjusted air quality trend of each series.

    Returns one row per series with at least 365 days of data: the baseline at the start of 2024,
    the trend per year, the seasonal amplitude and the RMSE of the fit.
    """
    return fit_seasonal_trends(read_table(spark, data_dir, "daily_averages"))
