"""Next-day forecasts of the daily mean and exceedance probability from each series' history."""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    expm1,
    greatest,
    lead,
    least,
    lit,
    log1p,
    unix_date,
    when,
)

from smogmill.functions.pollutants import GUIDELINE_LEVELS, POLLUTANTS
from smogmill.functions.values import MAX_VALID_VALUE, MIN_VALID_VALUE
from smogmill.operators.regression import predict_linear, fit_least_squares
from smogmill.operators.timeseries import trailing_total
from smogmill.plans.series import (
    POLLUTANT_KEY,
    compute_daily_values,
    filter_microgram_rows,
)
from smogmill.session import materialize
from smogmill.sources.tables import read_table

HOLDOUT_START = datetime.date(2024, 1, 1)

# Each feature is the mean of ln(1 + daily value) over this many days before the target day.
TRAILING_DAYS = {"last_day": 1, "last_week": 7, "last_month": 30}
FEATURES = tuple(TRAILING_DAYS)

RIDGE_PENALTY = 1e-4


def build_forecast_features(daily_values: DataFrame) -> DataFrame:
    """Build features, ``previous_value`` and ``actual`` for the ``day`` after each daily value.

    The windows end the day before the target day, which prevents data leakage.
    """
    window = Window.partitionBy(*POLLUTANT_KEY).orderBy("day_number")
    value = col("day_value")
    next_day = date_add("day", 1)
    log_values = daily_values.withColumns(
        {"day_number": unix_date("day"), "level": log1p(value)}
    )

    def trailing_log_mean(days: int) -> Column:
        total = trailing_total(F.sum("level"), window, days)
        return total / trailing_total(count("*"), window, days)

    return log_values.select(
        *POLLUTANT_KEY,
        next_day.alias("day"),
        value.alias("previous_value"),
        when(lead("day").over(window) == next_day, lead(value).over(window)).alias(
            "actual"
        ),
        *(trailing_log_mean(days).alias(name) for name, days in TRAILING_DAYS.items()),
    )


def forecast_days(daily: DataFrame, start: datetime.date = HOLDOUT_START) -> DataFrame:
    """Forecast days from ``start`` on with one autoregression per pollutant, fitted on earlier days.

    A pollutant with no training data falls back to the previous day's value.
    """
    features = materialize(
        build_forecast_features(
            compute_daily_values(filter_microgram_rows(daily, POLLUTANTS))
        )
    )
    training = _filter_training_days(features, start).withColumn(
        "level", log1p("actual")
    )
    models = fit_least_squares(
        training, ["parameter"], "level", FEATURES, RIDGE_PENALTY
    )
    predicted = coalesce(expm1(predict_linear(FEATURES)), "previous_value")
    forecast = least(greatest(predicted, lit(MIN_VALID_VALUE)), lit(MAX_VALID_VALUE))
    # There is at most one model for each of the six pollutants, so broadcasting them is safe.
    return (
        features.filter(col("day") >= lit(start))
        .join(broadcast(models), "parameter", "left")
        .select(
            *POLLUTANT_KEY,
            "day",
            "previous_value",
            "actual",
            forecast.alias("forecast"),
        )
    )


def exceedance_chances(
    daily: DataFrame, pollutant: str = "pm10", start: datetime.date = HOLDOUT_START
) -> DataFrame:
    """Predict the ``probability`` that each day from ``start`` on exceeds the guideline level.

    Fits a logistic regression on earlier days. Unless the training data contains both classes, no
    model is fitted and every day gets the Laplace-smoothed historical exceedance rate.
    """
    features = build_forecast_features(
        compute_daily_values(filter_microgram_rows(daily, [pollutant]))
    )
    features = materialize(
        features.withColumn("exceeded", col("actual") > GUIDELINE_LEVELS[pollutant])
    )
    features = features.withColumn("features", array_to_vector(array(*FEATURES)))
    training = _filter_training_days(features, start).withColumn(
        "label", col("exceeded").cast("double")
    )
    holdout = features.filter(col("day") >= lit(start))

    training_count, exceedance_count = training.agg(
        count("*"), count_if("exceeded")
    ).first()
    if 0 < exceedance_count < training_count:
        holdout = (
            LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4)
            .fit(training)
            .transform(holdout)
        )
        probability = vector_to_array(col("probability"))[1]
    else:
        probability = lit((exceedance_count + 1) / (training_count + 2))
    return holdout.select(
        "station_id", "day", "exceeded", probability.alias("probability")
    )


def _filter_training_days(features: DataFrame, start: datetime.date) -> DataFrame:
    return features.filter((col("day") < lit(start)) & col("actual").isNotNull())


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's pollutants one day ahead.

    Trains on data before 2024. Returns each later day that follows a measured one, with its
    ``forecast`` and, where known, the ``actual`` value.
    """
    return forecast_days(read_table(spark, data_dir, "daily_averages"))


def exceedance_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict one day ahead how likely each station's pm10 is to exceed its guideline level.

    Trains on data before 2024. Returns each later day that follows a measured one, with its
    ``probability`` and, where known, whether the level was ``exceeded``.
    """
    return exceedance_chances(read_table(spark, data_dir, "daily_averages"))
