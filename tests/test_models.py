"""Tests for model accuracy on held-out data and for target leakage."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from smogmill.functions.pollutants import POLLUTANTS
from smogmill.plans import models
from smogmill.plans.models.fine_dust import estimate_pm25
from smogmill.plans.models.forecasts import exceedance_chances, forecast_days
from smogmill.plans.models.profiles import cluster_profiles, build_diurnal_profiles
from smogmill.plans.sql import (
    DAILY_VALUES_CTE,
    HOURLY_VALUES_CTE,
    KEPT,
    MICROGRAM_UNITS,
)
from smogmill.sources.tables import read_table
from tests.samples import daily_row, reading
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    parse_date,
    run_sql,
    fetch_sql_rows,
)


def to_pandas(df):
    return df.toArrow().to_pandas()


def fetch_scalar(sql, data_dir):
    return run_sql(sql, data_dir)[0][0].as_py()


def test_pm25_estimates_outperform_median_baseline(spark, medium_dir):
    hourly_pdf = to_pandas(models.pm25_from_pm10(spark, medium_dir))
    median = fetch_scalar(
        f"WITH {HOURLY_VALUES_CTE} SELECT median(value) FROM hour_values"
        " WHERE parameter = 'pm25' AND hour_start < '2024-04-01'",
        medium_dir,
    )
    assert hourly_pdf.pm25.count() >= 1000
    assert (hourly_pdf.estimate - hourly_pdf.pm25).abs().mean() <= 0.7 * (
        median - hourly_pdf.pm25
    ).abs().mean()


def test_pm25_is_estimated_for_every_hour_without_target_leakage(spark, odd_dir):
    readings_df = read_table(spark, odd_dir, "measurements")
    is_held_out = (col("parameter") == "pm25") & (
        col("measure_date") >= at("2024-04-01")
    )
    estimates_df = estimate_pm25(readings_df.where(~is_held_out)).drop("pm25")
    expected_hours = run_sql(
        f"WITH {HOURLY_VALUES_CTE} SELECT station_id, hour_start, value AS pm10 FROM hour_values"
        " WHERE parameter = 'pm10' AND hour_start >= '2024-04-01'",
        odd_dir,
    )
    assert_same_rows(estimates_df, estimate_pm25(readings_df).drop("pm25"))
    assert_same_rows(
        estimates_df.where("estimate BETWEEN 0 AND 1500").drop("estimate"),
        expected_hours,
    )


def test_forecasts_outperform_persistence_baseline(spark, medium_dir):
    daily_pdf = to_pandas(models.next_day_forecast(spark, medium_dir))

    def compute_msle(column):
        return ((np.log1p(daily_pdf[column]) - np.log1p(daily_pdf.actual)) ** 2).mean()

    assert daily_pdf.actual.count() >= 1000
    assert compute_msle("forecast") < compute_msle("previous_value")


def test_every_daily_value_has_next_day_forecast(spark, odd_dir):
    rows = fetch_sql_rows(
        f"WITH {DAILY_VALUES_CTE} FROM day_values WHERE parameter IN {POLLUTANTS}",
        odd_dir,
    )
    values = {
        (row["station_id"], row["parameter"], row["day"]): row["day_value"]
        for row in rows
    }
    expected = [
        {
            "station_id": station,
            "parameter": parameter,
            "day": day + timedelta(1),
            "previous_value": value,
            "actual": values.get((station, parameter, day + timedelta(1))),
        }
        for (station, parameter, day), value in values.items()
        if day >= parse_date("2023-12-31")
    ]
    forecasts_df = models.next_day_forecast(spark, odd_dir).where(
        "forecast BETWEEN 0 AND 1000"
    )
    assert_same_rows(forecasts_df.drop("forecast"), expected)


def test_exceedance_warnings_meet_auc_threshold_and_outperform_base_rate(
    spark, medium_dir
):
    daily_pdf = to_pandas(models.exceedance_warning(spark, medium_dir))
    assert daily_pdf.probability.between(0, 1).all()
    daily_pdf = daily_pdf.dropna().astype({"exceeded": bool})
    base_rate = fetch_scalar(
        f"WITH {DAILY_VALUES_CTE} SELECT avg((day_value > 15)::INT) FROM day_values"
        " WHERE parameter = 'pm10' AND day < '2024-01-01'",
        medium_dir,
    )
    positive_scores = daily_pdf.probability[daily_pdf.exceeded]
    negative_scores = daily_pdf.probability[~daily_pdf.exceeded]
    roc_auc = np.greater.outer(
        positive_scores.to_numpy(), negative_scores.to_numpy()
    ).mean()
    assert roc_auc >= 0.75
    brier_score = ((daily_pdf.probability - daily_pdf.exceeded) ** 2).mean()
    assert brier_score < ((base_rate - daily_pdf.exceeded) ** 2).mean()


@pytest.mark.parametrize("predict", [forecast_days, exceedance_chances])
def test_predictions_do_not_use_same_day_or_future_data(spark, odd_dir, predict):
    def predict_cutoff_day(daily_df):
        return predict(daily_df).where("day = '2024-01-01'").drop("actual", "exceeded")

    daily_df = read_table(spark, odd_dir, "daily_averages")
    assert_same_rows(
        predict_cutoff_day(daily_df.where("day < '2024-01-01'")),
        predict_cutoff_day(daily_df),
    )


def test_models_fall_back_to_defaults_without_training_data(spark):
    daily_df = create_df(spark, "daily_averages", [daily_row("2024-02-01", 20.0)])
    readings_df = create_df(spark, "measurements", [reading("2024-04-02", 10.0)])
    assert forecast_days(daily_df).first().forecast == 20
    assert exceedance_chances(daily_df).first().probability == 0.5
    assert estimate_pm25(readings_df).first().estimate == pytest.approx(6)


def test_models_fit_short_and_long_histories(spark):
    def create_alternating_df(num_days):
        rows = [
            daily_row(str(parse_date("2023-12-31") - timedelta(n)), 10.0 + n % 2 * 30)
            for n in range(num_days)
        ]
        return create_df(spark, "daily_averages", rows)

    for daily_df in map(create_alternating_df, (8, 30, 31)):
        assert forecast_days(daily_df).first().forecast == pytest.approx(40, rel=0.02)
        assert exceedance_chances(daily_df).first().probability > 0.9


def test_diurnal_profiles_are_normalized_hourly_means(spark, medium_dir):
    reference_sql = f"""
        WITH {KEPT}, hours AS (
            SELECT station_id, hour(measure_date) AS hour, avg(value) AS mean FROM kept
            WHERE parameter = 'pm10' AND unit IN {MICROGRAM_UNITS} GROUP BY ALL HAVING count(*) >= 7
        )
        SELECT station_id, list(mean / level ORDER BY hour) AS profile
        FROM (SELECT *, avg(mean) OVER (PARTITION BY station_id) AS level FROM hours)
        WHERE level > 0 GROUP BY ALL HAVING count(*) = 24
    """
    profiles_df = build_diurnal_profiles(read_table(spark, medium_dir, "measurements"))
    assert_same_rows(profiles_df, run_sql(reference_sql, medium_dir))


def compute_kmeans_inertia(profiles, seed):
    centroids = np.random.default_rng(seed).choice(profiles, 4, replace=False)
    for _ in range(30):
        labels = ((profiles[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.stack(
            [profiles[labels == label].mean(axis=0) for label in set(labels)]
        )
    return ((profiles[:, None] - centroids) ** 2).sum(axis=2).min(axis=1).sum()


def test_clustering_has_low_inertia_and_is_deterministic(spark, medium_dir):
    clustered_df = models.station_profile_clusters(spark, medium_dir)
    stations_pdf = to_pandas(clustered_df)
    profiles = np.stack(stations_pdf.profile)
    labels = stations_pdf.cluster.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.stack([profiles[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    inertia = ((profiles - centroids[labels]) ** 2).sum()
    assert inertia <= 0.6 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert inertia <= 1.02 * min(
        compute_kmeans_inertia(profiles, seed) for seed in range(100)
    )
    assert_same_rows(
        cluster_profiles(clustered_df.drop("cluster").repartition(5)), clustered_df
    )


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark):
    rows = [("1", [1.0, 1.0]), ("2", [1.0, 1.0]), ("3", [0.0, 2.0])]
    clustered_df = cluster_profiles(
        create_df(spark, "station_id string, profile array<double>", rows)
    )
    first, second, third = (
        row.cluster for row in clustered_df.orderBy("station_id").collect()
    )
    assert first == second != third
