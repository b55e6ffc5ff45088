"""Tests for per-series and network-wide trend queries."""

import math

import numpy as np
import pytest

from smogmill.plans import trends
from smogmill.plans.trends import sql
from smogmill.plans.trends.network import estimate_active_stations, estimate_quantiles
from smogmill.sources.schemas import SERIES_KEY
from tests.support import (
    as_dicts,
    assert_matches_sql,
    assert_same_rows,
    parametrize_queries,
    group_rows,
    parse_date,
    fetch_sql_rows,
)


@parametrize_queries(
    {
        trends.cumulative_exposure: sql.CUMULATIVE_EXPOSURE,
        trends.hourly_gap_fill: sql.HOURLY_GAP_FILL,
        trends.hourly_wide_table: sql.HOURLY_WIDE_TABLE,
        trends.locality_rollup: sql.LOCALITY_ROLLUP,
        trends.pollutant_correlation: sql.POLLUTANT_CORRELATION,
        trends.weekly_hour_profile: sql.WEEKLY_HOUR_PROFILE,
        trends.worst_stations_monthly: sql.WORST_STATIONS_MONTHLY,
        trends.year_over_year_change: sql.YEAR_OVER_YEAR_CHANGE,
    }
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(spark, data_dir, query, sql)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    readings = fetch_sql_rows(
        "SELECT *, unnest([measure_date::DATE, NULL]) AS day FROM measurements"
        " WHERE value BETWEEN 0 AND 1000 ORDER BY value",
        data_dir,
    )
    groups = group_rows(readings, "parameter", "unit", "day")
    for row in as_dicts(trends.approx_value_quantiles(spark, data_dir)):
        group_readings = groups.pop((row["parameter"], row["unit"], row["day"]))
        values = [reading["value"] for reading in group_readings]
        assert row["readings"] == len(values)
        for percentile in (50, 90, 98):
            lower_index = max(math.floor((percentile - 0.5) / 100 * len(values)) - 1, 0)
            upper_index = math.floor((percentile + 0.5) / 100 * len(values))
            assert values[lower_index] <= row[f"p{percentile}"] <= values[upper_index]
    assert not groups


def test_quantiles_stay_accurate_when_input_exceeds_sketch_capacity(spark):
    uniform_df = spark.range(1_000_000).selectExpr(
        "'pm10' AS parameter",
        "'ug/m3' AS unit",
        "float(id / 1000) AS value",
        "timestamp_seconds(id) AS measure_date",
    )
    overall = estimate_quantiles(uniform_df).filter("day IS NULL").first()
    assert [overall.p50, overall.p90, overall.p98] == pytest.approx(
        [500, 900, 980], abs=5
    )


def test_active_stations_are_counted_once_per_window(spark, data_dir):
    exact_counts = fetch_sql_rows(sql.ACTIVE_STATIONS, data_dir)
    assert_same_rows(trends.approx_active_stations(spark, data_dir), exact_counts)


def test_active_station_estimates_are_within_five_percent_at_high_cardinality(spark):
    daily_df = spark.range(400_000).selectExpr(
        "string(id % 250000) AS station_id",
        "'pm10' AS parameter",
        "date_from_unix_date(int(id / 10000)) AS day",
    )
    latest = estimate_active_stations(daily_df).orderBy("day", ascending=False).first()
    assert [latest.stations_7d, latest.stations_30d] == pytest.approx(
        [70_000, 250_000], rel=0.05
    )


def test_seasonal_trend_fit_matches_numpy_least_squares(spark, data_dir):
    daily_rows = fetch_sql_rows(f"WITH {sql.SERIES_DAYS} FROM series_days", data_dir)
    columns = (*SERIES_KEY, "days", "base_level", "trend_per_year", "amplitude", "rmse")
    expected = []
    for series_key, rows in group_rows(daily_rows, *SERIES_KEY).items():
        if len(rows) >= 365:
            t = np.array(
                [(row["day"] - parse_date("2024-01-01")).days / 365.25 for row in rows]
            )
            design = np.column_stack(
                [t**0, t, np.sin(math.tau * t), np.cos(math.tau * t)]
            )
            values = [row["day_value"] for row in rows]
            (level, trend, *seasonal), (rss,), *_ = np.linalg.lstsq(
                design, values, rcond=None
            )
            fit = (
                len(rows),
                level,
                trend,
                math.hypot(*seasonal),
                math.sqrt(rss / len(rows)),
            )
            expected.append(dict(zip(columns, series_key + fit)))
    assert expected
    assert_same_rows(trends.seasonal_trend_fit(spark, data_dir), expected)
