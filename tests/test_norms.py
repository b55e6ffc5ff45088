"""Tests for comparing pollutant levels with air quality limits."""

from smogmill.plans import norms
from smogmill.plans.norms import sql
from smogmill.plans.norms.exceedance import (
    find_exceedance_episodes,
    find_dominant_pollutants,
)
from smogmill.plans.norms.running_means import (
    compute_ozone_8h_daily_max,
    compute_rolling_24h_means,
)
from tests.samples import daily_row, reading
from tests.support import (
    as_tuples,
    assert_matches_sql,
    parametrize_queries,
    create_df,
    parse_date,
)


@parametrize_queries(
    {
        norms.annual_norm_compliance: sql.ANNUAL_NORM_COMPLIANCE,
        norms.dominant_pollutant: sql.DOMINANT_POLLUTANT,
        norms.exceedance_episodes: sql.EXCEEDANCE_EPISODES,
        norms.norm_exceedance_days: sql.NORM_EXCEEDANCE_DAYS,
        norms.ozone_8h_daily_max: sql.OZONE_8H_DAILY_MAX,
        norms.rolling_24h_mean: sql.ROLLING_24H_MEAN,
    }
)
def test_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(spark, data_dir, query, sql)


def test_episode_spans_year_boundary_and_ends_when_value_equals_limit(spark):
    values = {
        "2023-12-30": 16.0,
        "2023-12-31": 20.0,
        "2024-01-01": 18.0,
        "2024-01-02": 15.0,
    }
    episodes_df = find_exceedance_episodes(
        create_df(
            spark, "daily_averages", [daily_row(*item) for item in values.items()]
        )
    )
    assert as_tuples(episodes_df, "first_day", "days", "mean_value") == [
        (parse_date("2023-12-30"), 3, 18)
    ]


def test_dominant_pollutant_ties_are_broken_by_name(spark):
    values = {"pm25": 10.0, "no2": 20.0, "o3": 100.0}
    rows = [
        daily_row("2024-01-01", value, parameter=name) for name, value in values.items()
    ]
    dominant_df = find_dominant_pollutants(create_df(spark, "daily_averages", rows))
    assert as_tuples(dominant_df, "parameter", "ratio", "pollutants_above") == [
        ("no2", 2, 2)
    ]


def test_ozone_windows_extend_into_day_without_readings(spark):
    evening_readings = [
        reading(f"2024-04-01 {hour}:30", 120.0, parameter="o3")
        for hour in range(18, 24)
    ]
    daily_max_df = compute_ozone_8h_daily_max(
        create_df(spark, "measurements", evening_readings)
    )
    assert as_tuples(daily_max_df, "day", "spans") == [
        (parse_date("2024-04-01"), 1),
        (parse_date("2024-04-02"), 2),
    ]


def test_rolling_window_excludes_readings_exactly_24h_old(spark):
    times = ("00:00:00", "23:59:59.999")
    rows = [reading(f"2024-04-0{day} {time}") for day in range(1, 9) for time in times]
    means_df = compute_rolling_24h_means(create_df(spark, "measurements", rows))
    assert [row.readings for row in means_df.orderBy("measure_date").collect()] == [
        1
    ] + [2] * 15
