"""Boundary cases with hand-calculated expected results. All stations and records are synthetic."""

import json
import math
from datetime import timedelta

import pytest

from smogmill.registry import get_named_queries
from tests.odd_tables import write_tables
from tests.samples import daily_row, make_feed_record, make_payload, reading
from tests.support import MICROGRAMS, as_tuples, at, parse_date

NINE = "2024-04-08T09:00:00Z"
TEN = "2024-04-08T10:00:00Z"


@pytest.fixture
def result(spark, tmp_path):
    """Provide a query runner that returns the selected result columns as sorted tuples."""

    def run_query(query_name, columns, **tables):
        result_df = get_named_queries()[query_name](
            spark, write_tables(tmp_path, tables)
        )
        return as_tuples(result_df, *columns.split())

    return run_query


def april_first_at(time):
    return at(f"2024-04-01 {time}")


def test_gap_fill_interpolates_six_hours_across_midnight_but_not_seven(result):
    values = {
        "01 20:10": 1.0,
        "01 20:50": 3.0,
        "01 22:00": 1001.0,
        "02 03:00": 16.0,
        "02 11:00": 5.0,
    }
    readings = [reading(f"2024-04-{time}", value) for time, value in values.items()]
    expected = [
        (april_first_at("20:00") + timedelta(hours=n), 2 + 2 * n, 0 < n < 7)
        for n in range(8)
    ]
    filled = result(
        "hourly_gap_fill", "hour_start value interpolated", measurements=readings
    )
    assert filled == [*expected, (at("2024-04-02 11:00"), 5, False)]


def test_late_arrival_counts_exclude_exact_one_day_delay_and_fetch_time_ties(result):
    feed = [
        make_feed_record(1, "2024-04-08T13:00:00Z", "x"),
        make_feed_record(2, "2024-04-07T12:00:00Z", "1"),
        make_feed_record(3, "2024-04-07T12:59:59.5Z", "1", fetched="2024-04-08 13:00"),
        make_feed_record(4, "2024-04-08T13:00:00Z", "1", fetched="2024-04-08 13:00"),
        make_feed_record(5, "never", "1"),
    ]
    columns = "records over_a_day behind_mark median_delay max_delay"
    assert result("feed_late_arrivals", columns, feed_records=feed * 2) == [
        (4, 1, 1, 43200, 86400.5)
    ]


def test_correction_is_reported_only_when_stored_float_changes(result):
    raw_values = ["0", "-0.0", "n/a", "1", "1.00000001", "nan", "NaN", "2"]
    feed = [
        make_feed_record(n, TEN, value, fetched=f"2024-04-08 12:0{n}")
        for n, value in enumerate(raw_values)
    ]
    corrections = result(
        "feed_corrections", "record_id version seconds_later", feed_records=feed * 2
    )
    assert corrections == [(3, 3, 120), (5, 5, 60), (7, 7, 60)]


def test_run_ends_at_first_stop_page_and_resume_point_carries_forward(result):
    def make_page_body(day):
        return json.dumps([make_payload(f"2020-01-0{day}T00:00:00Z", 1)])

    downloads = [
        (1, 1, "[]"),
        (2, 1, make_page_body(5)),
        (2, 2, "[]"),
        (2, 2, make_page_body(9) + ',"meta":{"found":1}'),
        (2, 3, make_page_body(9)),
        (3, 50, make_page_body(2)),
        (3, 51, None),
    ]
    pages = [
        (n, "1", *key, at("2024-04-08"), body)
        for n, (*key, body) in enumerate(downloads)
    ]
    columns = "run_no stop_page outcome pages_read resume_from"
    assert result("ingest_resume_points", columns, feed_pages=pages) == [
        (1, 1, "complete", 0, at("2016-01-01")),
        (2, 2, "failed", 1, at("2020-01-05")),
        (3, None, "unfinished", 1, at("2020-01-05")),
    ]


def test_reading_counts_as_new_in_fetch_hour_of_lowest_valid_record_id(result):
    feed = [
        make_feed_record(1, TEN, "n/a", fetched="2024-04-08 12:00"),
        make_feed_record(3, TEN, "1", fetched="2024-04-08 12:59:59"),
        make_feed_record(3, TEN, "1", fetched="2024-04-08 12:59:59"),
        make_feed_record(
            2, "2024-04-08T12:00:00+02:00", "2", fetched="2024-04-08 13:00"
        ),
        make_feed_record(4, TEN, "1", station_id="2", fetched="2024-04-08 13:00"),
    ]
    columns = "run_hour delivered records stations rejected new_readings seen_again"
    assert result("ingest_run_metrics", columns, feed_records=feed) == [
        (at("2024-04-08 12:00"), 3, 2, 1, 1, 0, 1),
        (at("2024-04-08 13:00"), 2, 2, 2, 0, 2, 0),
    ]


def test_only_days_with_readings_are_reconciled(result):
    fresh = {"close": 5.0, "far": 5.0, "null": 5.0, "new": 5.0, "dropped": -1.0}
    stored = {"close": 5.0009, "far": 5.0011, "null": None, "dropped": 5.0}
    readings = [
        reading("2024-04-01 23:59", value, parameter=name)
        for name, value in fresh.items()
    ]
    daily = [
        daily_row("2024-04-01", value, parameter=name) for name, value in stored.items()
    ]
    tables = {
        "measurements": readings,
        "daily_averages": [*daily, daily_row("2024-04-02")],
    }
    assert result(
        "daily_table_reconcile", "parameter status fresh_value", **tables
    ) == [
        ("dropped", "orphan", None),
        ("far", "stale", 5),
        ("new", "missing", 5),
        ("null", "stale", 5),
    ]


def test_units_are_converted_before_range_validation(result):
    samples = [
        ("co", "mg/m³", 50.0),
        (" CO", "ug/m3", 2000.0),
        ("co ", "ppm", 44.0),
        ("o3", "ppb", 100.0),
        ("O3", "ppb", 511.0),
        ("pm10", "ppb", 1.0),
    ]
    readings = [
        reading("2024-04-01", value, parameter=name, unit=unit)
        for name, unit, value in samples
    ]
    columns = "parameter avg_value readings converted"
    means = result("daily_average_common_unit", columns, measurements=readings)
    assert means == [("co", 26000, 2, 1), ("o3", 196, 1, 1)]


def test_reverted_station_name_starts_new_validity_period(result):
    names = [
        ("01:00", "B"),
        ("02:00", None),
        ("03:00", "B"),
        ("03:00", "a"),
        ("04:00", "B"),
    ]
    readings = [
        reading(f"2024-04-01 {time}", name=name, parameter=name) for time, name in names
    ]
    periods = result(
        "station_name_history", "valid_from valid_to trail", measurements=readings
    )
    assert periods == [
        (april_first_at("01:00"), april_first_at("03:00"), "B"),
        (april_first_at("03:00"), april_first_at("04:00"), "B > a"),
        (april_first_at("04:00"), None, "B > a > B"),
    ]


def test_only_intervals_over_one_hour_count_as_gaps(result):
    times = ["01:00", "02:00", "03:00:00.001", "06:00:00.001"]
    readings = [reading(f"2024-04-01 {time}", None) for time in times]
    gaps = result("reading_gaps", "gap_start missing_hours", measurements=readings)
    assert gaps == [(april_first_at("02:00"), 1), (april_first_at("03:00:00.001"), 2)]


def test_overlapping_gaps_across_parameters_merge_into_one_refetch_range(result):
    hours = {"pm10": [1, 4, 5, 6, 7, 9], "no2": [2, 3, 6, 7]}
    readings = [
        reading(f"2024-04-01 0{h}:00", parameter=name)
        for name in hours
        for h in hours[name]
    ]
    ranges = result("refetch_ranges", "fetch_from fetch_to gaps", measurements=readings)
    assert ranges == [
        (april_first_at("01:00"), april_first_at("06:00"), 2),
        (april_first_at("07:00"), april_first_at("09:00"), 1),
    ]


def test_weekly_profile_uses_nearest_rank_percentiles_and_iso_weekdays(result):
    readings = [
        reading("2024-04-07 23:59", float(n), station_id=str(n)) for n in range(-1, 21)
    ]
    columns = "weekday hour readings stations mean_value p50 p95"
    assert result("weekly_hour_profile", columns, measurements=readings) == [
        (7, 23, 21, 21, 10, 10, 19)
    ]


def test_rollup_weights_by_station_days_and_separates_null_locations_from_totals(
    result,
):
    daily = [
        daily_row("2024-04-01", 10.0),
        daily_row("2024-04-01", 30.0, name="Renamed"),
        daily_row("2024-04-30", 40.0),
        daily_row("2024-04-02", 90.0, station_id="2"),
    ]
    location = {"crawl": 1, "id": 1, "country_id": 77}
    locations = [
        location | {"entry_id": 1, "locality": "Old"},
        location | {"entry_id": 2, "locality": "New"},
    ]
    columns = "scope country_id locality stations station_days mean_value"
    assert result(
        "locality_rollup", columns, daily_averages=daily, location_records=locations
    ) == [
        ("all", None, None, 2, 3, 50),
        ("country", None, None, 1, 1, 90),
        ("country", 77, None, 1, 2, 30),
        ("locality", None, None, 1, 1, 90),
        ("locality", 77, "New", 1, 2, 30),
    ]


def test_274_days_meet_coverage_threshold_except_in_leap_years(result):
    values_by_year = {2022: 15.0, 2023: 15.5, 2024: 99.0}
    daily = [
        daily_row(str(parse_date(f"{year}-01-01") + timedelta(n)), value)
        for year, value in values_by_year.items()
        for n in range(274)
    ]
    verdicts = result("annual_norm_compliance", "year verdict", daily_averages=daily)
    assert verdicts == [(2022, "meets"), (2023, "exceeds"), (2024, "insufficient")]


def test_unit_audit_treats_microgram_spellings_as_equivalent(result):
    units = [
        ("no2", "ppb"),
        ("no2", MICROGRAMS),
        ("pm10", MICROGRAMS),
        ("pm10", "ug/m3"),
        ("t", "c"),
    ]
    daily = [
        daily_row(f"2024-04-0{n}", parameter=p, unit=u)
        for n, (p, u) in enumerate(units, 1)
    ]
    audit = result(
        "report_unit_audit",
        "parameter unit mislabelled unlike_norm",
        daily_averages=daily,
    )
    assert audit == [("no2", "ppb", False, True), ("no2", MICROGRAMS, True, False)]


def test_reading_at_watermark_is_not_skipped(result):
    tables = {
        "feed_records": [
            make_feed_record(1, TEN, "1"),
            make_feed_record(2, NINE, "2"),
            make_feed_record(3, "2016-01-01T00:00:00Z", "3"),
            make_feed_record(4, "2015-12-31T23:59:59Z", "4"),
            make_feed_record(5, TEN, "5", station_id="9"),
        ],
        "station_lines": [(1, "main", "1;One")],
        "station_checkpoints": [("1", TEN)],
        "measurements": [reading("2024-04-08 09:00", 7.0)],
    }
    assert result(
        "ingest_skipped_readings", "reason readings missing differing", **tables
    ) == [
        ("before_history", 1, 1, 0),
        ("before_mark", 2, 1, 1),
        ("unlisted", 1, 1, 0),
    ]


def test_co_range_losses_exclude_fault_codes(result):
    values = {
        "01 01:00": 1000.0,
        "01 02:00": 9999.0,
        "02 01:00": 1000.0,
        "02 02:00": 9000.0,
    }
    readings = [
        reading(f"2024-04-{time}", value, parameter="co")
        for time, value in values.items()
    ]
    losses = result(
        "co_range_losses", "day full_mean hides_exceedance", measurements=readings
    )
    assert losses == [(parse_date("2024-04-02"), 5000, True)]


@pytest.mark.parametrize(
    "name, column",
    [
        ("daily_average", "avg_value"),
        ("outlier_audit", "min_kept"),
        ("stuck_sensor_runs", "value"),
    ],
)
def test_negative_zero_is_reported_as_zero(result, name, column):
    readings = [reading(f"2024-04-01 {hour:02d}:00", -0.0) for hour in range(24)]
    ((value,),) = result(name, column, measurements=readings)
    assert (value, math.copysign(1, value)) == (0, 1)
