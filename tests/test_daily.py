"""Tests for daily aggregation and the scheduled daily cycle."""

import pytest

from smogmill.errors import SettingsError
from smogmill.plans import daily
from smogmill.plans.daily import averages, sql
from smogmill.plans.daily.averages import daily_means, run_aggregate
from smogmill.plans.daily.cycle import run_cycle, run_setup
from smogmill.plans.daily.upkeep import (
    filter_to_station_days,
    refresh_touched_days,
    run_refresh,
)
from smogmill.plans.ingest.incremental import run_ingest
from smogmill.plans.ingest.load import run_load
from smogmill.plans.report.series import DropFolder
from smogmill.sources.tables import read_table
from smogmill.sources.warehouse import Warehouse
from tests.interruptions import stopped_at_write
from tests.samples import daily_row, make_feed_record, reading, stations
from tests.support import (
    as_tuples,
    assert_matches_sql,
    assert_same_rows,
    parametrize_queries,
    create_df,
    parse_date,
    get_physical_plan,
    run_sql,
)


@parametrize_queries(
    {
        daily.daily_average: sql.DAILY_AVERAGE,
        daily.daily_average_common_unit: sql.DAILY_AVERAGE_COMMON_UNIT,
        daily.daily_average_local_day: sql.DAILY_AVERAGE_LOCAL_DAY,
        daily.daily_average_station_day_key: sql.DAILY_AVERAGE_STATION_DAY_KEY,
        daily.daily_average_touched_days: sql.DAILY_AVERAGE_TOUCHED_DAYS,
        daily.daily_average_upsert: sql.DAILY_AVERAGE_UPSERT,
        daily.daily_csv_exchange: sql.DAILY_CSV_EXCHANGE,
        daily.daily_table_reconcile: sql.DAILY_TABLE_RECONCILE,
        daily.first_run_from_catalogue: sql.FIRST_RUN_FROM_CATALOGUE,
        daily.scheduled_cycle: sql.SCHEDULED_CYCLE,
    }
)
def test_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(spark, data_dir, query, sql)


def test_daily_means_pushes_down_filters_and_shuffles_once(spark, odd_dir):
    plan = get_physical_plan(daily_means(read_table(spark, odd_dir, "measurements")))
    assert "GreaterThanOrEqual(value,-0.0), LessThanOrEqual(value,1000.0)" in plan
    assert "partial_avg" in plan
    assert plan.count("hashpartitioning") == 1


@pytest.fixture
def filled(spark, warehouse):
    """Return a warehouse with readings for 2-3 April and stale daily rows for 1-3 April."""
    readings = [reading("2024-04-02 10:00", 2.0), reading("2024-04-03 10:00", 3.0)]
    stale_rows = [daily_row(f"2024-04-0{day}", 99.0) for day in (1, 2, 3)]
    tables = create_df(spark, "measurements", readings), create_df(
        spark, "daily_averages", stale_rows
    )
    run_load(warehouse, *tables)
    return warehouse


def collect_daily_means(df):
    return [(day.day, mean) for day, mean in as_tuples(df, "day", "avg_value")]


def test_aggregation_preserves_history_across_interruptions_and_reruns(filled):
    with stopped_at_write(1):
        run_aggregate(filled)
    run_aggregate(filled, since=parse_date("2024-04-03"))
    assert collect_daily_means(filled.daily.read()) == [(1, 99), (2, 99), (3, 3)]
    run_aggregate(filled)
    assert collect_daily_means(filled.daily.read()) == [(1, 99), (2, 2), (3, 3)]


def test_aggregation_raises_if_readings_table_is_missing(warehouse):
    with pytest.raises(SettingsError, match="there is no table"):
        run_aggregate(warehouse)


def test_refresh_deletes_invalidated_group_and_preserves_other_days(spark, filled):
    stored_df = filled.readings.read().drop("record_id", "page_id")
    invalidated_df = create_df(
        spark, "measurements", [reading("2024-04-02 10:00", -999.0)]
    )
    refresh_touched_days(filled.daily, stored_df, invalidated_df)
    assert collect_daily_means(filled.daily.read()) == [(1, 99), (3, 99)]


def test_ingest_hook_refreshes_affected_days(spark, filled):
    feed_df = create_df(
        spark, "feed_records", [make_feed_record(1, "2024-04-03T11:00:00Z", "5")]
    )
    run_ingest(filled, feed_df, stations(spark), before_storing=run_refresh)
    assert collect_daily_means(filled.daily.read()) == [(1, 99), (2, 99), (3, 4)]


@pytest.mark.parametrize(
    "write", [3, 4, 5], ids=["in_ingest", "in_aggregate", "in_report"]
)
def test_cycle_resumes_after_interruption(spark, filled, tmp_path, write):
    feed_df = create_df(
        spark, "feed_records", [make_feed_record(1, "2024-04-03T11:00:00Z", "5")]
    )
    drop_folder = DropFolder(spark, tmp_path / "drop")
    day = parse_date("2024-04-04")
    with stopped_at_write(write):
        run_cycle(filled, feed_df, stations(spark), drop_folder, day)
    run_cycle(filled, feed_df, stations(spark), drop_folder, day)
    assert collect_daily_means(drop_folder.read_series(day)) == [
        (1, 99),
        (2, 2),
        (3, 4),
    ]
    assert len(filled.checkpoint.versions()) == 1


def ingest_and_refresh(warehouse, *records):
    spark = warehouse.spark
    run_ingest(
        warehouse,
        create_df(spark, "feed_records", records),
        stations(spark),
        run_refresh,
    )
    return as_tuples(warehouse.daily.read(), "parameter", "unit", "avg_value")


def test_late_records_preserve_daily_rows_without_source_readings(spark, warehouse):
    history = [
        daily_row("2023-01-01", 9.0, parameter=name) for name in ("no2", "o3", "pm10")
    ]
    run_load(warehouse, daily=create_df(spark, "daily_averages", history))
    event_time = "2023-01-01T10:00:00Z"
    means = ingest_and_refresh(
        warehouse,
        make_feed_record(1, event_time, "5"),
        make_feed_record(2, event_time, "-999", "1", "o3"),
    )
    assert [(parameter, mean) for parameter, _, mean in means] == [
        ("no2", 9),
        ("o3", 9),
        ("pm10", 5),
    ]


def test_refresh_applies_unit_correction_and_ignores_stale_replay(warehouse):
    original = make_feed_record(1, "2024-04-03T11:00:00Z", "5")
    corrected = original | {
        "record_id": 2,
        "parameter": {"name": "pm10", "units": "ppb"},
    }
    ingest_and_refresh(warehouse, original)
    assert ingest_and_refresh(warehouse, corrected) == [("pm10", "ppb", 5)]
    assert ingest_and_refresh(warehouse, original) == [("pm10", "ppb", 5)]


def test_affected_days_are_pushed_down_as_separate_ranges(spark, odd_dir):
    affected_days = [
        ("1", parse_date(day)) for day in ("2000-01-01", "2024-04-01", "2024-04-02")
    ]
    days_df = create_df(spark, "station_id string, day date", affected_days)
    plan = get_physical_plan(
        filter_to_station_days(read_table(spark, odd_dir, "measurements"), days_df)
    )
    (pushed_filters,) = (
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    assert (
        pushed_filters.count("GreaterThanOrEqual(measure_date")
        == pushed_filters.count("LessThan(measure_date")
        == 2
    )


def test_second_cycle_reads_only_changed_partitions(
    spark, filled, tmp_path, monkeypatch
):
    scanned_partitions = []

    def daily_means_spy(readings_df):
        scanned_partitions.append(
            {path.split("/")[-3] for path in readings_df.inputFiles()}
        )
        return daily_means(readings_df)

    monkeypatch.setattr(averages, "daily_means", daily_means_spy)
    for day in (4, 5):
        feed_df = create_df(
            spark,
            "feed_records",
            [make_feed_record(day, f"2024-04-03T1{day}:00:00Z", str(day))],
        )
        run_cycle(
            filled,
            feed_df,
            stations(spark),
            DropFolder(spark, tmp_path),
            parse_date(f"2024-04-0{day}"),
        )
    assert scanned_partitions == [
        {"in_day=2024-04-02", "in_day=2024-04-03"},
        {"in_day=2024-04-03"},
    ]
    recomputed = collect_daily_means(daily_means(filled.readings.read()))
    assert (
        collect_daily_means(filled.daily.read())
        == [(1, 99), *recomputed]
        == [(1, 99), (2, 2), (3, 4)]
    )


@pytest.mark.parametrize("write", [6, 8], ids=["in_history", "in_feed"])
def test_setup_resumes_after_interruption(spark, odd_dir, tmp_path, write):
    warehouse = Warehouse(spark, tmp_path / "warehouse", "year", buckets=2)
    table_names = (
        "location_records",
        "wanted_localities",
        "feed_pages",
        "feed_records",
    )
    inputs = [read_table(spark, odd_dir, name) for name in table_names]
    drop_folder = DropFolder(spark, tmp_path / "drop")
    day = parse_date("2024-04-15")
    with stopped_at_write(write):
        run_setup(warehouse, *inputs, drop_folder, day)
    run_setup(warehouse, *inputs, drop_folder, day)
    expected = run_sql(sql.FIRST_RUN_FROM_CATALOGUE, odd_dir).drop_columns("readings")
    assert_same_rows(warehouse.daily.read(), expected)
    assert not drop_folder.read_series(day).isEmpty()
