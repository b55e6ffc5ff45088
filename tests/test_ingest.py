"""Tests for ingesting feed records and backfill pages. Corrupt payloads are synthetic."""

import json
from pathlib import Path

import pytest

from smogmill.errors import DataValidationError
from smogmill.plans import ingest
from smogmill.plans.ingest import sql
from smogmill.plans.ingest.checkpoints import load_checkpoint, save_checkpoint
from smogmill.plans.ingest.feed import publish_validated_feed
from smogmill.plans.ingest.incremental import run_ingest
from smogmill.plans.ingest.load import run_load, count_stored_rows
from smogmill.plans.ingest.pages import plan_pages, run_backfill
from smogmill.plans.ingest.periods import parse_measurement_periods
from smogmill.sources.tables import read_table
from tests.interruptions import stopped_at_write
from tests.samples import make_feed_record, make_payload, stations
from tests.support import (
    as_tuples,
    assert_matches_sql,
    assert_same_rows,
    at,
    parametrize_queries,
    create_df,
    run_sql,
    read_saved_watermarks,
)

FEED = [
    make_feed_record(1, "2024-04-08T09:00:00Z", "1"),
    make_feed_record(2, "2024-04-08T10:00:00.700Z", "2"),
    make_feed_record(3, "2024-04-08T11:00:00+02:00", "3"),
    make_feed_record(4, "2024-04-08T11:00:00Z", "n/a"),
    make_feed_record(5, "2024-04-08T11:00:00Z", "5", station_id="unlisted"),
    make_feed_record(6, "2000-01-01T00:00:00Z", "6", station_id="2"),
]


@parametrize_queries(
    {
        ingest.checkpoint_advance: sql.CHECKPOINT_ADVANCE,
        ingest.checkpoint_audit: sql.CHECKPOINT_AUDIT,
        ingest.checkpoint_restore: sql.CHECKPOINT_RESTORE,
        ingest.checkpoint_rewind: sql.CHECKPOINT_REWIND,
        ingest.create_and_load_tables: sql.CREATE_AND_LOAD_TABLES,
        ingest.feed_corrections: sql.FEED_CORRECTIONS,
        ingest.feed_late_arrivals: sql.FEED_LATE_ARRIVALS,
        ingest.feed_validation: sql.FEED_VALIDATION,
        ingest.feed_value_counts: sql.FEED_VALUE_COUNTS,
        ingest.incremental_ingest: sql.INCREMENTAL_INGEST,
        ingest.ingest_page_plan: sql.INGEST_PAGE_PLAN,
        ingest.ingest_resume_points: sql.INGEST_RESUME_POINTS,
        ingest.ingest_run_metrics: sql.INGEST_RUN_METRICS,
        ingest.ingest_skipped_readings: sql.INGEST_SKIPPED_READINGS,
        ingest.ingest_station_instant_key: sql.INGEST_STATION_INSTANT_KEY,
        ingest.page_backfill_ingest: sql.PAGE_BACKFILL_INGEST,
        ingest.page_json_query: sql.PAGE_JSON_QUERY,
        ingest.period_durations: sql.PERIOD_DURATIONS,
    }
)
def test_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(spark, data_dir, query, sql)


def ingest_records(warehouse, records):
    spark = warehouse.spark
    run_ingest(warehouse, create_df(spark, "feed_records", records), stations(spark))


def assert_feed_is_ingested(warehouse):
    assert as_tuples(warehouse.readings.read(), "name", "value") == [
        ("One", 2),
        ("One", 3),
    ]
    assert as_tuples(warehouse.feed_rejects.read(), "record_id", "status") == [
        (4, "bad_value")
    ]
    assert read_saved_watermarks(warehouse) == {"1": "2024-04-08T10:00:00Z"}


@pytest.mark.parametrize("write", [1, 2, 3])
def test_ingest_recovers_from_interruption_at_any_write(warehouse, write):
    with stopped_at_write(write):
        ingest_records(warehouse, FEED)
    assert warehouse.checkpoint.latest() is None
    ingest_records(warehouse, FEED)
    assert_feed_is_ingested(warehouse)


def test_incremental_run_skips_records_before_watermark(warehouse):
    ingest_records(warehouse, FEED * 2)
    ingest_records(warehouse, [*FEED, make_feed_record(7, "2024-04-08T09:59:59Z", "7")])
    assert_feed_is_ingested(warehouse)


def test_corrupt_checkpoint_logs_warning_without_failing(warehouse, caplog):
    truncated_json = '{"1": "2030-01-01T00:00:00Z", "2": "20'
    warehouse.checkpoint.publish(
        lambda staging: staging.write_text("part-0.txt", truncated_json)
    )
    ingest_records(warehouse, FEED)
    assert "1 of 1 checkpoint files are lost or corrupt" in caplog.text
    assert_feed_is_ingested(warehouse)


def test_large_checkpoint_is_split_across_files(spark, warehouse):
    watermarks_df = spark.range(45_000).selectExpr(
        "string(id) AS station_id", "'2024-01-01T00:00:00Z' AS last_date"
    )
    save_checkpoint(warehouse, watermarks_df)
    assert len(list(Path(warehouse.checkpoint.latest()).glob("part-*"))) == 3
    assert_same_rows(
        load_checkpoint(spark, warehouse.checkpoint.latest()), watermarks_df
    )


def test_load_is_idempotent(spark, warehouse, odd_dir):
    tables = [
        read_table(spark, odd_dir, name) for name in ("measurements", "daily_averages")
    ]
    run_load(warehouse, *tables)
    run_load(warehouse, *tables)
    assert_same_rows(
        count_stored_rows(warehouse), run_sql(sql.CREATE_AND_LOAD_TABLES, odd_dir)
    )


def test_rejects_are_written_to_separate_partition_with_raw_fields(spark, warehouse):
    folder = warehouse.folder("checked")
    publish_validated_feed(folder, create_df(spark, "feed_records", FEED))
    (rejected_row,) = spark.read.parquet(
        f"{folder.latest()}/status=bad_value"
    ).collect()
    assert rejected_row.raw.value == "n/a"
    assert rejected_row.raw.period.datetime_from.utc == "2024-04-08T11:00:00Z"
    assert spark.read.parquet(f"{folder.latest()}/status=valid").count() == 5


def test_backfill_stops_only_the_run_with_a_corrupt_page_and_is_idempotent(
    spark, warehouse
):
    def make_body(*values):
        return json.dumps(
            [make_payload(f"2020-01-0{day}T00:00:00Z", value) for day, value in values]
        )

    downloads = [
        ("1", 1, 1, make_body((1, 1), (2, "n/a"), (1, "1.5"))),
        ("1", 1, 2, "<html>timeout</html>"),
        ("1", 1, 3, make_body((9, 9))),
        ("1", 2, 1, make_body((2, 2))),
        ("2", 1, 50, make_body((3, 3))),
        ("2", 1, 51, make_body((9, 9))),
    ]
    rows = [
        (page_id, *page_key, at("2024-04-08"), body)
        for page_id, (*page_key, body) in enumerate(downloads)
    ]
    for _ in range(2):
        run_backfill(warehouse, create_df(spark, "feed_pages", rows), stations(spark))
        stored = as_tuples(warehouse.readings.read(), "name", "value")
        rejects = as_tuples(warehouse.page_rejects.read(), "page_id", "status")
        assert stored == [("One", 1.5), ("One", 2), ("Two", 3)]
        assert rejects == [(0, "bad_value"), (1, "broken_page")]
        assert read_saved_watermarks(warehouse) == {
            "1": "2020-01-02T00:00:00Z",
            "2": "2020-01-03T00:00:00Z",
        }


def test_backlog_over_page_limit_continues_in_next_run(spark):
    records = [
        make_feed_record(n, f"2024-04-08T0{(9 - n) // 3}:00:00Z", "1")
        for n in range(1, 8)
    ]
    feed_df = create_df(spark, "feed_records", records * 2)
    watermarks_df = create_df(spark, "station_checkpoints", [])
    pages_df = plan_pages(feed_df, watermarks_df, records_per_page=3, pages_per_run=2)
    planned = as_tuples(pages_df, "run_no", "page", "records", "last_record_id")
    assert planned == [(1, 1, 3, 5), (1, 2, 3, 2), (2, 1, 1, 3)]


def test_strict_mode_raises_on_unparseable_duration(spark, odd_dir):
    with pytest.raises(DataValidationError, match="a duration is unreadable"):
        parse_measurement_periods(
            read_table(spark, odd_dir, "feed_records"), strict=True
        )
