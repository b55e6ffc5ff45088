"""Tests that streaming results are independent of batch boundaries, interruptions and restarts."""

import json
import os
import time

import pyarrow.parquet as pq
import pytest

from smogmill import streaming
from smogmill.plans.ingest.incremental import run_ingest
from smogmill.plans.ingest.load import run_load
from smogmill.plans.ingest.pages import run_backfill
from smogmill.plans.stations.lists import get_listed_stations
from smogmill.sources.landing import stream_feed
from smogmill.sources.schemas import FEED_RECORDS
from smogmill.sources.tables import read_table, get_table_path
from smogmill.streaming import sql
from smogmill.streaming.daily import run_live_daily
from smogmill.streaming.dust_pairs import run_dust_pairs
from smogmill.streaming.ingest import run_latest_state, run_stream_ingest
from smogmill.streaming.ozone import run_ozone_alerts
from smogmill.streaming.uptime import run_uptime_sessions
from tests.interruptions import stopped_at_write
from tests.samples import make_feed_record, make_payload, reading, stations
from tests.support import (
    create_arrow_table,
    as_tuples,
    assert_matches_sql,
    assert_same_rows,
    at,
    parametrize_queries,
    create_df,
    run_sql,
    read_saved_watermarks,
)


class LandingZone:
    """A landing directory for feed files, streamed in order with one file per micro-batch."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.clock = int(time.time())
        folder.mkdir()

    def deliver(self, *batches):
        for records in batches:
            self.clock += 1
            path = self.folder / f"{self.clock}.parquet"
            pq.write_table(create_arrow_table(FEED_RECORDS, records), path)
            os.utime(path, (self.clock, self.clock))
        return stream_feed(self.spark, str(self.folder), "parquet", files_per_batch=1)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


@parametrize_queries(
    {
        streaming.stream_daily_average: sql.STREAM_DAILY_AVERAGE,
        streaming.stream_ingest: sql.STREAM_INGEST,
        streaming.stream_latest_state: sql.STREAM_LATEST_STATE,
        streaming.stream_ozone_alerts: sql.STREAM_OZONE_ALERTS,
        streaming.stream_pm_pairs: sql.STREAM_PM_PAIRS,
        streaming.stream_uptime_sessions: sql.STREAM_UPTIME_SESSIONS,
    }
)
def test_matches_reference_sql(spark, small_dir, query, sql):
    assert_matches_sql(spark, small_dir, query, sql)


@parametrize_queries(
    {
        run_live_daily: sql.STREAM_DAILY_AVERAGE,
        run_stream_ingest: sql.STREAM_INGEST,
        run_latest_state: sql.STREAM_LATEST_STATE,
        run_ozone_alerts: sql.STREAM_OZONE_ALERTS,
        run_dust_pairs: sql.STREAM_PM_PAIRS,
        run_uptime_sessions: sql.STREAM_UPTIME_SESSIONS,
    }
)
def test_results_are_independent_of_file_order_and_restarts(
    spark, warehouse, landing, odd_dir, query, sql
):
    records = pq.read_table(get_table_path(odd_dir, "feed_records")).to_pylist()
    stations_df = get_listed_stations(read_table(spark, odd_dir, "station_lines"))
    extra_args = [stations_df] if query is run_stream_ingest else []
    chunk_size = len(records) // 3
    oldest = records[:chunk_size]
    middle = records[chunk_size : 2 * chunk_size]
    newest = records[2 * chunk_size :]
    query(warehouse, landing.deliver(newest + middle[::2]), *extra_args)
    feed_df = landing.deliver(middle + oldest[::2], oldest + newest)
    assert_same_rows(query(warehouse, feed_df, *extra_args), run_sql(sql, odd_dir))


@pytest.mark.parametrize(
    "order", ["load page ingest stream", "stream ingest page load"]
)
def test_writers_do_not_regress_readings_or_watermarks(
    spark, warehouse, landing, order
):
    timestamp = "2024-04-08T10:00:00Z"
    readings_df = create_df(spark, "measurements", [reading("2024-04-08 10:00", 1.0)])
    watermarks_df = create_df(
        spark, "station_checkpoints", [("1", "2024-04-08T08:00:00Z")]
    )
    pages_df = create_df(
        spark,
        "feed_pages",
        [(9, "1", 1, 1, at("2024-04-09"), json.dumps([make_payload(timestamp, 2)]))],
    )
    feed_df = create_df(spark, "feed_records", [make_feed_record(1, timestamp, "3")])
    correction = make_feed_record(2, timestamp, "4")
    writers = {
        "load": lambda: run_load(warehouse, readings=readings_df, marks=watermarks_df),
        "page": lambda: run_backfill(warehouse, pages_df),
        "ingest": lambda: run_ingest(warehouse, feed_df, stations(spark)),
        "stream": lambda: run_stream_ingest(
            warehouse, landing.deliver([correction]), stations(spark)
        ),
    }
    max_priority = 0
    for name in [*order.split(), "ingest", "page", "load"]:
        writers[name]()
        max_priority = max(max_priority, list(writers).index(name) + 1)
        assert as_tuples(warehouse.readings.read(), "value") == [(max_priority,)]
        assert max_priority == 1 or read_saved_watermarks(warehouse) == {"1": timestamp}


def test_replayed_or_older_batch_does_not_regress_readings_or_watermarks(
    spark, warehouse, landing
):
    first_ts = "2024-04-08T09:00:00Z"
    second_ts = "2024-04-08T10:00:00Z"
    newer_batch = [
        make_feed_record(5, first_ts, "5"),
        make_feed_record(6, second_ts, "6"),
    ]
    older_batch = [make_feed_record(1, first_ts, "1"), make_feed_record(2, "soon", "2")]
    with stopped_at_write(3):
        run_stream_ingest(warehouse, landing.deliver(newer_batch), stations(spark))
    readings_df = run_stream_ingest(
        warehouse, landing.deliver(older_batch), stations(spark)
    )
    assert as_tuples(readings_df, "record_id", "value") == [(5, 5), (6, 6)]
    assert as_tuples(warehouse.feed_rejects.read(), "record_id", "status") == [
        (2, "bad_date")
    ]
    assert read_saved_watermarks(warehouse) == {"1": "2024-04-08T10:00:00Z"}


def test_daily_mean_excludes_late_record_and_is_retracted_by_correction(
    warehouse, landing
):
    def run_and_collect_means(*records):
        return as_tuples(
            run_live_daily(warehouse, landing.deliver(records)), "avg_value"
        )

    timestamp = "2024-04-08T09:00:00Z"
    late_record = make_feed_record(3, timestamp, "7", fetched="2024-04-09 09:00:01")
    assert run_and_collect_means(make_feed_record(1, timestamp, "5"), late_record) == [
        (5,)
    ]
    assert run_and_collect_means(make_feed_record(2, timestamp, "-999")) == []


def test_ozone_alert_is_retracted_when_later_records_lower_mean(warehouse, landing):
    def make_ozone_record(record_id, hour, value):
        return make_feed_record(
            record_id, f"2024-04-08T0{hour}:00:00Z", value, parameter="o3"
        )

    high_ozone_records = [make_ozone_record(hour, hour, "101") for hour in range(6)]
    window_starts = as_tuples(
        run_ozone_alerts(warehouse, landing.deliver(high_ozone_records)), "span_start"
    )
    assert window_starts == [
        (at("2024-04-07 22:00"),),
        (at("2024-04-07 23:00"),),
        (at("2024-04-08"),),
    ]
    assert run_ozone_alerts(
        warehouse, landing.deliver([make_ozone_record(9, 5, "0")])
    ).isEmpty()


def test_open_and_closed_sessions_split_on_gaps_over_150_minutes(warehouse, landing):
    fetch_times = [
        "01 00:00:00",
        "01 02:30:00",
        "01 05:00:01",
        "05 00:00:00",
        "05 01:00:00",
    ]
    records = [
        make_feed_record(n, "", "", fetched=f"2024-04-{time}")
        for n, time in enumerate(fetch_times)
    ]
    run_uptime_sessions(warehouse, landing.deliver(records[:1], records[1:4]))
    sessions_df = run_uptime_sessions(warehouse, landing.deliver(records[4:]))
    assert as_tuples(sessions_df, "first_fetch", "records") == [
        (at("2024-04-01 00:00:00"), 2),
        (at("2024-04-01 05:00:01"), 1),
        (at("2024-04-05 00:00:00"), 2),
    ]
