"""Tests that the number of rows sorted per task stays bounded as tables grow."""

from collections import Counter
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from smogmill.operators import sizing
from smogmill.plans.ingest.incremental import run_ingest
from smogmill.plans.ingest.load import run_load
from smogmill.plans.report.series import DropFolder, run_report
from smogmill.session import session_defaults
from smogmill.sources import keyed_table
from smogmill.sources.landing import read_feed
from smogmill.sources.schemas import MEASUREMENTS
from tests.samples import daily_row, make_feed_record, reading, stations
from tests.support import as_tuples, assert_same_rows, create_df, parse_date

ROWS_PER_SORT = 10
PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
MINUTES = [
    f"2024-04-01T{hour:02d}:{minute:02d}:00"
    for hour in range(3)
    for minute in range(60)
]


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the size limits so a few hundred rows cannot be broadcast and need many tasks."""
    monkeypatch.setattr(sizing, "ROWS_PER_SORT", ROWS_PER_SORT)
    monkeypatch.setattr(keyed_table, "MOST_BROADCAST_BYTES", 0)


def test_bulk_upsert_splits_skewed_station_day_across_tasks(
    spark, warehouse, small_tasks
):
    warehouse.readings.upsert(create_df(spark, "measurements", map(reading, MINUTES)))
    updates_df = create_df(
        spark, "measurements", [reading(minute, 2.0) for minute in MINUTES]
    )
    warehouse.readings.upsert(updates_df)
    stored_df = warehouse.readings.read()
    assert_same_rows(stored_df.select(MEASUREMENTS.names), updates_df)
    assert (
        max(pq.read_metadata(file).num_rows for file in stored_df.inputFiles())
        <= ROWS_PER_SORT
    )


def test_upsert_matches_null_keys_and_duplicates_in_small_tasks(
    spark, warehouse, small_tasks
):
    null_key_rows = [
        reading(minute, parameter=None, name=None) for minute in MINUTES[:40]
    ]
    warehouse.readings.upsert(create_df(spark, "measurements", 2 * null_key_rows))
    null_value_rows = [row | {"value": None} for row in null_key_rows[1:]]
    warehouse.readings.upsert(create_df(spark, "measurements", null_value_rows))
    warehouse.readings.upsert(create_df(spark, "measurements", []))
    assert as_tuples(warehouse.readings.read(), "value") == 39 * [(None,)] + 2 * [(1,)]


def test_large_report_is_globally_sorted_across_small_partitions(
    spark, tmp_path, small_tasks
):
    rows = [
        daily_row(f"2024-04-0{day}", station_id=str(n))
        for n in range(80)
        for day in "21"
    ]
    drop_folder = DropFolder(spark, tmp_path)
    report_date = parse_date("2024-04-08")
    run_report(create_df(spark, "daily_averages", rows), drop_folder, report_date)
    files = sorted(
        Path(drop_folder.part(report_date, "series").latest()).glob("part-*")
    )
    partitions = [pq.read_table(file).to_pylist() for file in files]
    assert max(map(len, partitions)) <= 2 * ROWS_PER_SORT
    written_keys = [
        (row["station_id"], row["day"]) for partition in partitions for row in partition
    ]
    assert written_keys == as_tuples(rows, "station_id", "day")


@pytest.mark.parametrize(
    "own, expected", [({}, "8m"), ({PARTITION_SIZE_KEY: "20m"}, "20m")]
)
def test_writes_use_small_advisory_partition_size_unless_overridden(
    spark, warehouse, monkeypatch, own, expected
):
    advisory_sizes = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        original_parquet(writer, path)
        advisory_sizes.append(spark.conf.get(PARTITION_SIZE_KEY, None))

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    readings_df = create_df(spark, "measurements", [reading("2024-04-01")])
    with session_defaults(spark, own):
        run_load(
            warehouse,
            readings_df,
            create_df(spark, "daily_averages", [daily_row("2024-04-01")]),
        )
    assert advisory_sizes == [expected, expected]
    assert spark.conf.get(PARTITION_SIZE_KEY, None) is None


def test_large_feed_is_grouped_in_small_tasks(spark, warehouse, small_tasks):
    records = [
        make_feed_record(n, minute, "1", parameter=parameter)
        for n, (minute, parameter) in enumerate(
            product(MINUTES, ["pm10", "pm25", "o3"])
        )
    ]
    partition_sizes = []

    def record_partition_sizes(_, accepted_df):
        partition_sizes.extend(
            Counter(accepted_df.select(spark_partition_id()).collect()).values()
        )

    # Stop AQE from coalescing these tiny partitions; it would not coalesce those of a large feed.
    no_coalesce_conf = {
        PARTITION_SIZE_KEY: "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with session_defaults(spark, no_coalesce_conf):
        run_ingest(
            warehouse,
            create_df(spark, "feed_records", records),
            stations(spark),
            record_partition_sizes,
        )
    assert (
        sum(partition_sizes) == len(records)
        and max(partition_sizes) <= 3 * ROWS_PER_SORT
    )


def test_single_large_feed_file_is_read_in_small_tasks(
    spark, warehouse, tmp_path, small_tasks
):
    records = [make_feed_record(n, minute, "1") for n, minute in enumerate(MINUTES)]
    create_df(spark, "feed_records", records).coalesce(1).write.json(
        path := str(tmp_path / "feed")
    )
    # Set each reading's value to its input partition ID to track which task read it.
    feed_df = read_feed(spark, path).withColumn(
        "value", spark_partition_id().cast("string")
    )
    original_open_cost = spark.conf.get(OPEN_COST_KEY)
    spark.conf.set(OPEN_COST_KEY, "1")
    try:
        run_ingest(warehouse, feed_df, stations(spark))
    finally:
        spark.conf.set(OPEN_COST_KEY, original_open_cost)
    partition_sizes = Counter(as_tuples(warehouse.readings.read(), "value")).values()
    assert (
        sum(partition_sizes) == len(records)
        and max(partition_sizes) <= ROWS_PER_SORT + 1
    )


def test_ingest_deduplicates_hot_null_key_across_small_tasks(
    spark, warehouse, small_tasks
):
    versions = [
        make_feed_record(n, MINUTES[0], str(n), parameter=None) for n in range(100)
    ]
    records = 2 * [
        *versions,
        make_feed_record(100, MINUTES[0], None),
        make_feed_record(101, None, "1"),
    ]
    for batch in (records, []):
        run_ingest(warehouse, create_df(spark, "feed_records", batch), stations(spark))
    assert as_tuples(warehouse.readings.read(), "parameter", "value") == [(None, 99)]
    assert as_tuples(warehouse.feed_rejects.read(), "status") == [
        ("bad_date",),
        ("bad_value",),
    ]
