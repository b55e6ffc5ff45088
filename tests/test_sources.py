"""Tests for keyed tables, versioned folders and landing files. Malformed inputs are synthetic."""

import csv
import json
import os
import time
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from smogmill.errors import DataValidationError, SettingsError, WriteConflictError
from smogmill.plans.ingest.feed import validate_records, split_valid_and_rejected
from smogmill.session import materialize, get_shared_dir
from smogmill.sources import keyed_table, landing
from smogmill.sources.csv_files import read_csv, write_csv
from smogmill.sources.folders import Folder, VersionedFolder
from smogmill.sources.warehouse import Warehouse
from tests.interruptions import stopped_at_write
from tests.samples import daily_row, make_feed_record, reading
from tests.support import as_dicts, as_tuples, at, create_df, parse_date


def upsert(warehouse, *rows):
    warehouse.readings.upsert(create_df(warehouse.spark, "measurements", rows))


def read_stored_values(warehouse):
    return sorted(
        row.value for row in warehouse.readings.read().select("value").collect()
    )


def test_upsert_replaces_by_key_and_rewrites_only_affected_days(warehouse):
    null_key_row = reading("2024-04-02 10:00", 2.0, parameter=None)
    upsert(
        warehouse,
        reading("2024-04-01 23:59", 1.0),
        null_key_row,
        reading("2024-04-02 10:00", 3.0),
    )
    upsert(warehouse, null_key_row | {"value": 20.0}, reading("2024-04-03 00:00", 4.0))
    assert read_stored_values(warehouse) == [1, 3, 4, 20]
    superseded_path = (
        f"{warehouse.root.path}/readings/v00000001/in_day=2024-04-02/bucket=7"
    )
    assert warehouse.superseded() == [superseded_path]


def count_written_rows(warehouse):
    """Return the row count per partition directory in the latest version of the readings table."""
    files = Path(warehouse.folder("readings").latest()).glob("*/*/*.parquet")
    return {
        "/".join(file.parts[-3:-1]): pq.read_metadata(file).num_rows for file in files
    }


def test_upsert_rewrites_one_bucket_for_update_and_none_for_new_or_unchanged_rows(
    warehouse,
):
    rows = [
        reading(f"2024-04-0{day}", station_id=str(n))
        for day in "12"
        for n in range(160)
    ]
    upsert(warehouse, *rows)
    bucket = "in_day=2024-04-01/bucket=7"
    bucket_row_count = count_written_rows(warehouse)[bucket]
    upsert(warehouse, reading("2024-04-01", 2.0))
    assert (
        count_written_rows(warehouse) == {bucket: bucket_row_count}
        and bucket_row_count < 20
    )
    upsert(warehouse, reading("2024-04-01 01:00", 3.0), *rows[100:])
    assert count_written_rows(warehouse) == {bucket: 1}
    assert read_stored_values(warehouse) == [1] * 319 + [2, 3]


def test_read_station_prunes_buckets_regardless_of_configured_bucket_count(
    spark, warehouse
):
    upsert(
        warehouse,
        *(
            reading(f"2024-04-0{day}", station_id=station_id)
            for day in "123"
            for station_id in "1żc"
        ),
    )
    readings_table = Warehouse(spark, warehouse.root.path, buckets=3).readings
    all_days_df = readings_table.read_station("ż")
    one_day_df = readings_table.read_station(
        "ż", parse_date("2024-04-02"), parse_date("2024-04-02")
    )
    assert [(df.count(), len(df.inputFiles())) for df in (all_days_df, one_day_df)] == [
        (3, 3),
        (1, 1),
    ]
    assert len(readings_table.read().inputFiles()) > 3


def test_appends_are_compacted_and_reads_skip_superseded_versions(
    warehouse, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MOST_APPENDS", 1)
    for hour in range(4):
        upsert(warehouse, reading(f"2024-04-01 0{hour}:00", float(hour)))
    assert [Path(path).name for path in warehouse.superseded()] == [
        "v00000001",
        "v00000002",
    ]
    scanned_versions = {
        Path(file).parts[-4] for file in warehouse.readings.read().inputFiles()
    }
    assert scanned_versions == {"v00000003", "v00000004"} and read_stored_values(
        warehouse
    ) == [0, 1, 2, 3]


def test_read_snapshot_is_isolated_from_later_writes(warehouse):
    upsert(warehouse, reading("2024-04-01", 1.0))
    snapshot_df = warehouse.readings.read()
    upsert(warehouse, reading("2024-04-01", 2.0))
    assert snapshot_df.first().value == 1


def test_upsert_keeps_highest_record_id_regardless_of_write_order(spark, warehouse):
    upsert(warehouse, reading("2024-04-01", 0.0))
    for record_id in (5, 9, 7):
        df = create_df(spark, "measurements", [reading("2024-04-01", float(record_id))])
        warehouse.readings.upsert(df.selectExpr("*", f"{record_id} AS record_id"))
    assert as_tuples(warehouse.readings.read(), "value", "record_id") == [(9, 9)]


def test_interrupted_write_preserves_data_and_leaves_no_staging_files(warehouse):
    upsert(warehouse, reading("2024-04-01", 1.0))
    with stopped_at_write(1):
        upsert(warehouse, reading("2024-04-01", 2.0))
    assert read_stored_values(warehouse) == [1]
    assert os.listdir(f"{warehouse.root.path}/readings") == ["v00000001"]


@pytest.mark.parametrize("column", ["station_id", "measure_date"])
def test_upsert_raises_on_null_station_id_or_timestamp(warehouse, column):
    with pytest.raises(Exception, match=f"refused a row without {column}"):
        upsert(warehouse, reading("2024-04-01"), reading("2024-04-02") | {column: None})
    assert read_stored_values(warehouse) == []


def test_file_rows_are_sorted_by_station_then_descending_timestamp(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, buckets=1)
    rows = [
        reading(f"2024-04-01 0{hour}:00", station_id=station_id)
        for hour in "132"
        for station_id in "ba"
    ]
    upsert(warehouse, *rows)
    (file,) = Path(warehouse.root.path).glob("readings/*/*/*/*.parquet")
    file_rows = as_dicts(pq.read_table(file))
    actual = [(row["station_id"], row["measure_date"].hour) for row in file_rows]
    assert actual == [("a", 3), ("a", 2), ("a", 1), ("b", 3), ("b", 2), ("b", 1)]


def test_upsert_handles_min_and_max_dates(warehouse):
    for value in (1.0, 2.0):
        upsert(
            warehouse, reading("0001-01-01", value), reading("9999-12-31 23:59", value)
        )
    assert read_stored_values(warehouse) == [2, 2]


def test_read_since_prunes_earlier_month_partitions(spark, warehouse):
    days = ["2024-01-31", "2024-02-09", "2024-02-10", "2024-03-01"]
    warehouse.daily.upsert(create_df(spark, "daily_averages", map(daily_row, days)))
    recent_df = warehouse.daily.read(since=parse_date("2024-02-10"))
    assert as_tuples(recent_df, "day") == [
        (parse_date("2024-02-10"),),
        (parse_date("2024-03-01"),),
    ]
    assert len(recent_df.inputFiles()) == 2


def test_replace_days_can_empty_a_partition(spark, warehouse):
    upsert(warehouse, reading("2024-04-01", 1.0), reading("2024-04-02", 2.0))
    days_df = create_df(
        spark, "station_id string, day date", [("1", parse_date("2024-04-01"))]
    )
    warehouse.readings.replace_days(create_df(spark, "measurements", []), days_df)
    assert read_stored_values(warehouse) == [2]


def test_read_raises_on_partition_grain_mismatch(spark, warehouse):
    upsert(warehouse, reading("2024-04-01"))
    with pytest.raises(SettingsError, match="not partitioned by year"):
        Warehouse(spark, warehouse.root.path, readings_grain="year").readings.read()


def test_concurrent_publish_raises_conflict_for_slower_writer(spark, tmp_path):
    folder = VersionedFolder(spark, tmp_path)

    def write_with_concurrent_publish(staging):
        staging.write_text("note", "slow")
        folder.publish(lambda other_staging: other_staging.write_text("note", "fast"))

    with pytest.raises(WriteConflictError):
        folder.publish(write_with_concurrent_publish)
    assert Path(folder.latest(), "note").read_text() == "fast"


def test_move_raises_conflict_when_target_is_created_just_before_rename(
    spark, tmp_path
):
    staging = Folder(spark, tmp_path / "_staging")
    target = Folder(spark, tmp_path / "v00000001")
    staging.write_text("note", "slow")
    target.write_text("note", "fast")
    target.exists = lambda: False
    with pytest.raises(WriteConflictError):
        staging.move_to(target)
    assert Path(target.path, "note").read_text() == "fast"


def test_partitioned_write_starts_before_task_consumes_all_input(spark, tmp_path):
    def generate_batches_and_check_write_started(_):
        for _ in range(3):
            yield pa.record_batch(
                {"kind": ["a", "b"] * 20_000, "began": [False] * 40_000}
            )
        deadline = time.monotonic() + 30
        while not any(tmp_path.rglob("kind=b")) and time.monotonic() < deadline:
            time.sleep(0.05)
        yield pa.record_batch(
            {"kind": ["last"], "began": [any(tmp_path.rglob("kind=b"))]}
        )

    single_partition_df = spark.range(1, numPartitions=1)
    df = single_partition_df.mapInArrow(
        generate_batches_and_check_write_started, "kind string, began boolean"
    )
    written_df = VersionedFolder(spark, tmp_path).publish_rows(df, partition_by="kind")
    counts = as_tuples(
        written_df.groupBy("kind", "began").count(), "kind", "began", "count"
    )
    assert counts == [("a", False, 60_000), ("b", False, 60_000), ("last", True, 1)]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_malformed_feed_lines_are_quarantined_with_raw_text(spark, tmp_path, warehouse):
    record = make_feed_record(1, "2024-04-08T10:00:00Z", 1.5) | {
        "fetched_at": "2024-04-08T12:00:00"
    }
    lines = [json.dumps(record), "", '{"record_id": 2, "stat', '{"value": "3"}']
    (tmp_path / "feed.json").write_text("\n".join(lines))
    feed_df = landing.read_feed(spark, str(tmp_path / "feed.json"))
    assert as_tuples(feed_df.filter("record_id = 1"), "fetched_at") == [
        (at("2024-04-08 12:00"),)
    ]

    valid_df, rejected_df = split_valid_and_rejected(validate_records(feed_df))
    warehouse.feed_rejects.upsert(rejected_df)
    assert as_tuples(valid_df, "record_id", "value") == [(1, 1.5)]
    assert {row.raw.value for row in warehouse.feed_rejects.read().collect()} == set(
        lines[2:]
    )


def test_stream_feed_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        landing.stream_feed(spark, str(tmp_path / "mistyped"))


def test_read_pages_derives_keys_from_file_path(spark, tmp_path):
    for run_no, page in [(2, 1), (1, 10), (1, 9)]:
        folder = tmp_path / "station_id=007" / f"run_no={run_no}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"{page}.json").write_text("[\n]")
    pages_df = landing.read_pages(spark, str(tmp_path))
    sorted_rows = as_tuples(pages_df, "page_id", "station_id", "run_no", "page", "body")
    assert [row[1:] for row in sorted_rows] == [
        ("007", 1, 9, "[\n]"),
        ("007", 1, 10, "[\n]"),
        ("007", 2, 1, "[\n]"),
    ]


def test_read_station_lines_preserves_line_order(spark, tmp_path):
    (tmp_path / "list.csv").write_text("9;Żory\n\n# note\n1;Kraków\n", encoding="utf-8")
    lines_df = landing.read_station_lines(spark, str(tmp_path / "list.csv"))
    assert as_tuples(lines_df, "line_id", "line") == list(
        enumerate(["9;Żory", "", "# note", "1;Kraków"], start=1)
    )


@pytest.mark.parametrize("delimiter, marked", [(",", False), (";", True)])
def test_csv_round_trip_preserves_special_characters(
    spark, tmp_path, delimiter, marked
):
    values = [
        '"',
        'a"b',
        '""x',
        "a,b;c",
        " a ",
        "\t",
        "a\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "#x",
        "µ",
        "",
    ]
    rows = [(a, b) for a in values for b in values] + [
        ("first", "second"),
        (None, None),
    ]
    write_csv(
        create_df(spark, "first string, second string", rows),
        f"{tmp_path}/a b",
        delimiter,
        marked,
    )
    expected = sorted((a or "", b or "") for a, b in rows)
    assert (
        as_tuples(
            read_csv(spark, str(tmp_path), delimiter, strict=True), "first", "second"
        )
        == expected
    )

    stdlib_rows = []
    for file in tmp_path.glob("*/*.csv"):
        with file.open(encoding="utf-8", newline="") as csv_file:
            header, *records = csv.reader(csv_file, delimiter=delimiter, strict=True)
        assert header == ["\ufeff" * marked + "first", "second"]
        stdlib_rows += map(tuple, records)
    assert sorted(stdlib_rows) == expected


def test_read_csv_uses_per_file_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_bytes(b'id,"full name"\r\n1,Ann\r\n')
    (tmp_path / "two.csv").write_bytes(b"role,id\n,2\n")
    assert as_tuples(
        read_csv(spark, str(tmp_path)), "id", "full name", "role", "header"
    ) == [
        ("1", "Ann", None, ["id", "full name"]),
        ("2", None, "", ["role", "id"]),
    ]


@pytest.mark.parametrize("record", ['1,"a"b"c"', '1,"never closed'])
def test_read_csv_raises_on_malformed_quoting_only_in_strict_mode(
    spark, tmp_path, record
):
    (tmp_path / "broken.csv").write_text(f"id,name\n{record}\n")
    assert len(read_csv(spark, str(tmp_path)).collect()) == 1
    with pytest.raises(Exception, match="quote"):
        read_csv(spark, str(tmp_path), strict=True).collect()


def test_read_csv_raises_on_duplicate_column_names(spark, tmp_path):
    (tmp_path / "twice.csv").write_text("id,ID\n1,2\n")
    with pytest.raises(DataValidationError, match="repeats a name"):
        read_csv(spark, str(tmp_path))
