"""Tests for station discovery, lists, name history and settings."""

import csv
import logging
from pathlib import Path

import pytest

from smogmill.errors import DataValidationError
from smogmill.plans import stations
from smogmill.plans.stations import sql
from smogmill.plans.stations.discovery import run_discovery
from smogmill.plans.stations.history import get_latest_readings
from smogmill.plans.stations.lists import (
    parse_csv_lines,
    parse_station_lines,
    read_published_stations,
)
from smogmill.plans.stations.settings import (
    LAYER_PATTERNS,
    merge_group_limits,
    merge_settings,
)
from smogmill.session import session_defaults
from tests.interruptions import stopped_at_write
from tests.support import (
    as_tuples,
    assert_matches_sql,
    assert_same_rows,
    parametrize_queries,
    create_df,
    fetch_sql_rows,
)


@parametrize_queries(
    {
        stations.latest_readings: sql.LATEST_READINGS,
        stations.locality_limits_merge: sql.LOCALITY_LIMITS_MERGE,
        stations.station_history_read: sql.STATION_HISTORY_READ,
        stations.settings_merge: sql.SETTINGS_MERGE,
        stations.station_discovery: sql.STATION_DISCOVERY,
        stations.station_id_sets: sql.STATION_ID_SETS,
        stations.station_list_parse: sql.STATION_LIST_PARSE,
        stations.station_name_history: sql.STATION_NAME_HISTORY,
    }
)
def test_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(spark, data_dir, query, sql)


def test_csv_parsing_matches_stdlib(spark, data_dir):
    expected = []
    for row in fetch_sql_rows("FROM station_lines WHERE list_name = 'main'", data_dir):
        if line := row["line"].removeprefix("\N{BYTE ORDER MARK}").rstrip("\r\n"):
            try:
                (fields,) = csv.reader(
                    [line], delimiter=";", skipinitialspace=True, strict=True
                )
            except csv.Error:
                fields = None
            expected.append(
                {"line_id": row["line_id"], "fields": fields, "malformed": not fields}
            )
    assert_same_rows(stations.station_csv_parse(spark, data_dir), expected)


def run_discovery_with_names(warehouse, *names, locality="Żory"):
    base_record = {"crawl": 1, "country_id": 77, "locality": "Żory"}
    records = [
        base_record | {"id": station_id, "name": name}
        for station_id, name in enumerate(names)
    ]
    run_discovery(
        warehouse,
        create_df(warehouse.spark, "location_records", records),
        create_df(warehouse.spark, "wanted_localities", [(locality,)]),
    )


def read_published_lines(warehouse):
    files = Path(warehouse.station_list.latest()).glob("*.csv")
    return sorted(
        line for file in files for line in file.read_text("utf-8").splitlines()
    )


def test_station_list_uses_minimal_quoting(warehouse):
    run_discovery_with_names(warehouse, "Żory, ul. Długa", "a;b", 'the "mast"', None)
    assert read_published_lines(warehouse) == [
        "0;Żory, ul. Długa",
        '1;"a;b"',
        '2;"the ""mast"""',
        "3;",
    ]


def test_station_list_round_trip_preserves_names(warehouse):
    names = ['"a";b', " padded ", "two\nlines", "back\\slash", "#1", None]
    run_discovery_with_names(warehouse, *names)
    published_rows = as_tuples(read_published_stations(warehouse), "station_id", "name")
    assert [name for _, name in published_rows] == names


def test_station_list_is_replaced_only_on_success(warehouse):
    run_discovery_with_names(warehouse, "first")
    with stopped_at_write(1):
        run_discovery_with_names(warehouse, "second")
    assert read_published_lines(warehouse) == ["0;first"]
    run_discovery_with_names(warehouse, "third", locality="ŻORY")
    assert read_published_lines(warehouse) == []


def test_strict_parsing_raises_on_wrong_field_count(spark):
    lines_df = create_df(
        spark,
        "station_lines",
        [(1, "short", "7"), (2, "main", "7;a"), (3, "main", "8")],
    )
    assert parse_station_lines(lines_df.filter("line_id < 3"), strict=True).count() == 2
    with pytest.raises(DataValidationError, match="'line_id': 3"):
        parse_station_lines(lines_df, strict=True)


def test_csv_parsing_supports_field_names_and_strict_quote_validation(spark):
    lines_df = create_df(
        spark, "station_lines", [(1, "main", '7,"a,b"'), (2, "main", '8,"open')]
    )
    parsed_df = parse_csv_lines(lines_df, delimiter=",", field_names=["id", "name"])
    assert as_tuples(parsed_df, "line_id", "id", "name") == [
        (1, "7", "a,b"),
        (2, None, None),
    ]
    with pytest.raises(DataValidationError, match="'line_id': 2"):
        parse_csv_lines(lines_df, delimiter=",", strict=True)


def test_merge_settings_raises_or_warns_on_override(spark, caplog):
    layers = [
        ("1", f"limits_{value}", None, [{"key": "max", "value": value}])
        for value in "ab"
    ]
    settings_df = create_df(spark, "station_settings", layers)
    with pytest.raises(DataValidationError, match="overrides"):
        merge_settings(settings_df, LAYER_PATTERNS, on_override="error")
    with caplog.at_level(logging.WARNING):
        merged_df = merge_settings(settings_df, LAYER_PATTERNS, on_override="warn")
    assert "in 1 merged settings" in caplog.text
    assert merged_df.first().merged_map[0].value == "b"


def test_group_limits_are_merged_onto_initial_value(spark):
    layers = [
        ("9", "limits_a", None, [("co.max.day", None), ("all.min", "0")]),
        ("10", "limits_b", None, [("co.max.day", "5"), ("dotless", "x"), None]),
        ("10", "limits_list", ["co"], None),
        ("11", "other", None, [("all.min", "7")]),
    ]
    locations = [
        {"entry_id": n, "crawl": 1, "id": n, "country_id": 77} for n in (9, 10)
    ]
    input_dfs = create_df(spark, "station_settings", layers), create_df(
        spark, "location_records", locations
    )
    options = {"group_by": ["country_id"], "initial": {"all": {"min": "0"}}}
    merged_df = merge_group_limits(*input_dfs, on_override="ignore", **options)
    assert as_tuples(merged_df, *merged_df.columns) == [
        (None, "all", "min", 1, "0", None, None, 0),
        (77, "all", "min", 1, "0", "9", "limits_a", 0),
        (77, "co", "max.day", 2, None, "9", "limits_a", 1),
    ]
    with pytest.raises(DataValidationError, match="overrides an earlier value"):
        merge_group_limits(*input_dfs, **options)
    with pytest.raises(DataValidationError, match="is no map"):
        merge_group_limits(*input_dfs, on_override="ignore", strict=True)


def count_first_sort_input_rows(executed_df):
    node = executed_df._jdf.queryExecution().executedPlan()
    row_counts = []
    while node.children().nonEmpty():
        node = node.children().head()
        if node.nodeName() == "Sort":
            row_counts = []
        elif node.metrics().contains("numOutputRows"):
            row_counts.append(node.metrics().apply("numOutputRows").value())
    return row_counts[0]


def test_get_latest_readings_avoids_sorting_full_history(spark):
    readings_df = spark.range(20_002).selectExpr(
        "IF(id < 2, 'quiet', string(id % 10)) AS station_id",
        "IF(id % 20 < 10, NULL, 'pm10') AS parameter",
        "timestamp_seconds(id DIV 20) AS measure_date",
        "id",
    )
    with session_defaults(spark, {"spark.sql.adaptive.enabled": "false"}):
        latest_df = get_latest_readings(readings_df)
        latest_ids = {
            (row.station_id, row.recency): row.id for row in latest_df.collect()
        }
    assert [latest_ids["1", n] for n in range(1, 6)] == [
        20_001,
        19_991,
        19_981,
        19_971,
        19_961,
    ]
    assert {latest_ids["quiet", 1], latest_ids["quiet", 2]} == {0, 1} and len(
        latest_ids
    ) == 52
    assert count_first_sort_input_rows(latest_df) < 500
