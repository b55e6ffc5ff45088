"""Tests for upserts and reports whose key sets are too large to broadcast."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from smogmill.plans.report.series import build_report_series
from smogmill.sources import keyed_table
from smogmill.sources.warehouse import Warehouse
from tests.samples import daily_row, reading
from tests.support import as_tuples, create_df, get_physical_plan

RANKED_READINGS_SCHEMA = (
    "station_id string, name string, value float, unit string, parameter string,"
    " measure_date timestamp, record_id bigint"
)


@pytest.fixture
def in_bulk(monkeypatch):
    """Inflate size estimates so the keys of every write exceed the broadcast threshold."""
    real_estimate = keyed_table.estimated_bytes
    monkeypatch.setattr(
        keyed_table, "estimated_bytes", lambda *args: real_estimate(*args) + 2**40
    )


def test_bulk_upsert_ranks_deletes_and_skips_unchanged_partitions(
    spark, tmp_path, in_bulk
):
    warehouse = Warehouse(spark, tmp_path, buckets=1)
    null_key = reading("2024-04-01", 1.0, parameter=None)
    untouched = reading("2024-04-01", 2.0)
    latest = reading("2024-04-02", 3.0, record_id=9)
    duplicate = reading("2024-04-02 01:00", 4.0)
    deleted = reading("2024-04-03", 5.0)
    warehouse.readings.upsert(
        create_df(
            spark,
            RANKED_READINGS_SCHEMA,
            [null_key, untouched, latest, duplicate, deleted],
        )
    )
    stale = latest | {"value": 30.0, "record_id": 8}
    new = reading("2024-04-02 02:00", 6.0)
    warehouse.readings.upsert(
        create_df(
            spark,
            RANKED_READINGS_SCHEMA,
            [null_key | {"value": 10.0}, stale, duplicate, new],
        ),
        withdrawn=create_df(
            spark, RANKED_READINGS_SCHEMA, [deleted, reading("2024-04-04", 7.0)]
        ),
    )
    assert as_tuples(warehouse.readings.read(), "value") == [
        (2,),
        (3,),
        (4,),
        (6,),
        (10,),
    ]
    rewritten_partitions = [Path(path).parent.name for path in warehouse.superseded()]
    assert rewritten_partitions == ["in_day=2024-04-01", "in_day=2024-04-03"]

    warehouse.readings.insert_missing(
        create_df(spark, RANKED_READINGS_SCHEMA, [untouched | {"value": 20.0}, deleted])
    )
    assert as_tuples(warehouse.readings.read(), "value") == [
        (2,),
        (3,),
        (4,),
        (5,),
        (6,),
        (10,),
    ]


def test_bulk_upsert_writes_without_extra_shuffle(
    spark, warehouse, in_bulk, monkeypatch
):
    days = ["2024-04-01", "2024-04-02"]
    warehouse.daily.upsert(create_df(spark, "daily_averages", map(daily_row, days)))
    plans, real_parquet = [], DataFrameWriter.parquet

    def parquet_spy(writer, path):
        plans.append(get_physical_plan(writer._df))
        real_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    warehouse.daily.upsert(
        create_df(spark, "daily_averages", [daily_row(days[0], 2.0)])
    )
    assert as_tuples(warehouse.daily.read(), "avg_value") == [(1,), (2,)]
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_report_series_adds_captions_after_sorting(spark, many_partitions):
    rows = [
        daily_row(f"2024-04-0{day}", station_id=station, parameter=parameter)
        for day in "21"
        for station in "ba"
        for parameter in ("pm10", None, "co")
    ]
    series_df = build_report_series(create_df(spark, "daily_averages", rows))
    (range_exchange,) = [
        node
        for node in get_physical_plan(series_df).split("\n\n")
        if "rangepart" in node
    ]
    assert "title" not in range_exchange
    actual = [
        (row.title, row.parameter, row.day.day, row.norm_value)
        for row in series_df.collect()
    ]
    assert actual == [
        (f"One (ID: {station})", parameter, day, norm)
        for station in "ab"
        for parameter, norm in [("co", 4000), ("pm10", 15)]
        for day in (1, 2)
    ]
