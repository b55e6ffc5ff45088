"""Streaming jobs that ingest into the readings table and track the latest reading per series."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogmill.operators.keyed import get_latest_per_key
from smogmill.plans.ingest.feed import validate_records, filter_valid_records
from smogmill.plans.ingest.incremental import run_ingest
from smogmill.plans.stations.lists import get_listed_stations
from smogmill.session import materialize
from smogmill.sources.keyed_table import TableLayout
from smogmill.sources.schemas import FLOAT, TIMESTAMP, LONG, STRING, struct_type
from smogmill.sources.tables import read_table
from smogmill.sources.warehouse import Warehouse
from smogmill.streaming.runner import stream_feed_table, run_batches

LATEST_STATE = TableLayout(
    struct_type(
        station_id=STRING,
        parameter=STRING,
        record_id=LONG,
        measure_date=TIMESTAMP,
        value=FLOAT,
        unit=STRING,
        last_fetched_at=TIMESTAMP,
    ),
    key=("station_id", "parameter"),
)


def run_stream_ingest(
    warehouse: Warehouse, feed: DataFrame, stations: DataFrame
) -> DataFrame:
    """Upsert the listed stations' records, including late arrivals, and return the readings table.

    State is kept in the table itself. The highest ``record_id`` takes precedence and high-water
    marks only advance, so writes are idempotent and independent of batch order.
    """
    process_batch = partial(run_ingest, warehouse, stations=stations, from_marks=False)
    run_batches(warehouse, "ingest", feed, process_batch)
    return warehouse.readings.read().drop("page_id")


def run_latest_state(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Maintain the latest reading per station and parameter, using the table itself as state."""
    state_table = warehouse.table("latest_state", LATEST_STATE)

    def get_latest_records(records: DataFrame) -> DataFrame:
        order_cols = ["measure_date", "record_id"]
        last_fetch = F.max("fetched_at")
        latest = get_latest_per_key(
            records, LATEST_STATE.key, order_cols, last_fetched_at=last_fetch
        )
        return latest.drop("fetched_at")

    def process_batch(batch: DataFrame) -> None:
        incoming = materialize(
            get_latest_records(filter_valid_records(validate_records(batch)))
        )
        combined = incoming.unionByName(state_table.read_keys(incoming))
        state_table.upsert(
            get_latest_records(
                combined.withColumnRenamed("last_fetched_at", "fetched_at")
            )
        )

    run_batches(warehouse, "latest_state", feed, process_batch)
    return state_table.read()


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed as a stream, with no cutoff for late-arriving records.

    Returns the readings table: the record with the highest ``record_id`` for each listed station,
    parameter and event time from 2016 on.
    """
    return run_stream_ingest(
        Warehouse.for_one_run(spark, "stream"),
        stream_feed_table(spark, data_dir),
        get_listed_stations(read_table(spark, data_dir, "station_lines")),
    )


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current value for each station and parameter.

    The record with the latest event time is kept, so an out-of-order record never replaces it.
    ``last_fetched_at`` is the latest fetch time of any valid record for that key.
    """
    warehouse = Warehouse.for_one_run(spark, "stream")
    return run_latest_state(warehouse, stream_feed_table(spark, data_dir))
