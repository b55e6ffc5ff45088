"""Hourly incremental ingestion of new feed records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from smogmill.operators.keyed import get_latest_per_key
from smogmill.operators.sizing import grouping_settings
from smogmill.plans.ingest.checkpoints import (
    advance_checkpoint,
    load_checkpoint,
    with_start_timestamp,
)
from smogmill.plans.ingest.feed import (
    validate_records,
    get_latest_versions,
    read_feed_table,
    split_valid_and_rejected,
    filter_valid_records,
)
from smogmill.plans.ingest.load import run_load
from smogmill.plans.stations.lists import get_listed_stations
from smogmill.session import session_defaults
from smogmill.sources.keyed_table import TableLayout
from smogmill.sources.schemas import (
    FLOAT,
    TIMESTAMP,
    LONG,
    MEASUREMENTS,
    STRING,
    struct_type,
)
from smogmill.sources.tables import read_table
from smogmill.sources.warehouse import Warehouse

READINGS_BY_TIMESTAMP = TableLayout(
    struct_type(
        station_id=STRING,
        measure_date=TIMESTAMP,
        record_id=LONG,
        parameter=STRING,
        unit=STRING,
        value=FLOAT,
        parameters_lost=LONG,
    ),
    key=("station_id", "measure_date"),
    time_column="measure_date",
)


def run_ingest(
    warehouse: Warehouse,
    feed: DataFrame,
    stations: DataFrame,
    before_storing: Callable[[Warehouse, DataFrame], None] | None = None,
    from_marks: bool = True,
) -> None:
    """Upsert each listed station's valid records at or after its watermark, then advance it.

    If ``from_marks`` is false, records are accepted from the start of history, however late they
    arrive. ``before_storing`` is called with the accepted readings before the readings table is
    updated. Watermarks advance last and every write is keyed, so a failed run is safe to retry.
    """
    watermarks = load_checkpoint(warehouse.spark, warehouse.checkpoint.latest())
    # Deduplication sorts the whole feed, so scale the task count with the record count.
    with session_defaults(
        feed.sparkSession, grouping_settings(feed.sparkSession, feed.count())
    ):
        latest_versions, rejects = split_valid_and_rejected(validate_records(feed))
    # Deduplicate on the full key first and join on station last, so that Spark can split a
    # skewed station's partition.
    start_timestamps = with_start_timestamp(
        stations, watermarks if from_marks else watermarks.limit(0)
    )
    listed_readings = latest_versions.join(start_timestamps, "station_id")
    accepted = listed_readings.filter(col("measure_date") >= col("start")).drop("start")
    warehouse.feed_rejects.upsert(rejects)
    if before_storing:
        before_storing(warehouse, accepted)
    warehouse.readings.upsert(accepted)
    advance_checkpoint(warehouse, watermarks, accepted)


def deduplicate_by_station_timestamp(records: DataFrame) -> DataFrame:
    """Return the latest record per station and timestamp, with a count of dropped parameters."""
    latest_versions = get_latest_versions(records)
    lost_count = count("*") - 1
    return get_latest_per_key(
        latest_versions,
        READINGS_BY_TIMESTAMP.key,
        ["record_id"],
        parameters_lost=lost_count,
    )


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job that updates the readings table from the feed.

    Loads the readings and watermarks into a new warehouse, runs :func:`run_ingest` on it and
    returns the full updated table, one row per station, parameter and timestamp.
    """
    warehouse = Warehouse.for_one_run(spark, "ingest")
    run_load(
        warehouse,
        readings=read_table(spark, data_dir, "measurements"),
        marks=read_table(spark, data_dir, "station_checkpoints"),
    )
    stations = get_listed_stations(read_table(spark, data_dir, "station_lines"))
    run_ingest(warehouse, read_feed_table(spark, data_dir), stations)
    return warehouse.readings.read().select(MEASUREMENTS.names)


def ingest_station_instant_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the data loss caused by keying readings on station and timestamp only.

    Ingests the whole feed with that key. Each row is the last record to arrive for its key, and
    ``parameters_lost`` counts the other parameters it overwrote.
    """
    warehouse = Warehouse.for_one_run(spark, "ingest")
    table = warehouse.table("readings_by_instant", READINGS_BY_TIMESTAMP)
    records = filter_valid_records(validate_records(read_feed_table(spark, data_dir)))
    table.upsert(deduplicate_by_station_timestamp(records))
    return table.read()
