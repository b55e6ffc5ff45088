"""A streaming data quality check: PM2.5 is a subset of PM10 and can't exceed it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from smogmill.functions.instants import MICROS_PER_HOUR, micros_between
from smogmill.plans.daily.upkeep import station_days
from smogmill.sources.keyed_table import TableLayout
from smogmill.sources.schemas import (
    BOOLEAN,
    DOUBLE,
    TIMESTAMP,
    LONG,
    STRING,
    struct_type,
)
from smogmill.sources.warehouse import Warehouse
from smogmill.streaming.runner import (
    CONCENTRATIONS,
    stream_feed_table,
    run_batches,
    get_on_time_concentrations,
)

PAIRING_HOURS = 6

DUST_PAIRS = TableLayout(
    struct_type(
        pm25_record_id=LONG,
        pm10_record_id=LONG,
        station_id=STRING,
        measure_date=TIMESTAMP,
        pm25=DOUBLE,
        pm10=DOUBLE,
        implausible=BOOLEAN,
    ),
    key=("pm25_record_id", "pm10_record_id"),
    time_column="measure_date",
)


def run_dust_pairs(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Join pm25 and pm10 records on station and event time, and return the pairs table.

    Each batch joins the stored records of the affected days, so records match regardless of
    arrival order. Existing pairs are not written again.
    """
    records_table = warehouse.table("dust_records", CONCENTRATIONS)
    pairs_table = warehouse.table("dust_pairs", DUST_PAIRS)

    def process_batch(batch: DataFrame) -> None:
        incoming = get_on_time_concentrations(batch, "pm25", "pm10")
        records_table.insert_missing(incoming)
        pairs_table.insert_missing(
            _paired(records_table.read_days(station_days(incoming)))
        )

    run_batches(warehouse, "dust_pairs", feed, process_batch)
    return pairs_table.read()


def _paired(records: DataFrame) -> DataFrame:
    """Pair pm25 with pm10 using a plain join of two scans, so Spark can split skewed partitions."""

    def select_pollutant(pollutant: str) -> DataFrame:
        renames = {
            "record_id": f"{pollutant}_record_id",
            "fetched_at": f"{pollutant}_fetch",
        }
        df = records.filter(col("parameter") == pollutant).drop("parameter")
        return df.withColumnsRenamed({**renames, "value": pollutant})

    fetch_gap_micros = F.abs(micros_between(col("pm25_fetch"), col("pm10_fetch")))
    return (
        select_pollutant("pm25")
        .join(select_pollutant("pm10"), ["station_id", "measure_date"])
        .filter(fetch_gap_micros <= PAIRING_HOURS * MICROS_PER_HOUR)
        .withColumn("implausible", col("pm25") > col("pm10"))
    )


def stream_pm_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect faulty particulate matter sensors as their records arrive.

    Returns one row per pair of pm25 and pm10 records with the same station and event time, fetched
    within six hours of each other. The pair is ``implausible`` if pm25 exceeds pm10.
    """
    warehouse = Warehouse.for_one_run(spark, "stream")
    return run_dust_pairs(warehouse, stream_feed_table(spark, data_dir))
