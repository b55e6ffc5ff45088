"""Daily averages, updated incrementally as records and corrections arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, when

from smogmill.functions.instants import utc_day
from smogmill.plans.daily.upkeep import station_days
from smogmill.plans.ingest.feed import VALID, validate_records, split_valid_and_rejected
from smogmill.plans.series import filter_in_range_readings
from smogmill.session import materialize
from smogmill.sources.keyed_table import TableLayout
from smogmill.sources.schemas import (
    DATE,
    DOUBLE,
    FLOAT,
    TIMESTAMP,
    LONG,
    READING_KEY,
    SERIES_KEY,
    STRING,
    struct_type,
)
from smogmill.sources.warehouse import FEED_REJECTS, Warehouse
from smogmill.streaming.runner import is_late_arrival, stream_feed_table, run_batches

ON_TIME_READINGS = TableLayout(
    struct_type(
        station_id=STRING,
        parameter=STRING,
        unit=STRING,
        measure_date=TIMESTAMP,
        value=FLOAT,
        record_id=LONG,
    ),
    key=READING_KEY,
    time_column="measure_date",
    precedence=("record_id",),
)
LIVE_DAILY = TableLayout(
    struct_type(
        station_id=STRING,
        parameter=STRING,
        unit=STRING,
        day=DATE,
        avg_value=DOUBLE,
        readings=LONG,
    ),
    key=(*SERIES_KEY, "day"),
    time_column="day",
)


def run_live_daily(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Update the daily averages from on-time records and return the resulting table.

    A correction can retract a reading or change its unit, which a running sum can't undo.
    Each batch is therefore upserted by key, and the affected station-days are recomputed.
    Late and invalid records go to a rejects table with the rejection reason.
    """
    readings_table = warehouse.table("live_daily_readings", ON_TIME_READINGS)
    rejects_table = warehouse.table("live_daily_rejects", FEED_REJECTS)
    daily_table = warehouse.table("live_daily", LIVE_DAILY)
    status = col("status")
    final_status = when((status == VALID) & is_late_arrival(), "late").otherwise(status)

    def process_batch(batch: DataFrame) -> None:
        on_time, rejects = split_valid_and_rejected(
            validate_records(batch).withColumn("status", final_status)
        )
        rejects_table.upsert(rejects)
        readings_table.upsert(on_time)
        affected_days = materialize(station_days(on_time))
        averages = (
            filter_in_range_readings(readings_table.read_days(affected_days))
            .groupBy(*SERIES_KEY, utc_day(col("measure_date")).alias("day"))
            .agg(avg("value").alias("avg_value"), count("*").alias("readings"))
        )
        daily_table.replace_days(averages, affected_days)

    run_batches(warehouse, "live_daily", feed, process_batch)
    return daily_table.read()


def stream_daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily averages intraday instead of the next morning.

    Returns one row per station, parameter, unit and UTC day. Corrections replace earlier values;
    records fetched more than 24 hours after their event time are rejected.
    """
    warehouse = Warehouse.for_one_run(spark, "stream")
    return run_live_daily(warehouse, stream_feed_table(spark, data_dir))
