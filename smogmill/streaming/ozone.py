"""Streaming alerts for eight-hour ozone averages above the guideline level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    date_add,
    explode,
    pmod,
    window,
)

from smogmill.functions.instants import epoch_hour, hour_start, utc_day
from smogmill.functions.pollutants import (
    GUIDELINE_LEVELS,
    OZONE_MIN_HOURS,
    OZONE_WINDOW_HOURS,
)
from smogmill.session import materialize
from smogmill.sources.keyed_table import TableLayout
from smogmill.sources.schemas import DOUBLE, TIMESTAMP, LONG, STRING, struct_type
from smogmill.sources.warehouse import Warehouse
from smogmill.streaming.runner import (
    CONCENTRATIONS,
    stream_feed_table,
    run_batches,
    get_on_time_concentrations,
)

ALERTS = TableLayout(
    struct_type(
        station_id=STRING,
        span_start=TIMESTAMP,
        span_end=TIMESTAMP,
        records=LONG,
        mean_value=DOUBLE,
    ),
    key=("station_id", "span_start"),
    time_column="span_start",
)


def run_ozone_alerts(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Maintain one alert per sliding window above the guideline level and return the alerts table.

    Each batch's records are stored, and all windows starting on the affected days are recomputed.
    An alert therefore appears immediately, is never duplicated, and is retracted if later records
    lower the average enough.
    """
    records_table = warehouse.table("ozone_records", CONCENTRATIONS)
    alerts_table = warehouse.table("ozone_alerts", ALERTS)

    def process_batch(batch: DataFrame) -> None:
        incoming = get_on_time_concentrations(batch, "o3")
        event_time = col("measure_date")
        records_table.insert_missing(incoming)
        earliest_window_start = hour_start(
            epoch_hour(event_time) - (OZONE_WINDOW_HOURS - 1)
        )
        start_days = explode(array(utc_day(earliest_window_start), utc_day(event_time)))
        affected_days = materialize(
            incoming.select("station_id", start_days.alias("day")).distinct()
        )
        days_to_read = affected_days.withColumn(
            "day", explode(array("day", date_add("day", 1)))
        )
        alert_windows = (
            _find_alert_windows(records_table.read_days(days_to_read))
            .withColumn("day", utc_day(col("span_start")))
            .join(affected_days, ["station_id", "day"], "left_semi")
        )
        alerts_table.replace_days(alert_windows, affected_days)

    run_batches(warehouse, "ozone_alerts", feed, process_batch)
    return alerts_table.read()


def _find_alert_windows(records: DataFrame) -> DataFrame:
    hour = hour_start(epoch_hour(col("measure_date"))).alias("hour")
    hourly_totals = records.groupBy("station_id", hour).agg(
        F.sum("value").alias("total"), count("*").alias("records")
    )
    hour_bit = F.pow(2, pmod(epoch_hour(col("hour")), OZONE_WINDOW_HOURS)).cast("int")
    return (
        hourly_totals.groupBy(
            "station_id", window("hour", f"{OZONE_WINDOW_HOURS} hours", "1 hour")
        )
        .agg(
            F.sum("records").alias("records"),
            (F.sum("total") / F.sum("records")).alias("mean_value"),
            bit_count(bit_or(hour_bit)).alias("hours"),
        )
        .filter(
            (col("hours") >= OZONE_MIN_HOURS)
            & (col("mean_value") > GUIDELINE_LEVELS["o3"])
        )
        .withColumns({"span_start": col("window.start"), "span_end": col("window.end")})
    )


def stream_ozone_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert as soon as the eight-hour ozone average exceeds the guideline level.

    Returns one row per station and window. Windows start on the hour and require records in at
    least six distinct hours. Late and out-of-range records are excluded.
    """
    warehouse = Warehouse.for_one_run(spark, "stream")
    return run_ozone_alerts(warehouse, stream_feed_table(spark, data_dir))
