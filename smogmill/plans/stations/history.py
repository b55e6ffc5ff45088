"""Per-station queries over stored readings: name history, reading history and latest readings."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    lead,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from smogmill.functions.instants import utc_day
from smogmill.operators.keyed import join_on_keys
from smogmill.operators.ordering import with_row_number
from smogmill.operators.sizing import materialize_lookup
from smogmill.operators.timeseries import find_constant_runs
from smogmill.session import materialize
from smogmill.sources.schemas import MEASUREMENTS
from smogmill.sources.tables import read_table
from smogmill.sources.warehouse import Warehouse

RESEARCH_MAST_ID = "4170"
EASTER_WEEK = [
    datetime(2024, *month_day, hour=12, tzinfo=timezone.utc)
    for month_day in ((3, 25), (4, 2))
]


def build_name_history(readings: DataFrame) -> DataFrame:
    """Build a type 2 SCD history of station names, with a cumulative name list for each period.

    Conflicting names at the same timestamp resolve to the maximum. A day with a single name is
    reduced to its first reading, so only days with multiple names are shuffled in full.
    """
    station_day_keys = ["station_id", "day"]
    named_readings = readings.filter(col("name").isNotNull()).select(
        "station_id", utc_day(col("measure_date")).alias("day"), "name", "measure_date"
    )
    first_readings = materialize(
        named_readings.groupBy(*station_day_keys, "name").agg(
            F.min("measure_date").alias("measure_date")
        )
    )
    multi_name_days = (
        first_readings.groupBy(station_day_keys).count().filter(col("count") > 1)
    )
    names_by_timestamp = (
        first_readings.unionByName(
            named_readings.join(
                materialize_lookup(multi_name_days), station_day_keys, "left_semi"
            )
        )
        .groupBy("station_id", "measure_date")
        .agg(F.max("name").alias("name"))
    )
    period_window = Window.partitionBy("station_id").orderBy("first_instant")
    return (
        find_constant_runs(names_by_timestamp, ["station_id"], "measure_date", "name")
        .select(
            "station_id",
            row_number().over(period_window).alias("period_no"),
            "name",
            col("first_instant").alias("valid_from"),
            lead("first_instant").over(period_window).alias("valid_to"),
            collect_list("name").over(period_window).alias("names_so_far"),
        )
        .withColumn("trail", array_join("names_so_far", " > "))
    )


def get_latest_readings(readings: DataFrame, limit: int = 5) -> DataFrame:
    """Return the latest ``limit`` rows per station, with a ``recency`` rank starting at 1.

    A first pass computes a cutoff timestamp, so only a few rows per station are sorted,
    regardless of the length of its history.
    """
    recency_window = Window.partitionBy("station_id").orderBy(
        desc("measure_date"), asc_nulls_last("parameter")
    )
    recent_readings = (
        join_on_keys(
            readings,
            materialize_lookup(_compute_cutoff_timestamps(readings, limit)),
            ["station_id"],
        )
        .filter(col("_cutoff").isNull() | (col("measure_date") >= col("_cutoff")))
        .drop("_cutoff")
    )
    ranked = recent_readings.withColumn("recency", row_number().over(recency_window))
    return ranked.filter(col("recency") <= limit)


def _compute_cutoff_timestamps(readings: DataFrame, min_rows: int) -> DataFrame:
    """Compute a recent cutoff per station with at least ``min_rows`` rows at or after it, or null.

    Rows are hashed into ``min_rows`` buckets. The cutoff is the earliest of the buckets' latest
    timestamps, so each bucket has a row at or after it. It is null if any bucket is empty.
    """
    bucket = pmod(xxhash64("measure_date", "parameter"), lit(max(min_rows, 1)))
    return (
        readings.groupBy("station_id", bucket)
        .agg(F.max("measure_date").alias("newest"))
        .groupBy("station_id")
        .agg(when(count("newest") >= min_rows, F.min("newest")).alias("_cutoff"))
    )


def read_station_history(
    warehouse: Warehouse,
    station_id: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read a station's readings from ``start`` (inclusive) to ``end`` (exclusive), newest first.

    Only the station's bucket in the partitions covering that range is read. ``row_no`` starts at 1.
    """
    warehouse.readings.require()
    date_bounds = (
        timestamp and timestamp.astimezone(timezone.utc).date()
        for timestamp in (start, end)
    )
    readings = warehouse.readings.read_station(station_id, *date_bounds).select(
        MEASUREMENTS.names
    )
    if start is not None:
        readings = readings.filter(col("measure_date") >= start)
    if end is not None:
        readings = readings.filter(col("measure_date") < end)
    sort_order = [desc("measure_date"), asc_nulls_last("parameter")]
    return with_row_number(readings, sort_order, "row_no").select(
        "row_no", *MEASUREMENTS.names
    )


def station_history_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all readings into a warehouse and run two queries without a full table scan.

    ``history`` returns all readings from the research mast, and ``range`` returns Easter week for
    the station with the smallest id. Rows are numbered newest first within each ``request``.
    """
    readings = read_table(spark, data_dir, "measurements")
    warehouse = Warehouse.for_one_run(spark, "history", fewest_buckets=4)
    warehouse.readings.upsert(readings)
    (min_station_id,) = readings.agg(F.min("station_id")).first()
    requests = {
        "history": [RESEARCH_MAST_ID],
        "range": [min_station_id or "", *EASTER_WEEK],
    }
    full_history, range_history = (
        read_station_history(warehouse, *request_args).select(
            lit(name).alias("request"), "*"
        )
        for name, request_args in requests.items()
    )
    return full_history.union(range_history)


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track station renames, which explain why some days have two daily rows.

    Returns one row per name period, valid until the next period starts, with the cumulative names
    both as an array and as a ``trail`` string.
    """
    return build_name_history(read_table(spark, data_dir, "measurements"))


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest stored readings for each station.

    Readings are unfiltered, and ``recency`` is 1 for the latest. Ties on timestamp are broken by
    parameter name.
    """
    return get_latest_readings(read_table(spark, data_dir, "measurements"))
