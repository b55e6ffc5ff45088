"""Ingest checkpoints: per-station watermarks that determine where the next ingest starts."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lit,
    map_from_entries,
    max_by,
    pmod,
    sort_array,
    struct,
    to_json,
    unix_seconds,
    when,
    xxhash64,
)

from smogmill.functions.instants import (
    HISTORY_START,
    format_watermark,
    history_start,
    parse_watermark,
    truncate_to_seconds,
)
from smogmill.functions.json_text import parse_json_entries
from smogmill.operators.rows import explode_nested
from smogmill.operators.sizing import materialize_lookup
from smogmill.plans.ingest.feed import (
    validate_records,
    read_feed_table,
    filter_valid_records,
)
from smogmill.plans.stations.lists import get_listed_stations
from smogmill.session import materialize, materialize_with_metrics
from smogmill.sources.landing import read_checkpoint_files
from smogmill.sources.tables import read_table
from smogmill.sources.warehouse import Warehouse

WATERMARKS_PER_FILE = 20_000

log = logging.getLogger(__name__)


def start_timestamp(watermark: Column) -> Column:
    """Parse a watermark, falling back to ``HISTORY_START`` if it is null or unparseable."""
    return coalesce(parse_watermark(watermark), history_start())


def with_start_timestamp(stations: DataFrame, marks: DataFrame) -> DataFrame:
    """Add the ``start`` timestamp from which each listed station's records are ingested."""
    joined = stations.join(marks, "station_id", "left")
    start = start_timestamp(col("last_date")).alias("start")
    return materialize_lookup(joined.select(*stations.columns, start))


def filter_since_checkpoint(records: DataFrame, marks: DataFrame) -> DataFrame:
    """Keep records with a timestamp at or after their station's watermark."""
    start_timestamps = marks.select(
        "station_id", parse_watermark(col("last_date")).alias("_start")
    )
    return (
        records.join(materialize_lookup(start_timestamps), "station_id", "left")
        .filter(col("measure_date") >= coalesce("_start", history_start()))
        .drop("_start")
    )


def advance_watermarks(marks: DataFrame, readings: DataFrame) -> DataFrame:
    """Advance each watermark to the station's latest reading, never moving it backwards.

    Returns ``old_mark``, ``new_mark`` and ``advanced`` for stations with an existing or new
    watermark.
    """
    should_advance = coalesce(
        col("newest") > start_timestamp(col("last_date")), lit(False)
    )
    new_watermark = when(should_advance, format_watermark(col("newest"))).otherwise(
        col("last_date")
    )
    return (
        marks.withColumn("_stored", lit(True))
        .join(_get_latest_timestamps(readings), "station_id", "full")
        .filter(col("_stored") | should_advance)
        .select(
            "station_id",
            col("last_date").alias("old_mark"),
            new_watermark.alias("new_mark"),
            should_advance.alias("advanced"),
        )
    )


def save_checkpoint(warehouse: Warehouse, marks: DataFrame) -> None:
    """Publish JSON objects mapping station id to watermark string, in files of bounded size."""
    marks, (row_count,) = materialize_with_metrics(marks, count("*"))
    _write_watermarks(warehouse, marks, row_count)


def merge_checkpoint(warehouse: Warehouse, marks: DataFrame) -> None:
    """Merge ``marks`` into the saved checkpoint, keeping the latest watermark per station."""
    if checkpoint_path := warehouse.checkpoint.latest():
        all_watermarks = marks.unionByName(
            load_checkpoint(warehouse.spark, checkpoint_path)
        )
        valid_watermarks = all_watermarks.filter(
            parse_watermark(col("last_date")).isNotNull()
        )
        marks = valid_watermarks.groupBy("station_id").agg(
            F.max("last_date").alias("last_date")
        )
    save_checkpoint(warehouse, marks)


def load_checkpoint(spark: SparkSession, path: str | None) -> DataFrame:
    """Load the valid watermarks from ``path``. Missing or corrupt files only log a warning."""
    restored = restore_watermarks(read_checkpoint_files(spark, path))
    return materialize(restored.select("station_id", "last_date"))


def advance_checkpoint(
    warehouse: Warehouse, marks: DataFrame, readings: DataFrame
) -> DataFrame:
    """Advance and save the watermarks, returning their old and new values.

    ``readings`` must be written to storage before this is called.
    """
    updates, (row_count,) = materialize_with_metrics(
        advance_watermarks(marks, readings), count("*")
    )
    _write_watermarks(
        warehouse, updates.withColumnRenamed("new_mark", "last_date"), row_count
    )
    return updates


def restore_watermarks(files: DataFrame) -> DataFrame:
    """Return each station's latest valid watermark with its ``file_id`` and number of ``copies``.

    A file that is not a single complete JSON object is treated as empty, with no partial recovery.
    """
    parsed_files, (total_count, readable_count) = materialize_with_metrics(
        files.select("file_id", parse_json_entries(col("body")).alias("members")),
        count("*"),
        count("members"),
    )
    if total_count == 0:
        log.warning("no checkpoint found; every station starts from %s", HISTORY_START)
    elif readable_count < total_count:
        log.warning(
            "%d of %d checkpoint files are lost or corrupt",
            total_count - readable_count,
            total_count,
        )
    return (
        explode_nested(parsed_files, member=col("members"))
        .groupBy("file_id", col("member.key").alias("station_id"))
        .agg(max_by("member.value", "member_no").alias("last_date"))
        .filter(parse_watermark(col("last_date")).isNotNull())
        .groupBy("station_id")
        .agg(
            F.max(struct("last_date", "file_id")).alias("best"),
            count("*").alias("copies"),
        )
        .select("station_id", "best.*", "copies")
    )


def audit_watermarks(marks: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the drift between each watermark and the station's latest stored reading.

    A watermark ahead of the latest reading causes ingestion to skip data.
    """
    watermark = col("mark")
    latest_timestamp = col("newest")
    drift = unix_seconds(watermark) - unix_seconds(latest_timestamp)
    status = (
        when(latest_timestamp.isNull(), "no_readings")
        .when(watermark.isNull(), "no_checkpoint")
        .when(drift > 0, "ahead")
        .when(drift < 0, "behind")
        .otherwise("in_step")
    )
    return (
        marks.select("station_id", parse_watermark(col("last_date")).alias("mark"))
        .join(_get_latest_timestamps(readings), "station_id", "full")
        .withColumns({"drift_seconds": drift, "status": status})
    )


def rewind_checkpoint(
    warehouse: Warehouse,
    marks: DataFrame,
    readings: DataFrame,
    reset_empty: bool = False,
) -> DataFrame:
    """Rewind watermarks that are ahead of ``readings`` to the latest reading; return the changes.

    Ingestion never moves a watermark backwards, so lost readings would otherwise be skipped
    permanently. A station with no readings keeps its watermark unless ``reset_empty`` is set,
    which forces a full backfill of that station.
    """
    rewind_target = greatest("newest", history_start())
    is_ahead = parse_watermark(col("last_date")) > rewind_target
    if not reset_empty:
        is_ahead &= col("newest").isNotNull()
    updates = materialize(
        marks.join(_get_latest_timestamps(readings), "station_id", "left").select(
            "station_id",
            col("last_date").alias("old_mark"),
            when(is_ahead, format_watermark(rewind_target)).alias("new_mark"),
        )
    )
    final_watermark = coalesce("new_mark", "old_mark").alias("last_date")
    save_checkpoint(warehouse, updates.select("station_id", final_watermark))
    return updates.filter(col("new_mark").isNotNull())


def _write_watermarks(warehouse: Warehouse, marks: DataFrame, row_count: int) -> None:
    num_files = row_count // WATERMARKS_PER_FILE + 1
    entries = sort_array(collect_list(struct("station_id", "last_date")))
    json_bodies = marks.groupBy(pmod(xxhash64("station_id"), lit(num_files))).agg(
        to_json(map_from_entries(entries)).alias("body")
    )
    writer = json_bodies.select("body").write.option("maxRecordsPerFile", 1)
    warehouse.checkpoint.publish(lambda staging: writer.text(staging.path))


def _get_latest_timestamps(readings: DataFrame) -> DataFrame:
    return readings.groupBy("station_id").agg(
        truncate_to_seconds(F.max("measure_date")).alias("newest")
    )


def checkpoint_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance and save the checkpoint using valid feed records from the listed stations.

    Returns one row per station with an existing or new watermark. A watermark that is not
    ``advanced`` keeps its original string, even if it is unparseable.
    """
    records = filter_valid_records(validate_records(read_feed_table(spark, data_dir)))
    latest_timestamps = records.groupBy("station_id").agg(
        F.max("measure_date").alias("measure_date")
    )
    stations = get_listed_stations(read_table(spark, data_dir, "station_lines"))
    return advance_checkpoint(
        Warehouse.for_one_run(spark, "checkpoint"),
        read_table(spark, data_dir, "station_checkpoints"),
        latest_timestamps.join(stations, "station_id", "left_semi"),
    )


def checkpoint_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a lost checkpoint from its intact saved copies.

    Returns one row per station, with its latest watermark across all copies, the source file and
    the number of ``copies`` with a valid watermark for it. Unreadable files are logged and skipped.
    """
    return restore_watermarks(read_table(spark, data_dir, "checkpoint_files"))


def checkpoint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each checkpoint watermark against the stored readings.

    Returns one row per station with a watermark or readings. A watermark ``ahead`` of the latest
    reading makes the next ingest skip data; one that is ``behind`` only causes a refetch.
    """
    return audit_watermarks(
        read_table(spark, data_dir, "station_checkpoints"),
        read_table(spark, data_dir, "measurements"),
    )


def checkpoint_rewind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewind watermarks that would make the next ingest skip readings missing from storage.

    Saves the repaired checkpoint and returns one row per rewound watermark.
    """
    return rewind_checkpoint(
        Warehouse.for_one_run(spark, "checkpoint"),
        read_table(spark, data_dir, "station_checkpoints"),
        read_table(spark, data_dir, "measurements"),
    )
