"""Sessionize each station's fetches into periods of continuous uptime."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag

from smogmill.functions.instants import (
    MICROS_PER_SECOND,
    epoch_hour,
    micros_between,
    utc_day,
)
from smogmill.session import materialize
from smogmill.sources.keyed_table import TableLayout
from smogmill.sources.schemas import TIMESTAMP, LONG, STRING, struct_type
from smogmill.sources.warehouse import Warehouse
from smogmill.streaming.runner import stream_feed_table, run_batches

# The session gap exceeds one hour, so fetches in the same clock hour always share a session.
OUTAGE_MINUTES = 150

FETCHES = TableLayout(
    struct_type(record_id=LONG, station_id=STRING, fetched_at=TIMESTAMP),
    key=("record_id",),
    time_column="fetched_at",
)
DAY_SESSIONS = TableLayout(
    struct_type(
        station_id=STRING, first_fetch=TIMESTAMP, last_fetch=TIMESTAMP, records=LONG
    ),
    key=("station_id", "first_fetch"),
    time_column="first_fetch",
)


def run_uptime_sessions(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Sessionize fetches on gaps longer than :data:`OUTAGE_MINUTES` and return all sessions.

    Each micro-batch is stored by record ID and the sessions of the affected days are recomputed,
    so a late file can fill an earlier gap. At the end of a run, the daily sessions (at most ten
    per station and day) are merged across day boundaries and published.
    """
    fetches_table = warehouse.table("uptime_fetches", FETCHES)
    day_sessions_table = warehouse.table("uptime_days", DAY_SESSIONS)
    fetched_at = col("fetched_at")
    day = utc_day(fetched_at).alias("day")

    def write_batch(batch_df: DataFrame) -> None:
        incoming_df = materialize(batch_df.select(FETCHES.schema.names).distinct())
        fetches_table.insert_missing(incoming_df)
        affected_days_df = materialize(incoming_df.select("station_id", day).distinct())
        hourly_df = (
            fetches_table.read_days(affected_days_df)
            .groupBy("station_id", day, epoch_hour(fetched_at).alias("hour"))
            .agg(
                F.min(fetched_at).alias("first_fetch"),
                F.max(fetched_at).alias("last_fetch"),
                count("*").alias("records"),
            )
        )
        day_sessions_table.replace_days(
            _joined(hourly_df, "station_id", "day"), affected_days_df
        )

    run_batches(warehouse, "uptime", feed, write_batch)
    return warehouse.folder("sessions").publish_rows(
        _joined(day_sessions_table.read(), "station_id")
    )


def _joined(intervals_df: DataFrame, *keys: str) -> DataFrame:
    """Merge each group's intervals into sessions split at outages. Intervals must not overlap."""
    window_spec = Window.partitionBy(*keys).orderBy("first_fetch")
    gap_micros = micros_between(lag("last_fetch").over(window_spec), col("first_fetch"))
    return (
        intervals_df.withColumn(
            "outage", gap_micros > OUTAGE_MINUTES * 60 * MICROS_PER_SECOND
        )
        .withColumn("session", count_if("outage").over(window_spec))
        .groupBy(*keys, "session")
        .agg(
            F.min("first_fetch").alias("first_fetch"),
            F.max("last_fetch").alias("last_fetch"),
            F.sum("records").alias("records"),
        )
        .drop("session")
    )


def stream_uptime_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's uptime sessions from the streaming feed.

    Returns one row per session of fetches no more than 150 minutes apart, including open
    sessions. Invalid records also count as station activity.
    """
    warehouse = Warehouse.for_one_run(spark, "stream")
    return run_uptime_sessions(warehouse, stream_feed_table(spark, data_dir))
