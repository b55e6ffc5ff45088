"""Feed monitoring: run metrics, corrections, delays, skipped readings and invalid values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from smogmill.functions.instants import (
    SECONDS_PER_DAY,
    epoch_hour,
    history_start,
    hour_start,
    seconds_between,
    utc_day,
)
from smogmill.operators.keyed import join_on_keys
from smogmill.operators.ordering import with_preceding_aggregates
from smogmill.operators.quantiles import compute_medians, value_counts
from smogmill.operators.sizing import materialize_lookup
from smogmill.plans.ingest.checkpoints import with_start_timestamp
from smogmill.plans.ingest.feed import (
    VALID,
    validate_records,
    get_timestamped_records,
    get_latest_versions,
    read_feed_table,
    filter_valid_records,
)
from smogmill.plans.stations.lists import get_listed_stations
from smogmill.session import materialize
from smogmill.sources.schemas import READING_KEY
from smogmill.sources.tables import read_table


def compute_hourly_run_metrics(feed: DataFrame) -> DataFrame:
    """Count rows and distinct, rejected, new and repeated records per arrival hour."""
    arrival_hour = epoch_hour(col("fetched_at"))
    is_invalid = col("status") != VALID
    validated = materialize(
        validate_records(feed).select(
            "record_id",
            *READING_KEY,
            arrival_hour.alias("hour"),
            is_invalid.alias("bad"),
        )
    )
    delivery_counts = (
        validated.groupBy("hour", "station_id", "record_id", "bad")
        .agg(count("*").alias("copies"))
        .groupBy("hour")
        .agg(
            F.sum("copies").alias("delivered"),
            count("*").alias("records"),
            count_distinct("station_id").alias("stations"),
            count_if("bad").alias("rejected"),
        )
    )
    new_reading_counts = (
        validated.filter(~col("bad"))
        .groupBy(*READING_KEY)
        .agg(min_by("hour", "record_id").alias("hour"))
        .groupBy("hour")
        .agg(count("*").alias("new_readings"))
    )
    return (
        delivery_counts.join(new_reading_counts, "hour", "left")
        .fillna({"new_readings": 0})
        .withColumns(
            {
                "hour": hour_start(col("hour")),
                "seen_again": col("records") - col("rejected") - col("new_readings"),
            }
        )
        .withColumnRenamed("hour", "run_hour")
    )


def find_corrections(feed: DataFrame) -> DataFrame:
    """Return each version of a reading whose value differs from the previous version."""
    records = materialize(filter_valid_records(validate_records(feed)).drop("unit"))
    # Corrections are rare, so sort only the versions of readings whose value changed.
    corrected_keys = (
        records.groupBy(*READING_KEY)
        .agg((F.min("value") != F.max("value")).alias("differs"))
        .filter("differs")
    )
    versions = with_preceding_aggregates(
        join_on_keys(
            records, materialize_lookup(corrected_keys), READING_KEY, "left_semi"
        ).distinct(),
        READING_KEY,
        ["record_id"],
        earlier=(F.sum, lit(1)),
        previous=(F.max, struct("record_id", "value", "fetched_at")),
    )
    return versions.filter(col("previous.value") != col("value")).select(
        "record_id",
        *READING_KEY,
        (col("earlier") + 1).cast("int").alias("version"),
        col("previous.value").alias("old_value"),
        col("value").alias("new_value"),
        seconds_between(col("previous.fetched_at"), col("fetched_at")).alias(
            "seconds_later"
        ),
    )


def compute_arrival_delays(feed: DataFrame) -> DataFrame:
    """Compute each station's arrival delays and count the records behind its watermark."""
    records = materialize(get_timestamped_records(feed).drop("record_id"))
    fetch_key = ["station_id", "fetched_at"]
    watermarks = with_preceding_aggregates(
        records.groupBy(*fetch_key).agg(F.max("measure_date").alias("newest")),
        ["station_id"],
        ["fetched_at"],
        block=utc_day(col("fetched_at")),
        mark=(F.max, col("newest")),
    )
    delay = seconds_between(col("measure_date"), col("fetched_at"))
    totals = (
        records.join(watermarks, fetch_key)
        .groupBy("station_id")
        .agg(
            count("*").alias("records"),
            count_if(delay > SECONDS_PER_DAY).alias("over_a_day"),
            count_if(col("measure_date") < col("mark")).alias("behind_mark"),
            F.max(delay).alias("max_delay"),
        )
    )
    medians = compute_medians(
        value_counts(records, ["station_id"], delay), ["station_id"], "median_delay"
    )
    return totals.join(medians, "station_id").select(
        "station_id",
        "records",
        "over_a_day",
        "behind_mark",
        "median_delay",
        "max_delay",
    )


def count_skipped_readings(
    feed: DataFrame,
    stations: DataFrame,
    watermarks: DataFrame,
    stored_readings: DataFrame,
) -> DataFrame:
    """Count the valid readings that an ingest silently skips, per station and ``reason``.

    ``missing`` counts those absent from ``stored_readings``, and ``differing`` those stored with a
    different value. The rest are redelivered duplicates.
    """
    timestamp = col("measure_date")
    stored_row = col("stored")
    reason = (
        when(col("start").isNull(), "unlisted")
        .when(timestamp >= col("start"), None)
        .when(timestamp < history_start(), "before_history")
        .otherwise("before_mark")
    )
    skipped = materialize(
        get_latest_versions(
            filter_valid_records(validate_records(feed))
            .join(with_start_timestamp(stations, watermarks), "station_id", "left")
            .select(*READING_KEY, "record_id", "value", reason.alias("reason"))
            .filter(col("reason").isNotNull())
        )
    )
    skipped_keys = materialize_lookup(skipped.select(*READING_KEY))
    stored_matches = join_on_keys(
        stored_readings, skipped_keys, READING_KEY, "left_semi"
    ).select(*READING_KEY, struct("value").alias("stored"))
    value_differs = stored_row.isNotNull() & ~stored_row["value"].eqNullSafe(
        col("value")
    )
    return (
        join_on_keys(skipped, stored_matches, READING_KEY, "left")
        .groupBy("station_id", "reason")
        .agg(
            count("*").alias("readings"),
            count_if(stored_row.isNull()).alias("missing"),
            count_if(value_differs).alias("differing"),
            F.min(timestamp).alias("first_instant"),
            F.max(timestamp).alias("last_instant"),
        )
    )


def count_raw_values(feed: DataFrame) -> DataFrame:
    """Count occurrences and distinct stations for each parameter and raw value string."""
    raw_values = feed.select(
        col("parameter.name").alias("parameter"), "value", "station_id"
    )
    counts = materialize(
        raw_values.groupBy("parameter", "value").agg(
            count("*").alias("occurrences"),
            count_distinct("station_id").alias("stations"),
        )
    )
    totals = materialize_lookup(
        counts.groupBy("parameter").agg(F.sum("occurrences").alias("total"))
    )
    return (
        join_on_keys(counts, totals, ["parameter"])
        .withColumn("share", col("occurrences") / col("total"))
        .drop("total")
    )


def ingest_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingest dashboard metrics for each arrival hour.

    ``delivered`` counts rows and ``records`` distinct ids. Each record is ``rejected``, the first
    for its reading (``new_readings``), or ``seen_again``.
    """
    return compute_hourly_run_metrics(read_feed_table(spark, data_dir))


def feed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail of values overwritten by later records.

    Returns one row per valid record whose value differs from the previous record for the same
    station, parameter and timestamp, with its ``version`` number and the time between the two.
    """
    return find_corrections(read_feed_table(spark, data_dir))


def feed_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's late-arriving data, which a checkpointed ingest can miss.

    Returns one row per station, with its median and maximum delay in seconds. ``behind_mark``
    counts records older than one the station delivered in an earlier fetch.
    """
    return compute_arrival_delays(read_feed_table(spark, data_dir))


def feed_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's raw value strings to expose sentinels such as -999.

    Returns one row per parameter and raw value, with its row and station counts and its ``share``
    of the parameter's rows.
    """
    return count_raw_values(read_table(spark, data_dir, "feed_records"))


def ingest_skipped_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the valid readings that the hourly ingest skips without recording a reject.

    Returns one row per station and reason: ``unlisted``, ``before_history`` or ``before_mark``.
    Readings counted as ``missing`` or ``differing`` are never written to the warehouse.
    """
    return count_skipped_readings(
        read_feed_table(spark, data_dir),
        get_listed_stations(read_table(spark, data_dir, "station_lines")),
        read_table(spark, data_dir, "station_checkpoints"),
        read_table(spark, data_dir, "measurements"),
    )
