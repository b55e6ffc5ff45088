"""Incremental refresh of the daily table and reconciliation against its source readings."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    lit,
    posexplode,
    struct,
    unix_date,
    when,
)

from smogmill.functions.instants import build_day_range_filter, utc_day
from smogmill.functions.values import in_range
from smogmill.operators.keyed import join_on_keys
from smogmill.operators.sizing import (
    broadcast_if_small,
    estimated_bytes,
    grouping_settings,
    materialize_lookup,
)
from smogmill.plans.daily.averages import daily_means, upsert_daily_means
from smogmill.plans.ingest.feed import (
    validate_records,
    get_latest_versions,
    read_feed_table,
    filter_valid_records,
)
from smogmill.plans.stations.lists import get_listed_stations
from smogmill.session import materialize, materialize_with_metrics, session_defaults
from smogmill.sources.keyed_table import KeyedTable
from smogmill.sources.schemas import DAILY_AVERAGES, DAILY_KEY, READING_KEY
from smogmill.sources.tables import read_table
from smogmill.sources.warehouse import DAILY, READINGS, Warehouse

STALE_TOLERANCE = 0.001

_STATION_DAY_KEY = ["station_id", "day"]

# By default, Spark reshuffles if the join inputs are partitioned by only a subset of the join keys.
_CO_PARTITION_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def station_days(readings: DataFrame) -> DataFrame:
    """Return the distinct (station, UTC day) pairs in ``readings``."""
    return readings.select(
        "station_id", utc_day(col("measure_date")).alias("day")
    ).distinct()


def filter_to_station_days(readings: DataFrame, days: DataFrame) -> DataFrame:
    """Filter readings to the given (``station_id``, UTC ``day``) pairs.

    The days are pushed down to the scan as timestamp ranges. Only distinct dates are collected to
    the driver, so the list stays small.
    """
    days, (epoch_days, size_bytes) = materialize_with_metrics(
        days, collect_set(unix_date("day")), estimated_bytes(days, _STATION_DAY_KEY)
    )
    return (
        readings.filter(build_day_range_filter(col("measure_date"), epoch_days))
        .withColumn("day", utc_day(col("measure_date")))
        .join(broadcast_if_small(days, size_bytes), _STATION_DAY_KEY, "left_semi")
        .select(readings.columns)
    )


def refresh_touched_days(
    daily: KeyedTable, existing: DataFrame, incoming: DataFrame
) -> None:
    """Recompute and upsert daily means for only the station-days affected by ``incoming``.

    Incoming readings replace ``existing`` ones with the same key, unless the existing ones take
    precedence. A daily row is deleted only if it had source readings and all of them were
    invalidated or moved to another group. Historical rows whose readings no longer exist are kept.
    """
    _refresh_daily_means(
        daily, filter_to_station_days(existing, station_days(incoming)), incoming
    )


def run_refresh(warehouse: Warehouse, incoming: DataFrame) -> None:
    """Refresh daily means for readings that are about to be written.

    Like :func:`refresh_touched_days`, but reads only the affected warehouse partitions.
    """
    _refresh_daily_means(
        warehouse.daily, warehouse.readings.read_days(station_days(incoming)), incoming
    )


def _refresh_daily_means(
    daily: KeyedTable, existing: DataFrame, incoming: DataFrame
) -> None:
    """Merge incoming and existing readings and update their daily means.

    ``existing`` must contain exactly the stored readings of the affected station-days.
    """
    precedence_columns = [
        name for name in READINGS.precedence if name in existing.columns
    ]
    join_keys = [*READING_KEY, "day"]

    def pack_versions(df: DataFrame, alias: str, tiebreaker: int) -> DataFrame:
        df = existing.limit(0).unionByName(df, allowMissingColumns=True)
        version = struct(
            *precedence_columns,
            lit(tiebreaker).alias("on_a_tie"),
            "name",
            "unit",
            "value",
        )
        return _repartition_by_parameter_day(df).select(
            *join_keys, version.alias(alias)
        )

    old, new = col("old"), col("new")
    superseded_and_current = array(when(new > old, old), greatest(old, new))
    current_value = when(col("is_current") == 1, col("value"))
    # Each task sorts both its incoming readings and the existing readings they may replace.
    shuffle_settings = grouping_settings(existing.sparkSession, 2 * incoming.count())
    with session_defaults(
        existing.sparkSession, shuffle_settings | _CO_PARTITION_SETTINGS
    ):
        means = materialize(
            join_on_keys(
                pack_versions(existing, "old", 0),
                pack_versions(incoming, "new", 1),
                join_keys,
                "full",
            )
            .select(
                *join_keys,
                posexplode(superseded_and_current).alias("is_current", "version"),
            )
            .select("*", "version.*")
            .filter(in_range(col("value")))
            .groupBy(*DAILY_KEY)
            .agg(
                avg(current_value).alias("avg_value"),
                count(current_value).alias("readings"),
            )
        )
    has_readings = col("readings") > 0
    daily.upsert(means.filter(has_readings), withdrawn=means.filter(~has_readings))


def _repartition_by_parameter_day(readings: DataFrame) -> DataFrame:
    """Repartition by station, parameter and UTC day, and add the ``day`` column.

    This lets the join and the aggregation share one shuffle. The null placeholders match those
    Spark uses to partition a null-safe join; they affect only partitioning, not key equality.
    """
    day = utc_day(col("measure_date"))
    return readings.repartition(
        coalesce("station_id", lit("")),
        coalesce("parameter", lit("")),
        coalesce(day, lit(datetime.date(1970, 1, 1))),
    ).withColumn("day", day)


def merge_daily_means(warehouse: Warehouse, means: DataFrame) -> DataFrame:
    """Upsert the means; return the table with rows marked ``inserted``, ``replaced`` or ``kept``.

    Rows before the first recomputed day cannot change, so they are excluded from the joins.
    """
    means = materialize(means.select(DAILY_AVERAGES.names))
    first_day = means.agg(F.min("day")).first()[0] or datetime.date.max
    existing_keys = warehouse.daily.read(first_day).select(
        *DAILY_KEY, lit("replaced").alias("change")
    )
    upsert_daily_means(warehouse, means)
    upserted_keys = join_on_keys(
        means.select(*DAILY_KEY), existing_keys, DAILY_KEY, "left"
    )
    recent = join_on_keys(
        warehouse.daily.read(first_day),
        upserted_keys.fillna({"change": "inserted"}),
        DAILY_KEY,
        "left",
    )
    history = warehouse.daily.read().filter(col("day") < lit(first_day))
    return recent.unionByName(history, allowMissingColumns=True).fillna(
        {"change": "kept"}
    )


def find_daily_discrepancies(
    daily: DataFrame, readings: DataFrame, tolerance: float = STALE_TOLERANCE
) -> DataFrame:
    """Find ``missing``, ``stale`` or ``orphan`` daily rows for station-days that have readings."""
    value = col("value")
    fresh_value = col("fresh_value")
    # Keep groups with no in-range values for now, since their station-days must be checked too.
    recomputed_means = materialize(
        readings.withColumn("day", utc_day(col("measure_date")))
        .groupBy(*DAILY_KEY)
        .agg(avg(when(in_range(value), value)).alias("fresh_value"))
    )
    covered_days = materialize_lookup(
        recomputed_means.select(_STATION_DAY_KEY).distinct()
    )
    stored_means = daily.join(covered_days, _STATION_DAY_KEY, "left_semi").select(
        *DAILY_KEY, col("avg_value").alias("stored_value"), lit(True).alias("is_stored")
    )
    within_tolerance = F.abs(col("stored_value") - fresh_value) <= tolerance
    status = (
        when(col("is_stored").isNull(), "missing")
        .when(fresh_value.isNull(), "orphan")
        .when(~within_tolerance.eqNullSafe(True), "stale")
    )
    return (
        join_on_keys(
            stored_means,
            recomputed_means.filter(fresh_value.isNotNull()),
            DAILY_KEY,
            "full",
        )
        .select(*DAILY_KEY, status.alias("status"), "stored_value", fresh_value)
        .filter(col("status").isNotNull())
    )


def daily_average_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job on a copy of a daily table that already contains historical rows.

    Returns the full table after the upsert, with each row's ``change`` type. Nothing is deleted,
    since the source readings for old rows may no longer exist.
    """
    warehouse = Warehouse.for_one_run(spark, "aggregate")
    warehouse.daily.upsert(read_table(spark, data_dir, "daily_averages"))
    return merge_daily_means(
        warehouse, daily_means(read_table(spark, data_dir, "measurements"))
    )


def daily_average_touched_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute only the station-days with new or corrected readings in the feed.

    Returns their daily rows, each with its ``readings`` count. The rows match a full recompute,
    but only the affected days are processed.
    """
    records = filter_valid_records(validate_records(read_feed_table(spark, data_dir)))
    stations = get_listed_stations(read_table(spark, data_dir, "station_lines"))
    incoming = materialize(
        get_latest_versions(records).join(materialize_lookup(stations), "station_id")
    )
    table = Warehouse.for_one_run(spark, "refresh").table(
        "daily", DAILY.extended("readings")
    )
    refresh_touched_days(table, read_table(spark, data_dir, "measurements"), incoming)
    return table.read()


def daily_table_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored daily table against its source readings.

    Returns one row per mismatched key, with the stored and recomputed values. Days whose readings
    no longer exist are not checked.
    """
    return find_daily_discrepancies(
        read_table(spark, data_dir, "daily_averages"),
        read_table(spark, data_dir, "measurements"),
    )
