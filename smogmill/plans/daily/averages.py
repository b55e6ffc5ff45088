"""Daily mean aggregations over readings within the valid range."""

from __future__ import annotations

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, lower, when

from smogmill.functions.instants import local_day, local_day_hours, utc_day
from smogmill.functions.pollutants import (
    POLLUTANTS,
    MAX_VALUE_OVERRIDES,
    micrograms_factor,
)
from smogmill.functions.text import trim_whitespace
from smogmill.functions.values import MAX_VALID_VALUE, MIN_VALID_VALUE, in_range
from smogmill.operators.keyed import get_latest_per_key
from smogmill.operators.rows import (
    log_preview,
    is_preview_enabled,
    select_evaluated_once,
)
from smogmill.session import materialize
from smogmill.sources.schemas import DAILY_AVERAGES, DAILY_KEY
from smogmill.sources.tables import read_table
from smogmill.sources.warehouse import DAILY, Warehouse

LOCAL_ZONE = "Europe/Warsaw"

DAILY_BY_STATION = DAILY.extended("groups_lost", key=("station_id", "day"))


def daily_means(
    readings: DataFrame,
    zone: str = "UTC",
    low: float = MIN_VALID_VALUE,
    high: float = MAX_VALID_VALUE,
) -> DataFrame:
    """Average the values between ``low`` and ``high`` by station, name, day, unit and parameter.

    ``mean`` is a double, ``avg_value`` is the float that is stored, and ``readings`` is the row
    count. A station rename or unit change produces separate rows for the same day.
    """
    return (
        readings.filter(in_range(col("value"), low, high))
        .withColumn("day", local_day(col("measure_date"), zone))
        .groupBy(*DAILY_KEY)
        .agg(avg("value").alias("mean"), count("*").alias("readings"))
        .withColumn("avg_value", col("mean").cast("float"))
    )


def run_aggregate(warehouse: Warehouse, since: datetime.date | None = None) -> None:
    """Run the nightly aggregation, recomputing means for partitions changed since the last run.

    Each readings partition holds complete station-days, so the result matches a full recompute. The
    first run processes all data. If ``since`` is set, recompute every day from that date instead.
    """
    readings = warehouse.readings
    progress_folder = warehouse.folder("aggregated_readings")
    readings.require()
    if since is not None:
        upsert_daily_means(warehouse, daily_means(readings.read(since)))
        return
    version = readings.version()
    upsert_daily_means(
        warehouse, daily_means(readings.read_changed(progress_folder.latest_number()))
    )
    progress_folder.version(version).create()


def upsert_daily_means(warehouse: Warehouse, means: DataFrame) -> None:
    """Upsert ``means`` into the daily table and log a preview. Other rows are never deleted."""
    if is_preview_enabled():
        means = materialize(means.select(warehouse.daily.layout.schema.names))
    warehouse.daily.upsert(means)
    log_preview(means, "daily means written")


def deduplicate_station_day_means(readings: DataFrame) -> DataFrame:
    """Deduplicate daily means by station and day, counting dropped groups in ``groups_lost``.

    Keeps the group with the greatest (parameter, unit, name) so that the result is deterministic.
    """
    return get_latest_per_key(
        daily_means(readings).select(DAILY_AVERAGES.names),
        DAILY_BY_STATION.key,
        ["parameter", "unit", "name"],
        groups_lost=count("*") - 1,
    )


def compute_normalized_daily_means(
    readings: DataFrame, max_value_overrides: Mapping[str, float] = MAX_VALUE_OVERRIDES
) -> DataFrame:
    """Compute daily means in µg/m³ for regulated pollutants, normalizing their names."""
    raw_parameter = col("parameter")
    pollutant = col("pollutant")
    factor = col("factor")
    normalized_name = when(raw_parameter.isin(*POLLUTANTS), raw_parameter).otherwise(
        lower(trim_whitespace(raw_parameter))
    )
    normalized_readings = select_evaluated_once(
        readings, "*", pollutant=normalized_name
    )
    converted_value = col("value").cast("double") * factor
    limits = (
        when(pollutant == name, limit) for name, limit in max_value_overrides.items()
    )
    return (
        select_evaluated_once(
            normalized_readings, "*", factor=micrograms_factor(pollutant, col("unit"))
        )
        .filter(pollutant.isin(*POLLUTANTS))
        .filter(in_range(converted_value, high=coalesce(*limits, lit(MAX_VALID_VALUE))))
        .groupBy(
            "station_id",
            pollutant.alias("parameter"),
            utc_day(col("measure_date")).alias("day"),
        )
        .agg(
            avg(converted_value).alias("avg_value"),
            count("*").alias("readings"),
            count_if(factor != 1).alias("converted"),
        )
    )


def daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job that writes the daily mean for every station and parameter.

    Only values from 0 to 1000 are included. Returns the written table, with one row per station,
    name, UTC day, unit and parameter.
    """
    warehouse = Warehouse.for_one_run(spark, "aggregate")
    upsert_daily_means(
        warehouse, daily_means(read_table(spark, data_dir, "measurements"))
    )
    return warehouse.daily.read()


def daily_average_station_day_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the data loss from keying daily means by station and day only.

    Writes one group per key, with the number of dropped groups in ``groups_lost``.
    """
    table = Warehouse.for_one_run(spark, "aggregate").table(
        "daily_by_station", DAILY_BY_STATION
    )
    table.upsert(
        deduplicate_station_day_means(read_table(spark, data_dir, "measurements"))
    )
    return table.read()


def daily_average_local_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means by local calendar day (Europe/Warsaw) instead of UTC day.

    Returns the daily table's columns plus the ``readings`` count and ``day_hours``, which is 23 or
    25 on DST transition days.
    """
    means = daily_means(read_table(spark, data_dir, "measurements"), zone=LOCAL_ZONE)
    hours = local_day_hours(col("day"), LOCAL_ZONE)
    return means.select(*DAILY_AVERAGES.names, "readings", hours.alias("day_hours"))


def daily_average_common_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means in µg/m³ for comparison with air quality limits.

    Returns one row per station, pollutant and UTC day. Pollutant names are normalized, ppb and ppm
    readings are ``converted``, and the maximum valid value for co is 50,000.
    """
    return compute_normalized_daily_means(read_table(spark, data_dir, "measurements"))
