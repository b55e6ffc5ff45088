"""Inventory, firmware ranking and archive backfill planning for the catalogue's sensors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    array_compact,
    asc,
    col,
    count,
    desc,
    flatten,
    greatest,
    last_day,
    least,
    lit,
    months_between,
    sequence,
    struct,
    transform,
    trunc,
    when,
)

from smogmill.functions.instants import history_start, utc_day
from smogmill.functions.lists import MERGE_MODES
from smogmill.functions.versions import version_sort_key
from smogmill.operators.keyed import merge_records
from smogmill.operators.ordering import with_row_number
from smogmill.operators.rows import explode_nested
from smogmill.plans.catalogue.crawls import get_latest_crawl, get_latest_records
from smogmill.sources.tables import read_table


def sort_sensors_by_firmware(
    catalogue: DataFrame, newest_first: bool = False
) -> DataFrame:
    """Rank the latest crawl's sensors by firmware version in ``sort_no``, using a stable sort."""
    sensors = (
        explode_nested(get_latest_crawl(catalogue), sensor=col("sensors.firmware"))
        .select("entry_id", "sensor_no", col("sensor").alias("firmware"))
        .filter(col("firmware").isNotNull())
        .withColumn("version", version_sort_key(col("firmware")))
    )
    sort_key = desc("version") if newest_first else asc("version")
    return with_row_number(
        sensors, [sort_key, "entry_id", "sensor_no"], "sort_no"
    ).drop("version")


def build_monthly_requests(catalogue: DataFrame) -> DataFrame:
    """Build one request per sensor and calendar month of its archive, numbered per location."""

    def build_sensor_requests(sensor: Column, index: Column) -> Column:
        start = greatest(sensor["first_day"], utc_day(history_start()))
        end = sensor["last_day"]
        month_count = months_between(trunc(end, "month"), trunc(start, "month")).cast(
            "int"
        )

        def build_request(month_offset: Column) -> Column:
            month = add_months(trunc(start, "month"), month_offset)
            return struct(
                (index + 1).alias("sensor_no"),
                sensor["parameter"].alias("parameter"),
                greatest(start, month).alias("from_day"),
                least(end, last_day(month)).alias("to_day"),
            )

        has_archive = sensor["first_day"].isNotNull() & (start <= end)
        return when(
            has_archive, transform(sequence(lit(0), month_count), build_request)
        )

    requests = flatten(array_compact(transform("sensors", build_sensor_requests)))
    locations = get_latest_records(catalogue, "sensors")
    return explode_nested(locations, request=requests).select(
        "id", "request_no", "request.*"
    )


def build_sensor_inventory(
    catalogue: DataFrame, list_mode: str = "replace"
) -> DataFrame:
    """Merge all ``versions`` of each sensor into one record per location and parameter."""
    versions = (
        explode_nested(catalogue, sensor=col("sensors"))
        .select(
            "id", "crawl", "entry_id", "sensor_no", "sensor.*", "coordinates", "tags"
        )
        .filter(col("parameter").isNotNull())
    )
    merged = merge_records(
        versions,
        ["id", "parameter"],
        ["crawl", "entry_id", "sensor_no"],
        recursive=True,
        list_mode=list_mode,
        versions=count("*"),
    )
    fields = [
        "versions",
        "firmware",
        "first_day",
        "last_day",
        "coordinates.*",
        "flags",
        "tags",
    ]
    return merged.select("id", "parameter", lit(list_mode).alias("mode"), *fields)


def sensor_inventory_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sensor inventory from all catalogue crawls, once per list merge mode.

    Returns one row per location, parameter and list ``mode``. Scalar and nested fields take their
    latest non-null value; ``flags`` and ``tags`` are merged according to the mode.
    """
    catalogue = read_table(spark, data_dir, "location_records")
    return reduce(
        DataFrame.union,
        (build_sensor_inventory(catalogue, mode) for mode in MERGE_MODES),
    )


def firmware_version_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sensors by firmware version, so that the most outdated are updated first.

    Returns one row per sensor in the latest crawl that has a version. Numeric components are
    compared numerically, so 1.9 precedes 1.10.
    """
    return sort_sensors_by_firmware(read_table(spark, data_dir, "location_records"))


def backfill_month_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a historical backfill as one request per sensor and month.

    Each row has the date range to request, from 2016 on, and a ``request_no`` within its location.
    """
    return build_monthly_requests(read_table(spark, data_dir, "location_records"))
