"""Initial load of a warehouse from existing tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from smogmill.functions.instants import utc_day
from smogmill.plans.ingest.checkpoints import merge_checkpoint
from smogmill.session import run_concurrently
from smogmill.sources.keyed_table import KeyedTable
from smogmill.sources.tables import read_table
from smogmill.sources.warehouse import Warehouse


def run_load(
    warehouse: Warehouse,
    readings: DataFrame | None = None,
    daily: DataFrame | None = None,
    marks: DataFrame | None = None,
) -> None:
    """Load the given DataFrames and create the readings and daily tables if they don't exist.

    Existing rows are preserved and the later of two watermarks is kept, so the load is idempotent
    and never reverts an ingest. A row with a null station or time fails the load and leaves its
    table unchanged.
    """

    def load_table(table: KeyedTable, df: DataFrame | None) -> None:
        if df is not None:
            table.insert_missing(df)
        table.create()

    tasks = [
        partial(load_table, warehouse.readings, readings),
        partial(load_table, warehouse.daily, daily),
    ]
    if marks is not None:
        tasks.append(partial(merge_checkpoint, warehouse, marks))
    run_concurrently(warehouse.spark, tasks)


def count_stored_rows(warehouse: Warehouse) -> DataFrame:
    """Return the row count, null count and date range per table and station."""

    def summarize_table(
        table_name: str, df: DataFrame, value_column: str, day: Column
    ) -> DataFrame:
        return df.groupBy(lit(table_name).alias("table_name"), "station_id").agg(
            count("*").alias("row_count"),
            count_if(col(value_column).isNull()).alias("null_values"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )

    reading_day = utc_day(col("measure_date"))
    return summarize_table(
        "measurements", warehouse.readings.read(), "value", reading_day
    ).unionByName(
        summarize_table(
            "daily_averages", warehouse.daily.read(), "avg_value", col("day")
        )
    )


def create_and_load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load existing readings and daily means into a new warehouse and return reconciliation counts.

    Returns one row per table and station, computed from the written files, with its row count,
    null count and first and last day.
    """
    warehouse = Warehouse.for_one_run(spark, "load")
    run_load(
        warehouse,
        readings=read_table(spark, data_dir, "measurements"),
        daily=read_table(spark, data_dir, "daily_averages"),
    )
    return count_stored_rows(warehouse)
