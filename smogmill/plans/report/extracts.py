"""Report extracts: the sorted export, summaries of its contents and individual series."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, sequence

from smogmill.functions.pollutants import is_micrograms
from smogmill.operators.ordering import with_row_number
from smogmill.operators.rows import log_preview
from smogmill.operators.sizing import materialize_lookup
from smogmill.plans.report.series import (
    DropFolder,
    build_line_captions,
    report_order,
    utc_today,
)
from smogmill.plans.stations.lists import ID_ONLY_LIST, clean_station_lines
from smogmill.session import materialize
from smogmill.sources.folders import VersionedFolder
from smogmill.sources.tables import read_table

log = logging.getLogger(__name__)


def publish_sorted_export(daily: DataFrame, folder: VersionedFolder) -> DataFrame:
    """Write all rows, numbered in report order, to files whose names sort in the same order."""
    export_df = with_row_number(daily, report_order(), "row_no").select(
        "row_no",
        "station_id",
        "parameter",
        col("day").cast("string").alias("day_text"),
        "name",
        "unit",
        "avg_value",
    )
    published_df = folder.publish_rows(export_df)
    log.info("exported %d rows", published_df.count())
    log_preview(export_df, "first rows of the export")
    return published_df


def build_chart_grid(daily: DataFrame) -> DataFrame:
    """Build the cross product of stations and parameters, with chart positions and point counts.

    Parameters are ordered by first appearance. The parameter numbers are exploded for each station,
    so the grid needs only equi-joins and a single table scan.
    """
    point_counts = materialize(
        daily.groupBy("station_id", "parameter").agg(count("*").alias("points"))
    )
    stations = with_row_number(
        point_counts.select("station_id").distinct(), ["station_id"], "station_no"
    )
    first_seen = (
        point_counts.dropna()
        .groupBy("parameter")
        .agg(F.min("station_id").alias("first_at"))
    )
    parameters = with_row_number(first_seen, ["first_at", "parameter"], "parameter_no")
    parameter_numbers = sequence(lit(1), lit(max(parameters.count(), 1)))
    return (
        stations.withColumn("parameter_no", explode(parameter_numbers))
        .join(materialize_lookup(parameters), "parameter_no")
        .join(point_counts, ["station_id", "parameter"], "left")
        .select(
            "station_id",
            "parameter",
            "station_no",
            "parameter_no",
            coalesce("points", lit(0)).alias("points"),
            col("points").isNotNull().alias("plotted"),
        )
    )


def find_unit_mismatches(daily: DataFrame) -> DataFrame:
    """Find chart points with a unit mismatch, grouped by line and unit.

    Points are ``mislabelled`` if the line's label shows another unit, and ``unlike_norm`` if they
    are plotted against a guideline but are not in µg/m³. All spellings of that unit are equivalent.
    """
    unit = col("unit")
    label_unit = col("label_unit")
    unit_is_micrograms = is_micrograms(unit).eqNullSafe(True)
    label_is_micrograms = is_micrograms(label_unit).eqNullSafe(True)
    return (
        daily.groupBy("station_id", "parameter", "unit")
        .agg(
            count("*").alias("points"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .join(build_line_captions(daily), ["station_id", "parameter"])
        .withColumns(
            {
                "mislabelled": ~(
                    unit.eqNullSafe(label_unit)
                    | (unit_is_micrograms & label_is_micrograms)
                ),
                "unlike_norm": col("norm_value").isNotNull() & ~unit_is_micrograms,
            }
        )
        .filter(col("mislabelled") | col("unlike_norm"))
        .drop("title", "label_unit", "norm_value", "norm_label")
    )


def get_listed_station_series(
    daily: DataFrame, id_lines: DataFrame, parameter: str
) -> DataFrame:
    """Return one parameter's daily rows for the stations in an ID-only list."""
    station_ids = (
        clean_station_lines(id_lines).select(col("line").alias("station_id")).distinct()
    )
    return (
        daily.filter(col("parameter") == parameter)
        .join(materialize_lookup(station_ids), "station_id", "left_semi")
        .select("station_id", "name", "day", "unit", "avg_value")
    )


def report_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full daily table to files sorted in report order.

    ``row_no`` starts at 1 and is ordered by station, parameter, day, name and unit. IDs sort
    lexicographically and nulls sort last.
    """
    folder = DropFolder.for_one_run(spark).part(utc_today(), "export")
    return publish_sorted_export(read_table(spark, data_dir, "daily_averages"), folder)


def report_station_parameter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which parameters are present in or missing from each station's chart.

    Returns one row per station and known parameter, numbered in chart order, with its ``points``
    count and a ``plotted`` flag.
    """
    return build_chart_grid(read_table(spark, data_dir, "daily_averages"))


def report_unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag chart lines whose label or guideline doesn't match the unit of their points.

    Returns one row per affected station, parameter and unit, with the point count and date range.
    """
    return find_unit_mismatches(read_table(spark, data_dir, "daily_averages"))


def short_list_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the daily pm25 series for a curated list of stations.

    Returns the unmodified daily rows for stations in the ID-only list. Duplicate IDs in the list
    don't produce duplicate rows.
    """
    id_lines = read_table(spark, data_dir, "station_lines").filter(
        col("list_name") == ID_ONLY_LIST
    )
    return get_listed_station_series(
        read_table(spark, data_dir, "daily_averages"), id_lines, "pm25"
    )
