"""Parsing and validation of the hand-edited lists that control which stations are ingested."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, min_by, regexp_replace, size, split, when

from smogmill.errors import SettingsError
from smogmill.functions.quoted_csv import parse_csv_line
from smogmill.functions.text import trim_whitespace
from smogmill.operators.rows import raise_if_any
from smogmill.operators.sets import compare_sets
from smogmill.sources.tables import read_table
from smogmill.sources.warehouse import Warehouse

MAIN_LIST = "main"
ID_ONLY_LIST = "short"
DELIMITER = ";"

# The CSV dialect of the list that discovery publishes: names with ";" or quotes are quoted.
PUBLISHED_LIST_FORMAT = {
    "sep": DELIMITER,
    "header": False,
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def clean_station_lines(lines: DataFrame) -> DataFrame:
    """Trim lines, dropping blank lines and those that start with ``#`` before trimming."""
    line = col("line")
    return (
        lines.filter(~line.startswith("#"))
        .withColumn("line", trim_whitespace(line))
        .filter(line != "")
    )


def parse_station_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Split each line on every ``;`` to extract the id and name, treating quotes as literals.

    With ``strict``, raise an error if any line has the wrong number of fields.
    """
    fields = split("line", DELIMITER)
    expected_count = when(col("list_name") == ID_ONLY_LIST, 1).otherwise(2)
    has_expected_count = col("field_count") == expected_count
    parsed = clean_station_lines(lines).select(
        "line_id",
        "list_name",
        get(fields, 0).alias("station_id"),
        get(fields, 1).alias("name"),
        size(fields).alias("field_count"),
    )
    if strict:
        raise_if_any(
            parsed.filter(~has_expected_count),
            "a station line has the wrong number of fields",
        )
    return parsed.withColumn(
        "well_formed", has_expected_count & col("station_id").rlike(r"^[0-9]+\z")
    )


def get_listed_stations(lines: DataFrame) -> DataFrame:
    """Return ``station_id`` and ``name`` from the main list, keeping the first line per id."""
    return (
        parse_station_lines(lines.filter(col("list_name") == MAIN_LIST))
        .groupBy("station_id")
        .agg(min_by("name", "line_id").alias("name"))
    )


def read_published_stations(warehouse: Warehouse) -> DataFrame:
    """Read ``station_id`` and ``name`` from the list published by discovery, deduplicated by id."""
    path = warehouse.station_list.latest()
    if path is None:
        raise SettingsError("there is no station list; name one or run discovery first")
    reader = warehouse.spark.read.schema("station_id string, name string")
    stations = reader.options(**PUBLISHED_LIST_FORMAT).csv(path)
    return stations.groupBy("station_id").agg(F.min("name").alias("name"))


def parse_csv_lines(
    lines: DataFrame,
    delimiter: str = DELIMITER,
    field_names: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Parse each non-empty line as a quoted CSV record, stripping any leading byte-order mark.

    ``field_names`` adds a column for each of the leading fields. With ``strict``, raise an error
    if any line has malformed quoting.
    """
    fields = col("fields")
    parsed = (
        lines.withColumn("line", regexp_replace("line", r"\A\x{FEFF}|[\r\n]++\z", ""))
        .filter(col("line") != "")
        .select("line_id", parse_csv_line(col("line"), delimiter).alias("fields"))
        .withColumn("malformed", fields.isNull())
    )
    if strict:
        raise_if_any(
            parsed.filter("malformed").select("line_id"), "a line has malformed quoting"
        )
    return parsed.withColumns(
        {name: get(fields, i) for i, name in enumerate(field_names)}
    )


def station_list_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the hand-edited station lists before ingestion.

    Returns one row per non-blank, non-comment line. A line is ``well_formed`` if its id is all
    digits and it has one field in the id-only list or two in any other list.
    """
    return parse_station_lines(read_table(spark, data_dir, "station_lines"))


def station_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the main station list as CSV to detect quoting errors introduced by manual edits.

    Returns one row per non-empty line. ``fields`` is null if the line is ``malformed``.
    """
    lines = read_table(spark, data_dir, "station_lines")
    return parse_csv_lines(lines.filter(col("list_name") == MAIN_LIST))


def station_id_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the station ids in the main list, the checkpoints and the stored readings.

    Returns one row per set ``operation`` and station in its result. ``difference`` contains the
    listed stations that have neither a checkpoint nor readings.
    """
    lines = read_table(spark, data_dir, "station_lines")
    station_sets = [
        parse_station_lines(lines.filter(col("list_name") == MAIN_LIST)),
        read_table(spark, data_dir, "station_checkpoints"),
        read_table(spark, data_dir, "measurements"),
    ]
    return compare_sets(station_sets, ["station_id"])
