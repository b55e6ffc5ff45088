"""Readers for raw landing files, whether downloaded or manually maintained.

Each returns the schema of the matching input table, so jobs can run on either source. For readers
that take a ``file_format``, ``parquet`` reads the input table directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftrightunsigned,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from smogmill.functions.json_text import parse_record
from smogmill.functions.text import trim_whitespace
from smogmill.operators.ordering import with_row_number
from smogmill.operators.rows import select_evaluated_once
from smogmill.sources import schemas
from smogmill.sources.folders import Folder
from smogmill.sources.tables import create_empty_df

FILE_FORMATS = ("json", "parquet")

_MODIFICATION_TIME_COLUMN = "_metadata.file_modification_time"


def read_feed(spark: SparkSession, path: str, file_format: str = "json") -> DataFrame:
    """Read feed records from JSON Lines files.

    A line that is malformed or lacks its ID, station or fetch time becomes a record with no
    measurement timestamp and the raw line in ``value``. Normal validation then rejects it.
    """
    return _load_feed_records(spark.read, path, file_format)


def stream_feed(
    spark: SparkSession,
    path: str,
    file_format: str = "json",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the same records as :func:`read_feed`, processing files in arrival order."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"there is no feed at {path}")
    reader = spark.readStream
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a single-file path, but accepts a glob that matches it.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return _load_feed_records(reader, f"{parent}{slash}{{{name}}}", file_format)


def read_pages(spark: SparkSession, path: str, file_format: str = "json") -> DataFrame:
    """Read raw history responses, each saved as ``station_id=S/run_no=R/PAGE.json``."""
    if file_format == "parquet":
        return spark.read.schema(schemas.FEED_PAGES).parquet(path)
    reader = spark.read.schema("body string, station_id string, run_no int")
    page = substring_index("_metadata.file_name", ".", 1).cast("int")
    # Derive the ID from the path alone, so it stays stable as more pages arrive.
    page_id = shiftleft(col("run_no").cast("bigint"), 32) + page
    return (
        reader.text(path, wholetext=True, pathGlobFilter="*.json")
        .withColumns(
            {
                "page_id": page_id,
                "page": page,
                "fetched_at": col(_MODIFICATION_TIME_COLUMN),
            }
        )
        .select(schemas.FEED_PAGES.names)
    )


def read_catalogue(
    spark: SparkSession, path: str, file_format: str = "json"
) -> DataFrame:
    """Read catalogue records from JSON pages, each containing an array of locations.

    Multiple downloads are partitioned as ``crawl=N/``; otherwise ``crawl`` defaults to 1.
    A malformed page fails the read, since a partial catalogue would silently drop stations.
    """
    reader = spark.read.schema(schemas.LOCATION_RECORDS)
    if file_format == "parquet":
        return reader.parquet(path)
    return reader.json(path, multiLine=True, mode="FAILFAST").fillna({"crawl": 1})


def read_station_lines(
    spark: SparkSession, path: str, list_name: str = "main"
) -> DataFrame:
    """Read a station list from a UTF-8 file or directory, numbering lines in file order."""
    lines = spark.read.text(path).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
    )
    return with_row_number(
        lines, ["file_path", "file_block_start", "place"], "line_id"
    ).select("line_id", lit(list_name).alias("list_name"), "line")


def read_checkpoint_files(spark: SparkSession, path: str | None) -> DataFrame:
    """Read a checkpoint file or directory as text; return an empty DataFrame if it is missing."""
    if path is None or not Folder(spark, path).exists():
        return create_empty_df(spark, schemas.TABLES["checkpoint_files"])
    return spark.read.text(path, wholetext=True).select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col(_MODIFICATION_TIME_COLUMN).alias("saved_at"),
        col("value").alias("body"),
    )


def _load_feed_records(
    reader: DataFrameReader | DataStreamReader, path: str, file_format: str
) -> DataFrame:
    if file_format == "parquet":
        return reader.schema(schemas.FEED_RECORDS).parquet(path)
    line, record = col("line"), col("record")
    lines = (
        reader.text(path)
        .select("value", _MODIFICATION_TIME_COLUMN)
        .toDF("line", "landed")
    )
    parsed = select_evaluated_once(
        lines.filter(trim_whitespace(line) != ""),
        "*",
        record=parse_record(line, schemas.FEED_RECORDS),
    )
    has_required_fields = (
        record["record_id"].isNotNull()
        & record["station_id"].isNotNull()
        & record["fetched_at"].isNotNull()
    )
    fallbacks = {
        "record_id": -1 - shiftrightunsigned(xxhash64(line, "landed"), 1),
        "station_id": coalesce(record["station_id"], lit("")),
        "fetched_at": col("landed"),
        "value": line,
    }
    return parsed.select(
        [
            when(has_required_fields, record[name])
            .otherwise(fallbacks.get(name))
            .alias(name)
            for name in schemas.FEED_RECORDS.names
        ]
    )
