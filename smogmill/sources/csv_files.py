"""Read and write CSV files with header rows."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from smogmill.errors import DataValidationError
from smogmill.functions.quoted_csv import parse_csv_line
from smogmill.sources.schemas import STRING

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Multiline CSV files are not splittable, so each must be small enough for a single task.
RECORDS_PER_FILE = 1_000_000

# Escape embedded quotes by doubling them, and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame, path: str, delimiter: str = ",", marked: bool = False
) -> None:
    """Write ``df`` to a new directory of CSV files with headers; nulls become empty fields.

    If ``marked`` is true, files start with a byte-order mark (BOM) so spreadsheets detect UTF-8.
    """
    first_column, *other_columns = df.columns
    string_df = df.select(
        [column.cast("string") for column in map(df.__getitem__, df.columns)]
    )
    writer = string_df.toDF(
        BYTE_ORDER_MARK * marked + first_column, *other_columns
    ).write.options(**_CSV_OPTIONS)
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).csv(
        path, sep=delimiter, emptyValue=""
    )


def read_csv(
    spark: SparkSession, path: str, delimiter: str = ",", strict: bool = False
) -> DataFrame:
    """Read each CSV file under ``path`` using its own header, and union the results by name.

    The result has a string column for every name in any header, and ``header`` lists the source
    file's column names. Empty fields are empty strings, and columns missing from a file are null.
    If ``strict`` is true, malformed quoting fails the read; otherwise unescaped quotes are
    treated as literal characters.
    """
    dfs = [spark.range(0).select(array().cast("array<string>").alias("header"))]
    line_without_bom = regexp_replace("value", f"^{BYTE_ORDER_MARK}", "")
    fields = parse_csv_line(line_without_bom, delimiter, skip_initial_space=False)
    for file_uris, unclosed_quote_file in _group_files_by_header(spark, path).collect():
        paths = list(map(unquote, file_uris))
        (header,) = (
            spark.read.text(paths[0]).filter(_is_first_block()).select(fields).first()
        )
        if header is None or len({"header", *map(str.lower, header)}) <= len(header):
            raise DataValidationError(
                f"the header of {file_uris[0]} is malformed or repeats a name"
            )
        if strict and unclosed_quote_file:
            raise DataValidationError(
                f"a quote in {unclosed_quote_file} is never closed"
            )
        raw_df = spark.read.options(**_CSV_OPTIONS).csv(
            paths,
            StructType([StructField(name, STRING) for name in header]),
            sep=delimiter,
            multiLine=True,
            unescapedQuoteHandling="RAISE_ERROR" if strict else "STOP_AT_DELIMITER",
        )
        filled_df = raw_df.toDF(*map(str, range(len(header)))).fillna("").toDF(*header)
        dfs.append(filled_df.withColumn("header", lit(header)))
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _group_files_by_header(spark: SparkSession, path: str) -> DataFrame:
    """Group files by header line, reporting one file with unbalanced quotes per group, if any.

    Only the line's hash is kept, since aggregating strings forces a sort-based aggregation.
    """
    line = col("value")
    line_order = when(_is_first_block(), monotonically_increasing_id())
    unclosed_quote_file = when(col("quotes") % 2 == 1, col("file_path"))
    return (
        spark.read.text(path, recursiveFileLookup=True)
        .select(line, "_metadata.file_path", line_order.alias("place"))
        .groupBy("file_path")
        .agg(
            min_by(xxhash64(line), "place").alias("first"),
            F.sum(regexp_count(line, lit('"'))).alias("quotes"),
        )
        .groupBy("first")
        .agg(collect_list("file_path"), F.min(unclosed_quote_file))
        .drop("first")
    )


def _is_first_block() -> Column:
    return col("_metadata.file_block_start") == 0
