"""CSV import and export of the daily table for exchange with other systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, month

from smogmill.functions.matching import NameMatch
from smogmill.operators.keyed import get_latest_per_key
from smogmill.operators.rows import remove_columns
from smogmill.sources.csv_files import read_csv, write_csv
from smogmill.sources.folders import Folder
from smogmill.sources.schemas import DAILY_AVERAGES, DAILY_KEY
from smogmill.sources.tables import read_table
from smogmill.sources.warehouse import Warehouse

SPREADSHEET_COLUMN_ORDER = (
    "day",
    "parameter",
    "unit",
    "avg_value",
    "station_id",
    "name",
)


def import_daily(
    spark: SparkSession, path: str, delimiter: str = ",", strict: bool = False
) -> DataFrame:
    """Read daily rows from CSV files with any column layout, including each file's ``header``.

    Missing columns and unparseable days or means become null.
    """
    records = read_csv(spark, path, delimiter, strict)
    missing_columns = {
        name: lit(None) for name in DAILY_AVERAGES.names if name not in records.columns
    }
    typed_columns = (
        col(field.name).try_cast(field.dataType) for field in DAILY_AVERAGES
    )
    return records.withColumns(missing_columns).select(*typed_columns, "header")


def clean_imported_rows(imported: DataFrame) -> DataFrame:
    """Select the daily table's columns, replace empty strings with null and deduplicate by key.

    If duplicates conflict, the row with the highest mean is kept.
    """
    rows = imported.select(DAILY_AVERAGES.names).replace("", None)
    return get_latest_per_key(rows, DAILY_KEY, ["avg_value"])


def daily_csv_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the daily table through two CSV layouts.

    Odd months are written with all columns, even months in a spreadsheet layout without the station
    name. Returns the re-imported rows, with columns resolved from the file headers alone.
    """
    daily = read_table(spark, data_dir, "daily_averages")
    is_odd_month = month("day") % 2 == 1
    spreadsheet_rows = remove_columns(
        daily.select(*SPREADSHEET_COLUMN_ORDER), NameMatch("equal", ["name"])
    )

    def write_exports(staging: Folder) -> None:
        write_csv(daily.filter(is_odd_month), (staging / "full").path)
        write_csv(
            spreadsheet_rows.filter(~is_odd_month),
            (staging / "spreadsheet").path,
            marked=True,
        )

    folder = Warehouse.for_one_run(spark, "exchange").folder("csv")
    return import_daily(spark, folder.publish(write_exports))
