"""Daily report: one chart-ready time series per station and parameter."""

from __future__ import annotations

import datetime
import json
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    first,
    format_string,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from smogmill.errors import SettingsError
from smogmill.functions.pollutants import get_guideline_level
from smogmill.operators.sizing import repartition_for_sort, sort_settings
from smogmill.session import materialize, get_unique_run_dir, session_defaults
from smogmill.sources.folders import Folder, VersionedFolder
from smogmill.sources.schemas import DAILY_AVERAGES, DOUBLE, STRING, struct_type
from smogmill.sources.tables import read_table

REPORT_ORDER = ("station_id", "parameter", "day", "name", "unit")
_CAPTIONS_SCHEMA = struct_type(
    title=STRING, label=STRING, norm_value=DOUBLE, norm_label=STRING
)
SERIES_SCHEMA = StructType(DAILY_AVERAGES.fields + _CAPTIONS_SCHEMA.fields)

log = logging.getLogger(__name__)


class DropFolder:
    """Report output location with one folder per date. Parts become visible only once complete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        if not path:
            raise SettingsError("the drop folder is not set")
        self._spark = spark
        self._path = str(path).rstrip("/")

    @classmethod
    def for_one_run(cls, spark: SparkSession) -> DropFolder:
        """Return a new, empty drop folder under the cluster's shared directory."""
        return cls(spark, get_unique_run_dir(spark, "reports"))

    def part(self, report_date: datetime.date, name: str) -> VersionedFolder:
        """Return the folder for one report part. Republishing it does not affect other dates."""
        return VersionedFolder(
            self._spark, f"{self._path}/air_quality_report_{report_date}/{name}"
        )

    def read_series(self, report_date: datetime.date) -> DataFrame:
        """Read the latest series published for ``report_date``."""
        path = self.part(report_date, "series").latest()
        if path is None:
            raise FileNotFoundError(f"no report has been published for {report_date}")
        return self._spark.read.schema(SERIES_SCHEMA).parquet(path)


def utc_today() -> datetime.date:
    """Return the current UTC date."""
    return datetime.datetime.now(datetime.timezone.utc).date()


def report_order() -> list[Column]:
    """Return the report's sort expressions: ascending, strings by code point, nulls last."""
    return [asc_nulls_last(name) for name in REPORT_ORDER]


def build_line_captions(daily_averages: DataFrame) -> DataFrame:
    """Build the chart ``title``, line ``label`` and WHO guideline per station and parameter.

    Null parameters are included. The title uses the station's first name and the label uses the
    series' first unit, both in report order.
    """
    first_rows = materialize(
        daily_averages.groupBy("station_id", "parameter", "name", "unit")
        .agg(F.min("day").alias("day"))
        .groupBy("station_id", "parameter")
        .agg(
            min_by(struct("name", "unit"), _nulls_last("day", "name", "unit")).alias(
                "first"
            )
        )
    )
    station_names = first_rows.groupBy("station_id").agg(
        min_by("first.name", _nulls_last("parameter")).alias("name")
    )
    guideline = get_guideline_level(col("parameter"))
    return first_rows.join(station_names, "station_id").select(
        "station_id",
        "parameter",
        format_string("%s (ID: %s)", _coalesce_none_text("name"), "station_id").alias(
            "title"
        ),
        format_string("%s (%s)", "parameter", _coalesce_none_text("first.unit")).alias(
            "label"
        ),
        col("first.unit").alias("label_unit"),
        guideline.alias("norm_value"),
        when(guideline.isNotNull(), format_string("WHO norm (%s)", "parameter")).alias(
            "norm_label"
        ),
    )


def build_report_series(daily_averages: DataFrame, row_count: int = 0) -> DataFrame:
    """Return daily rows with a non-null parameter, plus their series captions, in report order.

    Captions are unioned in as one extra row per series and copied to the other rows after the sort,
    so the table is shuffled once, without captions on every row. The date range bounds the size of
    each window partition. Pass the input ``row_count`` to scale the sort's partitions to the table.
    """
    series_keys = list(REPORT_ORDER[:2])
    series_order = report_order()[2:]
    captions = build_line_captions(daily_averages).select(
        *series_keys, struct(*_CAPTIONS_SCHEMA.names).alias("captions")
    )
    series_window = (
        Window.partitionBy(series_keys)
        .orderBy(series_order)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    combined = daily_averages.select(DAILY_AVERAGES.names).unionByName(
        captions, allowMissingColumns=True
    )
    return (
        repartition_for_sort(
            combined.dropna(subset=series_keys), row_count, series_keys
        )
        .withColumn("shared", first("captions", ignorenulls=True).over(series_window))
        .filter(col("captions").isNull())
        .select(*DAILY_AVERAGES.names, "shared.*")
        .sortWithinPartitions(*series_keys, *series_order)
    )


def run_report(
    daily_averages: DataFrame, drop_folder: DropFolder, report_date: datetime.date
) -> None:
    """Publish the series in report order, with their totals in ``_summary.json``."""
    spark = daily_averages.sparkSession
    row_count = daily_averages.count()
    series = build_report_series(daily_averages, row_count)

    def write_report(staging: Folder) -> None:
        with session_defaults(spark, sort_settings(spark, row_count)):
            series.write.parquet(staging.path)
        staged_series = spark.read.schema(SERIES_SCHEMA).parquet(staging.path)
        totals = (
            staged_series.groupBy("station_id", "parameter")
            .count()
            .agg(
                coalesce(F.sum("count"), lit(0)).alias("rows"),
                count_distinct("station_id").alias("stations"),
                count_distinct("parameter").alias("parameters"),
            )
        )
        summary = json.dumps(totals.first().asDict())
        staging.write_text("_summary.json", summary)
        log.info("report of %s: %s", report_date, summary)

    drop_folder.part(report_date, "series").publish(write_report)


def _nulls_last(*columns: str) -> Column:
    return struct(
        *(sort_key for name in columns for sort_key in (col(name).isNull(), col(name)))
    )


def _coalesce_none_text(column: str) -> Column:
    return coalesce(column, lit("None"))


def station_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the morning report job, publishing the daily averages as chart-ready series.

    Returns each daily row with a non-null parameter, along with its chart ``title``, line ``label``
    and the WHO guideline level to plot.
    """
    drop_folder = DropFolder.for_one_run(spark)
    report_date = utc_today()
    run_report(read_table(spark, data_dir, "daily_averages"), drop_folder, report_date)
    return drop_folder.read_series(report_date)
