"""Feed record validation. Invalid records are quarantined with a reason and never fail a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from smogmill.functions.instants import parse_timestamp
from smogmill.functions.values import parse_number
from smogmill.operators.keyed import get_latest_per_key
from smogmill.operators.rows import select_evaluated_once
from smogmill.operators.sizing import repartition_if_few_splits
from smogmill.session import materialize
from smogmill.sources.folders import VersionedFolder
from smogmill.sources.schemas import FEED_PAYLOAD, READING_KEY
from smogmill.sources.tables import read_table
from smogmill.sources.warehouse import Warehouse

VALID = "valid"

ENVELOPE_COLUMNS = ("record_id", "station_id", "fetched_at")
_READING_COLUMNS = ("value", "unit", "parameter", "measure_date")
_RAW_TIMESTAMP_FIELD = "period.datetime_from.utc"


def read_feed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read feed records from ``data_dir``, repartitioning if needed so parsing uses all cores."""
    return repartition_if_few_splits(read_table(spark, data_dir, "feed_records"))


def validate_records(feed: DataFrame, value_type: str = "float") -> DataFrame:
    """Flatten each record into a typed reading with its ``raw`` fields and validation ``status``.

    The status is the first match among ``bad_date``, ``bad_value``, ``no_parameter`` and
    ``valid``. Values are not range-checked.
    """
    parsed = select_evaluated_once(
        feed,
        *ENVELOPE_COLUMNS,
        struct(*FEED_PAYLOAD.names).alias("raw"),
        _value=parse_number(col("value"), value_type),
        measure_date=parse_timestamp(col(_RAW_TIMESTAMP_FIELD)),
    )
    status = (
        when(col("measure_date").isNull(), "bad_date")
        .when(col("_value").isNull(), "bad_value")
        .when(col("raw.parameter").isNull(), "no_parameter")
        .otherwise(VALID)
    )
    return parsed.select(
        *ENVELOPE_COLUMNS,
        status.alias("status"),
        col("_value").alias("value"),
        col("raw.parameter.units").alias("unit"),
        col("raw.parameter.name").alias("parameter"),
        "measure_date",
        "raw",
    )


def filter_valid_records(validated: DataFrame) -> DataFrame:
    """Keep the records that passed validation and drop the ``status`` and ``raw`` columns."""
    return validated.filter(col("status") == VALID).drop("status", "raw")


def get_latest_versions(records: DataFrame) -> DataFrame:
    """Deduplicate valid records by station, parameter and timestamp, keeping the last received."""
    return get_latest_per_key(records.drop("fetched_at"), READING_KEY, ["record_id"])


def split_valid_and_rejected(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into valid readings and distinct rejects with their reason and raw fields.

    Readings are deduplicated as in :func:`get_latest_versions`. Both outputs are materialized in a
    single pass over the feed.
    """
    reject = when(col("status") != VALID, struct(*ENVELOPE_COLUMNS, "status", "raw"))
    tagged = validated.select(
        "record_id", "station_id", *_READING_COLUMNS, reject.alias("reject")
    )
    deduplicated = materialize(
        get_latest_per_key(tagged, [*READING_KEY, "reject"], ["record_id"])
    )
    is_valid = col("reject").isNull()
    return deduplicated.filter(is_valid).drop("reject"), deduplicated.filter(
        ~is_valid
    ).select("reject.*")


def get_timestamped_records(feed: DataFrame) -> DataFrame:
    """Return distinct records with a parseable timestamp, regardless of value or parameter."""
    parsed = select_evaluated_once(
        feed, *ENVELOPE_COLUMNS, measure_date=parse_timestamp(col(_RAW_TIMESTAMP_FIELD))
    )
    return parsed.filter(col("measure_date").isNotNull()).distinct()


def publish_validated_feed(folder: VersionedFolder, feed: DataFrame) -> DataFrame:
    """Write valid and rejected records in one pass, partitioned by status, and return them all.

    Valid records are stored as typed columns; rejected records keep their raw fields instead.
    """
    is_valid = col("status") == VALID
    validated = (
        validate_records(feed)
        .withColumns({name: when(is_valid, col(name)) for name in _READING_COLUMNS})
        .withColumn("raw", when(~is_valid, col("raw")))
        .distinct()
    )
    return folder.publish_rows(validated, partition_by="status")


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed and write both the typed readings and the rejected records.

    Returns one row per ``record_id`` with its ``status``. The reading columns are null for
    rejected records.
    """
    folder = Warehouse.for_one_run(spark, "validation").folder("checked_feed")
    validated = publish_validated_feed(folder, read_feed_table(spark, data_dir))
    return validated.select("record_id", "station_id", "status", *_READING_COLUMNS)
