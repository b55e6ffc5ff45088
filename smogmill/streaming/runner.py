"""Run a streaming query over all available input, resuming from its checkpoint.

The streams keep their state in keyed tables and use no watermark, so late and out-of-order files
are always processed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from smogmill.functions.instants import MICROS_PER_DAY, micros_between
from smogmill.functions.pollutants import is_micrograms
from smogmill.functions.values import in_range
from smogmill.operators.sizing import repartition_if_few_splits
from smogmill.plans.ingest.feed import validate_records, filter_valid_records
from smogmill.session import materialize
from smogmill.sources.keyed_table import TableLayout
from smogmill.sources.landing import stream_feed
from smogmill.sources.schemas import DOUBLE, TIMESTAMP, LONG, STRING, struct_type
from smogmill.sources.tables import get_table_path
from smogmill.sources.warehouse import Warehouse

CONCENTRATIONS = TableLayout(
    struct_type(
        record_id=LONG,
        station_id=STRING,
        fetched_at=TIMESTAMP,
        parameter=STRING,
        measure_date=TIMESTAMP,
        value=DOUBLE,
    ),
    key=("record_id",),
    time_column="measure_date",
)


def stream_feed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed table as a stream. Its files are unordered, so they form one micro-batch."""
    return stream_feed(spark, get_table_path(data_dir, "feed_records"), "parquet")


def is_late_arrival() -> Column:
    """Return whether a record was fetched more than 24 hours after its measurement time."""
    return micros_between(col("measure_date"), col("fetched_at")) > MICROS_PER_DAY


def get_on_time_concentrations(batch_df: DataFrame, *pollutants: str) -> DataFrame:
    """Return distinct valid, in-range, on-time records in µg/m³ for the given pollutants."""
    pollutant_filter = col("parameter.name").isin(*pollutants) & is_micrograms(
        col("parameter.units")
    )
    valid_df = filter_valid_records(
        validate_records(batch_df.filter(pollutant_filter), value_type="double")
    )
    on_time_df = valid_df.filter(in_range(col("value")) & ~is_late_arrival())
    return materialize(on_time_df.select(CONCENTRATIONS.schema.names).distinct())


def run_batches(
    warehouse: Warehouse,
    name: str,
    feed: DataFrame,
    write_batch: Callable[[DataFrame], None],
) -> None:
    """Pass each available micro-batch to ``write_batch``, which must be idempotent, then stop."""
    query = (
        feed.writeStream.foreachBatch(
            lambda batch_df, _: write_batch(repartition_if_few_splits(batch_df))
        )
        .option("checkpointLocation", (warehouse.root / f"streams/{name}").path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
