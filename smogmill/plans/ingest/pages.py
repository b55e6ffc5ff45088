"""Historical backfill from raw JSON pages, downloaded in runs for each station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    flatten,
    floor,
    greatest,
    least,
    lit,
    max_by,
    posexplode_outer,
    shiftright,
    size,
    to_json,
    transform,
    when,
)

from smogmill.functions.instants import history_start, parse_timestamp
from smogmill.functions.json_text import parse_json_array, if_number, if_string
from smogmill.functions.values import parse_number
from smogmill.operators.keyed import get_latest_per_key
from smogmill.operators.ordering import with_preceding_aggregates
from smogmill.operators.rows import select_evaluated_once
from smogmill.operators.sizing import materialize_lookup, repartition_if_few_splits
from smogmill.plans.ingest.checkpoints import (
    advance_checkpoint,
    load_checkpoint,
    filter_since_checkpoint,
)
from smogmill.plans.ingest.feed import VALID, get_timestamped_records, read_feed_table
from smogmill.session import materialize
from smogmill.sources.schemas import READING_KEY
from smogmill.sources.tables import read_table
from smogmill.sources.warehouse import Warehouse

# Pagination limits of the download protocol; any excess is deferred to the station's next run.
RECORDS_PER_PAGE = 1000
PAGES_PER_RUN = 50

BROKEN_PAGE = "broken_page"
EMPTY_PAGE = "empty_page"

# A variant field preserves its JSON type, so numbers can be distinguished from strings.
PAGE_RECORD_SCHEMA = (
    "value variant, parameter struct<name string, units string>,"
    " period struct<datetime_from struct<utc string>>"
)
_VARIANT_PAGE_RECORD_SCHEMA = (
    PAGE_RECORD_SCHEMA.replace("string", "variant") + ", flags array<variant>"
)

_RUN_KEY = ["station_id", "run_no"]
_PAGE_COLUMNS = ["page_id", *_RUN_KEY, "page", "fetched_at"]


def validate_pages(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per record, each with a validation ``status``.

    A malformed or empty page yields a single row. Valid records have a typed reading; invalid ones
    keep their ``raw`` JSON.
    """
    records = col("records")
    raw_value = col("record.value")
    page_status = when(records.isNull(), BROKEN_PAGE).when(
        size(records) == 0, EMPTY_PAGE
    )
    exploded = (
        select_evaluated_once(
            pages, "*", records=parse_json_array(col("body"), PAGE_RECORD_SCHEMA)
        )
        .withColumns(
            {"fault": page_status, "body": when(records.isNull(), col("body"))}
        )
        .select(
            *_PAGE_COLUMNS,
            "fault",
            "body",
            posexplode_outer(records).alias("place", "record"),
        )
    )
    parsed = select_evaluated_once(
        exploded,
        "*",
        value=coalesce(
            parse_number(raw_value.cast("string")), if_number(raw_value).cast("float")
        ),
        measure_date=parse_timestamp(col("record.period.datetime_from.utc")),
    )
    status = coalesce(
        "fault",
        when(col("measure_date").isNull(), "bad_date")
        .when(col("value").isNull(), "bad_value")
        .when(col("record.parameter").isNull(), "no_parameter")
        .when(col("measure_date") < history_start(), "before_history")
        .otherwise(VALID),
    )
    return parsed.select(
        *_PAGE_COLUMNS,
        "place",
        status.alias("status"),
        "value",
        col("record.parameter.units").alias("unit"),
        col("record.parameter.name").alias("parameter"),
        "measure_date",
        when(status != VALID, coalesce("body", to_json("record"))).alias("raw"),
    )


def run_backfill(
    warehouse: Warehouse, pages: DataFrame, stations: DataFrame | None = None
) -> None:
    """Upsert each run's readings up to its first empty or malformed page and advance watermarks.

    Station names are looked up in ``stations``, if given. Reloading the same pages is
    idempotent.
    """
    validated = materialize(validate_pages(pages.filter(col("page") <= PAGES_PER_RUN)))
    status = col("status")
    stop_pages = (
        validated.filter(status.isin(BROKEN_PAGE, EMPTY_PAGE))
        .groupBy(*_RUN_KEY)
        .agg(F.min("page").alias("stop_page"))
    )
    accepted = (
        validated.filter(status == VALID)
        .join(materialize_lookup(stop_pages), _RUN_KEY, "left")
        .filter(col("stop_page").isNull() | (col("page") < col("stop_page")))
        .select(*READING_KEY, "value", "unit", "page_id", "place")
    )
    readings = get_latest_per_key(accepted, READING_KEY, ["page_id", "place"])
    if stations is None:
        readings = readings.withColumn("name", lit(None).cast("string"))
    else:
        readings = readings.join(materialize_lookup(stations), "station_id", "left")
    readings = materialize(readings)

    warehouse.page_rejects.upsert(validated.filter(~status.isin(VALID, EMPTY_PAGE)))
    warehouse.readings.upsert(readings)
    watermarks = load_checkpoint(warehouse.spark, warehouse.checkpoint.latest())
    advance_checkpoint(warehouse, watermarks, readings)


def get_run_outcomes(pages: DataFrame) -> DataFrame:
    """Return each run's stop page, outcome and the timestamp its station resumes from."""
    page = col("page")
    status = col("status")
    stop_page = col("stop_page")
    within_limit = page <= PAGES_PER_RUN
    # Group all pages beyond the limit into one row to bound each run's window partition.
    page_states = (
        validate_pages(pages)
        .groupBy(*_RUN_KEY, least(page, lit(PAGES_PER_RUN + 1)).alias("page"))
        .agg(
            bool_or(status == BROKEN_PAGE).alias("broken"),
            bool_or(status.isin(BROKEN_PAGE, EMPTY_PAGE)).alias("stops"),
            F.max(when(status == VALID, col("measure_date"))).alias("newest"),
        )
        .withColumn("stop_page", when(col("stops") & within_limit, page))
        .withColumn("stop_page", F.min(stop_page).over(Window.partitionBy(_RUN_KEY)))
    )
    is_read = within_limit & (stop_page.isNull() | (page < stop_page))
    outcome = (
        when(stop_page.isNull(), "unfinished")
        .when(bool_or(col("broken") & (page == stop_page)), "failed")
        .otherwise("complete")
    )
    runs = materialize(
        page_states.groupBy(*_RUN_KEY, "stop_page").agg(
            outcome.alias("outcome"),
            count_if(is_read).alias("pages_read"),
            F.max(when(is_read, col("newest"))).alias("newest"),
        )
    )
    return (
        with_preceding_aggregates(
            runs,
            ["station_id"],
            ["run_no"],
            block=shiftright("run_no", 12),
            earlier=(F.max, col("newest")),
        )
        .withColumn("resume_from", greatest("newest", "earlier", history_start()))
        .drop("newest", "earlier")
    )


def plan_pages(
    feed: DataFrame,
    watermarks: DataFrame,
    records_per_page: int = RECORDS_PER_PAGE,
    pages_per_run: int = PAGES_PER_RUN,
) -> DataFrame:
    """Split each station's records at or after its watermark into pages and runs, oldest first."""
    sort_columns = ["measure_date", "record_id"]
    pending = filter_since_checkpoint(get_timestamped_records(feed), watermarks).select(
        "station_id", *sort_columns
    )
    indexed = with_preceding_aggregates(
        pending, ["station_id"], sort_columns, before=(F.sum, lit(1))
    )
    page_index = col("page_index")
    return (
        indexed.withColumn(
            "page_index", floor(coalesce("before", lit(0)) / records_per_page)
        )
        .groupBy(
            "station_id",
            (floor(page_index / pages_per_run) + 1).cast("int").alias("run_no"),
            (page_index % pages_per_run + 1).cast("int").alias("page"),
        )
        .agg(
            count("*").alias("records"),
            F.min("measure_date").alias("first_instant"),
            F.max("measure_date").alias("last_instant"),
            max_by("record_id", coalesce("before", lit(0))).alias("last_record_id"),
        )
    )


def summarize_pages(pages: DataFrame) -> DataFrame:
    """Project, flatten and filter each page's records with array functions, avoiding a shuffle."""
    records = col("_records")
    parsed = parse_json_array(col("body"), _VARIANT_PAGE_RECORD_SCHEMA)
    pm25_records = F.filter(
        records, lambda record: record["parameter"]["name"].cast("string") == "pm25"
    )
    mass_unit_records = F.filter(
        records, lambda record: if_string(record["parameter"]["units"]).contains("g/m³")
    )
    array_columns = {
        "parameters": transform(records["parameter"]["name"], if_string),
        "flags": transform(flatten(array_compact(records["flags"])), if_string),
        "pm25_values": transform(pm25_records["value"], if_number),
        "mass_instants": transform(
            mass_unit_records["period"]["datetime_from"]["utc"], if_string
        ),
    }
    return select_evaluated_once(pages, "page_id", _records=parsed).select(
        "page_id",
        array_size(records).alias("records"),
        *(array_compact(column).alias(name) for name, column in array_columns.items()),
    )


def page_backfill_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the readings table from downloaded history pages.

    Returns one row per station, parameter and timestamp from 2016 on, with the ``page_id`` that
    delivered it last. Malformed pages and invalid records go to the rejects table, and the
    checkpoint advances.
    """
    warehouse = Warehouse.for_one_run(spark, "backfill", readings_grain="year")
    run_backfill(
        warehouse, repartition_if_few_splits(read_table(spark, data_dir, "feed_pages"))
    )
    return warehouse.readings.read().select(*READING_KEY, "value", "unit", "page_id")


def ingest_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each download run's outcome and the resume point for the next run.

    Returns one row per run: ``complete`` if it stopped at an empty page, ``failed`` at a malformed
    one, and otherwise ``unfinished``. ``resume_from`` also accounts for the station's earlier runs.
    """
    return get_run_outcomes(
        repartition_if_few_splits(read_table(spark, data_dir, "feed_pages"))
    )


def ingest_page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the requests and runs needed to bring each station up to date.

    Returns one row per page of up to 1000 records at or after the station's watermark, 50 pages
    per run, with the page's time range and last record id.
    """
    watermarks = read_table(spark, data_dir, "station_checkpoints")
    return plan_pages(read_feed_table(spark, data_dir), watermarks)


def page_json_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query raw history pages without ingesting them.

    Returns one row per page: its record count, parameters, flags, numeric pm25 values and the
    timestamps of readings in mass concentration units. All are null for a malformed page.
    """
    return summarize_pages(
        repartition_if_few_splits(read_table(spark, data_dir, "feed_pages"))
    )
