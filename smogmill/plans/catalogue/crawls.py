"""Select, index, merge and diff the crawls (downloaded snapshots) of the location catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from smogmill.operators.changes import diff_snapshots
from smogmill.operators.keyed import (
    get_latest_per_key,
    merge_records,
    build_unique_index,
)
from smogmill.operators.rows import raise_if_any, explode_variants
from smogmill.sources.folders import VersionedFolder
from smogmill.sources.tables import read_table
from smogmill.sources.warehouse import Warehouse

_SCALAR_FIELDS = ("name", "locality", "country_id")


def get_latest_crawl(catalogue: DataFrame) -> DataFrame:
    """Return the records from the latest crawl."""
    return _filter_to_crawl(catalogue, F.max("crawl"))


def get_earliest_crawl(catalogue: DataFrame) -> DataFrame:
    """Return the records from the earliest crawl."""
    return _filter_to_crawl(catalogue, F.min("crawl"))


def get_latest_records(catalogue: DataFrame, *fields: str) -> DataFrame:
    """Return the latest record per ``id`` by ``entry_id``, limited to ``fields`` if given."""
    records = (
        catalogue.select("id", "entry_id", *fields)
        if fields
        else catalogue.drop("crawl")
    )
    return get_latest_per_key(records, ["id"], ["entry_id"]).drop("entry_id")


def index_catalogue(catalogue: DataFrame, strict: bool = False) -> DataFrame:
    """Index each crawl by id and by name. If ``strict``, raise on a missing or duplicate key."""
    keys = {name: {"key_value": col(name).cast("string")} for name in ("id", "name")}
    entries = catalogue.select("crawl", "entry_id", explode_variants("attribute", keys))
    index = build_unique_index(entries, ["crawl", "attribute"], "key_value", "entry_id")
    if strict:
        raise_if_any(
            index.filter(col("status") != "ok"), "a key is missing or not unique"
        )
    return index


def merge_crawls(catalogue: DataFrame) -> DataFrame:
    """Merge all crawls into one record per id, taking the latest non-null value of each field."""
    merged = merge_records(
        catalogue,
        ["id"],
        ["crawl", "entry_id"],
        recursive=True,
        records=count("*"),
        last_crawl=F.max("crawl"),
    )
    return merged.select(
        "id", *_SCALAR_FIELDS, "coordinates.*", "tags", "records", "last_crawl"
    )


def publish_change_set(catalogue: DataFrame, folder: VersionedFolder) -> DataFrame:
    """Write the change set, with full values, from the earliest crawl to the latest."""
    changes = diff_snapshots(
        get_latest_records(get_earliest_crawl(catalogue)),
        get_latest_records(get_latest_crawl(catalogue)),
        "id",
    )
    return folder.publish_rows(changes)


def describe_changes(changes: DataFrame) -> DataFrame:
    """Format a change set for review: replaced scalars as strings, nested fields by name only."""

    def format_value(side: str) -> Column:
        values = (
            when(col("field") == name, col(side)[name].cast("string"))
            for name in _SCALAR_FIELDS
        )
        return coalesce(*values).alias(f"{side}_value")

    return changes.select("id", "op", "field", format_value("old"), format_value("new"))


def _filter_to_crawl(catalogue: DataFrame, crawl_agg: Column) -> DataFrame:
    # Filter on a literal so that predicate pushdown lets the scan skip the other crawls.
    return catalogue.filter(col("crawl") == lit(catalogue.agg(crawl_agg).first()[0]))


def location_unique_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether ids and names uniquely identify the locations in each catalogue crawl.

    Returns one row per crawl, attribute and value. ``entry_id`` is set only when the status is
    ``ok``, meaning the value is neither missing nor duplicated.
    """
    return index_catalogue(read_table(spark, data_dir, "location_records"))


def location_merge_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all catalogue crawls into one consolidated record per location.

    Returns one row per id. Every field takes its latest non-null value, with latitude and
    longitude resolved independently.
    """
    return merge_crawls(read_table(spark, data_dir, "location_records"))


def location_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the catalogue's latest crawl against its earliest.

    Writes the full change set, and returns one row per added or removed location and per
    replaced field.
    """
    folder = Warehouse.for_one_run(spark, "catalogue").folder("catalogue_changes")
    catalogue = read_table(spark, data_dir, "location_records")
    return describe_changes(publish_change_set(catalogue, folder))
