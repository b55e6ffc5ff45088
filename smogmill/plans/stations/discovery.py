"""Station discovery: build the station list from the location catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by

from smogmill.plans.catalogue.crawls import get_latest_crawl
from smogmill.plans.stations.lists import PUBLISHED_LIST_FORMAT
from smogmill.session import materialize
from smogmill.sources.tables import read_table
from smogmill.sources.warehouse import Warehouse

# The catalogue's id for Poland.
DEFAULT_COUNTRY_ID = 77

# Towns in and around Upper Silesia that are monitored by default.
DEFAULT_LOCALITIES = (
    "Katowice",
    "Kędzierzyn-Koźle",
    "Rybnik",
    "Racibórz",
    "Ostrava",
    "Żory",
    "Jastrzębie-Zdrój",
    "Wodzisław Śląski",
    "Gliwice",
    "Kraków",
    "Zabrze",
    "Sosnowiec",
)


def find_stations(
    catalogue: DataFrame,
    localities: DataFrame,
    country_id: int = DEFAULT_COUNTRY_ID,
    each_once: bool = False,
) -> DataFrame:
    """Return stations from the latest crawl in the given country and localities (exact match).

    With ``each_once``, deduplicate by id, keeping the name from the first record.
    """
    station_id = col("id").cast("string").alias("station_id")
    records = get_latest_crawl(catalogue).filter(col("country_id") == country_id)
    records = records.join(localities, "locality", "left_semi")
    if each_once:
        return records.groupBy(station_id).agg(min_by("name", "entry_id").alias("name"))
    return records.select(station_id, "name")


def run_discovery(
    warehouse: Warehouse,
    catalogue: DataFrame,
    localities: DataFrame,
    country_id: int = DEFAULT_COUNTRY_ID,
    each_once: bool = False,
) -> DataFrame:
    """Publish discovered stations as ``id;name`` lines, preserving the previous list on failure."""
    stations = materialize(find_stations(catalogue, localities, country_id, each_once))
    writer = stations.write.options(**PUBLISHED_LIST_FORMAT)
    warehouse.station_list.publish(lambda staging: writer.csv(staging.path))
    return stations


def station_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station list from the latest catalogue crawl.

    Includes records in the default country whose locality exactly matches ``wanted_localities``.
    Returns the ``station_id`` and ``name`` of each row written. Ids are not deduplicated.
    """
    return run_discovery(
        Warehouse.for_one_run(spark, "discovery"),
        read_table(spark, data_dir, "location_records"),
        read_table(spark, data_dir, "wanted_localities"),
    )
