"""Orchestration of the daily pipeline and the initial setup of a new warehouse."""

from __future__ import annotations

import datetime
import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from smogmill.operators.sizing import materialize_lookup, repartition_if_few_splits
from smogmill.plans.daily.averages import run_aggregate
from smogmill.plans.ingest.feed import read_feed_table
from smogmill.plans.ingest.incremental import run_ingest
from smogmill.plans.ingest.load import run_load
from smogmill.plans.ingest.pages import run_backfill
from smogmill.plans.report.charts import run_chart_report
from smogmill.plans.report.series import DropFolder, run_report, utc_today
from smogmill.plans.stations.discovery import run_discovery
from smogmill.plans.stations.lists import get_listed_stations, read_published_stations
from smogmill.sources.folders import Folder
from smogmill.sources.schemas import DAILY_AVERAGES
from smogmill.sources.tables import read_table
from smogmill.sources.warehouse import DAILY, Warehouse

log = logging.getLogger(__name__)


def run_cycle(
    warehouse: Warehouse,
    feed: DataFrame,
    stations: DataFrame,
    drop_folder: DropFolder,
    run_date: datetime.date,
    charts: bool = False,
) -> None:
    """Run the pending stages for ``run_date`` in order; each reads the previous stage's output.

    A stage is marked complete only after it succeeds. Stages are idempotent, so a rerun is safe if
    the job stops before the marker is written. If ``charts`` is set, a final stage renders the
    HTML report.
    """
    stages = {
        "ingest": lambda: run_ingest(warehouse, feed, stations),
        "aggregate": lambda: run_aggregate(warehouse),
        "report": lambda: run_report(warehouse.daily.read(), drop_folder, run_date),
    }
    if charts:
        stages["charts"] = lambda: run_chart_report(
            warehouse.daily.read(), drop_folder, run_date
        )
    _run_pending_stages(warehouse.root / f"cycles/{run_date}", stages)


def run_setup(
    warehouse: Warehouse,
    catalogue: DataFrame,
    localities: DataFrame,
    pages: DataFrame,
    feed: DataFrame,
    drop_folder: DropFolder,
    run_date: datetime.date,
) -> None:
    """Bootstrap a new warehouse from the catalogue and publish its first report.

    Resumes like :func:`run_cycle`. The backfill and the feed load both use the published station
    list. The feed load ignores the watermarks because the backfill has just advanced them. If a
    reading is in both sources, the feed takes precedence.
    """

    def load_history() -> None:
        stations = read_published_stations(warehouse)
        listed_pages = pages.join(
            materialize_lookup(stations), "station_id", "left_semi"
        )
        run_backfill(warehouse, listed_pages, stations)

    def load_feed() -> None:
        run_ingest(
            warehouse, feed, read_published_stations(warehouse), from_marks=False
        )

    stages = {
        "create": lambda: run_load(warehouse),
        "discover": lambda: run_discovery(
            warehouse, catalogue, localities, each_once=True
        ),
        "history": load_history,
        "feed": load_feed,
        "aggregate": lambda: run_aggregate(warehouse),
        "report": lambda: run_report(warehouse.daily.read(), drop_folder, run_date),
    }
    _run_pending_stages(warehouse.root / "cycles/setup", stages)


def _run_pending_stages(
    progress_folder: Folder, stages: Mapping[str, Callable[[], object]]
) -> None:
    for name, stage in stages.items():
        if (progress_folder / name).exists():
            log.info("%s has already run, as %s records", name, progress_folder.path)
        else:
            stage()
            (progress_folder / name).create()


def first_run_from_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap an empty warehouse: discover stations, backfill, ingest the feed and report.

    Returns the written daily table, with the ``readings`` count for each mean.
    """
    warehouse = Warehouse.for_one_run(spark, "setup", readings_grain="year")
    warehouse.daily = warehouse.table("daily", DAILY.extended("readings", grain="year"))
    run_setup(
        warehouse,
        read_table(spark, data_dir, "location_records"),
        read_table(spark, data_dir, "wanted_localities"),
        repartition_if_few_splits(read_table(spark, data_dir, "feed_pages")),
        read_feed_table(spark, data_dir),
        DropFolder.for_one_run(spark),
        utc_today(),
    )
    return warehouse.daily.read()


def scheduled_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one day's ingest, aggregation and report on a copy of the stored tables.

    Returns the published report's daily rows, each with its pollutant's ``norm_value``.
    """
    warehouse = Warehouse.for_one_run(spark, "cycle")
    run_load(
        warehouse,
        readings=read_table(spark, data_dir, "measurements"),
        daily=read_table(spark, data_dir, "daily_averages"),
        marks=read_table(spark, data_dir, "station_checkpoints"),
    )
    stations = get_listed_stations(read_table(spark, data_dir, "station_lines"))
    drop_folder = DropFolder.for_one_run(spark)
    run_date = utc_today()
    run_cycle(
        warehouse, read_feed_table(spark, data_dir), stations, drop_folder, run_date
    )
    return drop_folder.read_series(run_date).select(*DAILY_AVERAGES.names, "norm_value")
