"""Command-line entry points, one for each job, for a scheduler or a person to call.

Settings are checked before Spark starts. The exit status is 0 on success, 1 if the job failed
and 2 if a setting is missing or wrong.
"""

from __future__ import annotations

import argparse
import datetime
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from smogmill.errors import SettingsError
from smogmill.functions.matching import MATCH_MODES, NameMatch
from smogmill.operators.rows import keep_columns, remove_columns
from smogmill.plans.daily.averages import run_aggregate
from smogmill.plans.daily.cycle import run_cycle
from smogmill.plans.daily.exchange import import_daily, clean_imported_rows
from smogmill.plans.daily.upkeep import run_refresh
from smogmill.plans.ingest.checkpoints import load_checkpoint, rewind_checkpoint
from smogmill.plans.ingest.incremental import run_ingest
from smogmill.plans.ingest.load import run_load
from smogmill.plans.ingest.pages import run_backfill
from smogmill.plans.report.charts import run_chart_report
from smogmill.plans.report.series import DropFolder, run_report, utc_today
from smogmill.plans.stations.discovery import (
    DEFAULT_COUNTRY_ID,
    DEFAULT_LOCALITIES,
    run_discovery,
)
from smogmill.plans.stations.history import read_station_history
from smogmill.plans.stations.lists import get_listed_stations, read_published_stations
from smogmill.registry import get_named_queries
from smogmill.session import build_session
from smogmill.sources import landing, schemas
from smogmill.sources.csv_files import write_csv
from smogmill.sources.folders import VersionedFolder
from smogmill.sources.keyed_table import GRAINS
from smogmill.sources.warehouse import STATION_BUCKETS, Warehouse
from smogmill.streaming.daily import run_live_daily
from smogmill.streaming.dust_pairs import run_dust_pairs
from smogmill.streaming.ingest import run_latest_state, run_stream_ingest
from smogmill.streaming.ozone import run_ozone_alerts
from smogmill.streaming.uptime import run_uptime_sessions

Job = Callable[[SparkSession, Namespace], None]

# Folders that may be given as --NAME or in the environment variable SMOGMILL_NAME.
PATH_OPTIONS = {
    "warehouse": "root folder of the stored tables, the checkpoint and the station list",
    "feed": "folder in which feed records land",
    "drop": "folder from which readers pick up the reports",
}

STREAMING_JOBS = {
    "daily": run_live_daily,
    "latest": run_latest_state,
    "ozone": run_ozone_alerts,
    "uptime": run_uptime_sessions,
    "dust": run_dust_pairs,
}

log = logging.getLogger(__name__)


def discover(spark: SparkSession, settings: Namespace) -> None:
    """Find the stations of the wanted localities and publish the station list."""
    catalogue = landing.read_catalogue(spark, settings.catalogue, settings.format)
    localities = spark.range(1).select(
        explode(lit(settings.localities)).alias("locality")
    )
    stations = run_discovery(
        _create_warehouse(spark, settings), catalogue, localities, settings.country
    )
    log.info("listed %d stations", stations.count())


def load(spark: SparkSession, settings: Namespace) -> None:
    """Create the tables and take over existing readings, daily means and a checkpoint file."""
    given = {}
    if settings.readings:
        given["readings"] = spark.read.schema(schemas.MEASUREMENTS).parquet(
            settings.readings
        )
    if settings.daily:
        given["daily"] = spark.read.schema(schemas.DAILY_AVERAGES).parquet(
            settings.daily
        )
    if settings.daily_csv:
        imported = import_daily(
            spark, settings.daily_csv, settings.delimiter, strict=True
        )
        given["daily"] = clean_imported_rows(imported)
    if settings.checkpoint:
        given["marks"] = load_checkpoint(spark, settings.checkpoint)
    run_load(_create_warehouse(spark, settings), **given)


def ingest(spark: SparkSession, settings: Namespace) -> None:
    """Hourly: validate new feed records, upsert them and advance the checkpoint."""
    warehouse = _create_warehouse(spark, settings)
    feed = landing.read_feed(spark, settings.feed, settings.format)
    follow_up = run_refresh if settings.refresh_daily else None
    run_ingest(warehouse, feed, _load_stations(warehouse, settings), follow_up)


def backfill(spark: SparkSession, settings: Namespace) -> None:
    """Load station history from raw response pages."""
    warehouse = _create_warehouse(spark, settings)
    pages = landing.read_pages(spark, settings.pages, settings.format)
    run_backfill(warehouse, pages, _load_stations(warehouse, settings))


def rewind(spark: SparkSession, settings: Namespace) -> None:
    """Set marks that are ahead of the stored readings back, so that the gap is fetched again."""
    warehouse = _create_warehouse(spark, settings)
    warehouse.readings.require()
    marks = load_checkpoint(spark, warehouse.checkpoint.latest())
    moves = rewind_checkpoint(
        warehouse, marks, warehouse.readings.read(), settings.restart_empty
    )
    log.info("set %d marks back", moves.count())


def aggregate(spark: SparkSession, settings: Namespace) -> None:
    """Nightly: drop impossible readings and upsert the daily means."""
    run_aggregate(_create_warehouse(spark, settings), settings.since)


def report(spark: SparkSession, settings: Namespace) -> None:
    """Every morning: publish the dated series and their HTML charts."""
    daily = _create_warehouse(spark, settings).daily
    drop = DropFolder(spark, settings.drop)
    daily.require()
    run_report(daily.read(), drop, settings.date)
    run_chart_report(daily.read(), drop, settings.date)


def cycle(spark: SparkSession, settings: Namespace) -> None:
    """Run a day's ingest, aggregation and report in order, resuming after a stop."""
    warehouse = _create_warehouse(spark, settings)
    drop = DropFolder(spark, settings.drop)
    feed = landing.read_feed(spark, settings.feed, settings.format)
    run_cycle(
        warehouse,
        feed,
        _load_stations(warehouse, settings),
        drop,
        settings.date,
        charts=True,
    )


def stream(spark: SparkSession, settings: Namespace) -> None:
    """Bring a live table up to date with the files that landed since its last run."""
    warehouse = _create_warehouse(spark, settings)
    feed = landing.stream_feed(
        spark, settings.feed, settings.format, settings.files_per_batch
    )
    if settings.table == "readings":
        run_stream_ingest(warehouse, feed, _load_stations(warehouse, settings))
    else:
        STREAMING_JOBS[settings.table](warehouse, feed)


def history(spark: SparkSession, settings: Namespace) -> None:
    """Show or save one station's stored readings, newest first."""
    warehouse = _create_warehouse(spark, settings)
    _output_result(
        read_station_history(warehouse, settings.station, settings.start, settings.end),
        settings,
    )


def export(spark: SparkSession, settings: Namespace) -> None:
    """Publish the daily table as CSV files with header rows."""
    daily = _create_warehouse(spark, settings).daily
    daily.require()
    rows = daily.read()
    for choose, names in (
        (keep_columns, settings.keep),
        (remove_columns, settings.remove),
    ):
        if names:
            rows = choose(rows, NameMatch(settings.match, names))
    VersionedFolder(spark, settings.out).publish(
        lambda staging: write_csv(
            rows, staging.path, settings.delimiter, settings.byte_order_mark
        )
    )


def query(spark: SparkSession, settings: Namespace) -> None:
    """Run a named query on a folder of input tables, and show or save its result."""
    _output_result(get_named_queries()[settings.name](spark, settings.data), settings)


def superseded(spark: SparkSession, settings: Namespace) -> None:
    """Print the warehouse folders that newer versions have replaced and that may be expired."""
    for path in _create_warehouse(spark, settings).superseded():
        print(path)


def parse_args(arguments: Sequence[str] | None = None) -> Namespace:
    """Read the command line; exits with status 2 if a setting is missing or wrong."""
    parser = argparse.ArgumentParser(prog="smogmill", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    iso_date = datetime.date.fromisoformat

    def add(job: Job, *folders: str, landed: bool = False, listed: bool = False):
        command = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for name in folders:
            variable = f"SMOGMILL_{name.upper()}"
            preset = os.environ.get(variable)
            meaning = f"{PATH_OPTIONS[name]} (${variable})"
            command.add_argument(
                f"--{name}", default=preset, required=not preset, help=meaning
            )
        if "warehouse" in folders:
            command.add_argument(
                "--grain", choices=GRAINS, default="day", help="of the readings"
            )
            command.add_argument(
                "--buckets", type=int, default=STATION_BUCKETS, help="of stations"
            )
        if landed:
            command.add_argument(
                "--format", choices=landing.FILE_FORMATS, default="json"
            )
        if listed:
            command.add_argument(
                "--stations", help="id;name list (default: the discovered one)"
            )
        if "drop" in folders:
            command.add_argument(
                "--date", type=iso_date, default=utc_today(), help="of the report"
            )
        return command

    command = add(discover, "warehouse", landed=True)
    command.add_argument("--catalogue", required=True, help="folder of catalogue pages")
    command.add_argument("--country", type=int, default=DEFAULT_COUNTRY_ID)
    command.add_argument("--localities", nargs="+", default=list(DEFAULT_LOCALITIES))

    command = add(load, "warehouse")
    command.add_argument("--readings", help="Parquet table of readings")
    daily = command.add_mutually_exclusive_group()
    daily.add_argument("--daily", help="Parquet table of daily means")
    daily.add_argument(
        "--daily-csv", help="folder of CSV files of daily means, with header rows"
    )
    command.add_argument("--delimiter", default=",")
    command.add_argument("--checkpoint", help="JSON object from station id to mark")

    command = add(ingest, "warehouse", "feed", landed=True, listed=True)
    command.add_argument(
        "--refresh-daily", action="store_true", help="also redo the touched days"
    )

    command = add(backfill, "warehouse", landed=True, listed=True)
    command.add_argument("--pages", required=True, help="folder of response pages")

    command = add(rewind, "warehouse")
    command.add_argument(
        "--restart-empty", action="store_true", help="even without readings"
    )

    command = add(aggregate, "warehouse")
    command.add_argument(
        "--since", type=iso_date, help="first day to redo (default: what changed)"
    )

    add(report, "warehouse", "drop")
    add(cycle, "warehouse", "feed", "drop", landed=True, listed=True)

    command = add(stream, "warehouse", "feed", landed=True, listed=True)
    command.add_argument("table", choices=["readings", *STREAMING_JOBS])
    command.add_argument("--files-per-batch", type=int)

    command = add(history, "warehouse")
    command.add_argument("station", help="its id")
    command.add_argument(
        "--start", type=_instant, help="first instant, in UTC unless it says so"
    )
    command.add_argument("--end", type=_instant, help="first instant to leave out")
    command.add_argument("--out", help="folder to publish the readings in, as Parquet")

    command = add(export, "warehouse")
    command.add_argument("--out", required=True, help="folder to publish the files in")
    command.add_argument("--keep", nargs="+", help="columns to keep (default: all)")
    command.add_argument("--remove", nargs="+", help="columns to leave out")
    command.add_argument(
        "--match", choices=MATCH_MODES, default="equal", help="of those names"
    )
    command.add_argument("--delimiter", default=",")
    command.add_argument("--byte-order-mark", action="store_true")

    command = add(query)
    command.add_argument(
        "name", choices=get_named_queries(), metavar="NAME", help="%(choices)s"
    )
    command.add_argument(
        "--data", required=True, help="folder with one NAME.parquet per table"
    )
    command.add_argument("--out", help="folder to publish the result in, as Parquet")

    add(superseded, "warehouse")
    return parser.parse_args(arguments)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    settings = parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("smogmill").setLevel(logging.INFO)
    try:
        settings.job(build_session(f"smogmill {settings.command}"), settings)
    except SettingsError as error:
        log.error("%s", error)
        return 2
    except Exception:
        log.exception("%s failed", settings.command)
        return 1
    log.info("%s finished", settings.command)
    return 0


def _create_warehouse(spark: SparkSession, settings: Namespace) -> Warehouse:
    return Warehouse(spark, settings.warehouse, settings.grain, settings.buckets)


def _instant(text: str) -> datetime.datetime:
    instant = datetime.datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=datetime.timezone.utc)


def _output_result(result: DataFrame, settings: Namespace) -> None:
    if settings.out:
        VersionedFolder(result.sparkSession, settings.out).publish_rows(result)
    else:
        result.show()


def _load_stations(warehouse: Warehouse, settings: Namespace) -> DataFrame:
    if settings.stations:
        return get_listed_stations(
            landing.read_station_lines(warehouse.spark, settings.stations)
        )
    return read_published_stations(warehouse)
