"""The tables and files that the jobs maintain under one warehouse root directory."""

from __future__ import annotations

import dataclasses

from pyspark.sql import SparkSession

from smogmill.errors import SettingsError
from smogmill.session import get_unique_run_dir
from smogmill.sources import schemas
from smogmill.sources.folders import Folder, VersionedFolder
from smogmill.sources.keyed_table import KeyedTable, TableLayout
from smogmill.sources.manifest import Manifest
from smogmill.sources.schemas import (
    FEED_PAYLOAD,
    TIMESTAMP,
    INT,
    LONG,
    STRING,
    struct_type,
)

STATION_BUCKETS = 16

# Cluster cores per bucket when sizing a single-run warehouse.
CORES_PER_BUCKET = 8

# Lineage columns: a reading's source feed record or history page, if any. For all writers, the
# highest record ID takes precedence, then the highest page ID; directly loaded readings rank last.
_DELIVERY_IDS = ("record_id", "page_id")

READINGS = TableLayout(
    schemas.MEASUREMENTS, schemas.READING_KEY, "measure_date"
).extended(*_DELIVERY_IDS, precedence=_DELIVERY_IDS)
DAILY = TableLayout(schemas.DAILY_AVERAGES, schemas.DAILY_KEY, "day", grain="month")
FEED_REJECTS = TableLayout(
    struct_type(
        record_id=LONG,
        station_id=STRING,
        fetched_at=TIMESTAMP,
        status=STRING,
        raw=FEED_PAYLOAD,
    ),
    key=("record_id",),
    time_column="fetched_at",
)
PAGE_REJECTS = TableLayout(
    struct_type(
        page_id=LONG,
        place=INT,
        station_id=STRING,
        fetched_at=TIMESTAMP,
        status=STRING,
        raw=STRING,
    ),
    key=("station_id", "page_id", "place"),
    time_column="fetched_at",
)


class Warehouse:
    """Storage for one network's readings, daily averages, rejects, checkpoint and station list.

    Readings are partitioned by day and by station ``buckets``. For a small network or a sparse
    archive, avoid small files by using fewer buckets or setting ``readings_grain`` to ``month`` or
    ``year``. Neither setting can change after a table's first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        readings_grain: str = "day",
        buckets: int = STATION_BUCKETS,
    ) -> None:
        if not root:
            raise SettingsError("the warehouse folder is not set")
        self.spark = spark
        self.root = Folder(spark, root)
        self.buckets = buckets
        self.readings = self.table(
            "readings", dataclasses.replace(READINGS, grain=readings_grain)
        )
        self.daily = self.table("daily", DAILY)
        self.feed_rejects = KeyedTable(
            spark, (self.root / "feed_rejects").path, FEED_REJECTS
        )
        self.page_rejects = KeyedTable(
            spark, (self.root / "page_rejects").path, PAGE_REJECTS
        )
        self.checkpoint = self.folder("checkpoint")
        self.station_list = self.folder("station_list")

    @classmethod
    def for_one_run(
        cls,
        spark: SparkSession,
        label: str,
        readings_grain: str = "day",
        fewest_buckets: int = 1,
    ) -> Warehouse:
        """Create an empty warehouse in the shared directory, with buckets scaled to the cluster."""
        buckets = max(
            fewest_buckets, spark.sparkContext.defaultParallelism // CORES_PER_BUCKET
        )
        return cls(spark, get_unique_run_dir(spark, label), readings_grain, buckets)

    def table(self, name: str, layout: TableLayout) -> KeyedTable:
        """Return a keyed table under the warehouse root."""
        return KeyedTable(self.spark, f"{self.root.path}/{name}", layout, self.buckets)

    def folder(self, name: str) -> VersionedFolder:
        """Return a versioned directory under the root, for output that is overwritten in full."""
        return VersionedFolder(self.spark, f"{self.root.path}/{name}")

    def superseded(self) -> list[str]:
        """List directories superseded by newer versions, to be expired once no job reads them."""
        paths = []
        for folder in map(self.folder, self.root.find("*")):
            manifest = Manifest.read(folder)
            paths += folder.superseded(
                manifest.folders(manifest.sources) if manifest else ()
            )
        return paths
