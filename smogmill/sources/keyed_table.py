"""Keyed upserts on plain Parquet, which has no ``MERGE INTO``.

A table is partitioned by time period and station bucket. A write appends rows with new keys and
rewrites only the partitions in which an existing row changes. The files are published as the next
table version, so unlike an in-place overwrite, an interrupted write loses no data.
"""

from __future__ import annotations

import dataclasses
import datetime
import zlib
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    concat_ws,
    crc32,
    desc,
    lit,
    raise_error,
    struct,
    trunc,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from smogmill.errors import SettingsError
from smogmill.functions.instants import utc_day
from smogmill.operators.keyed import join_on_keys
from smogmill.operators.sizing import (
    MOST_BROADCAST_BYTES,
    SORT_PARTITION_CONF,
    broadcast_if_small,
    estimated_bytes,
    repartition_for_sort,
    sort_settings,
)
from smogmill.session import materialize_with_metrics, session_defaults
from smogmill.sources.folders import Folder, VersionedFolder
from smogmill.sources.manifest import Manifest, Partition
from smogmill.sources.schemas import DATE, LONG
from smogmill.sources.tables import create_empty_df

GRAINS = ("day", "month", "year")

# After this many appends, the next write compacts the partition to limit small files.
MOST_APPENDS = 12

# Minimum number of shuffle partitions for a write; Spark then coalesces or splits them by size.
_WRITE_SLOTS = 128

_PARTITION_DISCOVERY_PREFIX = "spark.sql.sources.parallelPartitionDiscovery"

# The rows to stage and the partitions to overwrite.
Change = tuple[DataFrame, set[Partition]]


@dataclasses.dataclass(frozen=True)
class TableLayout:
    """Schema, primary key and partitioning of a table of per-station rows.

    ``time_column`` must not change for a given key. Choose a ``grain`` coarse enough to produce
    large files. On a key conflict, the row with the greater ``precedence`` values is kept, with
    ties going to the last write. Writers may omit those columns; null ranks lowest.
    """

    schema: StructType
    key: tuple[str, ...]
    time_column: str | None = None
    grain: str = "day"
    precedence: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.grain not in GRAINS:
            raise SettingsError(f"unknown grain {self.grain!r}; choose from {GRAINS}")

    def extended(self, *long_columns: str, **overrides: object) -> TableLayout:
        """Return a copy of the layout with extra long columns and ``overrides`` applied."""
        fields = self.schema.fields + [StructField(name, LONG) for name in long_columns]
        return dataclasses.replace(self, schema=StructType(fields), **overrides)


class KeyedTable:
    """A Parquet table with one row per key, using null-safe key comparison.

    The number of station ``buckets`` only takes effect when the table is created.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout, buckets: int = 1
    ):
        if buckets < 1:
            raise SettingsError("a table needs at least one bucket")
        self.layout = layout
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._empty = Manifest(0, f"in_{layout.grain}", buckets, {})

    def version(self) -> int:
        """Return the current version number, or 0 if the table does not exist yet."""
        return self._folder.latest_number()

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.version():
            self._folder.publish(
                lambda staging: self._manifest().write_next(staging, set())
            )

    def require(self) -> None:
        """Raise if the table is missing, so a mistyped path is not treated as an empty table."""
        if not self.version():
            raise SettingsError(f"there is no table at {self._folder.path}")

    def read(self, since: datetime.date | None = None) -> DataFrame:
        """Read the current snapshot, optionally from a UTC day on, pruning earlier partitions."""
        manifest = self._manifest()
        df = self._scan(manifest, self._within(manifest, since, None))
        return df if since is None else df.filter(self._day() >= lit(since))

    def read_station(
        self,
        station_id: str,
        first: datetime.date | None = None,
        last: datetime.date | None = None,
    ) -> DataFrame:
        """Read a station's rows in the periods covering these UTC days, pruning other buckets."""
        manifest = self._manifest()
        bucket = zlib.crc32(station_id.encode()) % manifest.buckets
        partitions = (
            part
            for part in self._within(manifest, first, last)
            if part.bucket == bucket
        )
        return self._scan(manifest, partitions).filter(col("station_id") == station_id)

    def read_days(self, station_days: DataFrame) -> DataFrame:
        """Read rows for the given ``station_id`` and ``day`` pairs, with partition pruning."""
        return self._match_days(self._manifest(), station_days, "left_semi")[0]

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Read the rows whose key appears in ``keys``, with partition pruning."""
        manifest = self._manifest()
        keys, affected, size, _ = self._located(
            manifest, keys, self._day(), self.layout.key
        )
        return self._match_keys(self._scan(manifest, affected), keys, size, "left_semi")

    def read_changed(self, version: int) -> DataFrame:
        """Read all rows of the partitions modified after ``version``."""
        manifest = self._manifest()
        changed = (
            part
            for part, versions in manifest.sources.items()
            if versions[-1] > version
        )
        return self._scan(manifest, changed)

    def upsert(self, rows: DataFrame, withdrawn: DataFrame | None = None) -> None:
        """Upsert ``rows`` and delete ``withdrawn``; keys must be unique across both.

        Rows that are unchanged or have lower precedence than the existing row are skipped.
        """
        source = self._conformed(rows).withColumn("_gone", lit(False))
        if withdrawn is not None:
            source = source.union(
                self._conformed(withdrawn).withColumn("_gone", lit(True))
            )
        self._publish(lambda manifest: self._merge(manifest, source, may_replace=True))

    def insert_missing(self, rows: DataFrame) -> None:
        """Insert the rows whose keys are not in the table yet; keys must be unique."""
        source = self._conformed(rows).withColumn("_gone", lit(False))
        self._publish(lambda manifest: self._merge(manifest, source, may_replace=False))

    def replace_days(self, rows: DataFrame, station_days: DataFrame) -> None:
        """Overwrite the given station-days with ``rows``, leaving all others unchanged."""

        def build_change(manifest: Manifest) -> Change:
            retained, affected = self._match_days(manifest, station_days, "left_anti")
            return (
                self._dealt_out(manifest, retained.unionByName(self._conformed(rows))),
                affected,
            )

        self._publish(build_change)

    def _merge(
        self, manifest: Manifest, source: DataFrame, may_replace: bool
    ) -> Change:
        """Merge by comparing only matched rows; rewrite only changed or fragmented partitions."""
        key = self.layout.key
        columns = self.layout.schema.names
        source_wins = col("_wins")
        retained = self._scan(manifest, [])
        rewritten = set()
        if manifest.sources:
            source, affected, size, count = self._located(
                manifest, source, self._day(), key
            )
            if affected := affected & manifest.sources.keys():
                if size > MOST_BROADCAST_BYTES:
                    return self._merge_in_bulk(
                        manifest, source, count, affected, may_replace
                    )
                conflicts = self._duels(self._stored(manifest, affected), source, size)
                conflicts, (changed, size) = materialize_with_metrics(
                    conflicts.withColumn("_wins", source_wins & lit(may_replace)),
                    collect_set(
                        when(source_wins, self._partition(manifest, self._day()))
                    ),
                    estimated_bytes(conflicts, key),
                )
                rewritten = _parse_partitions(changed) | _find_fragmented_partitions(
                    manifest, affected
                )
                target = self._scan(manifest, rewritten)
                retained = self._match_keys(
                    target, conflicts.filter(source_wins), size, "left_anti"
                )
                source = self._match_keys(
                    source, conflicts.filter(~source_wins), size, "left_anti"
                )
        merged = retained.unionByName(source.filter(~col("_gone")).select(columns))
        return self._dealt_out(manifest, merged), rewritten

    def _merge_in_bulk(
        self,
        manifest: Manifest,
        source: DataFrame,
        source_count: int,
        affected: set[Partition],
        may_replace: bool,
    ) -> Change:
        """Merge a key set too large to broadcast; one shuffle serves both matching and writing."""
        partition_cols = self._partition_columns(manifest, self._day())
        partition = self._partition(manifest, self._day())
        shuffle_key = [*partition_cols, *self.layout.key]
        is_source = col("_gone").isNotNull()
        source_wins = col("_wins")
        target = self._stored(manifest, affected)
        combined = target.unionByName(source).withColumns(partition_cols)
        count = target.count() + source_count
        with session_defaults(self._spark, sort_settings(self._spark, count)):
            flagged, (changed,) = materialize_with_metrics(
                self._paired(
                    repartition_for_sort(combined, count, shuffle_key),
                    shuffle_key,
                    may_replace,
                ),
                collect_set(when(source_wins, partition)),
            )
        rewritten = _parse_partitions(changed) | _find_fragmented_partitions(
            manifest, affected
        )
        is_rewritten = partition.isin(
            [f"{period}/{bucket}" for period, bucket in rewritten]
        )
        deduplicated = flagged.filter(source_wins.isNull() | (source_wins == is_source))
        staged = deduplicated.filter(
            when(is_source, ~col("_gone")).otherwise(is_rewritten)
        )
        return staged.drop("_gone", "_wins"), rewritten

    def _paired(
        self, combined: DataFrame, key: list[str], may_replace: bool
    ) -> DataFrame:
        """Add ``_wins``: whether the key's source row replaces its target; null if unmatched."""
        key_window = (
            Window.partitionBy(key)
            .orderBy(asc_nulls_first("_gone"))
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        window_exprs = {"_held": F.first("_own"), "_claim": F.last("_own")}
        target, source = map(col, window_exprs)
        is_matched = target["gone"].isNull() & source["gone"].isNotNull()
        return (
            combined.withColumn("_own", self._claim())
            .withColumns(
                {name: expr.over(key_window) for name, expr in window_exprs.items()}
            )
            .withColumn(
                "_wins",
                when(is_matched, _should_replace(source, target) & lit(may_replace)),
            )
            .drop("_own", *window_exprs)
        )

    def _duels(self, target: DataFrame, source: DataFrame, key_bytes: int) -> DataFrame:
        """Return the matched target rows, with ``_wins`` marking those to update or delete."""
        key = self.layout.key
        source_metadata = source.select(*key, self._claim().alias("_claim"))
        conflicts = join_on_keys(
            target, broadcast_if_small(source_metadata, key_bytes), key
        )
        source_wins = _should_replace(col("_claim"), self._claim())
        return conflicts.select(*self.layout.schema.names, source_wins.alias("_wins"))

    def _stored(self, manifest: Manifest, partitions: Iterable[Partition]) -> DataFrame:
        """Read target rows in the source schema; a null ``_gone`` marks them as target rows."""
        return self._scan(manifest, partitions).withColumn(
            "_gone", lit(None).cast("boolean")
        )

    def _claim(self) -> Column:
        """Build the conflict resolution struct: delete flag, row hash and precedence."""
        columns = [col(name) for name in self.layout.schema.names]
        row_hash = xxhash64(*columns, *(column.isNull() for column in columns))
        rank = struct(*self.layout.precedence)
        return struct(
            col("_gone").alias("gone"), row_hash.alias("digest"), rank.alias("rank")
        )

    def _manifest(self) -> Manifest:
        manifest = Manifest.read(self._folder)
        if manifest is None and not self.version():
            return self._empty
        if manifest is None or manifest.period_column != self._empty.period_column:
            raise SettingsError(
                f"{self._folder.path} is not partitioned by {self.layout.grain}"
            )
        return manifest

    def _within(
        self,
        manifest: Manifest,
        first: datetime.date | None,
        last: datetime.date | None,
    ) -> list[Partition]:
        """List the partitions overlapping a date range, by comparing ISO date prefixes."""
        prefix_len = {"year": len("yyyy"), "month": len("yyyy-MM"), "day": None}[
            self.layout.grain
        ]
        low = str(first or datetime.date.min)[:prefix_len]
        high = str(last or datetime.date.max)
        bounded = first is not None or last is not None
        return [
            part
            for part in manifest.sources
            if not bounded or low <= part.period <= high
        ]

    def _located(
        self, manifest: Manifest, rows: DataFrame, day: Column, key: Iterable[str]
    ) -> tuple[DataFrame, set[Partition], int, int]:
        """Materialize ``rows`` and return them with their partitions, key bytes and row count.

        The set collected to the driver is bounded by the number of periods and buckets.
        """
        partitions = collect_set(self._partition(manifest, day))
        rows, (affected, size, count) = materialize_with_metrics(
            rows, partitions, estimated_bytes(rows, key), F.count("*")
        )
        return rows, _parse_partitions(affected), size, count

    def _match_keys(
        self, df: DataFrame, rows: DataFrame, size: int, how: str
    ) -> DataFrame:
        key = self.layout.key
        return join_on_keys(df, broadcast_if_small(rows.select(*key), size), key, how)

    def _match_days(
        self, manifest: Manifest, station_days: DataFrame, how: str
    ) -> Change:
        """Semi- or anti-join the affected partitions with ``station_days``."""
        if not manifest.sources:
            return self._scan(manifest, []), set()
        join_key = ["station_id", "_day"]
        days = station_days.select("station_id", "day").toDF(*join_key)
        days, affected, size, _ = self._located(manifest, days, col("_day"), join_key)
        target = self._scan(manifest, affected).withColumn("_day", self._day())
        joined = target.join(broadcast_if_small(days, size), join_key, how)
        return joined.select(self.layout.schema.names), affected

    def _day(self) -> Column:
        column = self.layout.time_column
        if column is None:
            return lit(datetime.date(1970, 1, 1))
        is_date = self.layout.schema[column].dataType == DATE
        return col(column) if is_date else utc_day(col(column))

    def _partition_columns(self, manifest: Manifest, day: Column) -> dict[str, Column]:
        period = day if self.layout.grain == "day" else trunc(day, self.layout.grain)
        return {
            manifest.period_column: period,
            "bucket": crc32("station_id") % manifest.buckets,
        }

    def _partition(self, manifest: Manifest, day: Column) -> Column:
        return concat_ws("/", *self._partition_columns(manifest, day).values())

    def _scan(self, manifest: Manifest, partitions: Iterable[Partition]) -> DataFrame:
        paths = [
            f"{self._folder.path}/{folder}" for folder in manifest.folders(partitions)
        ]
        if not paths:
            return create_empty_df(self._spark, self.layout.schema)
        # By default, listing more than 32 paths launches a Spark job with one task per path.
        parallelism = str(self._spark.sparkContext.defaultParallelism)
        listing_conf = {
            f"{_PARTITION_DISCOVERY_PREFIX}.threshold": "128",
            f"{_PARTITION_DISCOVERY_PREFIX}.parallelism": parallelism,
        }
        with session_defaults(self._spark, listing_conf):
            return self._spark.read.schema(self.layout.schema).parquet(*paths)

    def _conformed(self, rows: DataFrame) -> DataFrame:
        """Cast to the table schema; a null station ID or time column fails the write."""
        missing_precedence = set(self.layout.precedence) - set(rows.columns)
        columns = []
        for field in self.layout.schema:
            column = lit(None) if field.name in missing_precedence else col(field.name)
            column = column.cast(field.dataType)
            if field.name in ("station_id", self.layout.time_column):
                column = coalesce(
                    column, raise_error(f"refused a row without {field.name}")
                )
            columns.append(column.alias(field.name))
        return rows.select(columns)

    def _dealt_out(self, manifest: Manifest, rows: DataFrame) -> DataFrame:
        """Add the partition columns and rebalance, so tasks are evenly sized despite skew."""
        partition_cols = self._partition_columns(manifest, self._day())
        num_partitions = max(_WRITE_SLOTS, self._spark.sparkContext.defaultParallelism)
        return rows.withColumns(partition_cols).hint(
            "rebalance", num_partitions, *partition_cols
        )

    def _publish(self, change: Callable[[Manifest], Change]) -> None:
        """Commit the pre-partitioned rows from ``change``, sorted by station, latest first."""

        def write_version(staging: Folder) -> None:
            manifest = self._manifest()
            time_col = self.layout.time_column
            df, rewritten = change(manifest)
            partition_cols = self._partition_columns(manifest, self._day())
            sort_cols = [
                *partition_cols,
                "station_id",
                *([desc(time_col)] if time_col else []),
            ]
            df.sortWithinPartitions(*sort_cols).write.partitionBy(
                *partition_cols
            ).parquet(staging.path)
            manifest.write_next(staging, rewritten)

        with session_defaults(self._spark, SORT_PARTITION_CONF):
            self._folder.publish(write_version)


def _should_replace(source: Column, target: Column) -> Column:
    return source["gone"] | (
        (source["digest"] != target["digest"]) & (source["rank"] >= target["rank"])
    )


def _find_fragmented_partitions(
    manifest: Manifest, partitions: Iterable[Partition]
) -> set[Partition]:
    return {part for part in partitions if len(manifest.sources[part]) > MOST_APPENDS}


def _parse_partitions(names: Iterable[str]) -> set[Partition]:
    return {
        Partition(period, int(bucket))
        for period, bucket in (n.split("/") for n in names)
    }
