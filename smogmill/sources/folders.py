"""Output directories that are updated only after a successful write, on any Hadoop file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from smogmill.errors import WriteConflictError
from smogmill.session import session_defaults

_VERSION_GLOB = "v" + "[0-9]" * 8

# By default, a task keeps one file open and first sorts all its rows by the partition columns.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


class Folder:
    """Wrapper for the Hadoop FileSystem operations that Spark's writers don't expose."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._hadoop_path)

    def create(self) -> None:
        """Create the directory and its parents if they don't exist."""
        self._files.mkdirs(self._hadoop_path)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus((self / pattern)._hadoop_path) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file in the directory, failing if it already exists."""
        stream = self._files.create((self / name)._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file from the directory."""
        stream = self._files.open((self / name)._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: Folder) -> None:
        """Rename the directory to ``target``, which must not already exist."""
        moved = not target.exists() and self._files.rename(
            self._hadoop_path, target._hadoop_path
        )
        # If the target appeared just after the check, Hadoop moves the source into it instead.
        if not moved or (target / self._hadoop_path.getName()).exists():
            raise WriteConflictError(f"could not publish {target.path}")

    @contextmanager
    def scratch(self) -> Iterator[Folder]:
        """Yield a unique hidden path inside the directory, and delete it recursively on exit."""
        scratch_dir = self / f"_scratch-{uuid.uuid4().hex}"
        try:
            yield scratch_dir
        finally:
            self._files.delete(scratch_dir._hadoop_path, True)


class VersionedFolder(Folder):
    """A directory of numbered versions (``v00000001``, ``v00000002``, ...); the highest is current.

    Each version is written to a hidden staging directory and renamed when complete, so readers
    never see partial output and a failed write leaves the current version unchanged. Like Spark's
    streaming checkpoints, this requires a file system with atomic directory renames. Published
    versions are never modified or deleted.
    """

    def versions(self) -> list[str]:
        """Return the names of the published versions, oldest first."""
        return self.find(_VERSION_GLOB)

    @staticmethod
    def name_of(version_number: int) -> str:
        """Format a version number as a directory name."""
        return f"v{version_number:08d}"

    def version(self, version_number: int) -> Folder:
        """Return the directory of the given version."""
        return self / self.name_of(version_number)

    def latest_number(self) -> int:
        """Return the latest version number, or 0 if none exists, without opening any version."""
        sorted_statuses = self._files.globStatus((self / _VERSION_GLOB)._hadoop_path)
        return (
            int(sorted_statuses[len(sorted_statuses) - 1].getPath().getName()[1:])
            if sorted_statuses
            else 0
        )

    def latest(self) -> str | None:
        """Return the path of the latest version, or ``None`` if none has been published."""
        version_number = self.latest_number()
        return self.version(version_number).path if version_number else None

    def superseded(self, active_partitions: Iterable[str] = ()) -> Iterator[str]:
        """Yield each older version's path, or only its unused partitions if some are active."""
        active_partitions = set(active_partitions)
        for version in self.versions()[:-1]:
            partitions = self.find(f"{version}/*=*/*=*")
            unused_partitions = [
                name for name in partitions if name not in active_partitions
            ]
            for name in (
                [version] if unused_partitions == partitions else unused_partitions
            ):
                yield f"{self.path}/{name}"

    def publish(self, write_fn: Callable[[Folder], None]) -> str:
        """Stage the output of ``write_fn``, commit it as the next version and return its path.

        Raises :class:`WriteConflictError` if another writer has published in the meantime.
        """
        target = self.version(self.latest_number() + 1)
        with self.scratch() as staging:
            write_fn(staging)
            staging.move_to(target)
        return target.path

    def publish_rows(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Publish ``df`` as Parquet and return a DataFrame that reads the published files.

        Rows are written without a sort as long as ``partition_by`` has low cardinality.
        """
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        with session_defaults(
            self.spark, _CONCURRENT_WRITER_CONF if partition_by else {}
        ):
            path = self.publish(lambda staging: writer.parquet(staging.path))
        return self.spark.read.schema(df.schema).parquet(path)
