"""The manifest of partition directories that make up one version of a keyed table."""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Iterable
from typing import NamedTuple

from smogmill.sources.folders import Folder, VersionedFolder

MANIFEST_FILE = "_manifest.json"


class Partition(NamedTuple):
    """A table partition, identified by its period start date and station bucket."""

    period: str
    bucket: int


@dataclasses.dataclass(frozen=True)
class Manifest:
    """A mapping from each partition to the versions that contain its current data files."""

    version: int
    period_column: str
    buckets: int
    sources: dict[Partition, list[int]]

    @classmethod
    def read(cls, table_dir: VersionedFolder) -> Manifest | None:
        """Read the current manifest, or return ``None`` if the directory is not a keyed table."""
        version = table_dir.latest_number()
        if not (table_dir.version(version) / MANIFEST_FILE).exists():
            return None
        payload = json.loads(table_dir.version(version).read_text(MANIFEST_FILE))
        sources = {
            Partition(period, bucket): versions
            for period, bucket, versions in payload["sources"]
        }
        return cls(version, payload["period_column"], payload["buckets"], sources)

    def folders(self, partitions: Iterable[Partition]) -> list[str]:
        """Return the data directories of the given partitions, relative to the table root."""
        return [
            f"{VersionedFolder.name_of(version)}/{self.period_column}={period}/bucket={bucket}"
            for period, bucket in sorted(partitions)
            for version in self.sources.get((period, bucket), ())
        ]

    def write_next(self, staging: Folder, rewritten: set[Partition]) -> None:
        """Write the next manifest, overwriting ``rewritten`` partitions and appending to others."""
        sources = {
            part: versions
            for part, versions in self.sources.items()
            if part not in rewritten
        }
        for partition_dir in staging.find("*=*/bucket=*"):
            period, bucket = (
                segment.partition("=")[2] for segment in partition_dir.split("/")
            )
            part = Partition(period, int(bucket))
            sources[part] = [*sources.get(part, ()), self.version + 1]
        entries = [(*part, versions) for part, versions in sorted(sources.items())]
        payload = {
            "period_column": self.period_column,
            "buckets": self.buckets,
            "sources": entries,
        }
        staging.write_text(MANIFEST_FILE, json.dumps(payload))
