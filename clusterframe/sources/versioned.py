"""Versioned output directories that are never overwritten.

Each write goes to a new numbered subdirectory and is committed by a marker file, written last.
Readers therefore never see partial results, an interrupted job can safely be rerun, and earlier
versions remain readable. Cleanup is left to the storage system's retention policy.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from clusterframe.sources.files import create_marker, glob_paths
from clusterframe.sources.scratch import new_folder

_PUBLISH_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class VersionedFolder:
    """A directory of numbered versions, each containing a set of named Parquet tables.

    Concurrent writers are not supported.
    """

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> Self:
        """Return an empty VersionedFolder under the session's checkpoint directory."""
        return cls(spark, new_folder(spark, purpose))

    def versions(self) -> dict[int, str]:
        """Map each published version number to its path, in ascending order."""
        markers = glob_paths(self.spark, self.root, f"v*-*/{_PUBLISH_MARKER}")
        paths = (marker.removesuffix(f"/{_PUBLISH_MARKER}") for marker in markers)
        return {int(path.rpartition("/v")[2].partition("-")[0]): path for path in paths}

    def has(self, version: int) -> bool:
        """Return whether `version` has been published."""
        return bool(
            glob_paths(
                self.spark, self.root, f"{_version_prefix(version)}*/{_PUBLISH_MARKER}"
            )
        )

    def path(self, version: int | None = None) -> str:
        """Return the path of `version`, defaulting to the latest."""
        versions = self.versions()
        target_version = max(versions, default=0) if version is None else version
        if target_version not in versions:
            raise FileNotFoundError(
                f"{self.root} holds no complete version {target_version}"
            )
        return versions[target_version]

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """Read `table` at `version`, defaulting to the latest."""
        return self.spark.read.parquet(f"{self.path(version)}/{table}")

    def table_paths(self, table: str) -> dict[int, str]:
        """Return the path of `table` in each published version that contains it."""
        existing_paths = set(glob_paths(self.spark, self.root, f"v*-*/{table}"))
        paths = {
            version: f"{path}/{table}" for version, path in self.versions().items()
        }
        return {
            version: path for version, path in paths.items() if path in existing_paths
        }

    def read_all(self, table: str) -> DataFrame:
        """Read the union of `table` across all published versions."""
        paths = self.table_paths(table)
        if not paths:
            raise FileNotFoundError(f"{self.root} holds no complete table {table!r}")
        return self.spark.read.parquet(*paths.values())

    @contextmanager
    def new_version(self, version: int | None = None) -> Iterator[str]:
        """Yield the path for a new version and publish it if the block succeeds."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        path = f"{self.root}/{_version_prefix(version)}{uuid.uuid4().hex[:8]}"
        yield path
        create_marker(self.spark, f"{path}/{_PUBLISH_MARKER}")

    def publish(self, version: int | None = None, **tables: DataFrame) -> None:
        """Write and publish `tables` as a single version, defaulting to the next one."""
        with self.new_version(version) as path:
            for name, df in tables.items():
                df.write.parquet(f"{path}/{name}")


def _version_prefix(version: int) -> str:
    return f"v{version:010d}-"
