"""Atomic overwrites on non-transactional storage.

Each version is written to a new folder that is not yet visible to readers. Publishing it creates a
small numbered manifest pointing to that folder, and readers use the highest-numbered manifest. As a
result, a failed job has no effect, readers never see partial writes, and no deletes are needed.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hiretide.errors import MissingInputError
from hiretide.sources.files import Location
from hiretide.sources.parquet import ParquetTable
from hiretide.sources.small import create_small_df


class VersionRegistry:
    """Tracks published versions as small, numbered JSON manifests under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.latest_number() > 0

    def latest_number(self) -> int:
        file_names = Location(self.spark, f"{self.root}/editions").names()
        return max(
            (int(name[:-5]) for name in file_names if name.endswith(".json")), default=0
        )

    def latest(self) -> tuple[int, dict]:
        """Return the latest version number and its manifest."""
        version = self.latest_number()
        if not version:
            raise MissingInputError(f"nothing has been published at {self.root} yet")
        return version, json.loads(self._pointer(version).read_text())

    def publish(self, version: int, manifest: dict) -> None:
        """Write a manifest. Fails if a concurrent job has already published this version."""
        self._pointer(version).create_text(
            json.dumps(manifest, indent=2, sort_keys=True)
        )

    @staticmethod
    def unused_name(version: int) -> str:
        """Generate a version folder name that won't collide with unpublished attempts."""
        return f"{version:08d}-{uuid4().hex[:8]}"

    def _pointer(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/editions/{version:08d}.json")


class VersionedFolder(VersionRegistry):
    """A versioned folder of arbitrary files. Readers see the latest published version."""

    def current(self) -> str:
        """Return the path of the latest published version."""
        return f"{self.root}/{self.latest()[1]['folder']}"

    @contextmanager
    def replacing(self, **metadata) -> Iterator[str]:
        """Yield a new version's output path, and publish it with the metadata on success."""
        version = self.latest_number() + 1
        folder = self.unused_name(version)
        yield f"{self.root}/{folder}"
        self.publish(version, {"folder": folder, **metadata})


class VersionedTable(VersionedFolder):
    """A versioned Parquet table that only supports full overwrites."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        super().__init__(spark, root)
        self.schema = schema

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if none has been published."""
        if not self.exists():
            return create_small_df(self.spark, [], self.schema)
        return ParquetTable(self.spark, self.current(), self.schema).read()

    def replace(self, df: DataFrame, **metadata) -> str:
        """Publish `df` as a new version and return its path."""
        with self.replacing(**metadata) as path:
            ParquetTable(self.spark, path, self.schema).append(df)
        return path
