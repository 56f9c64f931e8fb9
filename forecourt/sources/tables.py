"""Versioned Parquet tables with atomic, crash-safe commits.

Each write is staged in a new version directory, validated, and then committed with an empty marker
file. Readers never see partial or invalid data, and writes never delete files.

    <table>/v00000001-3fa9c2d1/part-*.parquet
    <table>/_published/v00000001-3fa9c2d1
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.sources.files import Folder, get_hadoop_fs_and_path

_COMMIT_MARKERS_DIR = "_published"
_SCHEMA_FILE = "_schema.json"
_VERSION_PATTERN = re.compile(r"v(\d+)-[0-9a-f]+")

# Version directories created by this run. These are the only ones it is allowed to delete.
_created_in_this_run: set[str] = set()

Check = Callable[[DataFrame], None]


class StagedVersion(NamedTuple):
    """A written but uncommitted version: its directory name and a DataFrame that reads from it."""

    name: str
    rows: DataFrame


class VersionedFolder:
    """A directory of dataset versions, each committed atomically. The latest version is live."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.folder = Folder(spark, self.location)
        self._markers = Folder(spark, f"{self.location}/{_COMMIT_MARKERS_DIR}")

    def versions(self) -> dict[int, str]:
        """Map committed version numbers to their directory names."""
        matches = filter(None, map(_VERSION_PATTERN.fullmatch, self._markers.names()))
        return {int(match[1]): match[0] for match in matches}

    def next_version(self) -> int:
        """Return the version number following the latest committed one."""
        return max(self.versions(), default=0) + 1

    def new_folder_name(self, version: int) -> str:
        """Generate a version directory name that is unique to this write attempt."""
        version_dir = f"v{version:08d}-{uuid.uuid4().hex[:8]}"
        _created_in_this_run.add(f"{self.location}/{version_dir}")
        return version_dir

    def draft(
        self, version: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> StagedVersion:
        """Stage ``df`` as Parquet without committing it."""
        version_dir = self.new_folder_name(version)
        df.write.partitionBy(*partition_by).parquet(f"{self.location}/{version_dir}")
        # Store the schema, since inference is unreliable for empty tables and partition columns.
        self.folder.create_file(f"{version_dir}/{_SCHEMA_FILE}", df.schema.json())
        return StagedVersion(version_dir, self.read_folders([version_dir], df.schema))

    def publish(self, version_dir: str) -> None:
        """Commit a staged version, making it visible to readers."""
        self._markers.create_file(version_dir)

    def read_folders(
        self, dir_names: Iterable[str], schema: StructType | str
    ) -> DataFrame:
        """Read the given directories as one DataFrame, which is empty if there are none."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        paths = [f"{self.location}/{name}" for name in dir_names]
        if not paths:
            return self.spark.range(0).limit(0).to(schema)
        return self.spark.read.schema(schema).parquet(*paths).select(schema.names)

    def live_folders(self) -> list[str]:
        """List the names of the directories that readers need."""
        versions = self.versions()
        return [versions[max(versions)]] if versions else []

    def live_paths(self) -> list[str]:
        """List the full paths of the live directories, for tools unaware of this layout."""
        return [f"{self.location}/{name}" for name in self.live_folders()]

    def obsolete_paths(self) -> list[str]:
        """List unreferenced commit markers and directories. Call only while no job is writing."""
        live_dirs = set(self.live_folders())
        parent_dirs = {
            f"{self.location}/{_COMMIT_MARKERS_DIR}": self._markers,
            self.location: self.folder,
        }
        return [
            f"{location}/{name}"
            for location, folder in parent_dirs.items()
            for name in folder.names()
            if _VERSION_PATTERN.fullmatch(name) and name not in live_dirs
        ]

    def purge(self) -> list[str]:
        """Delete obsolete versions written by this run, markers first, and return their paths.

        Nothing else is deleted, since a directory's name does not prove who wrote it. Versions from
        other runs remain in ``obsolete_paths`` for the storage system's retention tooling.
        """
        owned_paths = [
            path
            for path in self.obsolete_paths()
            if f"{self.location}/{path.rpartition('/')[2]}" in _created_in_this_run
        ]
        for location in owned_paths:
            file_system, path = get_hadoop_fs_and_path(self.spark, location)
            recursive = True
            file_system.delete(path, recursive)
        return owned_paths


class Table(VersionedFolder):
    """A table that is fully overwritten by each write."""

    def replace(
        self,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        check: Check | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame that reads the new version.

        If ``check`` raises, the previous version stays live.
        """
        staged = self.draft(self.next_version(), df, partition_by)
        if check:
            check(staged.rows)
        self.publish(staged.name)
        return staged.rows

    def read(self) -> DataFrame:
        """Read the latest committed version of the table."""
        live_dirs = self.live_folders()
        if not live_dirs:
            raise FileNotFoundError(f"no table has been published at {self.location}")
        schema = json.loads(self.folder.read_file(f"{live_dirs[0]}/{_SCHEMA_FILE}"))
        return self.read_folders(live_dirs, StructType.fromJson(schema))
