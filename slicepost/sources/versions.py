"""Versioned Parquet tables with atomic commits.

Each change is written to a new numbered folder and becomes visible only once its commit marker
exists. A job that fails midway therefore leaves the previous state intact, and tables written in
the same version become visible atomically. Assumes a single writer at a time.
"""

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from slicepost.concurrency import map_concurrently
from slicepost.sources.storage import Folder, OwnedFolders, create_empty_df

_COMMIT_MARKER = "_COMMITTED"

# Tag for versions that append to a table. Versions with any other tag overwrite it.
APPEND = "append"


class VersionStore:
    """Manages the table versions under one folder, laid out as ``v00000001/<table>/``."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.spark = folder.spark
        self._own = OwnedFolders()

    @contextmanager
    def commit(self, tag: str = "change") -> Iterator[Folder]:
        """Yield a new version folder to write to, and commit it if the block succeeds."""
        version = self._own.create(self.folder / f"v{self.attempts() + 1:08d}")
        yield version
        version.touch(f"{_COMMIT_MARKER}.{tag}")

    def publish(self, tables: Mapping[str, DataFrame], tag: str = "change") -> None:
        """Commit the given DataFrames, keyed by table name, as a single version."""
        with self.commit(tag) as version:
            map_concurrently(
                self.spark, lambda name: (version / name).write(tables[name]), tables
            )

    def attempts(self) -> int:
        """Return the number of versions started, including uncommitted ones."""
        return max((int(name[1:]) for name in self.folder.glob("v[0-9]*")), default=0)

    def committed(self, tag: str = "*") -> list[str]:
        """Return the names of the committed versions matching ``tag``, oldest first."""
        return [
            marker.split("/")[0]
            for marker in self.folder.glob(f"v[0-9]*/{_COMMIT_MARKER}.{tag}")
        ]

    def latest(self, table: str, initial_df: DataFrame) -> DataFrame:
        """Read the table's last overwrite (or ``initial_df`` if none) plus any later appends."""
        paths = self._published(table)
        if not paths:
            return initial_df
        append_versions = set(self.committed(APPEND))
        overwrite_indices = [
            i
            for i, path in enumerate(paths)
            if path.split("/")[0] not in append_versions
        ]
        if overwrite_indices:
            return self.read(paths[overwrite_indices[-1] :], initial_df.schema)
        return initial_df.union(self.read(paths, initial_df.schema))

    def appended(self, table: str, schema: StructType) -> DataFrame:
        """Read an append-only table across all committed versions."""
        return self.read(self._published(table), schema)

    def read(self, paths: Collection[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder.path}/{p}" for p in paths)
        )

    def newest(self, table: str, partition_column: str) -> dict[str, str]:
        """Map each value of ``partition_column`` to its latest committed partition path."""
        return {
            path.rpartition("=")[2]: path
            for path in self._published(f"{table}/{partition_column}=*")
        }

    def latest_partitions(
        self, table: str, schema: StructType, partition_column: str
    ) -> DataFrame:
        """Read a table in which each version overwrites only the partitions it contains."""
        paths_by_version: dict[str, list[str]] = {}
        for path in self.newest(table, partition_column).values():
            full_path = f"{self.folder.path}/{path}"
            paths_by_version.setdefault(full_path.rsplit("/", 1)[0], []).append(
                full_path
            )
        version_dfs = [
            self.spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
            for base_path, paths in paths_by_version.items()
        ]
        return reduce(
            DataFrame.unionByName, version_dfs, create_empty_df(self.spark, schema)
        )

    def expire(self, retained_paths: Collection[str], partition_column: str) -> None:
        """Delete the partitions written by this instance that are not in ``retained_paths``.

        The latest version and anything written by earlier runs are always retained.
        """
        for version in list(self._own)[:-1]:
            name, partitions = version.path.rpartition("/")[2], version.glob(
                f"*/{partition_column}=*"
            )
            superseded = [
                partition
                for partition in partitions
                if f"{name}/{partition}" not in retained_paths
            ]
            for partition in [None] if superseded == partitions else superseded:
                self._own.remove(version, partition)

    def _published(self, pattern: str) -> list[str]:
        versions = set(self.committed())
        paths = self.folder.glob(f"v[0-9]*/{pattern}") if versions else []
        return [path for path in paths if path.split("/")[0] in versions]
