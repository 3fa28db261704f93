"""Shared cluster storage, and file system operations that Spark's writers do not provide.

This module never overwrites or deletes pre-existing files. It only removes scratch tables and
superseded snapshots created by the current application.
"""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

# Parquet's defaults assume small rows: the writer checks buffer sizes only every 100 rows, and the
# reader loads a full row group at a time. These options bound memory use and keep files small when
# each row holds an entire document.
_DOCUMENT_PARQUET_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_scoped_scratch: ContextVar[list | None] = ContextVar("scoped_scratch", default=None)


class Folder:
    """A folder on any file system accessible through the cluster's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._as_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location on every node."""
        return self._files.makeQualified(self._location).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def create(self) -> "Folder":
        self._files.mkdirs(self._location)
        return self

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match ``pattern``, relative to this folder."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._as_path(self._location, pattern)) or []
        return sorted(
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in matches
        )

    def touch(self, name: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._files.create(self._as_path(self._location, name), False).close()

    def move_to(self, target: "Folder") -> None:
        if not self._files.rename(self._location, target._location):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def read(self, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path)

    def read_partitions(
        self, schema: StructType, column: str, values: Iterable
    ) -> DataFrame:
        """Read the given date or numeric partitions without listing files in other partitions."""
        partition_dirs = {f"{column}={value}" for value in values}.intersection(
            self.glob(f"{column}=*")
        )
        if not partition_dirs:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{name}" for name in partition_dirs))

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        df.write.mode("append").partitionBy(*partition_by).parquet(self.path)

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new Parquet table and return a DataFrame that reads it back."""
        df.write.parquet(self.path)
        return self.read(df.schema)

    def write_documents(self, df: DataFrame) -> DataFrame:
        """Like ``write``, but tuned for rows that may be megabytes in size."""
        df.write.options(**_DOCUMENT_PARQUET_OPTIONS).parquet(self.path)
        return self.read(df.schema)


class OwnedFolders:
    """Tracks the folders created by this instance, so that only it can delete them."""

    def __init__(self):
        self._made: dict[str, Folder] = {}

    def __iter__(self) -> Iterator[Folder]:
        return iter(list(self._made.values()))

    def create(self, folder: Folder) -> Folder:
        if folder.exists():
            raise FileExistsError(f"{folder.path} already exists")
        return self._made.setdefault(folder.path, folder.create())

    def remove(self, folder: Folder, subpath: str | None = None) -> None:
        """Delete a tracked folder, or only ``subpath`` within it if given."""
        target = (
            self._made[folder.path] / subpath
            if subpath
            else self._made.pop(folder.path)
        )
        target._files.delete(target._location, True)


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every machine of the cluster can reach: ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="slicepost-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, prefix: str, path: str | None = None
) -> Folder:
    """Return the folder at ``path``, defaulting to a uniquely named one under the shared root."""
    return Folder(
        spark, path or f"{get_shared_root(spark)}/slicepost/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, documents: bool = False) -> DataFrame:
    """Write ``df`` to a scratch table that survives executor loss, and read it back.

    Set ``documents`` if the rows hold entire documents. Unlike a checkpoint, a Parquet table
    supports column pruning and gives the optimizer accurate size statistics.
    """
    scratch = resolve_output_folder(df.sparkSession, "scratch")
    materialized_df = scratch.write_documents(df) if documents else scratch.write(df)
    if (scope := _scoped_scratch.get()) is None:
        scratch._files.deleteOnExit(scratch._location)
    else:
        scope.append(scratch)
    return materialized_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch tables created in this block when it exits, rather than at shutdown."""
    scratch_folders: list[Folder] = []
    token = _scoped_scratch.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for scratch in scratch_folders:
            scratch._files.delete(scratch._location, True)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    row = lit(None).cast(schema.simpleString()).alias("row")
    return spark.range(1).filter(lit(False)).select(row).select("row.*")
