"""Base classes for streaming jobs, providing checkpointing and exactly-once batch commits.

No job uses a watermark. Audit rows and requests can arrive days late and must still be processed,
so long-lived state is stored in tables instead of the streaming state store.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from slicepost.operators.joins import null_safe_join
from slicepost.settings import STREAM_BUCKETS
from slicepost.sources.namespaces import Source, open_namespace
from slicepost.sources.storage import (
    Folder,
    materialize,
    create_empty_df,
    scratch_scope,
)
from slicepost.sources.tables import Table
from slicepost.sources.versions import VersionStore

BUCKET_COLUMN = "bucket"


class StreamJob(ABC):
    """A job that incrementally updates a table under ``folder`` from a ``source`` stream."""

    source: Table

    def __init__(self, folder: Folder):
        self.folder = folder
        self.spark = folder.spark
        self.versions = VersionStore(folder / "versions")

    def catch_up(self, tables: Source) -> DataFrame:
        """Process the rows appended to the source since the last run and return ``table()``."""
        stream_df = open_namespace(self.spark, tables).stream(self.source)
        self.writer(stream_df).trigger(availableNow=True).start().awaitTermination()
        return self.table()

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build a writer that resumes from its checkpoint, ready for a trigger and ``start``."""
        return (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", (self.folder / "progress").path)
            .foreachBatch(self.take_batch)
        )

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch, unless it is a replay of one committed before a restart."""
        tag = f"batch-{batch_id}"
        if self.versions.committed(tag):
            # The batch must still be evaluated, or a streaming aggregation won't commit its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(), self.versions.commit(tag) as version:
            self.write(batch_df, version)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def write(self, batch_df: DataFrame, version: Folder) -> None:
        """Write the changes from one micro-batch of ``transform`` output."""

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the result table as of the last committed batch."""


class KeyedJob(StreamJob):
    """A job whose ``tables`` are hash-bucketed by ``key``. A batch rewrites only affected buckets.

    A superseded bucket snapshot is retained for one more batch so that in-flight reads have time
    to finish. Snapshots written by earlier runs of the job are never deleted.
    """

    key: Sequence[str]
    tables: Sequence[str]

    def __init__(self, folder: Folder):
        super().__init__(folder)
        if not folder.glob("buckets-*"):
            folder.create().touch(f"buckets-{STREAM_BUCKETS.get(self.spark)}")
        self.bucket_count = int(folder.glob("buckets-*")[0].removeprefix("buckets-"))

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_snapshots = self._snapshots()
        super().take_batch(batch_df, batch_id)
        self.versions.expire(previous_snapshots | self._snapshots(), BUCKET_COLUMN)

    def bucket(self) -> Column:
        return pmod(xxhash64(*self.key), lit(self.bucket_count)).alias(BUCKET_COLUMN)

    def touched_by(self, rows: DataFrame) -> list[int]:
        return [
            bucket_id
            for (bucket_id,) in rows.select(self.bucket()).distinct().collect()
        ]

    def stored(
        self, table: str, schema: StructType, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current rows of ``table`` from the given ``buckets`` (all by default)."""
        latest_paths = self.versions.newest(table, BUCKET_COLUMN)
        paths = [
            path
            for bucket_id, path in latest_paths.items()
            if buckets is None or int(bucket_id) in buckets
        ]
        return self.versions.read(paths, schema)

    def replace(
        self, target: Folder, rows: DataFrame, buckets: Collection[int]
    ) -> None:
        """Overwrite the given ``buckets`` with ``rows``, which may leave some of them empty."""
        target.append(
            rows.select("*", self.bucket()).hint("rebalance", BUCKET_COLUMN),
            [BUCKET_COLUMN],
        )
        for bucket_id in buckets:
            (target / f"{BUCKET_COLUMN}={bucket_id}").create()

    def _snapshots(self) -> set[str]:
        return {
            path
            for name in self.tables
            for path in self.versions.newest(name, BUCKET_COLUMN).values()
        }


class AggregateJob(KeyedJob):
    """A streaming aggregation whose results are upserted into a table with one row per ``key``."""

    tables = ("current",)

    def write(self, batch_df: DataFrame, version: Folder) -> None:
        updates_df = materialize(batch_df)
        buckets = self.touched_by(updates_df)
        existing_df = self.stored("current", batch_df.schema, buckets)
        unchanged_df = null_safe_join(
            existing_df, updates_df.select(*self.key), self.key, "anti"
        )
        self.replace(version / "current", updates_df.union(unchanged_df), buckets)

    def table(self) -> DataFrame:
        return self.stored(
            "current",
            self.transform(create_empty_df(self.spark, self.source.schema)).schema,
        )
