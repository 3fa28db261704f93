"""Write files with explicit names directly from Spark tasks.

Spark's writers generate their own file names and commit files sequentially at the end of a job.
That is too slow for millions of documents and too late for delivery receipts. The folder must be
on a file system accessible to both Arrow and Hadoop.
"""

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from slicepost.sources.storage import Folder


class TaskFolder:
    """Executor-side access to the folder at a ``Folder.uri``."""

    def __init__(self, uri: str):
        # Arrow uses the "s3" scheme where Hadoop uses "s3a".
        self._files, self._root = fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))
        self._last_parent = None

    def read(self, name: str) -> bytes | None:
        try:
            with self._files.open_input_stream(
                f"{self._root}/{name}", compression=None
            ) as stream:
                return stream.read()
        except FileNotFoundError:
            return None

    def write(self, name: str, content: bytes) -> None:
        self.write_chunks(name, [content])

    def write_chunks(self, name: str, chunks: Iterable[bytes]) -> None:
        path = f"{self._root}/{name}"
        parent = path.rpartition("/")[0]
        if parent != self._last_parent:
            self._files.create_dir(parent)
            self._last_parent = parent
        with self._files.open_output_stream(path, compression=None) as stream:
            for chunk in chunks:
                stream.write(chunk)


def write_files(files_df: DataFrame, target: Folder) -> None:
    """Write each row's ``content`` to its relative ``path`` in a new folder.

    Writes are idempotent: a retried task overwrites the same files. A ``_SUCCESS`` marker indicates
    that the output is complete.
    """
    if target.exists():
        raise FileExistsError(f"{target.path} already exists")
    target_uri = target.create().uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = TaskFolder(target_uri)
        for batch in batches:
            for path, content in zip(*batch.columns, strict=True):
                folder.write(path.as_py(), content.as_buffer())
            yield batch.select(["path"])

    paths_df = files_df.selectExpr("path", "binary(content)").mapInArrow(
        write_partition, "path string"
    )
    paths_df.write.format("noop").mode("append").save()
    target.touch("_SUCCESS")
