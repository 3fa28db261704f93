"""Namespaces resolve tables by name in a catalog database or a folder.

Parquet tables cannot be updated in place, so edits and feed loads are committed as versions
alongside the table, under ``_versions``. Reads through the namespace include these changes.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from slicepost.functions.sql import literal, quoted
from slicepost.settings import MAX_BATCH_BYTES
from slicepost.sources.storage import Folder, resolve_output_folder
from slicepost.sources.tables import BIGINT, Table
from slicepost.sources.versions import APPEND, VersionStore


class NullConstraintError(ValueError):
    """Raised when a load is rejected because required columns contain nulls."""


class Namespace(ABC):
    """A set of tables that are read, created and appended to using their ``Table`` definitions."""

    spark: SparkSession

    @abstractmethod
    def create(self, *tables: Table) -> None:
        """Create the namespace and the tables if they do not exist."""

    @abstractmethod
    def versions(self, table: Table) -> VersionStore:
        """Return the version store that changes to the table are committed to."""

    @abstractmethod
    def stored_schema(self, table: Table) -> StructType | None:
        """Return the table's physical schema, or None if nothing is stored."""

    @abstractmethod
    def _scan(self, table: Table) -> DataFrame:
        """Read the base table without applying committed versions."""

    @abstractmethod
    def _scan_as_stream(self, table: Table) -> DataFrame:
        """Read the base table as a streaming DataFrame."""

    @abstractmethod
    def _insert(self, table: Table, df: DataFrame) -> None:
        """Append to the base table. ``df`` must have exactly the table's columns."""

    def read(self, table: Table) -> DataFrame:
        """Read the table's declared columns, in order, with all committed changes applied."""
        table = self.as_stored(table)
        return self.versions(table).latest(
            table.name, _conform_to_schema(table, self._scan(table))
        )

    def stream(self, table: Table) -> DataFrame:
        """Like ``read``, but return a stream of the existing rows and all later appends."""
        if self.versions(table).committed():
            raise ValueError(
                f"{table.name} changes by versions, which a stream cannot follow"
            )
        table = self.as_stored(table)
        return _conform_to_schema(table, self._scan_as_stream(table))

    def as_stored(self, table: Table) -> Table:
        """Return the table definition with integer widths matching the stored schema."""
        schema = self.stored_schema(table) if table.may_be_wide else None
        return (
            table.resized([c.name for c in schema if c.dataType == BIGINT])
            if schema
            else table
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows by column name in a single write. Missing columns get their defaults."""
        df = _conform_to_schema(self.as_stored(table), _with_defaults(table, df))
        versions = self.versions(table)
        if versions.committed():
            versions.publish({table.name: df}, APPEND)
        else:
            self._insert(table, df)

    def load(
        self, table: Table, df: DataFrame, columns: Sequence[str] | None = None
    ) -> None:
        """Append external data, mapped by position to ``columns`` (default: all table columns).

        Parquet does not enforce NOT NULL, so the constraint is validated before writing.
        """
        unknown_columns = set(columns or ()) - set(table.columns)
        if unknown_columns:
            raise ValueError(
                f"{table.name} has no column {', '.join(sorted(unknown_columns))}"
            )
        renamed_df = _with_defaults(table, df.toDF(*(columns or table.columns)))
        df = _conform_to_schema(self.as_stored(table), renamed_df)
        _validate_required_columns(table, df)
        self.append(table, df)

    def _stream_reader(self) -> DataStreamReader:
        return self.spark.readStream.option(
            "maxBytesPerTrigger", MAX_BATCH_BYTES.get(self.spark)
        )


class FolderNamespace(Namespace):
    """Tables stored at ``<path>/<table name>.parquet``, each a folder or a read-only file."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def versions(self, table: Table) -> VersionStore:
        return VersionStore(Folder(self.spark, f"{self.path}/_versions/{table.name}"))

    def stored_schema(self, table: Table) -> StructType | None:
        if not (
            Folder(self.spark, self._path(table)).exists()
            and self._scan(table).inputFiles()
        ):
            return None
        return self.spark.read.parquet(self._path(table)).schema

    def create(self, *tables: Table) -> None:
        for table in tables:
            folder = Folder(self.spark, self._path(table))
            if folder.is_file():
                raise NotADirectoryError(
                    f"{folder.path} must be a folder for rows to be appended"
                )
            folder.create()

    def _scan(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self._path(table))

    def _scan_as_stream(self, table: Table) -> DataFrame:
        # The streaming file source treats a plain path as a folder. A glob also matches a file.
        pattern = f"{self.path}/{table.name}[.]parquet"
        return self._stream_reader().schema(table.schema).parquet(pattern)

    def _insert(self, table: Table, df: DataFrame) -> None:
        df.write.mode("append").parquet(self._path(table))

    def _path(self, table: Table) -> str:
        return f"{self.path}/{table.name}.parquet"


class CatalogNamespace(Namespace):
    """Tables in a catalog. ``name`` is ``database`` or ``catalog.database``."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.location = location
        self._name = ".".join(quoted(part) for part in name.split("."))

    def versions(self, table: Table) -> VersionStore:
        metadata = dict(self.spark.sql(f"DESCRIBE NAMESPACE {self._name}").collect())
        return VersionStore(
            Folder(self.spark, metadata["Location"]) / "_versions" / table.name
        )

    def stored_schema(self, table: Table) -> StructType | None:
        exists = self.spark.catalog.tableExists(self.qualified(table))
        return self._scan(table).schema if exists else None

    def create(self, *tables: Table) -> None:
        location = f" LOCATION {literal(self.location)}" if self.location else ""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self._name}{location}")
        for table in tables:
            columns_ddl = ", ".join(
                f"{quoted(column.name)} {column.dataType.simpleString()}"
                + ("" if column.nullable else " NOT NULL")
                + (
                    f" DEFAULT {default}"
                    if (default := table.defaults.get(column.name))
                    else ""
                )
                + (
                    f" COMMENT {literal(comment)}"
                    if (comment := table.notes.get(column.name))
                    else ""
                )
                for column in table.fields
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({columns_ddl}) "
                f"USING parquet COMMENT {literal(table.comment)}"
            )

    def qualified(self, table: Table) -> str:
        """Return the qualified table name, quoted for use in SQL."""
        return f"{self._name}.{quoted(table.name)}"

    def _scan(self, table: Table) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def _scan_as_stream(self, table: Table) -> DataFrame:
        return self._stream_reader().table(self.qualified(table))

    def _insert(self, table: Table, df: DataFrame) -> None:
        df.write.insertInto(self.qualified(table))


class OverlayNamespace(Namespace):
    """A view of ``base`` that stores changes to selected tables separately, in ``overlay_paths``."""

    def __init__(self, base: Namespace, overlay_paths: Mapping[Table, str]):
        self.spark = base.spark
        self._base = base
        self._apart = {
            table.name: VersionStore(Folder(base.spark, path))
            for table, path in overlay_paths.items()
        }

    def create(self, *tables: Table) -> None:
        self._base.create(*tables)

    def versions(self, table: Table) -> VersionStore:
        return self._apart.get(table.name) or self._base.versions(table)

    def stored_schema(self, table: Table) -> StructType | None:
        return self._base.stored_schema(table)

    def _scan(self, table: Table) -> DataFrame:
        return (
            self._base.read(table)
            if table.name in self._apart
            else self._base._scan(table)
        )

    def _scan_as_stream(self, table: Table) -> DataFrame:
        return self._base.stream(table)

    def _insert(self, table: Table, df: DataFrame) -> None:
        if table.name in self._apart:
            self.versions(table).publish({table.name: df}, APPEND)
        else:
            self._base.append(table, df)


# A job's table source: a namespace, or the path to a folder of Parquet tables.
Source = Namespace | str


def open_namespace(spark: SparkSession, source: Source) -> Namespace:
    return source if isinstance(source, Namespace) else FolderNamespace(spark, source)


def read_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    return open_namespace(spark, source).read(table)


def open_writable_namespace(
    spark: SparkSession, source: Source, table: Table, output_dir: str | None
) -> Namespace:
    """Return the namespace in which a job commits its changes to ``table``.

    This is ``source`` itself if it is a namespace. If ``source`` is a path or ``output_dir`` is
    given, changes are written to an overlay and the source is left unmodified.
    """
    if isinstance(source, Namespace) and output_dir is None:
        return source
    overlay_path = resolve_output_folder(spark, table.name, output_dir).path
    return OverlayNamespace(open_namespace(spark, source), {table: overlay_path})


def _conform_to_schema(table: Table, df: DataFrame) -> DataFrame:
    """Select the table's columns in schema order and cast them to their declared types."""
    column_types = {
        quoted(column.name): column.dataType.simpleString() for column in table.fields
    }
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in column_types.items())
    )


def _with_defaults(table: Table, df: DataFrame) -> DataFrame:
    missing_columns = [name for name in table.columns if name not in df.columns]
    return df.withColumns(
        {name: expr(table.defaults.get(name, "NULL")) for name in missing_columns}
    )


def _validate_required_columns(table: Table, df: DataFrame) -> None:
    null_checks = {name: col(name).isNull() for name in table.required_columns}
    if not null_checks:
        return
    # Predicate pushdown lets the scan use Parquet's null counts to skip row groups without nulls.
    invalid_df = df.filter(reduce(or_, null_checks.values()))
    null_counts = invalid_df.agg(
        *(count_if(is_null).alias(name) for name, is_null in null_checks.items())
    ).first()
    violations = [
        f"{name} ({count})" for name, count in null_counts.asDict().items() if count
    ]
    if violations:
        raise NullConstraintError(
            f"Nulls in required columns of {table.name}: {', '.join(violations)}"
        )
