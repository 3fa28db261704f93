"""Helpers for building test tables and comparing job results with reference SQL."""

import importlib
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from slicepost import settings
from slicepost.plans.index import JOBS
from slicepost.sources.tables import Table

# Force the large-scale code paths, even on inputs of only a few rows.
LARGE_SCALE_CONF = {
    settings.MIN_SPLIT_ROWS.key: "2",
    settings.MAX_BROADCAST_BYTES.key: "0",
    settings.PART_ROWS.key: "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class JobSpec(NamedTuple):
    """A built-in job and its optional reference SQL, which covers all or some output columns."""

    run: Callable[..., DataFrame]
    sql: str | None
    is_whole: bool


def get_all_jobs() -> dict[str, JobSpec]:
    jobs = {}
    for name, job_fn in JOBS.items():
        statements = vars(importlib.import_module(f"{job_fn.__module__}_sql"))
        full_sql = statements.get(name.upper())
        jobs[name] = JobSpec(
            job_fn,
            full_sql or statements.get(f"{name.upper()}_FIGURES"),
            bool(full_sql),
        )
    return jobs


@contextmanager
def configured(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def to_arrow_table(table: Table, rows: Sequence[dict]) -> pa.Table:
    fields = [field.with_nullable(True) for field in to_arrow_schema(table.schema)]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def frame(spark: SparkSession, table: Table, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows))


def write_tables(folder: Path, tables: Mapping[Table, Sequence[dict]]) -> str:
    """Write each table as a Parquet file and return the folder path for use as a job source."""
    folder.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(to_arrow_table(table, rows), folder / f"{table.name}.parquet")
    return str(folder)


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Count the rows shuffled to compute ``df``, which must already have been collected."""

    def sum_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if node_type == "ShuffleExchangeExec" else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def assert_matches_sql(actual: pa.Table, folder: str, job: JobSpec) -> None:
    expected = run_sql(folder, job.sql)
    if job.is_whole:
        assert actual.column_names == expected.column_names
    actual = actual.select(expected.column_names)
    assert [field.type.id for field in actual.schema] == [
        f.type.id for f in expected.schema
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: Sequence[dict], expected: Sequence[dict]) -> None:
    """Assert that rows match in any order, tolerating float error caused by summation order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, want in zip(
        sorted(actual, key=_key), sorted(expected, key=_key), strict=True
    ):
        assert got.keys() == want.keys()
        assert all(
            _values_match(got[name], want[name]) for name in got
        ), f"{got}\n!=\n{want}"


def _key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    exact_values = [
        repr(value.timestamp() if hasattr(value, "timestamp") else value)
        for value in values
        if not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.7e}" for value in values if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-7)
    return actual == expected
