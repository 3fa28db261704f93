"""Audit log reads and appends that handle integer overflow without data loss.

A log created by a run has bigint metric columns. A log set up with int columns cannot store values
of 2 ** 31 or more. These are written as null, and the full row is also saved to an overflow table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest

from slicepost.sources.namespaces import Namespace
from slicepost.sources.tables import AUDIT_LOG, WIDE_AUDIT_LOG, Table

AUDIT_OVERFLOW = Table(
    "delivery_audit_overflow",
    "The audit rows with a figure too large for the log's own columns",
    WIDE_AUDIT_LOG.fields,
)


def append_to_log(
    tables: Namespace, audit_df: DataFrame, dedup_filter: Column | None = None
) -> None:
    """Append ``audit_df``, skipping duplicates of the existing rows that match ``dedup_filter``."""
    log_table = tables.as_stored(WIDE_AUDIT_LOG)
    audit_df = audit_df.select(AUDIT_LOG.columns)
    rows_by_table = {log_table: _cast_to_log_schema(audit_df, log_table)}
    if log_table.schema != WIDE_AUDIT_LOG.schema:
        rows_by_table[AUDIT_OVERFLOW] = audit_df.filter(
            greatest(*AUDIT_LOG.may_be_wide) >= 2**31
        )
    for table, new_rows in rows_by_table.items():
        if dedup_filter is not None and tables.stored_schema(table):
            new_rows = new_rows.exceptAll(tables.read(table).filter(dedup_filter))
        if not new_rows.isEmpty():
            tables.create(table)
            tables.append(table, new_rows.hint("rebalance"))


def read_log_with_overflow(tables: Namespace) -> DataFrame:
    """Read the audit log with bigint metrics, restoring exact values from the overflow table."""
    log_table = tables.as_stored(AUDIT_LOG)
    audit_df = tables.read(log_table)
    if tables.stored_schema(AUDIT_OVERFLOW):
        overflow_df = tables.read(AUDIT_OVERFLOW)
        audit_df = audit_df.exceptAll(
            _cast_to_log_schema(overflow_df, log_table)
        ).union(overflow_df)
    return _cast_to_log_schema(audit_df, WIDE_AUDIT_LOG)


def _cast_to_log_schema(df: DataFrame, log_table: Table) -> DataFrame:
    return df.select(
        *(col(field.name).try_cast(field.dataType) for field in log_table.fields)
    )
