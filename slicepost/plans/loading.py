"""Table creation and data loading jobs."""

import uuid
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from slicepost.concurrency import map_concurrently
from slicepost.functions.times import start_of_day
from slicepost.operators import feed
from slicepost.operators.joins import lookup, union_all
from slicepost.plans import DEFAULT_RUN_TIME
from slicepost.rendering.html import render_html_documents
from slicepost.reports.bursting import plan_burst
from slicepost.reports.catalog import PORTFOLIO_SUMMARY
from slicepost.reports.subscriptions import has_known_report_type
from slicepost.sources.archive import DAY_COLUMN, AuditArchive, with_delivery_date
from slicepost.sources.namespaces import (
    CatalogNamespace,
    Source,
    open_namespace,
    open_writable_namespace,
    read_table,
)
from slicepost.sources.storage import materialize, resolve_output_folder
from slicepost.sources.tables import (
    AUDIT_LOG,
    COLLECTIONS,
    PORTFOLIO_FEED,
    PORTFOLIOS,
    RECIPIENTS,
    Table,
)
from slicepost.sources.versions import APPEND

LOADED_TABLES = (RECIPIENTS, PORTFOLIOS, COLLECTIONS)
REPORT_TABLES = (*LOADED_TABLES, AUDIT_LOG)


def setup_and_load(
    spark: SparkSession, source: Source, namespace: str | None = None
) -> DataFrame:
    """Create the report tables in a catalog namespace, then load and count ``LOADED_TABLES``."""
    target = _resolve_namespace(spark, namespace)
    target.create(*REPORT_TABLES)
    map_concurrently(
        spark,
        lambda table: target.load(table, read_table(spark, source, table)),
        LOADED_TABLES,
    )
    # Rerun setup before counting to show that it is idempotent and preserves loaded data.
    target.create(*REPORT_TABLES)
    return table_row_counts(spark, target)


def table_bootstrap(
    spark: SparkSession, source: Source, namespace: str | None = None
) -> DataFrame:
    """Create the four report tables and check each source column against its NOT NULL setting."""
    _resolve_namespace(spark, namespace).create(*REPORT_TABLES)

    def profile_table(table: Table) -> DataFrame:
        column_profiles = [
            struct(
                lit(table.name).alias("table_name"),
                lit(column.name).alias("column_name"),
                lit(column.dataType.simpleString()).alias("data_type"),
                lit(not column.nullable).alias("required"),
                lit(table.defaults.get(column.name))
                .cast("string")
                .alias("default_value"),
                count_if(col(column.name).isNull()).alias("null_rows"),
            )
            for column in table.fields
        ]
        profile_df = read_table(spark, source, table).agg(
            array(*column_profiles).alias("columns")
        )
        return profile_df.select(inline("columns"))

    is_loadable = ~col("required") | (col("null_rows") == 0)
    return union_all(map(profile_table, REPORT_TABLES)).withColumn(
        "loadable", is_loadable
    )


def data_dictionary(
    spark: SparkSession, source: Source, namespace: str | None = None
) -> DataFrame:
    """Load the four report tables and return each column's catalog metadata and statistics."""
    target = _resolve_namespace(spark, namespace)
    target.create(*REPORT_TABLES)

    def load_and_describe(table: Table) -> DataFrame:
        target.append(table, read_table(spark, source, table))
        table_df = spark.table(target.qualified(table))
        catalog_entry = spark.catalog.getTable(target.qualified(table))
        column_profiles = [
            struct(
                lit(catalog_entry.name).alias("table_name"),
                lit(column.name).alias("column_name"),
                lit(position).alias("position"),
                lit(column.dataType.simpleString()).alias("data_type"),
                lit(catalog_entry.description).cast("string").alias("table_comment"),
                lit(column.metadata.get("comment"))
                .cast("string")
                .alias("column_comment"),
                count("*").alias("row_count"),
                count_if(isnull(column.name)).alias("null_rows"),
                count_distinct(column.name).alias("distinct_values"),
            )
            for position, column in enumerate(table_df.schema, start=1)
        ]
        return table_df.agg(array(*column_profiles).alias("columns")).select(
            inline("columns")
        )

    return union_all(map_concurrently(spark, load_and_describe, REPORT_TABLES))


def table_scan(
    spark: SparkSession, source: Source, table: Table = PORTFOLIOS
) -> DataFrame:
    """Read a table by name using its declared schema."""
    return read_table(spark, source, table)


def table_load(
    spark: SparkSession,
    source: Source,
    table: Table = COLLECTIONS,
    namespace: str | None = None,
) -> DataFrame:
    """Append source rows by column position to the matching catalog table and read it back."""
    target = _resolve_namespace(spark, namespace)
    target.create(table)
    target.load(table, read_table(spark, source, table))
    return target.read(table)


def table_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows of the recipient config and of the two fact tables."""
    return union_all(
        read_table(spark, source, table).agg(
            lit(table.name).alias("table_name"), count("*").alias("row_count")
        )
        for table in LOADED_TABLES
    )


def portfolio_feed_load(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    inbox: Source | None = None,
) -> DataFrame:
    """Append valid feed lines to the portfolio table and quarantine invalid ones.

    The feed is read from ``inbox`` if given, otherwise from ``source``. Returns the validation
    result for each line. Line IDs are committed together with their rows, so reruns are idempotent.
    """
    tables = open_writable_namespace(spark, source, PORTFOLIOS, output_dir)
    versions = tables.versions(PORTFOLIOS)
    if tables is not source and not versions.committed():
        versions.publish({PORTFOLIOS.name: tables.read(PORTFOLIOS)})

    validated_df = feed.validate_lines(
        read_table(spark, inbox or source, PORTFOLIO_FEED)
    )
    loaded_ids_df = versions.appended("lines", validated_df.select("line_id").schema)
    new_lines_df = validated_df.join(loaded_ids_df, "line_id", "anti")
    versions.publish(
        {
            PORTFOLIOS.name: feed.get_valid_lines(new_lines_df).select(
                PORTFOLIOS.columns
            ),
            "quarantine": feed.get_rejected_lines(new_lines_df),
            "lines": new_lines_df.select("line_id"),
        },
        APPEND,
    )

    is_accepted = col("bad_column").isNull().alias("accepted")
    return validated_df.select(
        "line_id", is_accepted, "bad_column", *PORTFOLIOS.columns
    )


def portfolio_feed_upsert(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    inbox: Source | None = None,
) -> DataFrame:
    """Upsert the latest valid feed line for each key into the portfolio table."""
    tables = open_writable_namespace(spark, source, PORTFOLIOS, output_dir)
    validated_df = feed.validate_lines(
        read_table(spark, inbox or source, PORTFOLIO_FEED)
    )
    merged_df = feed.upsert(
        tables.read(PORTFOLIOS), feed.get_latest_per_key(validated_df)
    )
    versions = tables.versions(PORTFOLIOS)
    line_ids_df = validated_df.select("line_id")
    new_lines_df = validated_df.join(
        versions.appended("lines", line_ids_df.schema), "line_id", "anti"
    )
    versions.publish(
        {
            PORTFOLIOS.name: merged_df,
            "quarantine": feed.get_rejected_lines(new_lines_df),
            "lines": new_lines_df.select("line_id"),
        }
    )
    return versions.latest(PORTFOLIOS.name, merged_df)


def changed_report_refresh(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Re-render HTML bodies only for portfolio recipients whose region has updates in the feed.

    Returns each affected recipient with the report's row count and outstanding balance before
    and after the upsert.
    """
    tables = open_namespace(spark, source)
    portfolios_df = tables.read(PORTFOLIOS)
    updates_df = feed.get_latest_per_key(
        feed.validate_lines(tables.read(PORTFOLIO_FEED))
    )

    region = col("region").alias("filter_value")
    changed_regions_df = updates_df.groupBy(region).agg(
        count("*").alias("changed_keys")
    )
    baseline_df = portfolios_df.groupBy(region).agg(
        count("*").alias("rows_before"),
        F.sum("total_outstanding_eur").alias("outstanding_before"),
    )
    recipients_df = materialize(
        tables.read(RECIPIENTS)
        .filter(col("is_active") & has_known_report_type([PORTFOLIO_SUMMARY]))
        .transform(
            lookup,
            changed_regions_df.join(baseline_df, "filter_value", "left"),
            "filter_value",
        )
    )
    merged_df = feed.upsert(portfolios_df, updates_df).drop("change")
    burst = plan_burst(recipients_df, lambda table: merged_df, [PORTFOLIO_SUMMARY])
    refreshed_df = render_html_documents(burst, run_time).select(
        "recipient_id",
        "filter_value",
        "changed_keys",
        zeroifnull("rows_before").alias("rows_before"),
        col("row_count").alias("rows_after"),
        "outstanding_before",
        col("total_outstanding").alias("outstanding_after"),
        "html",
    )
    return (
        resolve_output_folder(spark, "refreshed", output_dir)
        .write_documents(refreshed_df)
        .drop("html")
    )


def audit_archive(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Archive the audit log, optionally only ``days``, and return source and archive counts."""
    audit_df = with_delivery_date(read_table(spark, source, AUDIT_LOG))
    if days is not None:
        start_time = start_of_day(lit(min(days, default=date.max)))
        audit_df = audit_df.filter(
            (col("delivered_at") >= start_time) & col(DAY_COLUMN).isin(list(days))
        )
    archive = AuditArchive(resolve_output_folder(spark, "audit-archive", output_dir))
    archive.replace_days(audit_df.drop(DAY_COLUMN))

    source_counts_df = audit_df.groupBy(DAY_COLUMN, "status").agg(
        count("*").alias("source_rows")
    )
    archive_counts_df = (
        archive.read()
        .groupBy(DAY_COLUMN, "status")
        .agg(
            count("*").alias("archived_rows"),
            count_distinct("delivery_id").alias("deliveries"),
            F.sum("file_size_bytes").alias("total_bytes"),
        )
    )
    return source_counts_df.join(archive_counts_df, [DAY_COLUMN, "status"])


def _resolve_namespace(spark: SparkSession, namespace: str | None) -> CatalogNamespace:
    """Return the named namespace, or a uniquely named one located in the shared folder."""
    if namespace:
        return CatalogNamespace(spark, namespace)
    name = f"reports_{uuid.uuid4().hex}"
    return CatalogNamespace(
        spark, name, location=resolve_output_folder(spark, "namespace").path
    )
