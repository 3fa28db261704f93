"""Shared setup helpers for jobs that operate on report slices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slicepost.reports.bursting import BurstPlan, plan_burst
from slicepost.reports.catalog import STANDARD_REPORTS
from slicepost.reports.definition import Report
from slicepost.reports.subscriptions import FilterMode
from slicepost.sources.namespaces import Source, open_namespace, read_table
from slicepost.sources.tables import RECIPIENTS


def read_active_recipients(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, RECIPIENTS).filter("is_active")


def build_active_burst(
    spark: SparkSession,
    source: Source,
    reports: Sequence[Report] = STANDARD_REPORTS,
    mode: FilterMode = FilterMode.REGION,
    only_format: str | None = None,
    one_pass: bool = False,
) -> BurstPlan:
    """Build the burst plan for active recipients, optionally filtered to one output format."""
    recipients = read_active_recipients(spark, source)
    if only_format:
        recipients = recipients.filter(col("format") == only_format)
    return plan_burst(
        recipients, open_namespace(spark, source).read, reports, mode, one_pass
    )
