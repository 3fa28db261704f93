"""Built-in report definitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, try_sum, when

from slicepost.functions import numbers
from slicepost.reports.definition import SLICE_ID, Kpi, Report
from slicepost.sources.tables import COLLECTIONS, ORDER_LINES, PORTFOLIOS


def _with_recovery_pct(rows: DataFrame) -> DataFrame:
    recovery_pct = numbers.safe_percent("collected_eur", "total_outstanding_eur")
    return rows.withColumn("recovery_pct", recovery_pct)


def _with_closure_pct(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "closure_pct", numbers.safe_percent("closed_cases", "new_cases")
    )


def _aggregate_by_client(rows: DataFrame) -> DataFrame:
    def sum_as_decimal(column: str) -> Column:
        """Sum exactly as decimals, falling back to a floating-point sum on overflow or NaN."""
        decimal_value = col(column).try_cast("decimal(28,2)")
        exact_sum = when(
            count(decimal_value) == count(column), try_sum(decimal_value).cast("double")
        )
        return coalesce(exact_sum, F.sum(column))

    return rows.groupBy(SLICE_ID, "client_name").agg(
        count("*").alias("portfolios"),
        sum_as_decimal("total_outstanding_eur").alias("outstanding_eur"),
        sum_as_decimal("collected_eur").alias("collected_eur"),
    )


def _select_statement_lines(rows: DataFrame) -> DataFrame:
    return rows.select(
        SLICE_ID,
        col("l_shipdate").cast("date").alias("ship_date"),
        col("l_orderkey").cast("string").alias("order_key"),
        col("l_linenumber").alias("line_number"),
        col("l_partkey").cast("string").alias("part_key"),
        col("l_quantity").alias("quantity"),
        col("l_discount").alias("discount_rate"),
        (col("l_extendedprice") * (1 - col("l_discount"))).alias("net_amount"),
    )


PORTFOLIO_SUMMARY = Report(
    name="portfolio_summary",
    source=PORTFOLIOS,
    shape=_with_recovery_pct,
    largest_first="total_outstanding_eur",
    kpis=(
        Kpi("total_outstanding", "sum", "total_outstanding_eur"),
        Kpi("total_collected", "sum", "collected_eur"),
        Kpi("avg_collection_rate", "mean", "collection_rate"),
        Kpi("total_cases", "sum", "total_cases"),
        Kpi("portfolios", "count"),
    ),
)

COLLECTION_REPORT = Report(
    name="collection_report",
    source=COLLECTIONS,
    shape=_with_closure_pct,
    largest_first="month_date",
    kpis=(
        Kpi("total_collected", "sum", "total_collected_eur"),
        Kpi("avg_recovery_rate", "mean", "recovery_rate"),
        Kpi("cases_closed", "sum", "closed_cases"),
        Kpi("avg_resolution_days", "mean", "avg_resolution_days"),
    ),
)

# The default reports for a run.
STANDARD_REPORTS = (PORTFOLIO_SUMMARY, COLLECTION_REPORT)

CLIENT_EXPOSURE = Report(
    name="client_exposure",
    source=PORTFOLIOS,
    shape=_aggregate_by_client,
    largest_first="outstanding_eur",
    kpis=(
        Kpi("report_clients", "count"),
        Kpi("report_outstanding", "sum", "outstanding_eur"),
    ),
    aggregates=True,
)

SUPPLIER_STATEMENT = Report(
    name="supplier_statement",
    source=ORDER_LINES,
    shape=_select_statement_lines,
    largest_first="ship_date",
    kpis=(
        Kpi("total_quantity", "sum", "quantity", numbers.COUNT),
        Kpi("net_revenue", "sum", "net_amount"),
        Kpi("avg_discount_rate", "mean", "discount_rate", numbers.FRACTION),
        Kpi("last_ship_date", "max", "ship_date"),
    ),
    burst_column="l_suppkey",
    styles={"discount_rate": numbers.FRACTION},
)

# Maps common column names to the equivalent column in each standard report.
COMMON_COLUMN_MAPPING = {
    PORTFOLIO_SUMMARY: {
        "name": "client_name",
        "cases": "total_cases",
        "amount_eur": "total_outstanding_eur",
        "collected_eur": "collected_eur",
    },
    COLLECTION_REPORT: {
        "name": "top_performer",
        "cases": "new_cases",
        "amount_eur": "total_collected_eur",
        "collected_eur": "total_collected_eur",
    },
}


def get_common_column(report: Report, name: str) -> Column:
    """Return a standard report's column, aliased to its common ``name``."""
    return col(COMMON_COLUMN_MAPPING[report][name]).alias(name)
