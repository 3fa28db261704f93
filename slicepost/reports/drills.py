"""Deliberately faulty reports for testing a run's error handling through fault injection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicepost.reports.definition import SLICE_ID, Kpi, Report
from slicepost.sources.tables import DOUBLE, PORTFOLIOS, STRING, Table, required


def _max_per_case_by_client(rows: DataFrame) -> DataFrame:
    return rows.groupBy(SLICE_ID, "client_name").agg(
        F.max("per_case_eur").alias("per_case_eur")
    )


# Raises a divide-by-zero error in every slice that contains a portfolio with zero cases.
DIVIDE_BY_ZERO_REPORT = Report(
    name="client_exposure",
    source=PORTFOLIOS,
    computed={"per_case_eur": "total_outstanding_eur / total_cases"},
    shape=_max_per_case_by_client,
    largest_first="per_case_eur",
    kpis=(
        Kpi("report_clients", "count"),
        Kpi("greatest_per_case", "max", "per_case_eur"),
    ),
    aggregates=True,
)

# Reads a table that is never created.
MISSING_TABLE_REPORT = Report(
    name="quarterly_legal_escalation_and_write_off_review",
    source=Table(
        "legal_escalations",
        "Cases handed to the courts",
        [required("region", STRING), required("written_off_eur", DOUBLE)],
    ),
    shape=lambda rows: rows,
    largest_first="written_off_eur",
    kpis=(Kpi("written_off", "sum", "written_off_eur"),),
)

FAULTY_REPORTS = (DIVIDE_BY_ZERO_REPORT, MISSING_TABLE_REPORT)
