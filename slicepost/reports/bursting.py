"""Report bursting: split the fact tables into the slices that recipients subscribe to.

Recipients are processed as a DataFrame, never in a loop. Expensive work runs once per distinct
slice, and the results are joined back to the recipients at the end.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, lit
from pyspark.sql.types import StructField

from slicepost.concurrency import map_concurrently
from slicepost.functions.deliveries import CSV, EXCEL_FORMAT
from slicepost.functions.numbers import format_cell
from slicepost.functions.sql import Sql, literal
from slicepost.functions.text import label
from slicepost.operators.joins import broadcast_join, fan_out, union_all
from slicepost.operators.matching import match_filters
from slicepost.operators.ordering import OrderedGroups, top_n_per_group, in_order
from slicepost.operators.sizing import (
    GroupSizeStats,
    fits_broadcast,
    repartition_expensive_rows,
)
from slicepost.reports.catalog import STANDARD_REPORTS
from slicepost.reports.definition import SLICE_ID, Report
from slicepost.reports.subscriptions import FilterMode, resolve_subscriptions
from slicepost.sources.storage import materialize
from slicepost.sources.tables import Table

# Composite key that uniquely identifies a slice across all reports.
SLICE_KEY = ["report_type", SLICE_ID]

# Rendering a row is far more expensive than scanning it, so a slice is worth splitting even at
# this fraction of a task's share of the rows.
_RENDERING_TOLERANCE = 1 / 3

TableReader = Callable[[Table], DataFrame]


@dataclass(frozen=True)
class SlicedReport:
    """A report with its ``subscriptions`` and transformed ``rows``, both keyed by ``SLICE_ID``.

    ``few`` is true if the requested slice IDs were measured as small enough to broadcast, in which
    case ``rows`` contains only those slices. Otherwise it may include unrequested slices, which the
    methods filter out after reducing the data.
    """

    report: Report
    subscriptions: DataFrame
    rows: DataFrame
    few: bool

    @property
    def fields(self) -> list[StructField]:
        """The schema fields displayed in the report."""
        return [field for field in self.rows.schema if field.name != SLICE_ID]

    def cells(self) -> list[Sql]:
        """Return a SQL expression that formats each of ``fields`` for display."""
        return [
            format_cell(field, self.report.styles.get(field.name))
            for field in self.fields
        ]

    def slices(self) -> DataFrame:
        """Return one row per requested slice, with its recipient count and required formats."""
        return self.subscriptions.groupBy(*SLICE_KEY).agg(
            expr("count(*) AS recipients"),
            expr(f"bool_or(format = '{CSV}') AS needs_csv"),
            expr(f"bool_or(format = '{EXCEL_FORMAT}') AS needs_workbook"),
        )

    def figures(self, *extra_aggs: Column) -> DataFrame:
        """Return ``slices`` with ``row_count``, one column per KPI and any ``extra_aggs``.

        Empty slices are retained, with counts of 0 and nulls for the other metrics.
        """
        kpis = self.report.kpis
        metrics_df = self.rows.groupBy(SLICE_ID).agg(
            count("*").alias("row_count"),
            *(expr(kpi.value()) for kpi in kpis),
            *extra_aggs,
        )
        count_columns = [
            "row_count",
            *(kpi.name for kpi in kpis if kpi.aggregate == "count"),
        ]
        return self.slices().join(metrics_df, SLICE_ID, "left").fillna(0, count_columns)

    def summary(self) -> DataFrame:
        """Return ``figures`` with the KPIs as ``tiles``, an array of (label, display) structs."""
        tile_kpis = {
            f"_tile_{index}": kpi for index, kpi in enumerate(self.report.kpis)
        }
        tiles_sql = ", ".join(
            f"struct({literal(label(kpi.name))} AS label,"
            f" coalesce({name}, '{kpi.empty_text}') AS display)"
            for name, kpi in tile_kpis.items()
        )
        schema = self.rows.schema
        metrics_df = self.figures(
            *(expr(f"{kpi.text(schema)} AS {n}") for n, kpi in tile_kpis.items())
        )
        tiles = expr(
            f"CAST(array({tiles_sql}) AS array<struct<label:string,display:string>>)"
        )
        return metrics_df.withColumn("tiles", tiles).drop(*tile_kpis)

    def top_rows(self, limit: int, rank_column: str) -> DataFrame:
        """Return the top ``limit`` rows of each requested slice, numbered in ``rank_column``."""
        top_df = top_n_per_group(
            self.rows, [SLICE_ID], self.report.order(self.rows), limit, rank_column
        )
        # A semi join would be pushed below the limit and shuffle entire slices.
        return top_df if self.few else top_df.join(self._requested(), SLICE_ID)

    def cut_short(self, oversized_slices: DataFrame, limit: int) -> "SlicedReport":
        """Truncate ``oversized_slices``, each larger than one task's share, to ``limit`` rows."""
        oversized_df, remaining_df = (
            self.rows.join(broadcast(oversized_slices.select(SLICE_ID)), SLICE_ID, how)
            for how in ("semi", "anti")
        )
        truncated_df = top_n_per_group(
            oversized_df, [SLICE_ID], self.report.order(self.rows), limit, "_place"
        )
        return replace(self, rows=remaining_df.unionByName(truncated_df.drop("_place")))

    def in_order(
        self, slices_df: DataFrame | None = None, extent: GroupSizeStats | None = None
    ) -> OrderedGroups:
        """Partition and sort the rows of ``slices_df`` (default: all requested) for rendering.

        Any flag or metric columns in ``slices_df`` are joined onto the rows. Pass the size
        statistics of these slices as ``extent``, if known, to avoid a scan.
        """
        order = self.report.order(self.rows)
        if not self.few:
            # This join shuffles the rows by slice or band, which is the partitioning the sort needs.
            ordered = in_order(
                self.rows, [SLICE_ID], order, tolerance=_RENDERING_TOLERANCE
            )
            return ordered.join(self._requested() if slices_df is None else slices_df)
        df = (
            self.rows
            if slices_df is None
            else broadcast_join(self.rows, slices_df, [SLICE_ID])
        )
        ordered = in_order(
            df, [SLICE_ID], order, extent=extent, tolerance=_RENDERING_TOLERANCE
        )
        return ordered.for_costly_work()

    def own(self, slices_df: DataFrame) -> DataFrame:
        """Filter a DataFrame of all reports' slices to this report and drop ``report_type``."""
        return slices_df.filter(col("report_type") == self.report.name).drop(
            "report_type"
        )

    def per_recipient(self, df: DataFrame, *recipient_columns: str) -> DataFrame:
        """Fan out each row to every recipient of its slice, adding ``recipient_columns``."""
        data_columns = [name for name in df.columns if name != SLICE_ID]
        joined_df = fan_out(
            df, self.subscriptions.select(SLICE_ID, *recipient_columns), [SLICE_ID]
        )
        return joined_df.select(*recipient_columns, *data_columns)

    def _requested(self) -> DataFrame:
        return self.subscriptions.select(SLICE_ID).distinct()


@dataclass(frozen=True)
class BurstPlan:
    """Resolved subscriptions and the sliced reports that fulfill them."""

    subscriptions: DataFrame
    reports: Sequence[SlicedReport]

    def served(self) -> DataFrame:
        return self.subscriptions.filter(col("error_message").isNull())

    def refused(self) -> DataFrame:
        return self.subscriptions.filter(col("error_message").isNotNull())

    def across_reports(
        self, build_df: Callable[[SlicedReport], DataFrame]
    ) -> DataFrame:
        """Apply ``build_df`` to each report concurrently and union the results."""
        return union_all(
            map_concurrently(self.subscriptions.sparkSession, build_df, self.reports)
        )


@dataclass(frozen=True)
class Slicer:
    """Splits report source tables into the slices requested by ``subscriptions``.

    The output is optimized for repeated reads: unrequested rows are filtered out at the scan if the
    slice IDs are small enough to broadcast (``few``), and results that require a join or an
    aggregation are materialized. Set ``one_pass`` to skip this work if the rows are read only once.
    """

    subscriptions: DataFrame
    mode: FilterMode
    few: bool
    one_pass: bool

    @classmethod
    def of(
        cls,
        recipients: DataFrame,
        reports: Sequence[Report],
        mode: FilterMode,
        one_pass: bool = False,
    ) -> "Slicer":
        if len({report.name for report in reports}) != len(reports):
            raise ValueError("Two reports have the same name")
        mode = FilterMode(mode)
        if mode is FilterMode.REGION:
            subscriptions = resolve_subscriptions(recipients, reports, mode)
        else:
            subscriptions = materialize(
                resolve_subscriptions(
                    repartition_expensive_rows(recipients), reports, mode
                )
            )
        slicer = cls(subscriptions, mode, False, one_pass)
        return replace(
            slicer,
            few=not one_pass and fits_broadcast(slicer.served().select(SLICE_ID)),
        )

    def served(self) -> DataFrame:
        return self.subscriptions.filter(col("error_message").isNull())

    def subscribers(self, report: Report) -> DataFrame:
        return self.served().filter(col("report_type") == report.name)

    def source_rows(self, report: Report, read_table: TableReader) -> DataFrame:
        """Return the report's source rows, one copy per matching slice, tagged with ``SLICE_ID``."""
        subscribers = self.subscribers(report)
        fact_df = read_table(report.source)
        if self.mode is FilterMode.REGION:
            return _slice_by_value(
                fact_df, report.burst_column, subscribers if self.few else None
            )
        return match_filters(
            fact_df, subscribers.select(SLICE_ID, "conditions").distinct(), SLICE_ID
        )

    def shaped(
        self, report: Report, subscribers: DataFrame, source_df: DataFrame
    ) -> SlicedReport:
        report_df = report.rows(source_df)
        if not self.one_pass and (
            report.aggregates or self.mode is not FilterMode.REGION
        ):
            report_df = materialize(report_df)
        return SlicedReport(report, subscribers, report_df, self.few)

    def burst(self, read_table: TableReader, reports: Sequence[Report]) -> BurstPlan:
        def slice_report(report: Report) -> SlicedReport:
            return self.shaped(
                report, self.subscribers(report), self.source_rows(report, read_table)
            )

        spark = self.subscriptions.sparkSession
        return BurstPlan(
            self.subscriptions, map_concurrently(spark, slice_report, reports)
        )


def plan_burst(
    recipients: DataFrame,
    read_table: TableReader,
    reports: Sequence[Report] = STANDARD_REPORTS,
    mode: FilterMode = FilterMode.REGION,
    one_pass: bool = False,
) -> BurstPlan:
    """Load each report's source with ``read_table`` and slice it for all ``recipients``."""
    return Slicer.of(recipients, reports, mode, one_pass).burst(read_table, reports)


def count_slice_rows(
    read_table: TableReader, reports: Sequence[Report] = STANDARD_REPORTS
) -> DataFrame:
    """Return ``row_count`` per ``report_type`` and ``filter_value`` present in the source data."""
    return union_all(
        read_table(report.source)
        .groupBy(col(report.burst_column).cast("string").alias("filter_value"))
        .agg(count("*").alias("row_count"))
        .withColumn("report_type", lit(report.name))
        for report in reports
    )


def _slice_by_value(
    fact_df: DataFrame, column: str, requested_df: DataFrame | None
) -> DataFrame:
    """Use non-null ``column`` values as slice IDs, filtering to ``requested_df`` if given."""
    sliced_df = fact_df.filter(col(column).isNotNull()).withColumn(
        SLICE_ID, col(column).cast("string")
    )
    if requested_df is None:
        return sliced_df
    return sliced_df.join(broadcast(requested_df.select(SLICE_ID)), SLICE_ID, "semi")
