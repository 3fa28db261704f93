"""Error isolation for report rendering: an error fails only the recipients whose slices cause it.

Each subscribed report is first rendered in full, so a successful run has no overhead. If that
raises, the failing slices are identified and the rest are rendered again. Errors in a report's
``computed`` columns are all found in one pass. Other errors are located by bisecting the slices,
which takes a few small jobs per failing slice.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from py4j.protocol import Py4JError
from pyspark.errors import AnalysisException
from pyspark.errors.exceptions.captured import CapturedException
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from slicepost.concurrency import map_concurrently
from slicepost.functions.sql import Sql
from slicepost.operators.joins import lookup, union_all
from slicepost.operators.ordering import with_row_number
from slicepost.rendering.packages import render_slices
from slicepost.reports.bursting import TableReader, SlicedReport, Slicer
from slicepost.reports.definition import SLICE_ID, Report
from slicepost.reports.subscriptions import FilterMode
from slicepost.sources.storage import Folder, materialize

# Spark reports these file read errors the same way as a lost executor, so match on the message.
_UNREADABLE = ("is not a Parquet file", "PARQUET_COLUMN_DATA_TYPE_MISMATCH")

# Matches a data exception, or an error raised by the report, that Spark wrapped in another error.
_WRAPPED = re.compile(r"\[[A-Z_.]+\] .*SQLSTATE: (?:22|P0)\w+")

_NUMBER = "_slice_no"


def render_with_error_isolation(
    recipients: DataFrame,
    read_table: TableReader,
    reports: Sequence[Report],
    mode: FilterMode,
    work_folder: Folder,
) -> tuple[DataFrame, list[DataFrame]]:
    """Return all subscriptions, with ``error_message`` set on failures, and the rendered parts.

    Only the source tables of subscribed reports are read. Infrastructure errors are re-raised.
    """
    slicer = Slicer.of(recipients, reports, mode)
    subscribed_types = {
        name for (name,) in slicer.served().select("report_type").distinct().collect()
    }

    def render(sliced: SlicedReport) -> DataFrame:
        return render_slices(sliced, work_folder / uuid.uuid4().hex)

    def render_report(report: Report) -> tuple[DataFrame, list[DataFrame]]:
        subscribers = slicer.subscribers(report)
        try:
            rows = slicer.source_rows(report, read_table)
            try:
                return subscribers, [render(slicer.shaped(report, subscribers, rows))]
            except Exception as error:
                if not _is_row_level_error(error):
                    raise
                return _Search.among(slicer, report, subscribers, rows).render_the_rest(
                    render
                )
        except Exception as error:
            return (
                subscribers.withColumn(
                    "error_message", lit(_describe_or_reraise(error))
                ),
                [],
            )

    results = map_concurrently(
        work_folder.spark,
        render_report,
        [r for r in reports if r.name in subscribed_types],
    )
    rejected_df = slicer.subscriptions.filter("error_message IS NOT NULL")
    subscriptions = union_all(
        [rejected_df, *(subscribers for subscribers, _ in results)]
    )
    return subscriptions, [part for _, parts in results for part in parts]


@dataclass(frozen=True)
class _Search:
    """State of the search for a report's failing slices.

    ``slices`` holds the numbered slices with any ``error_message`` found so far. ``rows`` holds the
    source rows of the slices with no known error.
    """

    slicer: Slicer
    report: Report
    subscribers: DataFrame
    slices: DataFrame
    rows: DataFrame

    @classmethod
    def among(
        cls, slicer: Slicer, report: Report, subscribers: DataFrame, rows: DataFrame
    ) -> "_Search":
        slices = with_row_number(
            subscribers.select(SLICE_ID, "error_message").distinct(),
            [],
            [SLICE_ID],
            _NUMBER,
        )
        return cls(
            slicer, report, subscribers.drop("error_message"), slices, rows
        )._knowing(slices)

    def render_the_rest(
        self, render: Callable[[SlicedReport], DataFrame]
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Exclude failing slices using increasingly expensive checks, then render the rest."""
        search = self._check_computed()._halve(_force_evaluation)
        try:
            parts = render(search._healthy())
        except Exception as error:
            if not _is_row_level_error(error):
                raise
            search = search._halve(render)
            parts = render(search._healthy())
        return search._subscriptions().drop(_NUMBER), [parts]

    def _check_computed(self) -> "_Search":
        search = self
        for name, expression in self.report.computed.items():
            failing_rows = search.rows.filter(_raises_error(expression))
            try:
                materialize(failing_rows.limit(1)).selectExpr(expression).collect()
            except CapturedException as error:
                # Omit the original message, which could leak data from another recipient's slice.
                cause = f"[{error.getCondition()}] Cannot compute {name} = {expression}"
                failures = (
                    failing_rows.select(SLICE_ID)
                    .distinct()
                    .withColumn("cause", lit(cause))
                )
                search = search._failing(failures, SLICE_ID)
        return search

    def _halve(self, check: Callable[[SlicedReport], object]) -> "_Search":
        def check_range(slice_range: range) -> str | None:
            in_range = col(_NUMBER).between(slice_range[0], slice_range[-1])
            subscriptions = self._subscriptions().filter(in_range)
            rows = self.rows.filter(in_range).drop(_NUMBER)
            valid_subscriptions = subscriptions.filter("error_message IS NULL")
            try:
                check(
                    SlicedReport(
                        self.report,
                        valid_subscriptions,
                        self.report.rows(rows),
                        self.slicer.few,
                    )
                )
            except Exception as error:
                return _describe_or_reraise(error)
            return None

        spark, failures = self.rows.sparkSession, []
        pending_ranges = [range(1, self.slices.count() + 1)]
        while pending_ranges:
            results = zip(
                pending_ranges,
                map_concurrently(spark, check_range, pending_ranges),
                strict=True,
            )
            failed_ranges = [
                (slice_range, cause) for slice_range, cause in results if cause
            ]
            failures += [
                (slice_range[0], cause)
                for slice_range, cause in failed_ranges
                if len(slice_range) == 1
            ]
            pending_ranges = [
                half
                for slice_range, _ in failed_ranges
                for half in (
                    slice_range[: len(slice_range) // 2],
                    slice_range[len(slice_range) // 2 :],
                )
                if len(slice_range) > 1
            ]
        if not failures:
            return self
        return self._failing(
            spark.createDataFrame(failures, f"{_NUMBER} long, cause string"), _NUMBER
        )

    def _failing(self, failures: DataFrame, key: str) -> "_Search":
        joined_df = self.slices.join(failures, key, "left")
        error_message = coalesce("error_message", "cause").alias("error_message")
        return self._knowing(joined_df.select(SLICE_ID, _NUMBER, error_message))

    def _knowing(self, slices: DataFrame) -> "_Search":
        """Return a copy with the updated ``slices`` and only the valid slices' rows, materialized.

        With a join alone, Spark might still evaluate expressions on the excluded rows.
        """
        slices = materialize(slices)
        valid_slices = slices.filter("error_message IS NULL").select(SLICE_ID, _NUMBER)
        source_df = self.rows.drop(_NUMBER)
        rows = lookup(source_df, valid_slices, SLICE_ID).select(
            *source_df.columns, _NUMBER
        )
        return replace(
            self, slices=slices, rows=materialize(rows.sortWithinPartitions(_NUMBER))
        )

    def _subscriptions(self) -> DataFrame:
        return lookup(self.subscribers, self.slices, SLICE_ID)

    def _healthy(self) -> SlicedReport:
        valid_subscriptions = self._subscriptions().filter("error_message IS NULL")
        return self.slicer.shaped(
            self.report, valid_subscriptions, self.rows.drop(_NUMBER)
        )


def _force_evaluation(sliced: SlicedReport) -> None:
    sliced.rows.write.format("noop").mode("append").save()


def _raises_error(value: Sql) -> Sql:
    """Return a SQL predicate for whether ``value`` raises. ``try_to_binary`` nulls the error."""
    return f"try_to_binary(string(xxhash64({value})), 'utf-8') IS NULL"


def _is_row_level_error(error: Exception) -> bool:
    """Return whether ``error`` is row-level. Report-wide and cluster errors cannot be isolated."""
    if isinstance(error, Py4JError):
        return _WRAPPED.search(str(error)) is not None
    return isinstance(error, CapturedException) and not isinstance(
        error, AnalysisException
    )


def _describe_or_reraise(error: Exception) -> str:
    """Return the message to log for a report or data error. Re-raise any other error."""
    message = str(error).strip()
    if isinstance(error, (Py4JError, OSError, MemoryError)):
        if match := _WRAPPED.search(message):
            return match[0]
        if not any(marker in message for marker in _UNREADABLE):
            raise error
        return "[FAILED_READ_FILE] A file of the report's table is damaged or has other types"
    lines = message.splitlines() or [type(error).__name__]
    # Errors from Python functions include a traceback, with the message on the last line.
    return lines[-1 if "Traceback" in message else 0].strip()
