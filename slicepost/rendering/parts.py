"""Render full slices in parallel.

A single slice can hold a third of its table, so slices are rendered in *parts* with a bounded row
count. Parts are concatenated only when the result is also bounded: an email body by its row limit,
and a workbook by the format's row limit. Attachments are emailed without merging their parts.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField

from slicepost.functions.numbers import plain_text
from slicepost.functions.sql import Sql, quoted
from slicepost.operators.sizing import GroupSizeStats, limit_arrow_batch_size
from slicepost.reports.bursting import SlicedReport
from slicepost.reports.definition import SLICE_ID
from slicepost.settings import PART_ROWS

# Column with each row's 1-based position in its report, available to every ``FormatRenderer``.
POSITION = "_position"


class FormatRenderer(NamedTuple):
    """The expressions that render one output format.

    Attributes:
        needed: Predicate that selects the rows to render.
        per_row: Columns derived from each selected row. They are computed before the aggregation
            because inside it Spark would interpret them instead of using code generation.
        per_part: Aggregate expression over the ``per_row`` columns.
        is_file: Whether the format reads the ``plain`` text columns shared by the file formats.
        finish: Post-processing applied to the aggregate. Python UDFs belong here, because inside
            the aggregation Spark would re-evaluate a UDF for each reference to its result.
    """

    needed: Sql
    per_row: Mapping[str, Sql]
    per_part: Column
    is_file: bool
    finish: Callable[[Column], Column] = lambda part: part


def plain(column: StructField) -> Sql:
    """Return the quoted name of the helper column that holds this column's ``plain_text``."""
    return quoted(f"_plain_{column.name}")


def render_parts(
    sliced: SlicedReport,
    selected_slices: DataFrame | None = None,
    size_stats: GroupSizeStats | None = None,
    part_rows: int | None = None,
    **formats: FormatRenderer,
) -> DataFrame:
    """Render all requested slices, or only ``selected_slices``, with one column per format.

    A part starts at row position ``first_line`` and never crosses a multiple of ``part_rows``.
    Formats can reference the columns of ``selected_slices``. Passing the ``size_stats`` of those
    slices avoids an extra scan.
    """
    renderers = list(formats.values())
    needs_file = _any_format_needed(
        [renderer for renderer in renderers if renderer.is_file]
    )
    text_exprs = [
        f"if({needs_file}, {plain_text(c)}, NULL) AS {plain(c)}" for c in sliced.fields
    ]
    row_exprs = [
        f"if({renderer.needed}, {value}, NULL) AS {name}"
        for renderer in renderers
        for name, value in renderer.per_row.items()
    ]
    part_expr = f"({POSITION} - 1) DIV {part_rows or PART_ROWS.get(sliced.rows.sparkSession)} AS _part"
    output_cols = [
        renderer.finish(col(name)).alias(name) for name, renderer in formats.items()
    ]

    limit_arrow_batch_size(sliced.rows.sparkSession)
    ordered = sliced.in_order(selected_slices, size_stats).number(POSITION)
    return (
        ordered.marked.filter(_any_format_needed(renderers))
        .selectExpr("*", *text_exprs)
        .selectExpr(*ordered.unit, POSITION, part_expr, *row_exprs)
        .groupBy(*ordered.unit, "_part")
        .agg(
            F.min(POSITION).alias("first_line"),
            *(renderer.per_part.alias(name) for name, renderer in formats.items()),
        )
        .select(
            lit(sliced.report.name).alias("report_type"),
            SLICE_ID,
            "first_line",
            *output_cols,
        )
    )


def _any_format_needed(renderers: Sequence[FormatRenderer]) -> Sql:
    return " OR ".join(f"({renderer.needed})" for renderer in renderers) or "false"
