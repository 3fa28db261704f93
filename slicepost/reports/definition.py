"""Declarative report definitions, compatible with every filter mode and renderer."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, IntegralType, NumericType, StructType

from slicepost.functions import numbers
from slicepost.functions.numbers import NumberStyle
from slicepost.functions.sql import Sql, quoted
from slicepost.functions.text import label
from slicepost.operators.bands import Descending, Order
from slicepost.sources.tables import Table

# The column that identifies a row's slice. A slice is the set of rows selected by one filter.
SLICE_ID = "slice_id"

# Non-KPI columns of a slice summary, which KPI names must not collide with.
_RESERVED_COLUMNS = {
    SLICE_ID,
    "report_type",
    "recipients",
    "needs_csv",
    "needs_workbook",
    "row_count",
    "tiles",
}


@dataclass(frozen=True)
class Kpi:
    """A metric aggregated over a slice and displayed as a tile above the report's table."""

    name: str
    aggregate: Literal["sum", "mean", "count", "min", "max"]
    column: str = "*"
    style: NumberStyle | None = None

    def value(self) -> Sql:
        """Return the aggregate expression for the unrounded value, aliased to the KPI's name."""
        return f"{self._aggregated()} AS {quoted(self.name)}"

    def text(self, schema: StructType) -> Sql:
        """Return the aggregate expression for the tile's display text.

        Uses decimal arithmetic so that the result does not depend on summation order. Falls back
        to doubles if a value or the sum cannot be represented as a decimal.
        """
        if self.aggregate == "count":
            return f"format_number({self._aggregated()}, 0)"
        column = schema[self.column]
        if not isinstance(column.dataType, NumericType):
            return f"string({self._aggregated()})"
        decimal_value = numbers.to_exact_decimal(column)
        style = self.style or self._usual_style(column.dataType)
        non_null_count = f"count({quoted(self.column)})"
        decimal_agg = f"{'try_sum' if self.aggregate in ('sum', 'mean') else self.aggregate}({decimal_value})"
        exact_text = numbers.format_exact(
            decimal_agg, non_null_count if self.aggregate == "mean" else "1", style
        )
        double_agg = style.scaled(f"{self.aggregate}(double({quoted(self.column)}))")
        fallback_text = style.with_unit(style.digits(double_agg, style.decimals))
        return f"coalesce(if(count({decimal_value}) = {non_null_count}, {exact_text}, NULL), {fallback_text})"

    @property
    def empty_text(self) -> str:
        return "0" if self.aggregate == "count" else "-"

    def _aggregated(self) -> Sql:
        return f"{self.aggregate}({self.column if self.column == '*' else quoted(self.column)})"

    def _usual_style(self, data_type: DataType) -> NumberStyle:
        if isinstance(data_type, IntegralType) and self.aggregate != "mean":
            return numbers.COUNT
        return numbers.RATE if "rate" in self.name else numbers.EUROS


@dataclass(frozen=True, eq=False)
class Report:
    """The definition of a report type.

    Attributes:
        name: The ``report_type`` that recipients subscribe to.
        source: The source table, which recipients' filters are applied to.
        shape: Transforms source rows into report rows. It receives all slices at once and must
            preserve the ``SLICE_ID`` column, grouping by it if it aggregates.
        largest_first: The descending sort column. The remaining columns break ties.
        kpis: The KPI tiles in display order, computed over the transformed rows.
        burst_column: The source column compared with ``filter_value`` in a standard run.
        styles: Overrides for the number formats inferred from column types and names.
        aggregates: Whether ``shape`` aggregates. If so, its output is materialized, since
            recomputing it would repeat a shuffle and could change the last digits of a sum.
        computed: SQL expressions for derived columns, added to the source before ``shape`` runs.
            If one raises an error, a run finds all affected slices in a single pass.
    """

    name: str
    source: Table
    shape: Callable[[DataFrame], DataFrame]
    largest_first: str
    kpis: Sequence[Kpi]
    burst_column: str = "region"
    styles: Mapping[str, NumberStyle] = field(default_factory=dict)
    aggregates: bool = False
    computed: Mapping[str, Sql] = field(default_factory=dict)

    def __post_init__(self):
        if conflicts := _RESERVED_COLUMNS.intersection(kpi.name for kpi in self.kpis):
            raise ValueError(f"A KPI cannot be named {', '.join(sorted(conflicts))}")

    @property
    def title(self) -> str:
        return label(self.name)

    def rows(self, source_df: DataFrame) -> DataFrame:
        """Add the computed columns to ``source_df`` and transform it into report rows."""
        computed_columns = {
            name: expr(expression) for name, expression in self.computed.items()
        }
        return self.shape(source_df.withColumns(computed_columns))

    def order(self, df: DataFrame) -> Order:
        """Return a total ordering of the report rows, so that the output is deterministic."""
        tiebreakers = [
            name for name in df.columns if name not in (SLICE_ID, self.largest_first)
        ]
        return [Descending(self.largest_first), *tiebreakers]
