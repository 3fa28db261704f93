"""Skew-tolerant row numbers, ranks and running aggregates.

A window function sends each group to a single task, which fails when one region holds a third of a
table. This module counts the groups first and splits oversized ones into range buckets (``Bands``).
The window runs on each bucket independently, and the result is combined with an offset from the
preceding buckets. Unsplit groups and buckets share one shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    row_number,
)

from slicepost.operators.bands import (
    BAND,
    LARGE_GROUP,
    Bands,
    Descending,
    Order,
    choose_bands,
    sort_column_names,
    to_sort_keys,
)
from slicepost.operators.joins import null_safe_join
from slicepost.operators.sizing import (
    GroupSizeStats,
    summarize_group_sizes,
    max_rows_per_task,
    num_tasks_for_expensive_rows,
)
from slicepost.sources.storage import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a group's preceding rows and, if ``inclusive``, the current row."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    inclusive: bool

    def over(self, window: WindowSpec) -> Column:
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.inclusive else -1
        )
        return self.aggregate(self.value).over(frame)


class _LongRank(RunningAggregate):
    def over(self, window: WindowSpec) -> Column:
        return F.rank().over(window).cast("long")


def running_sum(value: Column | str, inclusive: bool = True) -> RunningAggregate:
    return RunningAggregate(value, F.sum, _add, inclusive)


def running_max(value: Column | str, inclusive: bool = True) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest, inclusive)


def running_min(value: Column | str, inclusive: bool = True) -> RunningAggregate:
    return RunningAggregate(value, F.min, least, inclusive)


@dataclass(frozen=True)
class OrderedGroups:
    """A grouped, ordered DataFrame prepared for running aggregates.

    Attributes:
        marked: The data, tagged with bucket columns if any group needs to be split.
        by: The grouping columns.
        order: The sort order within each group.
        bands: The range buckets, or None if no group is split.
        total: An upper bound on the row count.
        tasks: The number of shuffle partitions, or None to let Spark decide.
    """

    marked: DataFrame
    by: Sequence[str]
    order: Order
    bands: Bands | None
    total: float
    tasks: int | None = None

    @property
    def unit(self) -> list[str]:
        """The partition key of an unsplit group or a bucket. Grouping by it needs no shuffle."""
        return [*self.by, BAND] if self.bands else [*self.by]

    def accumulate(self, **aggregates: RunningAggregate) -> "OrderedGroups":
        """Add a column for each running aggregate."""
        window = Window.partitionBy(*self.unit).orderBy(*to_sort_keys(self.order))
        window_cols = {name: agg.over(window) for name, agg in aggregates.items()}
        if self.bands is None:
            return replace(self, marked=self._shuffled().withColumns(window_cols))

        offset_aggs = {f"_carry_{name}": agg for name, agg in aggregates.items()}
        combined_cols = {
            name: agg.combine(col(f"_carry_{name}"), col(name))
            for name, agg in aggregates.items()
        }
        offsets_df = broadcast(
            _compute_bucket_offsets(self.bands.only_large(self.marked), offset_aggs)
        )
        df = (
            self._shuffled()
            .withColumns(window_cols)
            .join(offsets_df, [LARGE_GROUP, BAND], "left")
        )
        return replace(self, marked=df.withColumns(combined_cols).drop(*offset_aggs))

    def number(self, output_col: str) -> "OrderedGroups":
        """Add a 1-based row number within each group. Ties get consecutive numbers."""
        return self.accumulate(**{output_col: running_sum(lit(1))})

    def join(self, groups_df: DataFrame) -> "OrderedGroups":
        """Inner join on the group key to ``groups_df``, which has at most one row per group."""
        right_df = self.bands.copy_to_each(groups_df) if self.bands else groups_df
        return self.transform(lambda df: df.join(right_df, self.unit))

    def for_costly_work(self) -> "OrderedGroups":
        """Set the partition count so expensive downstream work uses all cores, even on small rows."""
        return replace(
            self,
            tasks=num_tasks_for_expensive_rows(self.marked.sparkSession, self.total),
        )

    def gather(self) -> "OrderedGroups":
        """Repartition now, so that columns added by later steps are not shuffled."""
        return replace(self, marked=self._shuffled())

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "OrderedGroups":
        """Apply a transformation that filters rows or adds columns."""
        return replace(self, marked=func(self.marked))

    def rows(self) -> DataFrame:
        return self.marked.drop(LARGE_GROUP, BAND)

    def _shuffled(self) -> DataFrame:
        if self.tasks:
            return self.marked.repartition(self.tasks, *self.unit)
        # If an earlier step partitioned by group, its buckets would otherwise stay in one partition.
        return self.marked.repartition(*self.unit) if self.bands else self.marked


def get_group_size_stats(df: DataFrame, group_cols: Sequence[str]) -> GroupSizeStats:
    return summarize_group_sizes(
        df.groupBy(*group_cols).agg(count("*").alias("_rows")), "_rows"
    )


def in_order(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    *,
    extent: GroupSizeStats | None = None,
    tolerance: float = 1.0,
) -> OrderedGroups:
    """Prepare ``df`` for running aggregates per ``group_cols``, or globally if that is empty.

    The rows of a large group are evaluated more than once, so ``df`` must be deterministic.

    Args:
        extent: An upper bound on the group sizes. Pass it to skip counting them.
        tolerance: The multiple of the per-task row limit above which a group is split. Splitting
            costs two extra scans, so lower it only if expensive per-row work follows.
    """
    extent = extent or get_group_size_stats(df, group_cols)
    return _build_ordered_groups(
        df,
        group_cols,
        order,
        _choose_range_buckets(df, group_cols, order, extent, tolerance),
        extent,
    )


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order: Order, output_col: str = "position"
) -> DataFrame:
    """Add a skew-tolerant ``row_number`` column."""
    return in_order(df, group_cols, order).number(output_col).rows()


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Add a skew-tolerant ``rank`` column: 1 plus the number of rows that sort strictly earlier."""
    extent = get_group_size_stats(df, group_cols)
    buckets = _choose_range_buckets(df, group_cols, order, extent)
    if buckets is None or not buckets.has_heavy_ties:
        rank = _LongRank(lit(1), F.sum, _add, inclusive=True)
        return (
            _build_ordered_groups(df, group_cols, order, buckets, extent)
            .accumulate(**{output_col: rank})
            .rows()
        )

    key_cols = [*group_cols, *sort_column_names(order)]
    tie_counts_df = materialize(df.groupBy(*key_cols).agg(count("*").alias("_ties")))
    cumulative_df = (
        in_order(tie_counts_df, group_cols, order)
        .accumulate(_through=running_sum("_ties"))
        .rows()
    )
    ranks_df = cumulative_df.select(
        *key_cols, (col("_through") - col("_ties") + 1).alias(output_col)
    )
    return null_safe_join(df, ranks_df, key_cols)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    n: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1, for ``n`` up to 1,000.

    Spark applies such a limit in each task before the shuffle, so a large group is never shuffled
    in full.
    """
    window = Window.partitionBy(*group_cols).orderBy(*to_sort_keys(order))
    return df.withColumn(output_col, row_number().over(window)).filter(
        col(output_col) <= n
    )


def page(df: DataFrame, order: Order, limit: int, offset: int = 0) -> DataFrame:
    """Return rows ``offset + 1`` to ``offset + limit``, with a ``position`` column."""
    if limit < 0 or offset < 0:
        raise ValueError("limit and offset must not be negative")
    end = offset + limit
    if end <= max_rows_per_task(df.sparkSession, 0):
        sort_keys = to_sort_keys(order)
        position = row_number().over(Window.orderBy(*sort_keys)).cast("long")
        top_df = _prefilter_top_n(df, order[0], end).orderBy(*sort_keys).limit(end)
        numbered_df = top_df.withColumn("position", position)
    else:
        # A top-k finishes in a single task, which a large offset would overload.
        numbered_df = with_row_number(df, [], order)
    return numbered_df.filter(col("position").between(offset + 1, end))


def _prefilter_top_n(df: DataFrame, leading_key: str | Descending, n: int) -> DataFrame:
    """Filter to the candidates for the top ``n`` rows, using only the leading sort key.

    Only that column is read in full. Its cutoff lets the scan of the other columns skip most files.
    """
    (col_name,) = sort_column_names([leading_key])
    top_values = (
        df.select(col_name)
        .orderBy(*to_sort_keys([leading_key]))
        .limit(n)
        .toArrow()[col_name]
    )
    if not len(top_values) or top_values.null_count:
        return df
    value = col(col_name)
    cutoff = lit(top_values[-1].as_py())
    return df.filter(
        value >= cutoff if isinstance(leading_key, Descending) else value <= cutoff
    )


def _choose_range_buckets(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    extent: GroupSizeStats,
    tolerance: float = 1.0,
) -> Bands | None:
    if extent.largest <= max_rows_per_task(df.sparkSession, extent.total, tolerance):
        return None
    return choose_bands(df, group_cols, order, extent.total)


def _build_ordered_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    buckets: Bands | None,
    extent: GroupSizeStats,
) -> OrderedGroups:
    return OrderedGroups(
        buckets.mark(df) if buckets else df, group_cols, order, buckets, extent.total
    )


def _compute_bucket_offsets(
    bucketed_df: DataFrame, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Return one row per bucket, with the aggregates over the preceding buckets in its group."""
    window = Window.partitionBy(LARGE_GROUP).orderBy(BAND)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        bucketed_df.groupBy(LARGE_GROUP, BAND)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .withColumns(
            {
                name: agg.aggregate(name).over(preceding)
                for name, agg in aggregates.items()
            }
        )
    )


def _add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)
