"""Range-bucket large ordered groups into bands of consecutive rows, without a shuffle.

Cut points for each large group are computed from a sample and broadcast, and each row is assigned
to its band by binary search. The sample size and the number of cut points scale with the number of
shuffle partitions, not with the data volume.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    lit,
    rand,
    rank,
    row_number,
    struct,
)

from slicepost.functions.sql import Sql, quoted
from slicepost.operators.joins import null_safe_join, union_all
from slicepost.operators.sizing import get_shuffle_partitions, max_rows_per_task
from slicepost.sources.storage import materialize

# ID of the row's large group. Null for rows in any other group.
LARGE_GROUP = "_large_group"

# Zero-based band index within a large group, non-decreasing in sort order.
BAND = "_band"

_CUT_COUNT = "_cut_count"
_MOST_TIES = "_most_ties"
_RANDOM_DRAW = "_draw"

# Bands are hash-partitioned, so a small number of tasks is balanced only if each gets many bands.
_MIN_BANDS = 128
_SAMPLES_PER_BAND = 32


class Descending(NamedTuple):
    """A column sorted in descending order, nulls last."""

    column: str


# Sort columns. A plain name sorts ascending, nulls first.
Order = Sequence[str | Descending]


def to_sort_keys(order: Order) -> list[Column | str]:
    return [desc(key.column) if isinstance(key, Descending) else key for key in order]


def sort_column_names(order: Order) -> list[str]:
    return [key.column if isinstance(key, Descending) else key for key in order]


class _SortKey(NamedTuple):
    """Adjacent sort columns with the same direction, compared as a single ``value``."""

    name: str
    value: Sql
    descending: bool

    @property
    def cuts(self) -> str:
        """Name of the array column holding this key's value at each of a group's cut points."""
        return f"{self.name}_cuts"

    def column(self) -> Sql:
        return f"if({self.cuts} IS NULL, NULL, {self.value}) AS {self.name}"

    def is_beyond(self, index: Sql, when_equal: Sql) -> Sql:
        value = self.name
        cut_point = f"get({self.cuts}, {index})"
        larger, smaller = (cut_point, value) if self.descending else (value, cut_point)
        sorts_after = f"coalesce({larger} > {smaller}, {larger} IS NOT NULL)"
        return f"({sorts_after} OR ({value} <=> {cut_point} AND {when_equal}))"


# Tiebreaker for rows that are equal in all sort columns.
_RANDOM_SORT_KEY = _SortKey("_key_drawn", _RANDOM_DRAW, descending=False)


@dataclass(frozen=True)
class Bands:
    """Cut points (``cuts``) of the large groups, and those groups' ``values`` per ``by`` column.

    Rows with equal sort ``keys`` share a band unless ``has_heavy_ties`` is set, meaning that a
    group has so many tied rows that they must be distributed across several bands.
    """

    by: Sequence[str]
    keys: Sequence[_SortKey]
    cuts: DataFrame
    values: Mapping[str, list]
    most_cuts: int
    has_heavy_ties: bool

    def mark(self, df: DataFrame) -> DataFrame:
        """Add the ``LARGE_GROUP`` and ``BAND`` columns, which are stable across recomputation."""
        if not self.has_heavy_ties:
            return self._searched(df, self.keys)
        large_df, small_df = df, None
        if self.by:
            group_keys = broadcast(self.cuts.select(*self.by))
            large_df, small_df = (
                null_safe_join(df, group_keys, self.by, how) for how in ("semi", "anti")
            )
        # These bands depend on a random tiebreaker, so materialize them to keep them stable.
        large_df = large_df.withColumn(_RANDOM_DRAW, rand())
        banded_df = materialize(
            self._searched(large_df, [*self.keys, _RANDOM_SORT_KEY])
        )
        return (
            banded_df
            if small_df is None
            else union_all([banded_df, small_df.withColumn(BAND, lit(0))])
        )

    def only_large(self, banded_df: DataFrame) -> DataFrame:
        """Filter to the large groups, using literal key values to allow predicate pushdown."""
        for name, values in self.values.items():
            if None not in values:
                banded_df = banded_df.filter(col(name).isin(values))
        return banded_df.filter(col(LARGE_GROUP).isNotNull())

    def copy_to_each(self, groups_df: DataFrame) -> DataFrame:
        """Replicate each group's single row once per ``BAND`` in that group."""
        band_col = expr(f"explode(sequence(0, {_CUT_COUNT})) AS {BAND}")
        return self._with_cuts(groups_df).select(*groups_df.columns, band_col)

    def _with_cuts(self, df: DataFrame) -> DataFrame:
        if self.by:
            joined_df = null_safe_join(df, broadcast(self.cuts), self.by, "left")
            return joined_df.fillna({_CUT_COUNT: 0})
        cuts_subquery = self.cuts.select(struct("*")).scalar()
        return df.withColumn("_cuts", cuts_subquery).select(*df.columns, "_cuts.*")

    def _searched(self, df: DataFrame, keys: Sequence[_SortKey]) -> DataFrame:
        banded_df = self._with_cuts(df).selectExpr(
            "*", f"0 AS {BAND}", *(k.column() for k in keys)
        )
        for power in reversed(range(self.most_cuts.bit_length())):
            candidate = f"{BAND} + {2**power}"
            is_after_cut = "false"
            for key in reversed(keys):
                is_after_cut = key.is_beyond(
                    f"{candidate} - 1", when_equal=is_after_cut
                )
            band_expr = f"if({candidate} <= {_CUT_COUNT} AND {is_after_cut}, {candidate}, {BAND})"
            # explode() stops the optimizer from inlining the steps, which would grow exponentially.
            banded_df = banded_df.withColumn(BAND, expr(f"explode(array({band_expr}))"))
        return banded_df.select(*df.drop(_RANDOM_DRAW).columns, LARGE_GROUP, BAND)


def choose_bands(
    df: DataFrame, by: Sequence[str], order: Order, total_rows: float
) -> Bands | None:
    """Compute bands from a sample of ``df``, or return None if no group is large.

    ``total_rows`` is an upper bound on the row count. The first sort column is usually enough to
    define the cut points, in which case the other sort columns are not read until the sort.
    """
    bands = _bands_from_sample(df, by, order[:1], total_rows)
    if bands and bands.has_heavy_ties and len(order) > 1:
        return _bands_from_sample(df, by, order, total_rows)
    return bands


def _bands_from_sample(
    df: DataFrame, by: Sequence[str], order: Order, total_rows: float
) -> Bands | None:
    spark = df.sparkSession
    num_bands = max(2 * get_shuffle_partitions(spark), _MIN_BANDS)
    fraction = min(1.0, num_bands * _SAMPLES_PER_BAND / total_rows)
    step = max(1, round(fraction * total_rows / num_bands))
    cut_points_df = _compute_cut_points(df.sample(fraction, seed=0), by, order, step)

    # Collect the cut points to keep them stable, since a recomputed sample could differ.
    cuts_table = cut_points_df.toArrow()
    if not cuts_table.num_rows:
        return None
    indexed_table = cuts_table.append_column(
        LARGE_GROUP, pa.array(range(cuts_table.num_rows), pa.int32())
    )
    cuts_df = spark.createDataFrame(
        indexed_table, cut_points_df.withColumn(LARGE_GROUP, lit(0)).schema
    )
    max_ties = max(cuts_table[_MOST_TIES].to_pylist()) / fraction
    return Bands(
        by,
        _build_sort_keys(order),
        cuts_df.drop(_MOST_TIES),
        values=cuts_table.select(by).to_pydict(),
        most_cuts=max(cuts_table[_CUT_COUNT].to_pylist()),
        has_heavy_ties=max_ties > max_rows_per_task(spark, total_rows) / 2,
    )


def _compute_cut_points(
    sample_df: DataFrame, by: Sequence[str], order: Order, step: int
) -> DataFrame:
    """Return every ``step``-th sort key of each group, and the group's longest run of ties.

    Groups with fewer than two cut points are dropped.
    """
    window = Window.partitionBy(*by).orderBy(*to_sort_keys(order))
    cut_exprs = [
        f"sort_array(collect_list(struct(_place, {key.value} AS cut))).cut AS {key.cuts}"
        for key in (*_build_sort_keys(order), _RANDOM_SORT_KEY)
    ]
    count_exprs = [
        f"int(count(*)) AS {_CUT_COUNT}",
        f"max(_place - _rank) AS {_MOST_TIES}",
    ]
    return (
        sample_df.withColumn(_RANDOM_DRAW, rand())
        .withColumn(
            "_place",
            row_number().over(window.orderBy(*to_sort_keys(order), _RANDOM_DRAW)),
        )
        .withColumn("_rank", rank().over(window))
        .filter(f"_place % {step} = 0")
        .groupBy(*by)
        .agg(*map(expr, cut_exprs + count_exprs))
        .filter(f"{_CUT_COUNT} > 1")
    )


def _build_sort_keys(order: Order) -> list[_SortKey]:
    keys = []
    for descending, columns in groupby(
        order, key=lambda key: isinstance(key, Descending)
    ):
        names = [quoted(name) for name in sort_column_names(list(columns))]
        value = names[0] if len(names) == 1 else f"struct({', '.join(names)})"
        keys.append(_SortKey(f"_key_{len(keys)}", value, descending))
    return keys
