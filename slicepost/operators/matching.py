"""Join rows to filters that are stored as data.

A filter is an array of ``(column, operator, value)`` conditions combined with AND. A cross join of
filters and rows would be too expensive, so each filter gets join keys: hashes of all its equality
values together with the bins that cover its two most selective ranges. Bins are about as wide as
the range, on a scale that distributes the rows evenly. Each row emits one key per key spec in use.
The equi-join on these keys yields candidates with few false positives, and all conditions are then
evaluated exactly. Filter values are only compared as data and are never interpolated into SQL.
"""

from collections.abc import Callable, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    explode_outer,
    expr,
    get,
    inline,
    lit,
    sequence,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType, StructType

from slicepost.functions.sql import Sql, literal, literal_list, quoted, template
from slicepost.functions.text import parse_strict
from slicepost.operators import scales
from slicepost.operators.joins import balanced_join, broadcast_join, union_all
from slicepost.operators.scales import SCALES_COLUMN
from slicepost.operators.sizing import estimate_row_bytes
from slicepost.settings import MAX_BROADCAST_BYTES
from slicepost.sources.storage import materialize

OPERATORS = ("=", "!=", "<", "<=", ">", ">=")

# Each additional range multiplies a filter's number of join keys by up to 17.
_MAX_RANGES_IN_KEY = 2

# A range matching more than this fraction of rows is not selective enough to add to another key.
_MAX_RANGE_SELECTIVITY = 1 / 3


class _Domain(NamedTuple):
    """The SQL type a column is compared as, and the template mapping a ``{value}`` to a scale."""

    sql_type: str
    measure: Sql = "{value}"


_NUMERIC_DOMAIN = _Domain("double")
_DATE_DOMAIN = _Domain("date", "double(unix_date({value}))")
_STRING_DOMAIN = _Domain("string")


class _Bound(NamedTuple):
    """A single predicate that combines all of a column's conditions using any of ``operators``."""

    operators: tuple[str, ...]
    tightest: Sql
    holds: Sql


_BOUNDS = {
    "from": _Bound(("=", ">="), "array_max({values})", "{value} >= {bound}"),
    "to": _Bound(("=", "<="), "array_min({values})", "{value} <= {bound}"),
    "above": _Bound((">",), "array_max({values})", "{value} > {bound}"),
    "below": _Bound(("<",), "array_min({values})", "{value} < {bound}"),
    "not": _Bound(
        ("!=",), "nullif({values}, array())", "NOT array_contains({bound}, {value})"
    ),
}


class _JoinKeySpec(NamedTuple):
    """The parts of a join key: equality columns, and range columns in bins of ``2 ** bits``."""

    number: int
    equal_on: tuple[str, ...]
    binned: tuple[tuple[str, int], ...]

    def row_key(self, schema: StructType) -> Sql:
        values = [_cast_to_domain(schema, name) for name in self.equal_on]
        bins = [
            f"shiftright({_scale_column_name(schema, name)}, {bits})"
            for name, bits in self.binned
        ]
        return f"xxhash64({', '.join([f'{self.number}L', *values, *bins])})"


def first_validation_error(conditions: Sql, schema: StructType) -> Column:
    """Return the first error from validating ``conditions`` against ``schema``, or null if none."""
    placeholders = {
        "column": "item.column",
        "operator": "item.operator",
        "value": "item.value",
    }
    unknown_column = template("Unknown filter column: '{column}'", **placeholders)
    unknown_operator = template("Unknown filter operator: '{operator}'", **placeholders)
    invalid_value = template(
        "Filter value does not fit column {column}: '{value}'", **placeholders
    )
    is_invalid = _dispatch_by_domain(
        schema,
        "item.column",
        lambda domain: f"{parse_strict('item.value', domain.sql_type)} IS NULL",
    )
    error_expr = f"""CASE
        WHEN item.column NOT IN ({literal_list(schema.names)}) THEN {unknown_column}
        WHEN item.operator NOT IN ({literal_list(OPERATORS)}) THEN {unknown_operator}
        WHEN {is_invalid} THEN {invalid_value} END"""
    return expr(f"get(array_compact(transform({conditions}, item -> {error_expr})), 0)")


def match_filters(df: DataFrame, filters: DataFrame, id_col: str) -> DataFrame:
    """Pair each row with the ``id_col`` of every filter that it matches.

    ``filters`` must have that column and ``conditions``, a non-empty array for which
    ``first_validation_error`` is null. A condition with a null value matches no rows.
    """
    return find_candidates(df, filters, id_col).filter("_matches").drop("_matches")


def find_candidates(df: DataFrame, filters: DataFrame, id_col: str) -> DataFrame:
    """Return the candidate row-filter pairs for ``match_filters``, with a ``_matches`` flag."""
    non_null_filters = filters.select(id_col, "conditions").filter(
        "forall(conditions, c -> c.value IS NOT NULL)"
    )
    range_conditions = non_null_filters.select(inline("conditions")).filter(
        "operator NOT IN ('=', '!=')"
    )
    range_cols = sorted(
        name for (name,) in range_conditions.select("column").distinct().collect()
    )
    measures = {
        _scale_column_name(df.schema, name): _to_measure(df.schema, name, quoted(name))
        for name in range_cols
    }
    sampled_scales = scales.sample_scales(df, measures) if range_cols else lit(None)
    keyed_filters = materialize(
        _choose_join_keys(
            non_null_filters.withColumn(SCALES_COLUMN, sampled_scales),
            df.schema,
            range_cols,
        )
    )

    # The size of the collected result is bounded by the table's columns, not by the filter count.
    spec_cols = ["_kind", "_equal_on", "_binned"]
    key_count = (
        "aggregate(_ranges, 1L, (count, one) -> count * (one.last - one.first + 1))"
    )
    bytes_per_condition = f"{estimate_row_bytes(non_null_filters.schema)} * {key_count} / size(conditions) AS _bytes"
    spec_stats = (
        keyed_filters.selectExpr(*spec_cols, bytes_per_condition, "inline(conditions)")
        .groupBy(*spec_cols)
        .agg(F.sum("_bytes"), collect_set(struct("column", "operator")))
        .collect()
    )
    if not spec_stats:
        null_id = lit(None).cast(keyed_filters.schema[id_col].dataType)
        return df.limit(0).withColumns({id_col: null_id, "_matches": lit(False)})

    # Pack the smallest key specs into one broadcast join until the size limit is reached, so that
    # rows are shuffled only for the few specs that most filters use.
    remaining_bytes = MAX_BROADCAST_BYTES.get(df.sparkSession)
    broadcast_specs, shuffle_specs = {}, {}
    for spec_id, equal_on, binned, size_bytes, column_ops in sorted(
        spec_stats, key=lambda row: row[3]
    ):
        remaining_bytes -= size_bytes
        target_specs = broadcast_specs if remaining_bytes >= 0 else shuffle_specs
        target_specs[
            _JoinKeySpec(spec_id, tuple(equal_on), tuple(map(tuple, binned)))
        ] = column_ops
    strategies = ((broadcast_specs, broadcast_join), (shuffle_specs, balanced_join))
    scaled_df = df.withColumn(SCALES_COLUMN, sampled_scales)
    return union_all(
        _join_on_key_specs(scaled_df, keyed_filters, id_col, specs, join_fn)
        for specs, join_fn in strategies
        if specs
    )


def _choose_join_keys(
    filters: DataFrame, schema: StructType, range_cols: Sequence[str]
) -> DataFrame:
    """Add each filter's join key spec and the bins that its ranges span."""
    ranges_type = "array<struct<share: double, bits: int, name: string, first: bigint, last: bigint>>"
    ranges = f"CAST(array({', '.join(_estimate_range(schema, name) for name in range_cols)}) AS {ranges_type})"
    is_eligible = (
        f"one.share <= {_MAX_RANGE_SELECTIVITY} OR place + size(_equal_on) = 0"
    )
    eligible_ranges = (
        f"filter(sort_array(array_compact({ranges})), (one, place) -> {is_eligible})"
    )
    equality_cols = "filter(conditions, item -> item.operator = '=').column"
    return (
        filters.withColumn(
            "_equal_on",
            expr(
                f"array_intersect(array({literal_list(schema.names)}), {equality_cols})"
            ),
        )
        .withColumn(
            "_ranges", expr(f"slice({eligible_ranges}, 1, {_MAX_RANGES_IN_KEY})")
        )
        .withColumn(
            "_binned", expr("transform(_ranges, one -> struct(one.name, one.bits))")
        )
        .withColumn("_kind", xxhash64(size("_equal_on"), "_equal_on", "_binned"))
        .drop(SCALES_COLUMN)
    )


def _estimate_range(schema: StructType, column: str) -> Sql:
    """Build SQL for the selectivity and bins of a filter's range on ``column``, or null if none."""
    scale = _scale_column_name(schema, column)

    def bound_values(*operators: str) -> Sql:
        raw_values = _condition_values(literal(column), operators)
        return f"transform({raw_values}, text -> {_to_measure(schema, column, 'text')})"

    def bind(value: Sql, alias: str, body: Sql) -> Sql:
        return f"transform(array({value}), {alias} -> {body})[0]"

    low = f"greatest(array_max({bound_values('>', '>=')}), {scales.scale_bound(scale, greatest=False)})"
    high = f"least(array_min({bound_values('<', '<=')}), {scales.scale_bound(scale, greatest=True)})"
    # Bin widths are powers of 16, so few widths are in use and a range spans at most 17 bins.
    bits = "4 * (length(hex(greatest(places[1] - places[0], 0))) - 1)"
    first_bin = f"shiftright(places[0], {bits})"
    last_bin = f"shiftright(array_max(places), {bits})"
    selectivity = scales.estimate_range_fraction(scale, "ends[0]", "ends[1]")
    range_struct = (
        f"struct({selectivity}, {bits}, {literal(column)}, {first_bin}, {last_bin})"
    )
    ordinals = f"transform(ends, one_end -> coalesce({_to_ordinal(schema, column, 'one_end')}, 0))"
    has_range = (
        f"size({_condition_values(literal(column), ('<', '<=', '>', '>='))}) > 0"
    )
    range_expr = bind(
        f"array({low}, {high})", "ends", bind(ordinals, "places", range_struct)
    )
    return f"if({has_range}, {range_expr}, NULL)"


def _join_on_key_specs(
    df: DataFrame,
    filters: DataFrame,
    id_col: str,
    specs: dict[_JoinKeySpec, list[tuple[str, str]]],
    join_fn: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Join rows to filters on ``specs``, each mapped to its filters' (column, operator) pairs."""
    schema = df.drop(SCALES_COLUMN).schema
    bounds, match_predicate = _compile_bounds(
        schema, {tuple(pair) for pairs in specs.values() for pair in pairs}
    )
    keyed_filters = filters.filter(
        f"_kind IN ({', '.join(f'{spec.number}L' for spec in specs)})"
    )
    # xxhash64 skips nulls, so columns and bins that a filter does not use do not affect its key.
    equality_values = [
        f"try_cast(get({_condition_values(literal(name), ['='])}, 0) AS {_get_domain(schema, name).sql_type})"
        for name in schema.names
        if any(name in spec.equal_on for spec in specs)
    ]
    bound_exprs = [f"{value} AS {name}" for name, value in bounds.items()]
    keyed_filters = keyed_filters.selectExpr(
        quoted(id_col),
        *bound_exprs,
        "_ranges",
        f"struct({', '.join(['_kind', *equality_values])}) AS _fixed",
    )
    bin_cols = [f"_bin_{index}" for index in range(_MAX_RANGES_IN_KEY)]
    for index, name in enumerate(bin_cols):
        bin_range = get("_ranges", index)
        keyed_filters = keyed_filters.withColumn(
            name, explode_outer(sequence(bin_range["first"], bin_range["last"]))
        )
    keyed_filters = keyed_filters.selectExpr(
        quoted(id_col), *bounds, f"xxhash64(_fixed, {', '.join(bin_cols)}) AS _key"
    )

    ordinals = [
        f"{_to_ordinal(schema, name, _to_measure(schema, name, quoted(name)))} AS {_scale_column_name(schema, name)}"
        for name in sorted({name for spec in specs for name, _ in spec.binned})
    ]
    columns = list(map(quoted, schema.names))
    row_keys = ", ".join(spec.row_key(schema) for spec in specs)
    keyed_rows = df.selectExpr(*columns, *ordinals).selectExpr(
        *columns, f"explode(array({row_keys})) AS _key"
    )
    candidates = join_fn(keyed_rows, materialize(keyed_filters), ["_key"])
    return candidates.selectExpr(
        *columns, quoted(id_col), f"{match_predicate} AS _matches"
    )


def _scale_column_name(schema: StructType, column: str) -> str:
    return f"_scale_{schema.names.index(column)}"


def _to_measure(schema: StructType, column: str, value: Sql) -> Sql:
    domain = _get_domain(schema, column)
    return domain.measure.format(value=f"try_cast({value} AS {domain.sql_type})")


def _to_ordinal(schema: StructType, column: str, measure: Sql) -> Sql:
    return scales.ordinal(
        _scale_column_name(schema, column),
        measure,
        _get_domain(schema, column) is _STRING_DOMAIN,
    )


def _compile_bounds(
    schema: StructType, column_ops: set[tuple[str, str]]
) -> tuple[dict[Sql, Sql], Sql]:
    """Compile a filter's conditions into typed bound columns and a predicate for joined rows."""
    bounds, predicates = {}, []
    for column, (bound_type, bound) in product(schema.names, _BOUNDS.items()):
        if any((column, operator) in column_ops for operator in bound.operators):
            name = quoted(f"_{bound_type}_{column}")
            raw_values = _condition_values(literal(column), bound.operators)
            values = f"try_cast({raw_values} AS array<{_get_domain(schema, column).sql_type}>)"
            bounds[name] = bound.tightest.format(values=values)
            predicate = bound.holds.format(
                value=_cast_to_domain(schema, column), bound=name
            )
            predicates.append(f"({name} IS NULL OR {predicate})")
    return bounds, " AND ".join(predicates)


def _condition_values(column: Sql, operators: Sequence[str]) -> Sql:
    """Build SQL for the raw values of the conditions on ``column`` using any of ``operators``."""
    predicate = (
        f"item.column = {column} AND item.operator IN ({literal_list(operators)})"
    )
    return f"filter(conditions, item -> {predicate}).value"


def _get_domain(schema: StructType, column: str) -> _Domain:
    data_type = schema[column].dataType
    if isinstance(data_type, NumericType):
        return _NUMERIC_DOMAIN
    return _DATE_DOMAIN if isinstance(data_type, DateType) else _STRING_DOMAIN


def _cast_to_domain(schema: StructType, column: str) -> Sql:
    return f"CAST({quoted(column)} AS {_get_domain(schema, column).sql_type})"


def _dispatch_by_domain(
    schema: StructType, column: Sql, build_expr: Callable[[_Domain], Sql]
) -> Sql:
    """Build a CASE that applies ``build_expr`` to the domain of the column named by ``column``."""
    names_by_domain: dict[_Domain, list[str]] = {}
    for name in schema.names:
        names_by_domain.setdefault(_get_domain(schema, name), []).append(name)
    cases = (
        f"WHEN {column} IN ({literal_list(names)}) THEN {build_expr(domain)}"
        for domain, names in names_by_domain.items()
    )
    return f"CASE {' '.join(cases)} END"
