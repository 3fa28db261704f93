"""Order-preserving scales that map column values to roughly uniformly distributed integers.

A value's *ordinal* holds the number of sampled cut points up to that value in its high bits, and
its interpolated position towards the next cut point in its low bits. Equal-width ordinal ranges
therefore hold similar row counts, even for skewed numbers or strings with a common prefix.
"""

import json
import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, from_json, lit, rand, sort_array

from slicepost.functions.sql import Sql

# The column from which ordinal expressions read the scales.
SCALES_COLUMN = "_scales"

_CUT_BITS, _FRACTION_BITS = 8, 48
_SAMPLE_SIZE = (1 << _CUT_BITS) - 3


def sample_scales(df: DataFrame, exprs: Mapping[str, Sql]) -> Column:
    """Sample ``df`` and return a constant column with a scale per named double or string expression."""
    values_df = df.selectExpr(*(f"{expr} AS {name}" for name, expr in exprs.items()))
    bound_exprs = [
        f"struct({', '.join(f'{agg}({n}) AS {n}' for n in exprs)})"
        for agg in ("min", "max")
    ]
    bounds_df = values_df.selectExpr(f"inline(array({', '.join(bound_exprs)}))")
    sample_df = (
        values_df.withColumn("_draw", rand(0))
        .orderBy("_draw")
        .limit(_SAMPLE_SIZE)
        .drop("_draw")
    )
    sorted_cuts = (sort_array(collect_list(name)) for name in exprs)
    scales, schema_fields = {}, []
    for (name, dtype), cuts in zip(
        values_df.dtypes, sample_df.union(bounds_df).agg(*sorted_cuts).first()
    ):
        encoded_cuts = [cut.encode() for cut in cuts] if dtype == "string" else []
        prefix_lengths = [
            len(os.path.commonprefix(pair))
            for pair in zip([b"", *encoded_cuts], encoded_cuts)
        ]
        scales[name] = {"cuts": cuts, "shared": prefix_lengths}
        schema_fields.append(f"{name} struct<cuts: array<{dtype}>, shared: array<int>>")
    return from_json(lit(json.dumps(scales)), ", ".join(schema_fields))


def ordinal(scale: str, value: Sql, is_text: bool) -> Sql:
    """Return SQL for the ordinal of ``value``, non-decreasing between the ``scale_bound`` values."""
    cuts = f"{SCALES_COLUMN}.{scale}.cuts"
    if is_text:
        suffix_start = f"coalesce(get({SCALES_COLUMN}.{scale}.shared, at), 0) + 1"
        suffix_hex = (
            f"hex(substring(binary({value}), {suffix_start}, {_FRACTION_BITS // 8}))"
        )
        fraction = (
            f"bigint(conv(rpad({suffix_hex}, {_FRACTION_BITS // 4}, '0'), 16, 10))"
        )
    else:
        ratio = f"try_divide({value} - get({cuts}, at - 1), get({cuts}, at) - get({cuts}, at - 1))"
        fraction = f"bigint(least(coalesce(nanvl({ratio}, 0D), 0D), 1D) * {2**_FRACTION_BITS - 1})"
    step_sizes = ", ".join(str(1 << bit) for bit in reversed(range(_CUT_BITS)))
    # The maximum value belongs to the last interval instead of starting a new one.
    can_advance = f"at + step < size({cuts}) AND get({cuts}, at + step - 1) <= {value}"
    binary_search = f"""aggregate(array({step_sizes}), 0,
        (at, step) -> if({can_advance}, at + step, at),
        at -> shiftleft(bigint(at), {_FRACTION_BITS}) + {fraction})"""
    return f"if({value} IS NULL, NULL, {binary_search})"


def scale_bound(scale: str, greatest: bool) -> Sql:
    """Return SQL for the minimum value across all rows, or the maximum if ``greatest``."""
    return f"try_element_at({SCALES_COLUMN}.{scale}.cuts, {-1 if greatest else 1})"


def estimate_range_fraction(scale: str, low: Sql, high: Sql) -> Sql:
    """Return SQL that estimates the fraction of rows between ``low`` and ``high``."""
    cuts = f"{SCALES_COLUMN}.{scale}.cuts"
    cuts_in_range = f"filter({cuts}, cut -> cut >= {low} AND cut <= {high})"
    return f"(size({cuts_in_range}) / greatest(size({cuts}), 1))"
