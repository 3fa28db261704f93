"""Percentage calculations and number formatting for display and file export.

Spark rounds and formats doubles via their decimal representation, which is slow. When a value is
clearly not a rounding tie, plain arithmetic gives the same result and is used as a fast path.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegralType,
    NumericType,
    StructField,
)

from slicepost.functions.sql import Sql, literal, coalesce_dash, quoted

# Enough optional decimal places for the smallest double, so no precision is lost to rounding.
_PLAIN_DECIMAL_PATTERN = "concat('0.0', repeat('#', 339))"


@dataclass(frozen=True)
class NumberStyle:
    """Display format for a number. Rounding is always half to even.

    ``scale`` multiplies the value before formatting. If ``None``, it is inferred per value: values
    below 1 are treated as fractions and all others as percentages.
    """

    decimals: int
    prefix: str = ""
    suffix: str = ""
    grouped: bool = True
    scale: int | None = 1

    def scaled(self, value: Sql, one: Sql = "1") -> Sql:
        if self.scale is None:
            return f"({value} * if({value} < {one}, 100, 1))"
        return value if self.scale == 1 else f"({value} * {self.scale})"

    def digits(self, value: Sql, decimals: int) -> Sql:
        formatted = f"format_number({value}, {decimals})"
        return formatted if self.grouped else f"replace({formatted}, ',')"

    def with_unit(self, digits: Sql) -> Sql:
        if not (self.prefix or self.suffix):
            return digits
        return f"concat({literal(self.prefix)}, {digits}, {literal(self.suffix)})"


COUNT = NumberStyle(0)
ONE_DECIMAL = NumberStyle(1)
AMOUNT = NumberStyle(2)
EUROS = NumberStyle(0, prefix="€")
RATE = NumberStyle(1, suffix="%", grouped=False, scale=None)
FRACTION = NumberStyle(1, suffix="%", grouped=False, scale=100)
PERCENT = NumberStyle(1, suffix="%", grouped=False)


def safe_percent(numerator: Sql, denominator: Sql) -> Column:
    """Return the ratio as a percentage with one decimal place, or null if ``denominator`` is 0."""
    percent = f"(try_divide(CAST({numerator} AS DOUBLE), {denominator}) * 100)"
    tenths = f"{percent} * 10"
    # Adding zero normalizes -0.0 to 0.0.
    return expr(
        f"if({_is_safe_to_round(tenths)}, rint({tenths}) / 10 + 0D, round({percent}, 1))"
    )


def is_free_text(column: StructField) -> bool:
    """Return whether a column may contain arbitrary characters that need quoting or escaping."""
    return not isinstance(column.dataType, (NumericType, DateType))


def plain_text(column: StructField) -> Sql:
    """Format a column for export, without rounding, digit grouping or scientific notation."""
    value = quoted(column.name)
    as_string = f"CAST({value} AS STRING)"
    if not isinstance(column.dataType, DoubleType):
        return as_string
    magnitude = f"abs({value})"
    has_exponent = f"({magnitude} >= 1E7 AND {magnitude} < double('inf')) OR ({magnitude} < 1E-3 AND {magnitude} > 0)"
    fixed_point = f"if({magnitude} < 1E16, format_number({value}, {_PLAIN_DECIMAL_PATTERN}), {_format_large_double(value)})"
    return f"if({has_exponent}, {fixed_point}, {as_string})"


def format_cell(column: StructField, style: NumberStyle | None = None) -> Sql:
    """Format a table cell. If ``style`` is omitted, infer it from the column's type and name."""
    value = quoted(column.name)
    if not isinstance(column.dataType, NumericType):
        return coalesce_dash(value)
    if style is None and isinstance(column.dataType, IntegralType):
        is_small = f"{value} > -1000 AND {value} < 1000"
        return coalesce_dash(
            f"if({is_small}, CAST({value} AS STRING), format_number({value}, 0))"
        )
    inferred_style = RATE if "rate" in column.name or "pct" in column.name else AMOUNT
    return coalesce_dash(
        format_double(f"CAST({value} AS DOUBLE)", style or inferred_style)
    )


def format_double(value: Sql, style: NumberStyle) -> Sql:
    """Format a double, rounding based on its exact binary value."""
    value = style.scaled(value)
    formatted = style.digits(value, style.decimals)
    if style.decimals:
        # The JVM zero-pads a double's shortest representation, which is wrong once the gap between
        # adjacent doubles exceeds the last displayed decimal place. In that range, format the
        # integer and fractional parts separately.
        magnitude = f"abs({value})"
        is_low_precision = (
            f"{magnitude} >= {2**52 / 10**style.decimals}D AND {magnitude} < {2**63}D"
        )
        integer_part = style.digits(f"try_cast({value} AS BIGINT)", 0)
        fractional_part = f"substr(format_number({magnitude} % 1, {style.decimals}), 2)"
        formatted = f"if({is_low_precision}, concat({integer_part}, {fractional_part}), {formatted})"
    if style.decimals == 1 and not style.grouped:
        tenths = f"{value} * 10"
        formatted = f"if({_is_safe_to_round(tenths, below=1e7)}, CAST(rint({tenths}) / 10 AS STRING), {formatted})"
    return style.with_unit(formatted)


def to_exact_decimal(column: StructField) -> Sql:
    """Round to six decimal places, using an exact type so sums do not depend on row order."""
    value = quoted(column.name)
    if isinstance(column.dataType, IntegralType):
        return value
    rounded = f"try_cast({value} AS DECIMAL(38, 6))"
    if not isinstance(column.dataType, DoubleType):
        return rounded
    millionths = f"{value} * 1E6"
    fast_rounded = (
        f"CAST(CAST(rint({millionths}) AS BIGINT) AS DECIMAL(18, 0)) * 0.000001BD"
    )
    return f"if({_is_safe_to_round(millionths)}, {fast_rounded}, {rounded})"


def format_exact(total: Sql, count: Sql, style: NumberStyle) -> Sql:
    """Format ``total / count``, where ``total`` is a sum of ``to_exact_decimal`` values."""
    scaled = style.scaled(f"try_cast({total} AS DECIMAL(38, 6))", one=count)
    # These two types give a quotient with scale 20, enough to distinguish a tie from a near tie.
    quotient = (
        f"try_cast({scaled} AS DECIMAL(24, 6)) / try_cast({count} AS DECIMAL(13, 0))"
    )
    decimals = style.decimals
    rounded = f"coalesce(bround({quotient}, {decimals}), bround({scaled} / {count}, {decimals}))"
    return style.with_unit(style.digits(rounded, decimals))


def _format_large_double(value: Sql) -> Sql:
    """Format a double of magnitude 1E16 or more, where the JVM may print unnecessary digits."""
    *shorter, longest = (
        f"format_string('%.{precision}e', abs({value}))" for precision in (14, 15, 16)
    )
    when_clauses = " ".join(
        f"WHEN double({candidate}) THEN {candidate}" for candidate in shorter
    )
    shortest = f"CASE abs({value}) {when_clauses} ELSE {longest} END"
    digits = f"replace(substring_index({shortest}, 'e', 1), '.')"
    num_digits = f"int(substring_index({shortest}, '+', -1)) + 1"
    return f"concat(if({value} < 0, '-', ''), rpad({digits}, {num_digits}, '0'), '.0')"


def _is_safe_to_round(value: Sql, below: float = 1e13) -> Sql:
    """Check that floating-point error in ``value`` cannot have changed its nearest integer."""
    return f"(abs({value}) < {below}D AND abs({value} - rint({value})) < 0.49D)"
