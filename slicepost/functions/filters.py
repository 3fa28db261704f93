"""Parse and serialize recipient filters, which are stored as JSON arrays of conditions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, lit, struct, to_json, when

from slicepost.functions.sql import Sql, template

CONDITIONS_SCHEMA = "array<struct<column:string,operator:string,value:string>>"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def read_filters(json_text: Sql) -> Column:
    """Parse filter JSON once into a struct of ``conditions`` and a ``complete`` flag.

    The input must be a strict JSON array of objects, whose fields are cast to strings. Any other
    input yields no conditions and ``complete = false``. The flag is also false if any condition
    field is not a JSON string.
    """
    # Spark's parser accepts a bare object and ignores anything after the first value. To detect
    # both, wrap the input in an array and append a sentinel list holding its digest. No input can
    # contain its own digest, so the sentinel comes second only if the input is exactly one value.
    digest = f"md5({json_text})"
    wrapped_json = template(
        '[{text},[{{"value":"{digest}"}}]]', text=json_text, digest=digest
    )
    parsed_arrays = f"from_json({wrapped_json}, 'array<{CONDITIONS_SCHEMA.replace('string', 'variant')}>', {_STRICT_JSON_OPTIONS})"
    is_list_of_objects = f"""CAST(get(get(parsed, 1), 0).value AS STRING) = {digest}
        AND forall(get(parsed, 0), item -> item IS NOT NULL)"""
    has_only_strings = " AND ".join(
        f"schema_of_variant(item.`{field}`) <=> 'STRING'"
        for field in ("column", "operator", "value")
    )
    # Bind the parsed value through a single-element array to avoid re-parsing it on every use.
    valid_results = f"""transform(
        filter(array({parsed_arrays}), parsed -> {is_list_of_objects}),
        parsed -> struct(
            CAST(parsed[0] AS {CONDITIONS_SCHEMA}) AS conditions,
            forall(parsed[0], item -> {has_only_strings}) AS complete))"""
    fallback = (
        f"struct(CAST(array() AS {CONDITIONS_SCHEMA}) AS conditions, false AS complete)"
    )
    return expr(f"coalesce(get({valid_results}, 0), {fallback})")


def equality(column: Column, value: Column) -> Column:
    """Build an array containing the single condition ``column = value``."""
    operator = lit("=").alias("operator")
    return array(struct(column.alias("column"), operator, value.alias("value")))


def filters_or_default(filters: Column, column: Column, value: Column) -> Column:
    """Return ``filters`` if non-empty, else ``column = value`` if both are set, else ``[]``."""
    return (
        when(~filters.isin("", "[]"), filters)
        .when((column != "") & (value != ""), to_json(equality(column, value)))
        .otherwise("[]")
    )
