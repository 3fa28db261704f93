"""Resolve each recipient's subscription to a slice or a validation error."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    expr,
    lit,
    nullif,
    sha2,
    size,
    sort_array,
    to_json,
    when,
)

from slicepost.functions import filters
from slicepost.functions.text import concat_text, coalesce_dash
from slicepost.operators.matching import first_validation_error
from slicepost.reports.definition import SLICE_ID, Report

_MALFORMED_FILTERS_ERROR = (
    "Filters are not a JSON array of objects with strings column, operator and value"
)

# Slice ID for a null filter value. 0xFF never occurs in UTF-8, so it cannot collide with real text.
_NULL_SENTINEL = "CAST(X'FF' AS STRING)"


class FilterMode(StrEnum):
    """Determines which recipient columns are used to filter the source rows."""

    REGION = "region"
    """``filter_value`` is compared with the report's burst column."""

    COLUMN = "column"
    """``filter_value`` is compared with the column named by ``filter_column``."""

    FILTERS = "filters"
    """All conditions in ``filters`` must match. Falls back to ``COLUMN`` if there are none."""


def resolve_subscriptions(
    recipients: DataFrame, reports: Sequence[Report], mode: FilterMode
) -> DataFrame:
    """Enrich each recipient row with the columns needed to deliver its report.

    Adds ``SLICE_ID``, which is the same for identical filters; ``selection`` and ``filter_text``,
    which describe the filter in the report's heading and footer; and ``error_message``, which is
    null for valid subscriptions. All modes except ``REGION`` also add the ``conditions`` to apply.
    A missing or invalid filter never selects more rows than a valid one.
    """
    validated_df = recipients.withColumn("error_message", unknown_report_error(reports))
    if mode is FilterMode.REGION:
        return validated_df.withColumns(
            {
                SLICE_ID: encode_slice_id(col("filter_value")),
                "selection": coalesce_dash("filter_value"),
                "filter_text": concat_text(
                    coalesce_dash("filter_column"), "=", coalesce_dash("filter_value")
                ),
            }
        )

    conditions = col("conditions")
    validation_error = _select_by_report_type(
        {
            report: first_validation_error("conditions", report.source.schema)
            for report in reports
        }
    )
    condition_text = "concat(item.column, item.operator, coalesce(item.value, '-'))"
    description = expr(
        f"array_join(transform(conditions, item -> {condition_text}), ' and ')"
    )
    return _with_conditions(validated_df, reports, mode).withColumns(
        {
            SLICE_ID: sha2(to_json(conditions), 256),
            "selection": description,
            "filter_text": description,
            "error_message": coalesce(
                "error_message",
                when(conditions.isNull(), _MALFORMED_FILTERS_ERROR),
                validation_error,
            ),
        }
    )


def encode_slice_id(value: Column) -> Column:
    """Encode an exact-match filter value as a non-null slice ID that is safe as a join key."""
    return coalesce(value, expr(_NULL_SENTINEL))


def decode_slice_id() -> Column:
    """Recover ``filter_value`` from a slice ID produced by ``encode_slice_id``."""
    return nullif(col(SLICE_ID), expr(_NULL_SENTINEL)).alias("filter_value")


def has_known_report_type(reports: Sequence[Report]) -> Column:
    return col("report_type").isin([report.name for report in reports])


def unknown_report_error(reports: Sequence[Report]) -> Column:
    """Return an error message if ``report_type`` is not in ``reports``, otherwise null."""
    available = f"'. Available: {[report.name for report in reports]}"
    message = concat_text("Unknown report type: '", col("report_type"), available)
    return when(~has_known_report_type(reports), message)


def source_table(reports: Sequence[Report]) -> Column:
    """Return the source table name for a row's ``report_type``, or null if the type is unknown."""
    return _select_by_report_type(
        {report: lit(report.source.name) for report in reports}
    )


def _with_conditions(
    df: DataFrame, reports: Sequence[Report], mode: FilterMode
) -> DataFrame:
    """Add ``conditions`` (sorted, or null if the list is malformed) and ``from_stored_list``."""
    default_column = _select_by_report_type(
        {report: lit(report.burst_column) for report in reports}
    )
    filter_column = coalesce(nullif("filter_column", lit("")), default_column)
    equality_filter = filters.equality(filter_column, col("filter_value"))
    if mode is FilterMode.COLUMN:
        return df.withColumns(
            {"conditions": equality_filter, "from_stored_list": lit(False)}
        )

    filters_json = "if(filters != '', filters, '[]')"
    has_stored_filters = size("_stored.conditions") > 0
    stored_filters = sort_array(array_distinct("_stored.conditions"))
    conditions = when(
        col("_stored.complete"),
        when(has_stored_filters, stored_filters).otherwise(equality_filter),
    )
    return (
        df.withColumn("_stored", filters.read_filters(filters_json))
        .withColumns({"conditions": conditions, "from_stored_list": has_stored_filters})
        .drop("_stored")
    )


def _select_by_report_type(values: dict[Report, Column]) -> Column:
    report_type = col("report_type")
    return coalesce(
        *(when(report_type == report.name, value) for report, value in values.items())
    )
