"""Apply a batch of change requests to the recipient config.

Requests take effect in ``requested_at``, ``request_id`` order. Each recipient's final state is
computed by aggregating its requests instead of replaying them, so a hot key with a third of the
queue costs no more than the other recipients combined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from slicepost.functions.filters import filters_or_default
from slicepost.operators.joins import lookup, union_all
from slicepost.operators.ordering import with_row_number
from slicepost.sources.storage import materialize
from slicepost.sources.tables import EDITABLE_COLUMNS, RECIPIENTS, REQUESTS

# Supported request actions. Values must match exactly.
CREATE = "create"
UPDATE = "update"
TOGGLE = "toggle"
DELETE = "delete"
BULK_TOGGLE = "bulk_toggle"

NOT_FOUND = "recipient not found"

_REQUIRED_CREATE_FIELDS = [
    "recipient_name",
    "email",
    "company",
    "region",
    "report_type",
    "format",
]
_TEXT_FIELDS = [name for name in EDITABLE_COLUMNS if name != "is_active"]


def has_action(*actions: str) -> Column:
    return col("action").isin(*actions)


def is_valid_bulk_toggle() -> Column:
    return has_action(BULK_TOGGLE) & col("is_active").isNotNull()


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Drop duplicate requests. Rows that share a ``request_id`` are assumed to be identical."""
    return requests_df.distinct()


def next_id(config_df: DataFrame) -> DataFrame:
    """Return one row with ``next_id``: the highest id plus one, or 1 for an empty table."""
    return config_df.agg((zeroifnull(F.max("recipient_id")) + 1).alias("next_id"))


def find_invalid_creates(requests_df: DataFrame) -> DataFrame:
    """Return the create requests that are missing a required field, with a ``reason`` column."""
    invalid_df = requests_df.filter(
        has_action(CREATE) & _missing_fields_message().isNotNull()
    )
    return deduplicate_requests(invalid_df).withColumn(
        "reason", _missing_fields_message()
    )


def with_defaults(creates_df: DataFrame) -> DataFrame:
    """Fill in defaults for the optional fields of create requests. ``is_active`` defaults to false."""
    filter_column = coalesce("filter_column", lit("region"))
    filter_value = coalesce("filter_value", lit(""))
    return creates_df.withColumns(
        {
            "filter_column": when(filter_column != "", filter_column).otherwise(
                "region"
            ),
            "filter_value": filter_value,
            "filters": filters_or_default(col("filters"), filter_column, filter_value),
            "is_active": coalesce("is_active", lit(False)),
            "updated_at": col("requested_at"),
        }
    )


def add(config_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Append a row to the config for each valid create request."""
    created_df = with_defaults(
        _assign_recipient_ids(deduplicate_requests(requests_df), config_df)
    )
    return config_df.unionByName(created_df.select(RECIPIENTS.columns))


def apply_updates(config_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Set each field to its latest non-null update and add a ``changed`` flag."""
    latest_df = (
        requests_df.filter(has_action(UPDATE))
        .groupBy("recipient_id")
        .agg(*(_last_non_null(name) for name in EDITABLE_COLUMNS))
    )
    updated_cols = {name: coalesce(f"new_{name}", name) for name in EDITABLE_COLUMNS}
    updated_struct = struct(
        *(value.alias(name) for name, value in updated_cols.items())
    )
    return (
        lookup(config_df, latest_df, "recipient_id", "left")
        .withColumns(
            {**updated_cols, "changed": updated_struct != struct(*EDITABLE_COLUMNS)}
        )
        .select(*RECIPIENTS.columns, "changed")
    )


def delete(config_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Remove all config rows whose id appears in a delete request."""
    deleted_ids_df = (
        requests_df.filter(has_action(DELETE)).select("recipient_id").distinct()
    )
    return lookup(config_df, deleted_ids_df, "recipient_id", "anti")


def toggle(config_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Flip ``is_active`` once per toggle request and add a ``toggles`` count."""
    toggle_counts_df = (
        requests_df.filter(has_action(TOGGLE))
        .groupBy("recipient_id")
        .agg(count_distinct("request_id").alias("toggles"))
    )
    joined_df = lookup(config_df, toggle_counts_df, "recipient_id", "left").fillna(
        {"toggles": 0}
    )
    return joined_df.withColumn(
        "is_active", toggled_state(col("is_active"), col("toggles"))
    )


def apply_bulk_toggle(config_df: DataFrame, active: Column) -> DataFrame:
    """Set every row's ``is_active`` to ``active``, unless that is null, and add a ``changed`` flag."""
    new_state = coalesce(active, "is_active")
    return config_df.withColumns(
        {"is_active": new_state, "changed": new_state != col("is_active")}
    )


def last_bulk_toggle(requests_df: DataFrame) -> Column:
    """Return the latest bulk toggle's sort key (``turn``) and ``is_active``, or null if none exists."""
    return (
        requests_df.filter(is_valid_bulk_toggle())
        .agg(F.max(_active_state_struct()))
        .scalar()
    )


def find_unmatched_requests(requests_df: DataFrame, config_df: DataFrame) -> DataFrame:
    """Return the requests whose ``recipient_id`` is null or unknown, with a ``reason`` column."""
    unmatched_df = lookup(
        requests_df, config_df.select("recipient_id").distinct(), "recipient_id", "anti"
    )
    return deduplicate_requests(unmatched_df).select(
        *REQUESTS.columns, lit(NOT_FOUND).alias("reason")
    )


def validate_requests(
    config_df: DataFrame, requests_df: DataFrame, used_ids_df: DataFrame
) -> DataFrame:
    """Deduplicate the requests and add a rejection ``reason``, which is null for valid ones.

    Each valid create is assigned a ``recipient_id`` above all those in ``used_ids_df``. A request
    matches a recipient only between that recipient's creation and its first delete.
    """
    requests_df = materialize(deduplicate_requests(requests_df))
    creates_df = _assign_recipient_ids(requests_df, used_ids_df)
    creation_order_df = (
        union_all(
            [
                config_df.select("recipient_id"),
                creates_df.select("recipient_id", _request_order()),
            ]
        )
        .groupBy("recipient_id")
        .agg(F.max("turn").alias("born"), lit(True).alias("known"))
    )
    targeted_df = requests_df.filter(has_action(UPDATE, TOGGLE, DELETE))
    targeted_df = lookup(targeted_df, creation_order_df, "recipient_id", "left")
    is_created = col("known") & (
        col("born").isNull() | (col("born") < _request_order())
    )
    first_deletes_df = (
        targeted_df.filter(is_created & has_action(DELETE))
        .groupBy("recipient_id")
        .agg(F.min(_request_order()).alias("died"))
    )
    recipient_exists = is_created & (
        col("died").isNull() | (_request_order() <= col("died"))
    )
    remaining_df = requests_df.filter(
        ~has_action(UPDATE, TOGGLE, DELETE) & ~_is_valid_create()
    )
    rejection_reason = (
        when(has_action(CREATE), _missing_fields_message())
        .when(~has_action(BULK_TOGGLE), "unknown action")
        .when(~is_valid_bulk_toggle(), "missing is_active")
    )
    validated_dfs = [
        creates_df,
        lookup(targeted_df, first_deletes_df, "recipient_id", "left").withColumn(
            "reason", when(recipient_exists, None).otherwise(NOT_FOUND)
        ),
        remaining_df.withColumn("reason", rejection_reason),
    ]
    return union_all(validated_dfs).select(*REQUESTS.columns, "reason")


def apply_requests(config_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Apply deduplicated requests of all action types to the config.

    Creates must have passed ``validate_requests``. The final ``is_active`` is the value last set by
    an update, a bulk toggle or the row's creation, flipped once for each later toggle.
    """
    created_df = with_defaults(requests_df.filter(has_action(CREATE)))
    recipients_df = union_all(
        [
            config_df,
            created_df.select(
                *RECIPIENTS.columns, _active_state_struct().alias("at_birth")
            ),
        ]
    )
    updates_df = (
        requests_df.filter(has_action(UPDATE))
        .groupBy("recipient_id")
        .agg(
            *(_last_non_null(name) for name in _TEXT_FIELDS),
            F.max(when(col("is_active").isNotNull(), _active_state_struct())).alias(
                "by_update"
            ),
        )
    )
    bulk_state = last_bulk_toggle(requests_df)
    is_superseded = greatest("by_update", bulk_state)["turn"] > _request_order()
    toggles_df = (
        requests_df.filter(has_action(TOGGLE))
        .transform(
            lookup,
            updates_df.select("recipient_id", "by_update"),
            "recipient_id",
            "left",
        )
        .filter(~is_superseded.eqNullSafe(True))
        .groupBy("recipient_id")
        .agg(count("*").alias("toggles"))
    )
    base_state = coalesce(
        greatest("at_birth", "by_update", bulk_state)["is_active"], "is_active"
    )
    updated_cols = {name: coalesce(f"new_{name}", name) for name in _TEXT_FIELDS}
    deletes_df = requests_df.filter(has_action(DELETE)).select(
        "recipient_id", lit(True).alias("deleted")
    )
    changes_df = union_all([updates_df, toggles_df, deletes_df])
    merge_aggs = (
        F.max(name).alias(name) for name in changes_df.drop("recipient_id").columns
    )
    return (
        lookup(
            recipients_df,
            changes_df.groupBy("recipient_id").agg(*merge_aggs),
            "recipient_id",
            "left",
        )
        .filter("deleted IS NULL")
        .withColumns(
            {
                **updated_cols,
                "is_active": toggled_state(base_state, zeroifnull("toggles")),
            }
        )
        .select(RECIPIENTS.columns)
    )


def toggled_state(state: Column, toggle_count: Column) -> Column:
    return state != (toggle_count % 2 == 1)


def _assign_recipient_ids(requests_df: DataFrame, used_ids_df: DataFrame) -> DataFrame:
    """Return the valid creates, each with a new id above all those in ``used_ids_df``.

    ``requests_df`` must already be deduplicated.
    """
    numbered_df = with_row_number(
        requests_df.filter(_is_valid_create()), [], ["requested_at", "request_id"]
    )
    new_id = next_id(used_ids_df).scalar() + col("position") - 1
    return numbered_df.withColumn("recipient_id", new_id).drop("position")


def _is_valid_create() -> Column:
    return has_action(CREATE) & _missing_fields_message().isNull()


def _request_order() -> Column:
    """Return a request's sort key as a comparable struct."""
    return struct("requested_at", "request_id").alias("turn")


def _active_state_struct() -> Column:
    return struct(_request_order(), "is_active")


def _last_non_null(field: str) -> Column:
    return max_by(field, when(col(field).isNotNull(), _request_order())).alias(
        f"new_{field}"
    )


def _missing_fields_message() -> Column:
    """Text such as ``missing email, format``, or null if a create has all that it needs."""
    null_checks = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in _REQUIRED_CREATE_FIELDS
    )
    return expr(f"'missing ' || nullif(concat_ws(', ', {null_checks}), '')")
