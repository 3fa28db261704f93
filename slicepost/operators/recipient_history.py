"""Rebuild each recipient's version history (SCD Type 2) from the request queue."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from slicepost.operators.joins import fan_out, lookup, union_all
from slicepost.operators.ordering import (
    RunningAggregate,
    in_order,
    running_max,
    running_sum,
)
from slicepost.operators.recipient_edits import (
    DELETE,
    TOGGLE,
    UPDATE,
    has_action,
    toggled_state,
    deduplicate_requests,
    is_valid_bulk_toggle,
)
from slicepost.sources.storage import materialize

_TRACKED_TEXT_COLUMNS = ["email", "filter_value", "format"]
TRACKED_COLUMNS = [*_TRACKED_TEXT_COLUMNS, "is_active"]

# Sentinel step for the event that closes a recipient's last version.
_MAX_STEP = 2**63 - 1


def build_version_history(config_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return one row per recipient in the config and ``version``, with ``valid_from`` and ``valid_to``.

    A request opens a new version only if it changes a value in ``TRACKED_COLUMNS``. The first
    delete closes the last version.
    """
    timeline_df = materialize(_build_request_timeline(requests_df))
    first_deletes_df = (
        timeline_df.filter(has_action(DELETE))
        .groupBy("recipient_id")
        .agg(F.min(struct("step", "requested_at", "reversals")).alias("end"))
    )
    recipients_df = (
        config_df.groupBy("recipient_id")
        .agg(F.min(struct(*TRACKED_COLUMNS)).alias("first"))
        .join(first_deletes_df, "recipient_id", "left")
    )
    return _versions(materialize(_build_change_events(recipients_df, timeline_df)))


def _build_request_timeline(requests_df: DataFrame) -> DataFrame:
    """Return the relevant requests with a sequence number (``step``) and running bulk toggle counts.

    A *reversal* is a bulk toggle that does not repeat the previous bulk toggle's value.
    """
    relevant_df = deduplicate_requests(
        requests_df.filter(has_action(UPDATE, TOGGLE, DELETE) | is_valid_bulk_toggle())
    ).select("request_id", "requested_at", "action", "recipient_id", *TRACKED_COLUMNS)
    order = ["requested_at", "request_id"]
    is_reversal = is_valid_bulk_toggle() & ~col("last_bulk.is_active").eqNullSafe(
        col("is_active")
    )
    return (
        in_order(relevant_df, [], order)
        .accumulate(
            step=running_sum(lit(1)),
            bulks=running_sum(is_valid_bulk_toggle().cast("int")),
            last_bulk=running_max(
                when(is_valid_bulk_toggle(), struct(*order, "is_active")), False
            ),
        )
        .transform(lambda df: df.withColumn("reverses", is_reversal).drop("last_bulk"))
        .accumulate(reversals=running_sum(col("reverses").cast("int")))
        .rows()
    )


def _build_change_events(recipients_df: DataFrame, timeline_df: DataFrame) -> DataFrame:
    """Return all events that may change a recipient, from its initial state to its closing event.

    Bulk toggles are not fully cross joined with recipients. One that repeats the previous value can
    only affect recipients with an update or toggle in between, so it is joined to those alone.
    """
    bulk_toggles_df = timeline_df.filter(is_valid_bulk_toggle())
    event_cols = ["step", "requested_at", "is_active"]
    edits_df = timeline_df.filter(has_action(UPDATE, TOGGLE))
    next_bulk_keys_df = edits_df.select(
        "recipient_id", (col("bulks") + 1).alias("bulks")
    )
    repeat_events_df = fan_out(
        next_bulk_keys_df,
        bulk_toggles_df.filter("NOT reverses").select("bulks", *event_cols),
        ["bulks"],
    )
    reversal_count = coalesce(
        "end.reversals", bulk_toggles_df.agg(count_if("reverses")).scalar()
    )
    reversal_keys_df = recipients_df.withColumn("reversals", reversal_count).select(
        "recipient_id", explode(sequence(lit(0), "reversals")).alias("reversals")
    )
    reversals_df = bulk_toggles_df.filter("reverses").select("reversals", *event_cols)
    reversal_events_df = fan_out(reversal_keys_df, reversals_df, ["reversals"])
    events_df = union_all(
        [
            recipients_df.select("recipient_id", lit(0).alias("step"), "first.*"),
            edits_df.filter(has_action(UPDATE)),
            edits_df.filter(has_action(TOGGLE)).drop(*TRACKED_COLUMNS),
            repeat_events_df,
            reversal_events_df,
        ]
    )
    toggle_flag = col("action").eqNullSafe(TOGGLE).cast("int").alias("toggle")
    pre_delete_events_df = lookup(
        events_df, recipients_df.select("recipient_id", "end"), "recipient_id"
    ).filter(col("end").isNull() | (col("step") < col("end.step")))
    closing_events_df = recipients_df.selectExpr(
        "recipient_id", f"{_MAX_STEP} AS step", "end.requested_at"
    )
    all_events_df = union_all([pre_delete_events_df, closing_events_df])
    return all_events_df.select(
        "recipient_id", "step", "requested_at", toggle_flag, *TRACKED_COLUMNS
    )


def _versions(events_df: DataFrame) -> DataFrame:
    """Return the version closed by each state-changing event and by each recipient's final event."""

    def previous_non_null(value: Column) -> RunningAggregate:
        value_with_step = struct("step", value.alias("value"))
        return running_max(when(value.isNotNull(), value_with_step), inclusive=False)

    # Normalize an explicit is_active to its value at zero toggles, so the running toggle count can
    # be applied to it later.
    toggle_count = col("toggles")
    event_values = {name: col(name) for name in _TRACKED_TEXT_COLUMNS}
    event_values["is_active"] = toggled_state(col("is_active"), toggle_count)
    previous_values = {name: col(f"last_{name}.value") for name in TRACKED_COLUMNS}
    previous_values["is_active"] = toggled_state(
        previous_values["is_active"], toggle_count - col("toggle")
    )
    closes_version = reduce(
        or_,
        (
            col(name).isNotNull() & ~col(name).eqNullSafe(previous_values[name])
            for name in TRACKED_COLUMNS
        ),
        (col("toggle") == 1) | (col("step") == _MAX_STEP),
    )
    return (
        in_order(events_df, ["recipient_id"], ["step"])
        .accumulate(toggles=running_sum("toggle"))
        .accumulate(
            **{
                f"last_{name}": previous_non_null(value)
                for name, value in event_values.items()
            }
        )
        .transform(lambda df: df.filter((col("step") > 0) & closes_version))
        .accumulate(
            version=running_sum(lit(1)),
            valid_from=running_max("requested_at", inclusive=False),
        )
        .rows()
        .select(
            "recipient_id",
            col("version").cast("int"),
            *(value.alias(name) for name, value in previous_values.items()),
            "valid_from",
            col("requested_at").alias("valid_to"),
        )
    )
