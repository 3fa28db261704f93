"""Extract send attempts from the audit log and find the next success after each failure."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, when

from slicepost.functions.deliveries import FAILED, SUCCESS, has_status
from slicepost.operators.bands import Descending
from slicepost.operators.ordering import (
    OrderedGroups,
    get_group_size_stats,
    in_order,
    running_min,
)


def filter_send_attempts(log: DataFrame) -> DataFrame:
    """Filter the audit log to actual send attempts, excluding dry runs and skips."""
    return log.filter(has_status(SUCCESS, FAILED))


def get_ordered_attempts(log: DataFrame, newest_first: bool = False) -> OrderedGroups:
    """Return each recipient's attempts in time order, deduplicated by timestamp.

    ``succeeded`` and ``failed`` indicate whether any row at that timestamp had that status.
    """
    attempt_rows = filter_send_attempts(log)
    attempts = attempt_rows.groupBy("recipient_id", "delivered_at").agg(
        bool_or(has_status(SUCCESS)).alias("succeeded"),
        bool_or(has_status(FAILED)).alias("failed"),
    )
    sort_key = Descending("delivered_at") if newest_first else "delivered_at"
    group_keys = ["recipient_id"]
    return in_order(
        attempts,
        group_keys,
        [sort_key],
        extent=get_group_size_stats(attempt_rows, group_keys),
    )


def with_next_success(log: DataFrame) -> DataFrame:
    """Return each attempt with ``next_success``, the recipient's first strictly later success time.

    This as-of join is computed as a running minimum in reverse time order to avoid a self-join.
    """
    next_success = running_min(
        when(col("succeeded"), col("delivered_at")), inclusive=False
    )
    return (
        get_ordered_attempts(log, newest_first=True)
        .accumulate(next_success=next_success)
        .rows()
    )
