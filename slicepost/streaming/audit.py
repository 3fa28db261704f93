"""Streaming jobs that consume the delivery audit log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    unix_micros,
    unix_seconds,
    when,
    window,
)

from slicepost.functions.deliveries import FAILED, SUCCESS, has_status, status_counts
from slicepost.functions.times import SECONDS_PER_DAY
from slicepost.operators.attempts import filter_send_attempts, with_next_success
from slicepost.operators.joins import lookup, union_all
from slicepost.sources.archive import DATED_AUDIT_SCHEMA, DAY_COLUMN, with_delivery_date
from slicepost.sources.storage import Folder, materialize
from slicepost.sources.tables import (
    AUDIT_LOG,
    BIGINT,
    BOOLEAN,
    TIMESTAMP,
    Table,
    optional,
)
from slicepost.streaming.job import AggregateJob, KeyedJob, StreamJob

_ALERT_MIN_FAILURES = 3
_RECOVERY_WINDOW_SECONDS = 4 * SECONDS_PER_DAY

# Partition column that indexes fixed time periods, each as long as the recovery window.
_PERIOD_COLUMN = "period"

_STATUS = Table(
    "recipient_status",
    "One current row per recipient",
    [
        optional("recipient_id", BIGINT),
        optional("last_attempt_at", TIMESTAMP),
        optional("last_success_at", TIMESTAMP),
        optional("open_failures", BIGINT),
        optional("needs_attention", BOOLEAN),
    ],
)

_OPEN_FAILURES = Table(
    "open_failures",
    "The failures since each recipient's last success",
    [optional("recipient_id", BIGINT), optional("failed_at", TIMESTAMP)],
)

_RECOVERIES = Table(
    "recoveries",
    "Each failure with the success that made up for it",
    [
        optional("recipient_id", BIGINT),
        optional("failed_at", TIMESTAMP),
        optional("recovered_at", TIMESTAMP),
        optional("wait_seconds", BIGINT),
        optional(_PERIOD_COLUMN, BIGINT),
    ],
)


class AuditIngest(StreamJob):
    """Appends deduplicated rows to the audit table, no matter how late a duplicate arrives.

    Duplicates share a delivery date, so each batch is checked against only its own date partitions.
    This also makes the append idempotent if the batch is replayed after a restart.
    """

    source = AUDIT_LOG

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return with_delivery_date(stream_df)

    def write(self, batch_df: DataFrame, version: Folder) -> None:
        is_first_attempt = self.versions.attempts() == 1
        days = (
            [] if is_first_attempt else _collect_distinct_values(batch_df, DAY_COLUMN)
        )
        existing_df = self._rows.read_partitions(DATED_AUDIT_SCHEMA, DAY_COLUMN, days)
        # A single aggregation deduplicates both within the batch and against existing rows.
        new_df = (
            union_all([batch_df, existing_df.withColumn("is_known", lit(True))])
            .groupBy(*batch_df.columns)
            .agg(count("is_known").alias("known"))
            .filter("known = 0")
            .drop("known")
        )
        self._rows.append(
            new_df.hint("rebalance", DAY_COLUMN), partition_by=[DAY_COLUMN]
        )

    def table(self) -> DataFrame:
        return self._rows.create().read(DATED_AUDIT_SCHEMA).drop(DAY_COLUMN)

    @property
    def _rows(self) -> Folder:
        return self.folder / AUDIT_LOG.name


class AuditStats(AggregateJob):
    """Counts deliveries per report type and five-minute window.

    Sets ``alert`` when at least 20% fail and there are at least ``_ALERT_MIN_FAILURES`` failures.
    """

    source = AUDIT_LOG
    key = ("window_start", "report_type")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        failed = col("failed")
        total = col("total_deliveries")
        return (
            stream_df.withColumn(
                "window_start", window("delivered_at", "5 minutes")["start"]
            )
            .groupBy(*self.key)
            .agg(count("*").alias("total_deliveries"), *status_counts())
            .withColumn(
                "alert", (failed >= _ALERT_MIN_FAILURES) & (failed * 5 >= total)
            )
        )


class RecipientStatus(KeyedJob):
    """Tracks each recipient's last attempt, last success and failure count since that success.

    A late-arriving success clears only the failures up to its event time, so the individual open
    failures are stored alongside the counts.
    """

    source = AUDIT_LOG
    key = ("recipient_id",)
    tables = (_STATUS.name, _OPEN_FAILURES.name)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        delivered_at = col("delivered_at")
        return stream_df.select(
            "recipient_id",
            delivered_at.alias("last_attempt_at"),
            when(has_status(SUCCESS), delivered_at).alias("last_success_at"),
            when(has_status(FAILED), delivered_at).alias("failed_at"),
        )

    def write(self, batch_df: DataFrame, version: Folder) -> None:
        max_time_aggs = [
            F.max(name).alias(name) for name in ("last_attempt_at", "last_success_at")
        ]
        buckets = self.touched_by(batch_df)
        existing_dfs = (
            self.stored(table.name, table.schema, buckets)
            for table in (_STATUS, _OPEN_FAILURES)
        )
        merged_df = materialize(
            union_all([batch_df, *existing_dfs])
            .groupBy("recipient_id", "failed_at")
            .agg(*max_time_aggs)
        )
        latest_times_df = merged_df.groupBy("recipient_id").agg(*max_time_aggs)
        open_failures_df = materialize(
            merged_df.select(_OPEN_FAILURES.columns)
            .dropna()
            .transform(lookup, latest_times_df, "recipient_id")
            .filter("last_success_at IS NULL OR failed_at > last_success_at")
            .select(_OPEN_FAILURES.columns)
        )
        counts_df = open_failures_df.groupBy("recipient_id").agg(
            count("*").alias("open_failures")
        )
        status_df = (
            latest_times_df.join(counts_df, "recipient_id", "left")
            .fillna({"open_failures": 0})
            .withColumn("needs_attention", col("open_failures") >= _ALERT_MIN_FAILURES)
        )
        self.replace(version / _OPEN_FAILURES.name, open_failures_df, buckets)
        self.replace(version / _STATUS.name, status_df, buckets)

    def table(self) -> DataFrame:
        return self.stored(_STATUS.name, _STATUS.schema)


class FailureRecovery(StreamJob):
    """Matches each failure to the recipient's first success in the following four days.

    Events can arrive out of order and arbitrarily late, so attempts are stored partitioned by
    period. A batch recomputes only the periods it can affect: its own and the one before each.
    """

    source = AUDIT_LOG

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return _with_period(
            filter_send_attempts(stream_df).select(
                "recipient_id", "delivered_at", "status"
            )
        )

    def write(self, batch_df: DataFrame, version: Folder) -> None:
        # Matching ignores duplicate rows, so it is safe to repeat this append after a restart.
        attempts_folder = self.folder / "attempts"
        attempts_folder.append(
            batch_df.hint("rebalance", _PERIOD_COLUMN), partition_by=[_PERIOD_COLUMN]
        )

        affected_periods = {
            period - offset
            for period in _collect_distinct_values(batch_df, _PERIOD_COLUMN)
            for offset in (0, 1)
        }
        periods_to_read = affected_periods | {period + 1 for period in affected_periods}
        attempts_df = attempts_folder.read_partitions(
            batch_df.schema, _PERIOD_COLUMN, periods_to_read
        )

        wait_micros = unix_micros("next_success") - unix_micros("delivered_at")
        is_within_window = wait_micros <= _RECOVERY_WINDOW_SECONDS * 1_000_000
        recoveries_df = (
            _with_period(with_next_success(attempts_df))
            .filter(col("failed") & col(_PERIOD_COLUMN).isin(affected_periods))
            .select(
                "recipient_id",
                col("delivered_at").alias("failed_at"),
                when(is_within_window, col("next_success")).alias("recovered_at"),
                when(is_within_window, floor(wait_micros / 1_000_000)).alias(
                    "wait_seconds"
                ),
                _PERIOD_COLUMN,
            )
        )
        recoveries_folder = version / _RECOVERIES.name
        recoveries_folder.append(
            recoveries_df.hint("rebalance", _PERIOD_COLUMN),
            partition_by=[_PERIOD_COLUMN],
        )

    def table(self) -> DataFrame:
        recoveries_df = self.versions.latest_partitions(
            _RECOVERIES.name, _RECOVERIES.schema, _PERIOD_COLUMN
        )
        return recoveries_df.drop(_PERIOD_COLUMN)


def _with_period(df: DataFrame) -> DataFrame:
    return df.withColumn(
        _PERIOD_COLUMN, floor(unix_seconds("delivered_at") / _RECOVERY_WINDOW_SECONDS)
    )


def _collect_distinct_values(batch_df: DataFrame, column: str) -> list:
    """Collect a batch's distinct days or periods, which are few enough to fit on the driver."""
    return [value for (value,) in batch_df.select(column).distinct().collect()]
