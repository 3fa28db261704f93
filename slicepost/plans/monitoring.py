"""Delivery monitoring jobs based on the audit log.

Standard window functions in this module process at most one row per calendar day per partition.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_from_unix_date,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lead,
    lit,
    min_by,
    percentile_approx,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    unix_date,
    unix_micros,
    weekday,
    when,
    xxhash64,
    zeroifnull,
)

from slicepost.delivery.run import run_summary_aggregates
from slicepost.functions.deliveries import (
    FAILED,
    SUCCESS,
    normalize_error,
    has_status,
    is_delivered,
    status_counts,
)
from slicepost.functions.times import local_date, utc_date, week_start
from slicepost.operators.attempts import with_next_success
from slicepost.operators.joins import fan_out, lookup, filter_candidate_duplicates
from slicepost.operators.ordering import in_order, running_max, running_sum
from slicepost.plans.common import read_active_recipients
from slicepost.reports.bursting import count_slice_rows
from slicepost.reports.catalog import STANDARD_REPORTS
from slicepost.reports.subscriptions import has_known_report_type
from slicepost.sources.archive import DAY_COLUMN, with_delivery_date
from slicepost.sources.namespaces import Source, open_namespace, read_table
from slicepost.sources.storage import materialize, resolve_output_folder
from slicepost.sources.tables import AUDIT_LOG

# 2 ** 14 HyperLogLog registers give a standard error of 0.8% and use at most 16 KB.
_SKETCH_BITS = 14


def run_history(
    spark: SparkSession, source: Source, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize the audit log into runs and return summary metrics for each run.

    A gap longer than ``gap_minutes`` starts a new run. A time bucket of that width cannot contain
    a run boundary, so only the buckets are sorted, not the individual rows.
    """
    gap_micros = gap_minutes * 60_000_000
    event_micros = unix_micros("delivered_at")
    audit_df = read_table(spark, source, AUDIT_LOG).withColumn(
        "slot", event_micros - pmod(event_micros, gap_micros)
    )
    buckets_df = materialize(
        audit_df.groupBy("slot").agg(
            F.min(event_micros).alias("first"), F.max(event_micros).alias("last")
        )
    )
    is_same_run = col("first") - col("previous") <= gap_micros
    runs_df = (
        in_order(buckets_df, [], ["slot"])
        .accumulate(previous=running_max("last", inclusive=False))
        .accumulate(run_no=running_sum(when(is_same_run, 0).otherwise(1)))
        .rows()
    )
    return (
        fan_out(audit_df, materialize(runs_df.select("slot", "run_no")), ["slot"])
        .groupBy("run_no")
        .agg(
            F.min("delivered_at").alias("started_at"),
            F.max("delivered_at").alias("ended_at"),
            *run_summary_aggregates(),
            count_distinct("recipient_id").alias("recipients"),
            bool_or(has_status(SUCCESS)).alias("was_live"),
        )
    )


def missed_deliveries(
    spark: SparkSession, source: Source, zone: str = "Europe/Stockholm"
) -> DataFrame:
    """Find the weekdays on which a recipient did not receive a report.

    Deliveries are expected from a recipient's first logged day through their last, or through the
    last day in the audit log if the recipient is still active.
    """
    audit_df = read_table(spark, source, AUDIT_LOG).withColumn(
        "day", local_date("delivered_at", zone)
    )
    daily_df = audit_df.groupBy("recipient_id", "day").agg(
        bool_or(is_delivered()).alias("served"),
        count_distinct(when(has_status(FAILED), col("delivery_id"))).alias("failures"),
    )
    active_df = (
        read_active_recipients(spark, source)
        .select("recipient_id", "is_active")
        .distinct()
    )
    # Fill date gaps by expanding each logged day to cover the following days with no entries.
    range_end = coalesce(
        lead("day").over(Window.partitionBy("recipient_id").orderBy("day")) - 1,
        when(col("is_active"), audit_df.agg(F.max("day")).scalar()),
        "day",
    )
    is_logged = col("due_date") == col("day")
    failures = when(is_logged, col("failures")).otherwise(0)
    return (
        daily_df.join(active_df, "recipient_id", "left")
        .withColumn("until", range_end)
        .withColumn("due_date", explode(sequence(unix_date("day"), unix_date("until"))))
        .withColumn("due_date", date_from_unix_date("due_date"))
        .filter((weekday("due_date") < 5) & ~(is_logged & col("served")))
        .select(
            "recipient_id",
            "due_date",
            failures.alias("failed_attempts"),
            when(failures > 0, "failed").otherwise("not_attempted").alias("reason"),
        )
    )


def duplicate_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Find email addresses that were sent the same report more than once in a day."""
    duplicate_keys = [DAY_COLUMN, "email", "report_type", "region_filter", "format"]
    return (
        filter_candidate_duplicates(
            _read_successful_deliveries(spark, source), duplicate_keys
        )
        .groupBy(*duplicate_keys)
        .agg(
            count_distinct("delivery_id").alias("sends"),
            count_distinct("recipient_id").alias("recipient_ids"),
            F.min("delivered_at").alias("first_at"),
            F.max("delivered_at").alias("last_at"),
        )
        .filter(col("sends") > 1)
    )


def failure_streaks(
    spark: SparkSession, source: Source, at_least: int = 3
) -> DataFrame:
    """Find streaks of ``at_least`` or more consecutive failures and their recovery time, if any."""
    return (
        with_next_success(read_table(spark, source, AUDIT_LOG))
        .filter(~col("succeeded"))
        .groupBy("recipient_id", col("next_success").alias("recovered_at"))
        .agg(
            F.min("delivered_at").alias("first_failed_at"),
            F.max("delivered_at").alias("last_failed_at"),
            count("*").alias("attempts"),
        )
        .filter(col("attempts") >= at_least)
        .select(
            "recipient_id",
            "first_failed_at",
            "last_failed_at",
            "attempts",
            "recovered_at",
        )
    )


def failure_causes(spark: SparkSession, source: Source) -> DataFrame:
    """Group failed deliveries by error message, with addresses and numbers masked."""
    return (
        read_table(spark, source, AUDIT_LOG)
        .filter(has_status(FAILED))
        .groupBy(normalize_error("error_message").alias("cause"))
        .agg(
            count_distinct("delivery_id").alias("failures"),
            count_distinct("recipient_id").alias("recipients"),
            F.min("delivered_at").alias("first_at"),
            F.max("delivered_at").alias("last_at"),
        )
    )


def delivery_health_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube of counts, failure rate, bytes sent and duration by week, report and format."""
    dimensions = ["week_start", "report_type", "format"]
    duration = when(has_status(SUCCESS), col("execution_duration_ms"))
    # Pre-aggregate by recipient and week, because the cube expands each input row eightfold.
    weekly_df = (
        read_table(spark, source, AUDIT_LOG)
        .withColumn("week_start", week_start(utc_date("delivered_at")))
        .groupBy(*dimensions, "recipient_id")
        .agg(
            count("*").alias("attempts"),
            *status_counts(),
            F.sum(when(has_status(SUCCESS), col("file_size_bytes"))).alias("bytes"),
            F.sum(duration).alias("duration"),
            count(duration).alias("timed"),
        )
    )
    metrics = {
        **{name: F.sum(name) for name in ("attempts", "success", "failed", "dry_run")},
        "recipients": count_distinct("recipient_id"),
        "failure_rate": try_divide(F.sum("failed"), F.sum("success") + F.sum("failed")),
        "bytes_sent": F.sum("bytes"),
        "avg_duration_ms": try_divide(F.sum("duration"), F.sum("timed")),
    }
    level = grouping_id().cast("int").alias("level")
    cube_df = weekly_df.cube(*dimensions).agg(
        level, *(expr.alias(name) for name, expr in metrics.items())
    )
    return cube_df.select("level", *dimensions, *metrics)


def delivery_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the row count of each recipient's last sent report against the current data."""
    delivery_columns = ["delivered_at", "report_type", "region_filter", "row_count"]
    newest_first_nulls_last = struct(
        -unix_micros("delivered_at"),
        "report_type",
        col("region_filter").isNull(),
        "region_filter",
        col("row_count").isNull(),
        "row_count",
    )
    last_sent_df = (
        _read_successful_deliveries(spark, source)
        .filter(has_known_report_type(STANDARD_REPORTS))
        .groupBy("recipient_id")
        .agg(min_by(struct(*delivery_columns), newest_first_nulls_last).alias("last"))
        .select("recipient_id", "last.*")
        .withColumnRenamed("row_count", "sent_rows")
    )
    row_counts_df = count_slice_rows(open_namespace(spark, source).read)
    row_counts_df = row_counts_df.withColumnRenamed("filter_value", "region_filter")
    sent_rows = col("sent_rows")
    current_rows = zeroifnull("row_count")
    state = (
        when(current_rows > sent_rows, "grown")
        .when(current_rows < sent_rows, "shrunk")
        .when(current_rows == sent_rows, "same")
        .otherwise("unknown")
    )
    return lookup(
        last_sent_df, row_counts_df, ["report_type", "region_filter"], "left"
    ).select(
        *last_sent_df.columns, current_rows.alias("current_rows"), state.alias("state")
    )


def row_count_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Find days on which a report's row count deviates from its baseline by more than 50%.

    The baseline is the median row count of the report's previous five delivery days.
    """
    report_keys = ["report_type", "region_filter"]
    daily_df = (
        with_delivery_date(read_table(spark, source, AUDIT_LOG))
        .filter(is_delivered())
        .dropna(subset=["region_filter", "row_count"])
        .groupBy(*report_keys, DAY_COLUMN)
        .agg(F.max("row_count").alias("day_rows"))
    )
    previous_counts = collect_list("day_rows").over(
        Window.partitionBy(*report_keys).orderBy(DAY_COLUMN).rowsBetween(-5, -1)
    )
    row_count = col("day_rows")
    baseline = col("usual_rows")
    return (
        daily_df.withColumn("usual_rows", previous_counts)
        .filter(size(baseline) == 5)
        .withColumn("usual_rows", get(sort_array(baseline), 2))
        .withColumn(
            "direction",
            when(row_count < baseline / 2, "drop").when(
                row_count > baseline * 1.5, "jump"
            ),
        )
        .dropna(subset="direction")
    )


def approx_duration_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate p50, p95 and p99 delivery duration by day and format, within 0.1% rank error."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = percentile_approx(
        "execution_duration_ms", list(quantiles.values()), 1000
    )
    return (
        _read_successful_deliveries(spark, source)
        .filter(col("execution_duration_ms").isNotNull())
        .groupBy(DAY_COLUMN, "format")
        .agg(
            count("*").alias("deliveries"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def approx_address_reach(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct addresses reached per report: daily, over a rolling week and to date.

    The daily HyperLogLog sketches are written to ``output_dir``. Merge them with ``hll_union_agg``
    to estimate any date range without rescanning the audit log.
    """
    # Hash addresses first because the sketch ignores empty strings.
    daily_df = (
        _read_successful_deliveries(spark, source)
        .groupBy("report_type", DAY_COLUMN)
        .agg(
            count("*").alias("deliveries"),
            hll_sketch_agg(xxhash64("email"), _SKETCH_BITS).alias("sketch"),
        )
    )
    day_window = Window.partitionBy("report_type").orderBy(unix_date(DAY_COLUMN))
    sketch_union = hll_union_agg("sketch")
    sketches_df = resolve_output_folder(spark, "address-sketches", output_dir).write(
        daily_df
    )
    return sketches_df.select(
        "report_type",
        DAY_COLUMN,
        "deliveries",
        hll_sketch_estimate("sketch").alias("day_addresses"),
        hll_sketch_estimate(sketch_union.over(day_window.rangeBetween(-6, 0))).alias(
            "week_addresses"
        ),
        hll_sketch_estimate(sketch_union.over(day_window)).alias("addresses_to_date"),
    )


def approx_busiest_addresses(
    spark: SparkSession, source: Source, share: float = 0.01
) -> DataFrame:
    """Find addresses with at least ``share`` of all attempts, in one pass and without a shuffle.

    The frequent-items sketch overestimates by at most ``share / 4``, so there are no false
    negatives and no address below ``share / 2`` is reported.
    """
    top_k = round(2 / share)
    max_items_tracked = round(14 / share)
    top_emails = call_function(
        "approx_top_k", col("email"), lit(top_k), lit(max_items_tracked)
    )
    return (
        read_table(spark, source, AUDIT_LOG)
        .agg(top_emails.alias("top"), count("*").alias("total_attempts"))
        .select(inline("top").alias("email", "estimated_attempts"), "total_attempts")
        .filter(col("estimated_attempts") >= 0.75 * share * col("total_attempts"))
    )


def _read_successful_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    return with_delivery_date(read_table(spark, source, AUDIT_LOG)).filter(
        has_status(SUCCESS)
    )
