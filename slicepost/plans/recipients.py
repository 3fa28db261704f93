"""Jobs that read and edit the recipient config.

Edit jobs read requests from the source, or from a separate ``inbox``. Each job publishes the
updated config as a new version, along with a journal of processed requests and any rejected ones.
Readers see the previous version until the new one is committed. Each request is applied at most
once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, lit, zeroifnull

from slicepost.functions import filters
from slicepost.operators import recipient_edits as edits
from slicepost.operators.joins import union_all
from slicepost.operators.ordering import with_rank
from slicepost.operators.recipient_history import build_version_history
from slicepost.plans.common import read_active_recipients
from slicepost.sources.namespaces import Source, open_writable_namespace, read_table
from slicepost.sources.storage import create_empty_df, resolve_output_folder
from slicepost.sources.tables import RECIPIENTS, REQUESTS, STRING
from slicepost.sources.versions import VersionStore

SET_ASIDE = "set_aside"
_JOURNAL = "journal"


def recipient_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return all recipients, ranked by id, with their stored filters parsed."""
    ranked = with_rank(
        read_table(spark, source, RECIPIENTS), [], ["recipient_id"], "position"
    )
    parsed_filters = filters.read_filters("filters")["conditions"].alias(
        "filters_parsed"
    )
    return ranked.select("position", *RECIPIENTS.columns, parsed_filters)


def active_recipients(spark: SparkSession, source: Source) -> DataFrame:
    """Return the active recipients, ranked by region, name and id."""
    active_df = read_active_recipients(spark, source).drop("filters", "updated_at")
    ranked = with_rank(
        active_df, [], ["region", "recipient_name", "recipient_id"], "run_position"
    )
    return ranked.select("run_position", *active_df.columns)


def recipient_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the current state of each requested recipient. ``found`` is false for unknown ids."""
    config, requests = _read_config_and_requests(spark, source)
    request_counts = (
        requests.dropna(subset="recipient_id")
        .groupBy("recipient_id")
        .agg(count_distinct("request_id").alias("requests"))
    )
    current_state = config.groupBy("recipient_id").agg(
        count("*").alias("config_rows"), bool_or("is_active").alias("is_active")
    )
    return request_counts.join(current_state, "recipient_id", "left").select(
        "recipient_id",
        "requests",
        col("config_rows").isNotNull().alias("found"),
        zeroifnull("config_rows").alias("config_rows"),
        "is_active",
    )


def recipient_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row of summary counts. ``active`` is null if the config is empty."""
    return read_table(spark, source, RECIPIENTS).agg(
        count("*").alias("total"),
        F.sum(col("is_active").cast("int")).alias("active"),
        count_distinct("report_type").alias("report_types"),
        count_distinct("region").alias("regions"),
    )


def next_recipient_id(spark: SparkSession, source: Source) -> DataFrame:
    """Return the id to assign to the next new recipient."""
    return edits.next_id(read_table(spark, source, RECIPIENTS))


def parse_filters(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each recipient's stored filters and flag whether they are a valid condition list."""
    config = read_table(spark, source, RECIPIENTS)
    return config.withColumn("stored", filters.read_filters("filters")).select(
        "recipient_id",
        "filters",
        col("stored.conditions").alias("filters_parsed"),
        col("stored.complete").alias("filters_valid"),
    )


def default_filters(spark: SparkSession, source: Source) -> DataFrame:
    """Return each create request's filter settings with defaults applied."""
    create_requests = read_table(spark, source, REQUESTS).filter(
        edits.has_action(edits.CREATE)
    )
    filled = edits.with_defaults(create_requests)
    return filled.select(
        "request_id", "filter_column", "filter_value", "filters"
    ).distinct()


def add_recipients(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    inbox: Source | None = None,
) -> DataFrame:
    """Insert the requested recipients with the next available ids. Reject incomplete requests."""
    context = _EditContext(
        spark, source, output_dir, inbox, edits.has_action(edits.CREATE)
    )
    return context.publish(
        edits.add(context.config, context.requests),
        edits.find_invalid_creates(context.requests),
    )


def patch_recipients(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    inbox: Source | None = None,
) -> DataFrame:
    """Apply partial updates and flag modified rows in the ``changed`` column."""
    context = _EditContext(
        spark, source, output_dir, inbox, edits.has_action(edits.UPDATE)
    )
    return context.publish(edits.apply_updates(context.config, context.requests))


def delete_recipients(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    inbox: Source | None = None,
) -> DataFrame:
    """Apply delete requests to the config. The recipients' audit history is retained."""
    context = _EditContext(
        spark, source, output_dir, inbox, edits.has_action(edits.DELETE)
    )
    unmatched_requests = edits.find_unmatched_requests(context.requests, context.config)
    return context.publish(
        edits.delete(context.config, context.requests), unmatched_requests
    )


def toggle_recipients(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    inbox: Source | None = None,
) -> DataFrame:
    """Toggle recipients between active and inactive. Reject requests for unknown ids."""
    context = _EditContext(
        spark, source, output_dir, inbox, edits.has_action(edits.TOGGLE)
    )
    unmatched_requests = edits.find_unmatched_requests(context.requests, context.config)
    return context.publish(
        edits.toggle(context.config, context.requests), unmatched_requests
    )


def set_all_active(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    active: bool | None = None,
    inbox: Source | None = None,
) -> DataFrame:
    """Set ``is_active`` on all recipients to ``active``, defaulting to the latest bulk toggle."""
    context = _EditContext(
        spark,
        source,
        output_dir,
        inbox,
        edits.is_valid_bulk_toggle() if active is None else None,
    )
    is_active = (
        edits.last_bulk_toggle(context.requests)["is_active"]
        if active is None
        else lit(active)
    )
    return context.publish(edits.apply_bulk_toggle(context.config, is_active))


def apply_recipient_requests(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    inbox: Source | None = None,
) -> DataFrame:
    """Merge all pending requests into the config, as if applied sequentially.

    Runs are incremental: each applies only new requests to the latest config. Recipient ids are
    never reused.
    """
    context = _EditContext(spark, source, output_dir, inbox, lit(True))
    is_valid = col("reason").isNull()
    applied_deletes = context.journal.filter(is_valid & edits.has_action(edits.DELETE))
    used_ids = union_all(
        df.select("recipient_id") for df in (context.config, applied_deletes)
    )
    with context.versions.commit() as version:
        validated = (version / _JOURNAL).write(
            edits.validate_requests(context.config, context.requests, used_ids)
        )
        (version / SET_ASIDE).write(validated.filter(~is_valid))
        merged = edits.apply_requests(context.config, validated.filter(is_valid))
        return (version / RECIPIENTS.name).write(merged).drop("filters")


def recipient_versions(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each recipient's email, filter, format and active flag."""
    history = build_version_history(*_read_config_and_requests(spark, source))
    with VersionStore(
        resolve_output_folder(spark, "history", output_dir)
    ).commit() as version:
        return (version / "recipient_history").write(history)


def _read_config_and_requests(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source, RECIPIENTS), read_table(spark, source, REQUESTS)


class _EditContext:
    """Holds the current ``config`` and the pending ``requests`` for an edit job.

    A request is pending if it matches the ``wanted`` predicate and is not yet in the ``journal``.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output_dir: str | None,
        inbox: Source | None,
        wanted: Column | None,
    ):
        namespace = open_writable_namespace(spark, source, RECIPIENTS, output_dir)
        self.versions = namespace.versions(RECIPIENTS)
        self.config = namespace.read(RECIPIENTS)
        self.journal = self.versions.appended(
            _JOURNAL, REQUESTS.schema.add("reason", STRING)
        )
        self.requests = create_empty_df(spark, REQUESTS.schema)
        if wanted is not None:
            matching_requests = read_table(spark, inbox or source, REQUESTS).filter(
                wanted
            )
            self.requests = matching_requests.join(
                self.journal.select("request_id"), "request_id", "anti"
            )

    def publish(
        self, config: DataFrame, rejected_requests: DataFrame | None = None
    ) -> DataFrame:
        """Commit and return the new ``config``. Extra columns are returned but not written."""
        tables = {
            RECIPIENTS.name: config.select(RECIPIENTS.columns),
            _JOURNAL: self.requests,
        }
        if rejected_requests is not None:
            rejection_reasons = rejected_requests.select("request_id", "reason")
            tables |= {
                SET_ASIDE: rejected_requests,
                _JOURNAL: self.requests.join(rejection_reasons, "request_id", "left"),
            }
        self.versions.publish(tables)
        matches_table_columns = config.columns == RECIPIENTS.columns
        return (
            self.versions.latest(RECIPIENTS.name, config)
            if matches_table_columns
            else config
        )
