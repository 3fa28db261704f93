"""Data quality checks that catch recipient config and fact table issues before delivery."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    min_by,
    nullif,
    struct,
    when,
    zeroifnull,
)

from slicepost.concurrency import map_concurrently
from slicepost.functions.deliveries import CSV, EXCEL_FORMAT, PDF
from slicepost.functions.filters import read_filters
from slicepost.functions.text import normalize_text
from slicepost.operators.feed import PORTFOLIO_KEY
from slicepost.operators.joins import (
    lookup,
    filter_candidate_duplicates,
    null_safe_join,
    union_all,
)
from slicepost.plans.common import read_active_recipients
from slicepost.reports.bursting import count_slice_rows
from slicepost.reports.catalog import STANDARD_REPORTS
from slicepost.reports.subscriptions import has_known_report_type
from slicepost.sources.namespaces import Source, open_namespace, read_table
from slicepost.sources.tables import COLLECTIONS, PORTFOLIOS, RECIPIENTS, Table

_ADDRESS = r"\A[^@ ]+@[^@ ]+\z"


def config_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Find recipients whose delivery would fail, be empty, lack an attachment or be duplicated."""
    namespace = open_namespace(spark, source)
    config = namespace.read(RECIPIENTS)
    subscription_key = ["email", "report_type", "format", "filter_value", "is_active"]
    duplicate_subscriptions = (
        config.filter("is_active")
        .groupBy(*subscription_key)
        .agg((F.min("recipient_id") < F.max("recipient_id")).alias("doubled"))
        .filter("doubled")
    )
    is_known_report = has_known_report_type(STANDARD_REPORTS)
    issue_conditions = {
        "unknown_report": ~is_known_report,
        "unknown_format": ~col("format").isin(PDF, CSV, EXCEL_FORMAT),
        "bad_address": ~col("email").rlike(_ADDRESS),
        "bad_filters": (col("filters") != "") & ~read_filters("filters")["complete"],
        "empty_report": is_known_report & col("row_count").isNull(),
        "double_subscription": col("doubled"),
    }
    return (
        null_safe_join(config, duplicate_subscriptions, subscription_key, "left")
        .transform(
            lookup,
            count_slice_rows(namespace.read),
            ["report_type", "filter_value"],
            "left",
        )
        .select(
            "recipient_id",
            *(condition.alias(issue) for issue, condition in issue_conditions.items()),
        )
        .groupBy("recipient_id")
        .agg(
            nullif(count("*"), lit(1)).alias("repeated_id"),
            *(count_if(issue).alias(issue) for issue in issue_conditions),
        )
        .unpivot(
            "recipient_id", ["repeated_id", *issue_conditions], "issue", "config_rows"
        )
        .filter(col("config_rows") > 0)
    )


def filter_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the columns and operators used by stored filters, to assess schema changes."""
    return (
        read_table(spark, source, RECIPIENTS)
        .withColumn("stored", read_filters("filters"))
        .select("*", inline(when(col("stored.complete"), col("stored.conditions"))))
        .groupBy("report_type", col("column").alias("column_name"), "operator")
        .agg(
            count("*").alias("conditions"),
            count_distinct("recipient_id").alias("recipients"),
            count_distinct(when(col("is_active"), col("recipient_id"))).alias(
                "active_recipients"
            ),
            count_distinct("value").alias("distinct_values"),
        )
    )


def fact_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate, conflicting and invalid fact records per table and region."""

    def profile_table(
        table: Table, key_columns: list[str], rate_column: str, divisor_column: str
    ) -> DataFrame:
        negative_amount_conditions = [
            col(name) < 0 for name in table.columns if name.endswith("_eur")
        ]
        issue_conditions = {
            "bad_rates": ~col(rate_column).between(0, 1),
            "negative_amounts": reduce(or_, negative_amount_conditions),
            "zero_divisors": col(divisor_column) == 0,
        }
        facts = read_table(spark, source, table)
        totals = facts.groupBy("region").agg(
            count("*").alias("total_rows"),
            *(
                count_if(condition).alias(issue)
                for issue, condition in issue_conditions.items()
            ),
        )
        duplicate_counts = (
            filter_candidate_duplicates(facts, key_columns)
            .groupBy(*table.columns)
            .count()
            .groupBy(*key_columns)
            .agg(F.sum("count").alias("rows"), count("*").alias("variants"))
            .groupBy("region")
            .agg(
                F.sum(col("rows") - col("variants")).alias("repeated_rows"),
                count_if(col("variants") > 1).alias("conflicting_keys"),
            )
        )
        return (
            totals.join(duplicate_counts, "region", "left")
            .fillna(0)
            .withColumn("table_name", lit(table.name))
            .select(
                "table_name",
                "region",
                "total_rows",
                *duplicate_counts.columns[1:],
                *issue_conditions,
            )
        )

    checks = [
        (PORTFOLIOS, PORTFOLIO_KEY, "collection_rate", "total_outstanding_eur"),
        (COLLECTIONS, ["region", "month_date"], "recovery_rate", "new_cases"),
    ]
    return union_all(
        map_concurrently(spark, lambda check: profile_table(*check), checks)
    )


def region_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Flag unsubscribed regions, and suggest a matching region for filter values with no data."""
    join_keys = ["report_type", "filter_value"]
    slice_sizes = count_slice_rows(open_namespace(spark, source).read)
    recipient_counts = (
        read_active_recipients(spark, source)
        .filter(
            has_known_report_type(STANDARD_REPORTS) & col("filter_value").isNotNull()
        )
        .groupBy(*join_keys)
        .agg(count("*").alias("recipients"))
    )
    normalized_value = normalize_text("filter_value").alias("spelling")
    suggestions = slice_sizes.groupBy("report_type", normalized_value).agg(
        min_by("filter_value", struct(-col("row_count"), "filter_value")).alias(
            "likeliest"
        )
    )
    has_no_data = col("row_count").isNull()
    state = when(has_no_data, "no_data").when(
        col("recipients").isNull(), "unsubscribed"
    )
    return (
        slice_sizes.join(recipient_counts, join_keys, "full")
        .select("*", normalized_value)
        .join(suggestions, ["report_type", "spelling"], "left")
        .select(
            "report_type",
            col("filter_value").alias("region"),
            zeroifnull("row_count").alias("fact_rows"),
            zeroifnull("recipients").alias("recipients"),
            state.otherwise("covered").alias("state"),
            when(has_no_data, col("likeliest")).alias("suggestion"),
        )
    )
