"""Validate raw portfolio feed lines and upsert them into the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from slicepost.functions.text import parse_strict
from slicepost.operators.bands import Descending
from slicepost.operators.joins import lookup, split_by_bloom_filter
from slicepost.operators.ordering import top_n_per_group
from slicepost.sources.storage import materialize
from slicepost.sources.tables import PORTFOLIO_FEED, PORTFOLIOS

PORTFOLIO_KEY = ["region", "client_name", "portfolio_type", "month_date"]

_LINE_KEY = ["line_id", "sent_at"]


def validate_lines(feed_df: DataFrame) -> DataFrame:
    """Deduplicate the feed and parse its fields to the table schema.

    For an invalid line, all parsed fields are null, ``bad_column`` names the first invalid column
    and ``raw`` holds the original values. The result is materialized so fields are parsed once.
    """
    columns = PORTFOLIOS.columns
    parse_exprs = [
        f"{parse_strict(field.name, field.dataType.simpleString())} AS {field.name}"
        for field in PORTFOLIOS.fields
    ]
    null_checks = " ".join(f"WHEN {name} IS NULL THEN '{name}'" for name in columns)
    return materialize(
        feed_df.distinct()
        .selectExpr(*_LINE_KEY, *parse_exprs, f"struct({', '.join(columns)}) AS raw")
        .selectExpr("*", f"CASE {null_checks} END AS bad_column")
        .selectExpr(
            *_LINE_KEY,
            *(f"if(bad_column IS NULL, {name}, NULL) AS {name}" for name in columns),
            "bad_column",
            "if(bad_column IS NULL, NULL, raw) AS raw",
        )
    )


def get_valid_lines(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col("bad_column").isNull()).select(
        PORTFOLIO_FEED.columns
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw values and ``bad_column``."""
    return validated_df.filter(col("bad_column").isNotNull()).select(
        *_LINE_KEY, "raw.*", "bad_column"
    )


def get_latest_per_key(validated_df: DataFrame) -> DataFrame:
    """Return the most recently sent valid line for each ``PORTFOLIO_KEY``."""
    newest_first = [Descending("sent_at"), Descending("line_id")]
    latest_df = top_n_per_group(
        get_valid_lines(validated_df), PORTFOLIO_KEY, newest_first, 1
    )
    return materialize(latest_df.select(PORTFOLIOS.columns))


def upsert(facts_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert ``updates_df`` into ``facts_df``, replacing all existing rows with a matching key.

    The ``change`` column marks each row as kept, updated or inserted.
    """
    update_keys = updates_df.select(*PORTFOLIO_KEY)
    candidates_df, unmatched_df = split_by_bloom_filter(facts_df, update_keys)
    false_positives_df = candidates_df.join(update_keys, PORTFOLIO_KEY, "anti")
    unchanged_df = unmatched_df.unionByName(false_positives_df).withColumn(
        "change", lit("kept")
    )
    matched_keys = lookup(
        candidates_df.select(*PORTFOLIO_KEY), update_keys, PORTFOLIO_KEY, "semi"
    ).distinct()
    upserted_df = updates_df.join(
        matched_keys.withColumn("change", lit("updated")), PORTFOLIO_KEY, "left"
    ).fillna({"change": "inserted"})
    return unchanged_df.unionByName(upserted_df).select(*PORTFOLIOS.columns, "change")
