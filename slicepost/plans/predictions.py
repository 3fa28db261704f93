"""Forecasting, risk scoring and clustering jobs for use in reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from slicepost.models.collection_rate import predict_collection_rates
from slicepost.models.failure_risk import score_recent_attempts
from slicepost.models.forecast import forecast_collections
from slicepost.models.payload_size import (
    fit_size_model,
    aggregate_payload_sizes,
    predicted_bytes,
)
from slicepost.models.peer_groups import with_peer_group
from slicepost.operators.feed import PORTFOLIO_KEY
from slicepost.sources.namespaces import Source, read_table
from slicepost.sources.storage import materialize, resolve_output_folder
from slicepost.sources.tables import AUDIT_LOG, COLLECTIONS, PORTFOLIOS


def collection_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast three months of collections per region from the trend over its full history."""
    return forecast_collections(read_table(spark, source, COLLECTIONS))


def payload_size_model(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Regress payload size on row count, write the coefficients and return actual vs. predicted."""
    observed = materialize(
        aggregate_payload_sizes(read_table(spark, source, AUDIT_LOG))
    )
    coefficients = resolve_output_folder(spark, "size-model", output_dir).write(
        fit_size_model(observed)
    )
    return observed.join(coefficients, "attachment").select(
        "attachment",
        "row_count",
        "deliveries",
        (col("total_bytes") / col("deliveries")).alias("mean_bytes"),
        predicted_bytes().alias("predicted_bytes"),
    )


def delivery_failure_model(spark: SparkSession, source: Source) -> DataFrame:
    """Score the last two weeks of attempts with a failure risk model trained on earlier ones."""
    return score_recent_attempts(read_table(spark, source, AUDIT_LOG))


def collection_rate_model(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the latest month's portfolio collection rates, training on earlier months."""
    valid_df = read_table(spark, source, PORTFOLIOS).filter(
        col("collection_rate").between(0, 1)
    )
    month = col("month_date")
    latest_month = lit(valid_df.agg(F.max("month_date")).first()[0])
    scored = predict_collection_rates(
        valid_df.filter(month < latest_month), valid_df.filter(month == latest_month)
    )
    return scored.select(*PORTFOLIO_KEY, "collection_rate", "expected_rate")


def region_peer_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster regions into four peer groups by recovery rate and resolution time."""
    region_features = (
        read_table(spark, source, COLLECTIONS)
        .filter(col("recovery_rate").between(0, 1))
        .groupBy("region")
        .agg(
            avg("recovery_rate").alias("avg_recovery_rate"),
            avg("avg_resolution_days").alias("avg_resolution_days"),
        )
    )
    return with_peer_group(
        region_features, ["avg_recovery_rate", "avg_resolution_days"]
    )
