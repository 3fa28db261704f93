"""Management reports across regions and months.

Standard window functions in this module process at most one row per calendar date per partition.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    desc,
    floor,
    lead,
    row_number,
    trunc,
    try_divide,
    when,
)

from slicepost.functions.times import to_month_index
from slicepost.operators.bands import Descending
from slicepost.operators.ordering import in_order, with_rank
from slicepost.operators.rollups import rollup_with_distinct
from slicepost.operators.sizing import summarize_group_sizes
from slicepost.sources.namespaces import Source, read_table
from slicepost.sources.storage import materialize
from slicepost.sources.tables import COLLECTIONS, PORTFOLIOS


def portfolio_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up portfolio KPIs by month, region and type, with subtotals and a grand total."""
    dimensions = ["month_date", "region", "portfolio_type"]
    aggregates = {
        "portfolios": count("*"),
        "total_cases": F.sum("total_cases"),
        "total_outstanding": F.sum("total_outstanding_eur"),
        "total_collected": F.sum("collected_eur"),
        "avg_collection_rate": avg("collection_rate"),
    }
    portfolios_df = read_table(spark, source, PORTFOLIOS)
    return rollup_with_distinct(
        portfolios_df, dimensions, aggregates, "client_name", "clients"
    ).select(
        "level",
        *dimensions,
        "portfolios",
        "clients",
        "total_cases",
        "total_outstanding",
        "total_collected",
        "avg_collection_rate",
        try_divide("total_collected", "total_outstanding").alias("recovery_ratio"),
    )


def latest_portfolio_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Return each portfolio's latest balance, most recent change and rank within its region."""
    portfolio_keys = ["region", "client_name", "portfolio_type"]
    latest_first_window = Window.partitionBy(*portfolio_keys).orderBy(
        desc("month_date")
    )
    latest_df = materialize(
        read_table(spark, source, PORTFOLIOS)
        .groupBy(*portfolio_keys, "month_date")
        .agg(F.max("total_outstanding_eur").alias("balance_eur"))
        .withColumns(
            {
                "previous_month": lead("month_date").over(latest_first_window),
                "previous_balance_eur": lead("balance_eur").over(latest_first_window),
                "age": row_number().over(latest_first_window),
            }
        )
        .filter(col("age") == 1)
        .drop("age")
        .withColumn("change_eur", col("balance_eur") - col("previous_balance_eur"))
    )
    return with_rank(latest_df, ["region"], [Descending("balance_eur")], "region_rank")


def portfolio_balance_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact median, p90 and p99 balance for each region.

    Spark's exact ``percentile`` holds a group's values in memory. To avoid that, this assigns row
    numbers and interpolates between the two values on either side of each target position.
    """
    quantiles = {"median_eur": 0.5, "p90_eur": 0.9, "p99_eur": 0.99}
    balances_df = read_table(spark, source, PORTFOLIOS).select(
        "region", col("total_outstanding_eur").alias("balance")
    )
    counts_df = materialize(
        balances_df.groupBy("region").agg(count("*").alias("portfolios"))
    )

    def interpolate_quantile(quantile: float) -> Column:
        rank = quantile * (col("portfolios") - 1)
        low, high = (
            F.max(when(col("position") == index + 1, col("balance")))
            for index in (floor(rank), ceil(rank))
        )
        return when(low == high, low).otherwise(
            low + (high - low) * (rank - floor(rank))
        )

    return (
        in_order(
            balances_df,
            ["region"],
            ["balance"],
            extent=summarize_group_sizes(counts_df, "portfolios"),
        )
        .join(counts_df)
        .number("position")
        .rows()
        .groupBy("region", "portfolios")
        .agg(
            *(
                interpolate_quantile(quantile).alias(name)
                for name, quantile in quantiles.items()
            )
        )
    )


def collection_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each region's monthly collections with the prior month and prior year.

    Also returns a three-month moving average and the cumulative change in case backlog.
    """
    monthly_df = (
        read_table(spark, source, COLLECTIONS)
        .groupBy("region", trunc("month_date", "month").alias("month_date"))
        .agg(
            F.sum("total_collected_eur").alias("collected"),
            (F.sum("new_cases") - F.sum("closed_cases")).alias("net_cases"),
        )
        .withColumn("month", to_month_index("month_date"))
    )
    month_window = Window.partitionBy("region").orderBy("month")
    return monthly_df.select(
        "region",
        "month_date",
        "collected",
        F.max("collected")
        .over(month_window.rangeBetween(-1, -1))
        .alias("previous_month_collected"),
        F.max("collected")
        .over(month_window.rangeBetween(-12, -12))
        .alias("previous_year_collected"),
        avg("collected").over(month_window.rangeBetween(-2, 0)).alias("trailing_mean"),
        F.sum("net_cases").over(month_window).alias("backlog_change"),
    )


def region_month_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Combine portfolio balances and collection totals by region and month (full outer join)."""
    join_keys = ["region", "month_date"]
    balances_df = (
        read_table(spark, source, PORTFOLIOS)
        .groupBy(*join_keys)
        .agg(
            count("*").alias("portfolios"),
            F.sum("total_cases").alias("open_cases"),
            F.sum("total_outstanding_eur").alias("outstanding_eur"),
        )
    )
    collections_df = (
        read_table(spark, source, COLLECTIONS)
        .groupBy(*join_keys)
        .agg(
            count("*").alias("collection_rows"),
            F.sum("closed_cases").alias("closed_cases"),
            F.sum("total_collected_eur").alias("collected_eur"),
        )
    )
    return (
        balances_df.join(collections_df, join_keys, "full")
        .fillna({"portfolios": 0, "collection_rows": 0})
        .withColumn("cash_yield", try_divide("collected_eur", "outstanding_eur"))
    )
