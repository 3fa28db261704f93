"""Forecast each region's monthly collections with a linear trend."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    explode,
    lit,
    regr_slope,
    sequence,
    trunc,
)

from slicepost.functions.times import to_month_index

_MIN_OBSERVATIONS = 3


def forecast_collections(collections: DataFrame, months_ahead: int = 3) -> DataFrame:
    """Fit a least-squares trend per region in a single aggregation and extrapolate it.

    Months without rows are treated as missing, not as zero.
    """
    monthly = collections.groupBy(
        "region", trunc("month_date", "month").alias("month")
    ).agg(avg("total_collected_eur").alias("collected"))
    trends = monthly.groupBy("region").agg(
        count("*").cast("int").alias("observed_months"),
        F.max("month").alias("last_month"),
        regr_slope("collected", to_month_index("month")).alias("slope"),
        avg("collected").alias("mean"),
        avg(to_month_index("month")).alias("middle"),
    )
    forecast_month = add_months("last_month", "ahead")
    forecast = col("mean") + col("slope") * (
        to_month_index(forecast_month) - col("middle")
    )
    return (
        trends.filter(col("observed_months") >= _MIN_OBSERVATIONS)
        .withColumn("ahead", explode(sequence(lit(1), lit(months_ahead))))
        .select(
            "region",
            forecast_month.alias("forecast_month"),
            forecast.alias("forecast_eur"),
            "observed_months",
        )
    )
