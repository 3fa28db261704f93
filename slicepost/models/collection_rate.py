"""Predict a portfolio's expected collection rate.

A linear model explains within-region variation from portfolio type, collection speed and size.
A per-region intercept is added and shrunk towards the global intercept for regions with few rows.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    log1p,
    zeroifnull,
)

from slicepost.sources.storage import materialize

_TARGET_COLUMN = "collection_rate"
_FEATURES = ["type_rate", "log_days", "log_cases", "log_balance"]
_COVARIANCE_PAIRS = list(combinations_with_replacement([*_FEATURES, _TARGET_COLUMN], 2))

# Just enough regularisation to keep the system solvable when a feature has zero variance.
_RIDGE_PENALTY = 1e-6

# Shrinkage strength: the weight of the global intercept, as a pseudo-count of rows.
_PRIOR_ROWS = 0.5


def predict_collection_rates(training: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Add an ``expected_rate`` from 0 to 1 to ``portfolios``, fitted only on ``training``."""
    type_rates = materialize(
        training.groupBy("portfolio_type").agg(
            avg(_TARGET_COLUMN).alias("type_rate"), count("*").alias("rows")
        )
    )
    global_rate = type_rates.agg(_weighted_mean(col("type_rate"))).first()[0]
    if global_rate is None:
        return portfolios.withColumn("expected_rate", lit(0.5))

    def with_features(df: DataFrame) -> DataFrame:
        return df.join(type_rates.drop("rows"), "portfolio_type", "left").withColumns(
            {
                "type_rate": coalesce("type_rate", lit(global_rate)),
                "log_days": _safe_log("avg_days_to_collect"),
                "log_cases": _safe_log("total_cases"),
                "log_balance": _safe_log("total_outstanding_eur"),
            }
        )

    means = [avg(name).alias(f"mean_{name}") for name in (_TARGET_COLUMN, *_FEATURES)]
    covariances = array(*(covar_pop(a, b) for a, b in _COVARIANCE_PAIRS)).alias(
        "covariances"
    )
    by_region = with_features(training).groupBy("region")
    region_stats = materialize(
        by_region.agg(count("*").alias("rows"), *means, covariances)
    )
    weights = _fit_within_region_weights(region_stats)

    def linear_predictor(prefix: str) -> Column:
        return sum(col(prefix + name) * weight for name, weight in weights.items())

    intercepts = region_stats.withColumn(
        "level", col(f"mean_{_TARGET_COLUMN}") - linear_predictor("mean_")
    )
    global_intercept = intercepts.agg(_weighted_mean(col("level"))).first()[0]
    region_weight = col("rows") / (col("rows") + _PRIOR_ROWS)
    rate = (
        global_intercept
        + zeroifnull(region_weight * (col("level") - global_intercept))
        + linear_predictor("")
    )
    clipped_rate = greatest(lit(0.0), least(lit(1.0), rate))
    scored = with_features(portfolios).join(intercepts, "region", "left")
    return scored.select(*portfolios.columns, clipped_rate.alias("expected_rate"))


def _fit_within_region_weights(region_stats: DataFrame) -> dict[str, float]:
    """Solve for the least-squares weights using the pooled within-region covariance matrix."""
    entries = (
        _weighted_mean(col("covariances")[index])
        for index in range(len(_COVARIANCE_PAIRS))
    )
    n_features = len(_FEATURES)
    pooled_cov = np.zeros((n_features + 1, n_features + 1))
    upper_indices = np.triu_indices(n_features + 1)
    pooled_cov[upper_indices] = pooled_cov.T[upper_indices] = tuple(
        region_stats.agg(*entries).first()
    )
    weights = np.linalg.solve(
        pooled_cov[:n_features, :n_features] + _RIDGE_PENALTY * np.eye(n_features),
        pooled_cov[:n_features, n_features],
    )
    return dict(zip(_FEATURES, weights.tolist(), strict=True))


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * col("rows")) / F.sum("rows")


def _safe_log(column: str) -> Column:
    """Return ``log1p`` of the column, clipping the input so the result is always finite."""
    return log1p(least(greatest(col(column), lit(0.0)), lit(1e15)))
