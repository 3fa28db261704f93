"""Predict delivery failure probability by logistic regression on earlier attempts in the log."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    lit,
    rint,
    struct,
    unix_micros,
    zeroifnull,
)

from slicepost.functions.times import SECONDS_PER_DAY
from slicepost.operators.attempts import get_ordered_attempts
from slicepost.operators.ordering import running_max, running_sum
from slicepost.sources.storage import materialize

_FEATURES = ["last_failed", "failure_share", "failure_share_if_last_failed"]

# Failure rates are quantised to this many steps to bound the number of distinct training rows.
_SHARE_STEPS = 50


def score_recent_attempts(log: DataFrame, held_out_days: int = 14) -> DataFrame:
    """Train on older attempts and predict the ``risk`` of those in the last ``held_out_days``."""
    history = materialize(_with_features(log))
    delivered_micros = unix_micros("delivered_at")
    latest_micros = history.agg(F.max(delivered_micros)).scalar()
    is_training = (
        delivered_micros <= latest_micros - held_out_days * SECONDS_PER_DAY * 1_000_000
    )
    risk = _fit_risk_model(history.filter(is_training))
    return history.filter(~is_training).select(
        "recipient_id", "delivered_at", "failed", risk.alias("risk")
    )


def _with_features(log: DataFrame) -> DataFrame:
    """Return each attempt with features computed only from the recipient's earlier attempts."""
    failed = (~col("succeeded")).alias("failed")
    prior_stats = get_ordered_attempts(log).accumulate(
        tries=running_sum(lit(1), inclusive=False),
        failures=running_sum(failed.cast("int"), inclusive=False),
        last=running_max(struct("delivered_at", failed), inclusive=False),
    )
    last_failed = zeroifnull(col("last.failed").cast("double"))
    # Smooth with a pseudo-count of one success so a single early failure does not dominate.
    failure_rate = zeroifnull(col("failures") / (col("tries") + 1))
    failure_rate = rint(failure_rate * _SHARE_STEPS) / _SHARE_STEPS
    features = zip(
        _FEATURES, (last_failed, failure_rate, last_failed * failure_rate), strict=True
    )
    return prior_stats.rows().select(
        "recipient_id",
        "delivered_at",
        failed,
        *(value.alias(name) for name, value in features),
    )


def _fit_risk_model(training: DataFrame) -> Column:
    """Fit the model and return the predicted risk as a column expression.

    Identical rows are aggregated into sample weights, so the solver never rescans the log.
    """
    label = col("failed").cast("double").alias("label")
    weighted_rows = materialize(
        training.groupBy(label, *_FEATURES).agg(count("*").alias("weight"))
    )
    min_label, max_label = weighted_rows.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return lit(max_label or 0.0)
    assembled = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        weighted_rows
    )
    model = LogisticRegression(
        weightCol="weight", regParam=1e-3, maxIter=25, tol=1e-5
    ).fit(assembled)
    terms = zip(_FEATURES, model.coefficients, strict=True)
    logit = model.intercept + sum(col(name) * float(weight) for name, weight in terms)
    return 1 / (1 + exp(-logit))
