"""Model message size as a linear function of the row counts of the body and the report."""

from fractions import Fraction
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from slicepost.functions.deliveries import attachment_kind, is_delivered
from slicepost.rendering.html import shown_rows

_COEFFICIENTS = ("base_bytes", "bytes_per_body_row", "bytes_per_row")


def aggregate_payload_sizes(log: DataFrame) -> DataFrame:
    """Return the count and total size of delivered messages by attachment type and row count."""
    return (
        log.filter(is_delivered())
        .dropna(subset=["row_count", "file_size_bytes"])
        .groupBy(attachment_kind().alias("attachment"), "row_count")
        .agg(
            count("*").alias("deliveries"),
            F.sum("file_size_bytes").alias("total_bytes"),
        )
    )


def fit_size_model(size_stats: DataFrame) -> DataFrame:
    """Fit least-squares coefficients for each of the three attachment types.

    Spark aggregates the normal equations as integers, and they are solved with exact fractions.
    No tolerance is therefore needed to detect collinear features, which occur when every report
    fits in the message body.
    """
    features = [value.cast("decimal(10,0)") for value in _feature_columns()]
    xtx_exprs = [
        F.sum(a * b * col("deliveries")) for a, b in product(features, features)
    ]
    xty_exprs = [F.sum(a * col("total_bytes")) for a in features]
    equations = (
        size_stats.groupBy("attachment")
        .agg(array(*xtx_exprs), array(*xty_exprs))
        .collect()
    )
    schema = pa.schema(
        {"attachment": pa.string(), **dict.fromkeys(_COEFFICIENTS, pa.float64())}
    )
    coefficient_rows = [
        dict(
            zip(
                schema.names,
                [attachment, *_solve_normal_equations(xtx, xty)],
                strict=True,
            )
        )
        for attachment, xtx, xty in equations
    ]
    return size_stats.sparkSession.createDataFrame(
        pa.Table.from_pylist(coefficient_rows, schema)
    )


def predicted_bytes() -> Column:
    """Return the predicted size. Requires ``row_count`` and the joined coefficient columns."""
    return sum(
        col(name) * value
        for name, value in zip(_COEFFICIENTS, _feature_columns(), strict=True)
    )


def _feature_columns() -> list[Column]:
    return [lit(1), shown_rows("row_count"), col("row_count")]


def _solve_normal_equations(xtx: list, xty: list) -> list[float]:
    """Solve by Gauss-Jordan elimination. A feature collinear with earlier ones gets coefficient 0."""
    n_features = len(xty)
    rows = [
        [
            Fraction(value)
            for value in (*xtx[i * n_features : (i + 1) * n_features], xty[i])
        ]
        for i in range(n_features)
    ]
    for i in range(n_features):
        if rows[i][i]:
            pivot_row = [value / rows[i][i] for value in rows[i]]
            rows = [
                [a - row[i] * b for a, b in zip(row, pivot_row, strict=True)]
                for row in rows
            ]
            rows[i] = pivot_row
    return [float(row[-1]) for row in rows]
