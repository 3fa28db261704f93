"""Count the distinct readers of each client's data without joining clients to deliveries.

A large region has many clients and many readers, so a direct join would explode. Instead, each
client takes the reader count of its main (most-read) region from a per-region running total, and
likewise the single-region ("loyal") readers of its other regions. Only multi-region readers need a
join, which runs on equivalence classes: clients with the same readers on one side, and readers who
received the same data on the other.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    max_by,
    struct,
    xxhash64,
)

from slicepost.functions.times import utc_date
from slicepost.operators.joins import fan_out, lookup, union_all
from slicepost.sources.storage import materialize

# Maps each kind of reader to the audit column that identifies it.
_READER_KINDS = {"addresses": "email", "recipients": "recipient_id"}


def summarise_disclosures(portfolios: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each client's reader counts and the first and last times a delivery covered it.

    A delivery covers every client that had data in its region on or before the delivery date.
    """
    client_regions = materialize(
        portfolios.groupBy("client_name", "region").agg(
            F.min("month_date").alias("day")
        )
    )
    deliveries = deliveries.filter(col("region_filter").isNotNull()).withColumns(
        {"region": col("region_filter"), "day": utc_date("delivered_at")}
    )
    readers = materialize(_summarise_readers(deliveries))
    coverage = materialize(
        lookup(
            client_regions,
            _cumulative_coverage(client_regions, deliveries, readers),
            ["region", "day"],
        )
    )

    audience_size = struct(col("addresses") + col("recipients"), "region")
    loyal_cols = [f"loyal_{kind}" for kind in _READER_KINDS]
    clients = materialize(
        coverage.groupBy("client_name").agg(
            count("*").alias("regions"),
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("last_sent_at").alias("last_sent_at"),
            max_by(
                struct("region", "day", *_READER_KINDS, *loyal_cols), audience_size
            ).alias("main"),
            _set_fingerprint("region", *_READER_KINDS).alias("client_class"),
            *(F.sum(name).alias(name) for name in loyal_cols),
        )
    )
    total_exprs = [
        f"main.{kind} + loyal_{kind} - main.loyal_{kind} + coalesce({kind}, 0) AS {kind}"
        for kind in _READER_KINDS
    ]
    additional_readers = _count_additional_readers(clients, client_regions, readers)
    return lookup(clients, additional_readers, "client_class", "left").selectExpr(
        "client_name", "regions", *total_exprs, "first_sent_at", "last_sent_at"
    )


def _set_fingerprint(*columns: str) -> Column:
    """Aggregate distinct rows into an order-independent 128-bit hash, without collecting them."""
    return struct(*(bit_xor(xxhash64(lit(seed), *columns)) for seed in range(2)))


def _summarise_readers(deliveries: DataFrame) -> DataFrame:
    """Return the last delivery date per region, kind and reader, with the reader's class.

    ``is_loyal`` is true for readers who received only one region.
    """
    reader_ids = array(
        *(
            struct(lit(kind).alias("kind"), col(column).cast("string").alias("reader"))
            for kind, column in _READER_KINDS.items()
        )
    )
    reader_regions = materialize(
        deliveries.select("region", "day", inline(reader_ids))
        .groupBy("region", "kind", "reader")
        .agg(F.max("day").alias("last_day"))
    )
    reader_classes = reader_regions.groupBy("kind", "reader").agg(
        (count("*") == 1).alias("is_loyal"),
        _set_fingerprint("kind", "region", "last_day").alias("reader_class"),
    )
    return lookup(reader_regions, reader_classes, ["kind", "reader"])


def _cumulative_coverage(
    client_regions: DataFrame, deliveries: DataFrame, readers: DataFrame
) -> DataFrame:
    """Return reader counts and first and last delivery times per region, from each day onwards."""
    event_dfs = [
        client_regions.select("region", "day"),
        deliveries.select("region", "day", "delivered_at"),
        readers.select("region", col("last_day").alias("day"), "kind", "is_loyal"),
    ]
    # Window partitions stay small: each region has at most one row per calendar day.
    window = Window.partitionBy("region").orderBy(desc("day"))
    return (
        union_all(event_dfs)
        .groupBy("region", "day")
        .agg(
            F.min(F.min("delivered_at")).over(window).alias("first_sent_at"),
            F.max(F.max("delivered_at")).over(window).alias("last_sent_at"),
            *(
                F.sum(count_if((col("kind") == kind) & condition))
                .over(window)
                .alias(name)
                for kind in _READER_KINDS
                for name, condition in (
                    (kind, lit(True)),
                    (f"loyal_{kind}", col("is_loyal")),
                )
            ),
        )
    )


def _count_additional_readers(
    clients: DataFrame, client_regions: DataFrame, readers: DataFrame
) -> DataFrame:
    """Count, per client class, the multi-region readers not already counted in its main region."""
    representatives = clients.groupBy("client_class").agg(
        F.min(struct("client_name", "main")).alias("one")
    )
    main_exprs = "one.main.region AS main_region", "one.main.day AS main_day"
    class_regions = lookup(
        client_regions,
        representatives.selectExpr("client_class", "one.client_name", *main_exprs),
        "client_name",
    )
    reader_classes = materialize(
        readers.filter("NOT is_loyal")
        .groupBy("reader_class", "kind", "region", "last_day")
        .count()
    )
    class_pairs = (
        fan_out(
            class_regions.filter("region != main_region"), reader_classes, ["region"]
        )
        .filter("last_day >= day")
        .selectExpr(
            "client_class",
            "main_region AS region",
            "main_day",
            "reader_class",
            "kind",
            "count",
        )
        .distinct()
    )
    last_days = reader_classes.select("reader_class", "region", "last_day")
    return (
        lookup(class_pairs, last_days, ["reader_class", "region"], "left")
        .filter("last_day IS NULL OR last_day < main_day")
        .groupBy("client_class")
        .agg(
            *(
                expr(f"sum(if(kind = '{kind}', count, 0)) AS {kind}")
                for kind in _READER_KINDS
            )
        )
    )
