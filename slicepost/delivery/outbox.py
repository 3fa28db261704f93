"""The outbox: a run's complete delivery plan, persisted before any message is sent.

Messages of any size are stored as ordered chunks. The first chunk is stored in the outbox row, and
attachment chunks in a separate table.
"""

from collections.abc import Iterator
from datetime import datetime
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, monotonically_increasing_id, when

from slicepost.functions import deliveries
from slicepost.functions.deliveries import DRY_RUN, FAILED, has_status
from slicepost.functions.text import concat_text
from slicepost.operators.joins import fan_out, lookup
from slicepost.operators.sizing import limit_arrow_batch_size
from slicepost.rendering import mime
from slicepost.rendering.packages import FILE_KEY
from slicepost.reports.definition import SLICE_ID
from slicepost.sources.tables import BIGINT, BINARY, KPI_VALUES, STRING, Table, optional

# Status of an outbox row whose message is ready to send.
READY = "READY"

OUTBOX = Table(
    "outbox",
    "One row per recipient of a run: a message, a dry run's body, or an error",
    [
        optional("message_no", BIGINT),
        optional("status", STRING),
        optional("error_message", STRING),
        optional("delivery_id", STRING),
        optional("recipient_id", BIGINT),
        optional("recipient_name", STRING),
        optional("email", STRING),
        optional("report_type", STRING),
        optional("filter_value", STRING),
        optional("format", STRING),
        optional("row_count", BIGINT),
        optional("kpis", KPI_VALUES),
        optional("payload_bytes", BIGINT),
        optional("mail_from", STRING),
        optional("subject", STRING),
        optional("attachment_name", STRING),
        optional("attachment_type", STRING),
        optional(SLICE_ID, STRING),
        optional("html", STRING),
        optional("message_id", STRING),
        optional("opening", BINARY),
        optional("message_bytes", BIGINT),
    ],
)

CHUNKS = Table(
    "chunks",
    "The bytes of each message after its opening, in the order of chunk_no",
    [
        optional("message_no", BIGINT),
        optional("chunk_no", BIGINT),
        optional("content", BINARY),
    ],
)


def with_live_flag(recipients: DataFrame, allowlist: DataFrame | None) -> DataFrame:
    """Add ``is_live``: whether ``email`` is in ``allowlist``. Always false if there is no list."""
    if allowlist is None:
        return recipients.withColumn("is_live", lit(False))
    live_emails = allowlist.select("email").distinct().withColumn("is_live", lit(True))
    return lookup(recipients, live_emails, "email", "left").fillna({"is_live": False})


def compose_outbox(
    packages: DataFrame, run_time: datetime, mail_from: str, run_id: str
) -> DataFrame:
    """Build ``OUTBOX`` rows from rendered packages that have an ``is_live`` column.

    Recipient rows can be exact duplicates, so ``message_no`` is the only unique key. It is stable
    only after the result has been written.
    """
    status = (
        when(col("error_message").isNotNull(), FAILED)
        .when(col("is_live"), READY)
        .otherwise(DRY_RUN)
    )
    run_timestamp = lit(run_time)
    messages = packages.withColumns(
        {
            "message_no": monotonically_increasing_id(),
            "status": status,
            "delivery_id": deliveries.delivery_id(run_timestamp),
            "mail_from": lit(mail_from),
            "subject": deliveries.subject_line(run_timestamp),
            "attachment_name": deliveries.attachment_name(run_timestamp),
            "attachment_type": deliveries.attachment_type(),
        }
    )
    domain = mail_from.rpartition("@")[2].strip("> ")
    message_id = concat_text(
        "<", col("message_no").cast("string"), f".{run_id}@{domain}>"
    )
    return (
        messages.withColumn("message_id", when(has_status(READY), message_id))
        .withColumns(
            {
                "opening": when(has_status(READY), mime.opening(run_time)),
                "html": when(has_status(DRY_RUN), col("html")),
            }
        )
        .withColumn(
            "message_bytes",
            length("opening") + mime.remaining_chunks_bytes("attachment_bytes"),
        )
        .select(OUTBOX.columns)
    )


def build_attachment_chunks(outbox: DataFrame, files: DataFrame) -> DataFrame:
    """Build ``CHUNKS`` for a persisted outbox. Each file is encoded once, and only if it is sent."""
    ready_df = outbox.filter(has_status(READY) & col("attachment_name").isNotNull())
    messages = ready_df.select("message_no", *FILE_KEY)
    encoded_chunks = mime.encode_remaining_chunks(files, messages, FILE_KEY)
    return fan_out(encoded_chunks, messages, FILE_KEY).select(CHUNKS.columns)


def build_first_chunks(outbox: DataFrame, *columns: str) -> DataFrame:
    """Return the first chunk of each ``READY`` message, along with the given outbox ``columns``."""
    chunk_exprs = "message_no", "-1L AS chunk_no", "opening AS content"
    return outbox.filter(has_status(READY)).selectExpr(*chunk_exprs, *columns)


def in_message_order(chunks: DataFrame) -> DataFrame:
    """Repartition chunks by message and sort them, as required by ``iter_messages``."""
    limit_arrow_batch_size(chunks.sparkSession)
    return chunks.repartition("message_no").sortWithinPartitions(
        "message_no", "chunk_no"
    )


def iter_messages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[bytes]]]:
    """For each message in a partition, yield its first chunk's row and a stream of all its bytes."""
    rows = (row for batch in batches for row in batch.to_struct_array())
    for _, chunks in groupby(rows, key=lambda row: row["message_no"].as_py()):
        first_chunk = next(chunks).as_py()
        yield first_chunk, chain(
            [first_chunk["content"]], (row["content"].as_py() for row in chunks)
        )
