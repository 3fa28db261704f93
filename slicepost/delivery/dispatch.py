"""Message dispatch that avoids duplicate sends on task retries.

Spark discards the output of a failed task, so a retry would resend every message the task had
already sent. To prevent this, each send immediately writes a receipt to shared storage, and a
message with a receipt is never resent. Only a failure between a send and its receipt write
duplicates that one message, with the same message id.
"""

import json
import time
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from slicepost.delivery.outbox import (
    iter_messages,
    in_message_order,
    build_first_chunks,
)
from slicepost.delivery.senders import Message, Sender
from slicepost.functions.deliveries import FAILED, MAX_ERROR_LENGTH, SUCCESS
from slicepost.operators.joins import lookup, union_all
from slicepost.operators.sizing import fits_broadcast
from slicepost.sources.storage import Folder
from slicepost.sources.tables import BIGINT, INT, STRING, Table, optional
from slicepost.sources.task_files import TaskFolder

OUTCOMES = Table(
    "outcomes",
    "What became of each message that was handed to the sender",
    [
        optional("message_no", BIGINT),
        optional("attempt", INT),
        optional("send_status", STRING),
        optional("send_error", STRING),
        optional("duration_ms", INT),
    ],
)

_ARROW_TYPES = (pa.int64(), pa.int32(), pa.string(), pa.string(), pa.int32())
_RECEIPTS_PER_DIRECTORY = 4096
_ENVELOPE_COLUMNS = ("message_id", "mail_from", "email", "message_bytes", "note")


def dispatch_messages(
    messages: DataFrame,
    chunks: DataFrame,
    sender: Sender,
    receipts_folder: Folder,
    attempt: int,
) -> DataFrame:
    """Return the ``OUTCOMES`` of sending outbox ``messages`` with their ``chunks``.

    Sending is lazy: it happens as a side effect of evaluating the returned DataFrame.
    """
    if messages.sparkSession.conf.get("spark.speculation", "false").lower() == "true":
        raise RuntimeError(
            "Turn spark.speculation off to send: twin tasks would both send"
        )
    messages_with_notes = _join_notes(messages, sender.address_notes)
    send = sender.send
    receipts_uri = receipts_folder.uri
    schema = pa.schema(zip(OUTCOMES.columns, _ARROW_TYPES, strict=True))

    def send_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        folder = TaskFolder(receipts_uri)
        # Receipts can only exist if this task was started before or this is a later send attempt.
        marker_path = f"started/{TaskContext.get().partitionId()}"
        is_retry = attempt > 1 or folder.read(marker_path) is not None
        folder.write(marker_path, b"")
        for first_chunk, contents in iter_messages(batches):
            if first_chunk["message_id"] is None:
                continue
            message_no = first_chunk["message_no"]
            receipt_path = f"{message_no // _RECEIPTS_PER_DIRECTORY}/{message_no}.json"
            outcome = _read_receipt(folder.read(receipt_path)) if is_retry else None
            if outcome is None:
                result = _send_message(
                    send, Message(*map(first_chunk.get, _ENVELOPE_COLUMNS), contents)
                )
                outcome = {"message_no": message_no, "attempt": attempt, **result}
                folder.write(receipt_path, json.dumps(outcome).encode())
            yield outcome

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        outcomes = send_messages(batches)
        while outcome_batch := list(islice(outcomes, _RECEIPTS_PER_DIRECTORY)):
            yield pa.RecordBatch.from_pylist(outcome_batch, schema)

    # Chunks whose message is not in ``messages`` have no first chunk, so they are skipped.
    sorted_chunks = in_message_order(
        union_all([build_first_chunks(messages_with_notes, *_ENVELOPE_COLUMNS), chunks])
    )
    return sorted_chunks.mapInArrow(send_partition, OUTCOMES.schema)


def _join_notes(messages: DataFrame, notes: DataFrame | None) -> DataFrame:
    if notes is None:
        return messages.withColumn("note", lit(None).cast("string"))
    if fits_broadcast(notes):
        return messages.join(broadcast(notes), "email", "left")
    # Join on message_no rather than email, so that a high-volume address does not skew one task.
    notes_by_message = lookup(
        messages.select("message_no", "email"), notes, "email"
    ).drop("email")
    return messages.join(notes_by_message, "message_no", "left")


def _send_message(send: Callable[[Message], None], message: Message) -> dict:
    start_time, error = time.monotonic(), None
    try:
        send(message)
    except Exception as exc:
        error = str(exc)[:MAX_ERROR_LENGTH].encode(errors="replace").decode()
    return {
        "send_status": SUCCESS if error is None else FAILED,
        "send_error": error,
        "duration_ms": int((time.monotonic() - start_time) * 1000),
    }


def _read_receipt(receipt: bytes | None) -> dict | None:
    """Parse the outcome from a receipt. Return None if it is missing or partially written."""
    try:
        return json.loads(receipt) if receipt else None
    except json.JSONDecodeError:
        return None
