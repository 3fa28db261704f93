"""Pluggable mail transports for live runs. The library itself opens no connections."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicepost.sources.storage import Folder
from slicepost.sources.task_files import TaskFolder


@dataclass
class Message:
    """A composed email message. ``message_id`` is stable across restarts of a run.

    ``chunks`` is a single-use stream of ``size`` bytes. Transports that cannot stream should
    reject oversized messages first, then read ``content`` to load the whole message into memory.
    """

    message_id: str
    mail_from: str
    mail_to: str
    size: int
    note: str | None
    chunks: Iterable[bytes]

    @property
    def content(self) -> bytes:
        self.chunks = [b"".join(self.chunks)]
        return self.chunks[0]


@dataclass(frozen=True)
class Sender:
    """A mail transport.

    Attributes:
        send: Called on the executors once per message, so it must be picklable. It rejects a
            message by raising any exception, whose text is written to the audit log.
        address_notes: Per-address metadata for the transport, as a DataFrame with one ``note``
            per ``email``. It is joined to the messages, so it can be arbitrarily large.
    """

    send: Callable[[Message], None]
    address_notes: DataFrame | None = None


class MessageRefusedError(Exception):
    """Raised when the mail service rejects a message."""


def make_pickup_sender(folder: Folder) -> Sender:
    """Create a sender that writes each message to an ``.eml`` file, for pickup or inspection."""
    folder_uri = folder.uri

    def send(message: Message) -> None:
        file_stem = message.message_id.strip("<").partition("@")[0]
        TaskFolder(folder_uri).write_chunks(f"{file_stem}.eml", message.chunks)

    return Sender(send)


def make_noop_sender() -> Sender:
    """Create a sender that accepts and discards every message, for simulating a live run."""
    return Sender(lambda message: None)


def make_rejecting_sender(rejections_df: DataFrame) -> Sender:
    """Like ``make_noop_sender``, but replay the mail service's known rejections."""

    def send(message: Message) -> None:
        if message.note is not None:
            raise MessageRefusedError(message.note)

    return Sender(
        send, rejections_df.groupBy("email").agg(F.min("error_text").alias("note"))
    )
