"""Tests for parsing stored messages. All messages here are synthetic test data."""

import base64
import cProfile
import pstats
from unittest import mock

import pyarrow as pa
import pytest

from slicepost.delivery import inspection
from slicepost.delivery.outbox import CHUNKS
from slicepost.delivery.run import DistributionRun
from slicepost.plans import DEFAULT_RUN_TIME
from slicepost.sources.namespaces import open_namespace
from slicepost.sources.tables import LIVE_ADDRESS_ALLOWLIST, PORTFOLIOS, RECIPIENTS
from tests.readers import assemble_files
from tests.samples import EDGE_CASE_TEXTS, make_portfolio, recipient
from tests.support import write_tables

CLIENT_NAMES = [
    *EDGE_CASE_TEXTS,
    "&amp; </row></tr>",
    None,
    *(f"Client {n}" for n in range(6_000)),
]
FIELDS = {
    "name": ["client_name"],
    "cases": ["total_cases"],
    "absent": ["top_performer"],
}


@pytest.fixture(scope="module")
def messages(spark, tmp_path_factory):
    config = [recipient(1, format="CSV"), recipient(2, format="Excel")]
    facts = [
        make_portfolio(client_name=name, total_outstanding_eur=1e6 - n)
        for n, name in enumerate(CLIENT_NAMES)
    ]
    work_dir = tmp_path_factory.mktemp("inspection")
    source = write_tables(
        work_dir,
        {RECIPIENTS: config, LIVE_ADDRESS_ALLOWLIST: config, PORTFOLIOS: facts},
    )
    tables = open_namespace(spark, source)
    run = DistributionRun(
        tables, DEFAULT_RUN_TIME, str(work_dir / "state"), dry_run=False
    )
    return list(assemble_files(run.messages().collect(), "message_no").values())


def decode_messages(messages: list[bytes], chunk_bytes: int = 1 << 20) -> pa.Table:
    """Decode messages in-process using the ``mapInArrow`` function of ``extract_table_rows``."""
    with mock.patch.object(inspection, "in_message_order") as mock_in_message_order:
        inspection.extract_table_rows(None, FIELDS)
    decode_batches = mock_in_message_order.return_value.mapInArrow.call_args.args[0]
    chunks = [
        {"message_no": message_no, "content": message[start : start + chunk_bytes]}
        for message_no, message in enumerate(messages)
        for start in range(0, len(message), chunk_bytes)
    ]
    return pa.Table.from_batches(decode_batches([pa.RecordBatch.from_pylist(chunks)]))


def test_decoding_avoids_per_row_function_calls(messages):
    decode_messages(messages)
    with cProfile.Profile() as profile:
        rows = decode_messages(messages)
    assert len(rows) == 2 * (len(CLIENT_NAMES) + 1 + 101)
    assert pstats.Stats(profile).total_calls < len(rows)


@pytest.mark.parametrize("chunk_bytes", [13, 1_000, 1 << 20])
def test_text_round_trips_across_chunk_boundaries(messages, chunk_bytes):
    rows_by_part = {}
    for row in decode_messages(messages, chunk_bytes).to_pylist():
        rows_by_part.setdefault(row["part"], []).append(
            (row["line_no"], *map(row.get, FIELDS))
        )
    attachment_rows = [
        (n, name or "", "10", None) for n, name in enumerate(CLIENT_NAMES, 1)
    ]
    body_rows = [
        (n, "-" if name is None else name, "10", None)
        for n, name in enumerate(CLIENT_NAMES, 1)
    ]
    header = 0, "Client Name", "Total Cases", None
    assert rows_by_part == {
        "body": [header, *body_rows[:100]] * 2,
        "csv": [(0, "client_name", "total_cases", None), *attachment_rows],
        "xlsx": [header, *attachment_rows],
    }


@pytest.mark.parametrize("own_limit", [None, "1024"])
def test_extract_table_rows_limits_arrow_batch_size(spark, own_limit):
    session = spark.newSession()
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if own_limit:
        session.conf.set(conf_key, own_limit)
    inspection.extract_table_rows(session.createDataFrame([], CHUNKS.schema), FIELDS)
    assert session.conf.get(conf_key) == (own_limit or str(8 << 20))


def test_row_with_missing_cells_raises():
    # Deliberately malformed table: the data row has fewer cells than the header.
    html_table = b"<tr><th>Region</th><th>Client Name</th></tr><tr><td>North</td></tr>"
    mime_part = (
        b"--b",
        b"Content-Type: text/html",
        b"",
        base64.b64encode(html_table),
        b"--b--",
    )
    message = b"\r\n".join(
        [b'Content-Type: multipart/mixed; boundary="b"', b"", *mime_part]
    )
    with pytest.raises(ValueError, match="cannot be read"):
        decode_messages([message])
