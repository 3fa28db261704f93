"""A multipart mail message, in native expressions and in chunks that give the whole when joined.

Every value that comes from data is encoded or cleared of control characters, so none can end its
header line and begin another.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from email.utils import format_datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    expr,
    lead,
    right,
    unhex,
    zeroifnull,
)

from slicepost.functions.sql import Sql, literal, regex_matches, regex_replace, template

# Base64 has no underscore, so no part can contain the boundary.
_MESSAGE_TEMPLATE = """\
From: {mail_from}
To: {mail_to}
Subject: {subject}
Date: {date}
Message-ID: {message_id}
MIME-Version: 1.0
Content-Type: multipart/mixed; boundary="=_slicepost_part"

--=_slicepost_part
Content-Type: text/html; charset="utf-8"
Content-Transfer-Encoding: base64

{body}
{rest}"""

_ATTACHMENT_TEMPLATE = """\
--=_slicepost_part
Content-Type: {media_type}
Content-Disposition: attachment;{file_name}
Content-Transfer-Encoding: base64

"""

_CLOSING_BOUNDARY = "--=_slicepost_part--\r\n"

# What one line of base64 holds.
_BASE64_LINE_BYTES = 57

_HEADER_FOLD = "\r\n "
_CONTROL_CHARS = r"\p{Cc}\p{Zl}\p{Zp}"
_SIMPLE_NAME_PATTERN = r"\A[ -~]{1,200}\z"

# At up to four bytes each, this many characters keep an encoded header line within its limit.
_HEADER_CHUNK_PATTERN = "(?s).{1,9}"


def opening(sent_at: datetime) -> Column:
    """A message up to its attachment's content, or all of it if ``attachment_name`` is null.

    It is made of the columns ``message_id``, ``mail_from``, ``email``, ``subject``, ``html``,
    ``attachment_name`` and ``attachment_type``.
    """
    attachment = _render_crlf_template(
        _ATTACHMENT_TEMPLATE,
        media_type="attachment_type",
        file_name=_file_name_parameter(sanitize_file_name("attachment_name")),
    )
    text = _render_crlf_template(
        _MESSAGE_TEMPLATE,
        mail_from=_replace_control_chars("mail_from"),
        mail_to=_replace_control_chars("email"),
        subject=_encode_header_value(_replace_control_chars("subject")),
        date=literal(format_datetime(sent_at.astimezone(UTC))),
        message_id="message_id",
        body="base64(binary(html))",
        rest=f"if(attachment_name IS NULL, {literal(_CLOSING_BOUNDARY)}, {attachment})",
    )
    return expr(f"binary({text})")


def encode_remaining_chunks(
    files: DataFrame, wanted: DataFrame, key: Sequence[str]
) -> DataFrame:
    """The chunks that follow the ``opening``, for those of ``files`` whose ``key`` is ``wanted``.

    Each chunk is encoded where it lies. It borrows the few bytes by which those before it overran
    a line, so only their lengths and ends have to meet.
    """
    in_file = Window.partitionBy(*key).orderBy("chunk_no")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    ends = collect_list("end").over(in_file.rowsBetween(-_BASE64_LINE_BYTES, -1))
    overrun = zeroifnull(F.sum("size").over(earlier)) % _BASE64_LINE_BYTES
    end = (
        f"hex(substring(content, -least(length(content), {_BASE64_LINE_BYTES}))) AS end"
    )
    seams = (
        files.selectExpr(*key, "chunk_no", "length(content) AS size", end)
        .join(wanted.select(*key).distinct(), list(key))
        .select(
            *key,
            "chunk_no",
            unhex(right(array_join(ends, ""), (2 * overrun).cast("int"))).alias(
                "borrowed"
            ),
            lead("chunk_no").over(in_file).isNull().alias("is_last"),
        )
    )
    size = "length(borrowed) + length(content)"
    taken = f"if(is_last, {size}, {size} - ({size}) % {_BASE64_LINE_BYTES})"
    lines = _render_crlf_template(
        "{encoded}\n", encoded=f"base64(substring(borrowed || content, 1, {taken}))"
    )
    text = (
        f"if({taken} > 0, {lines}, '') || if(is_last, {literal(_CLOSING_BOUNDARY)}, '')"
    )
    encoded = files.join(seams, [*key, "chunk_no"])
    return encoded.selectExpr(*key, "chunk_no", f"binary({text}) AS content")


def remaining_chunks_bytes(file_bytes: Sql) -> Column:
    """The length of the ``remainder`` for a file of this size, and 0 for null."""
    letters = f"({file_bytes} + 2) DIV 3 * 4"
    lines = f"({file_bytes} - 1) DIV {_BASE64_LINE_BYTES} + 1"
    return expr(f"coalesce({letters} + 2 * ({lines}) + {len(_CLOSING_BOUNDARY)}, 0)")


def sanitize_file_name(name: Sql) -> Sql:
    """The name with an underscore for each character that a file system could act on."""
    return regex_replace(name, rf'[{_CONTROL_CHARS}/\\:*?"<>|]', "_")


def _render_crlf_template(text: str, **values: Sql) -> Sql:
    return template(text.replace("\n", "\r\n"), **values)


def _replace_control_chars(text: Sql) -> Sql:
    return regex_replace(text, f"[{_CONTROL_CHARS}]", " ")


def _pieces(text: Sql) -> Sql:
    return f"regexp_extract_all({text}, {literal(_HEADER_CHUNK_PATTERN)}, 0)"


def _encode_header_value(text: Sql) -> Sql:
    """Any text as a folded header value (RFC 2047)."""
    word = template("=?utf-8?b?{encoded}?=", encoded="base64(binary(piece))")
    return f"array_join(transform({_pieces(text)}, piece -> {word}), {literal(_HEADER_FOLD)})"


def _file_name_parameter(name: Sql) -> Sql:
    """A short ASCII name in quotes, and any other in percent-encoded sections (RFC 2231)."""
    section = template(
        _HEADER_FOLD + "filename*{number}*={charset}{encoded}",
        number="string(number)",
        charset=f"""if(number = 0, {literal("utf-8''")}, '')""",
        encoded="replace(url_encode(piece), '+', '%20')",
    )
    sections = (
        f"array_join(transform({_pieces(name)}, (piece, number) -> {section}), ';')"
    )
    in_quotes = template(_HEADER_FOLD + 'filename="{name}"', name=name)
    return f"if({regex_matches(name, _SIMPLE_NAME_PATTERN)}, {in_quotes}, {sections})"
