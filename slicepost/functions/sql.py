"""Helpers for building Spark SQL expressions as strings.

A rendered row or document is a single expression with several hundred nodes. With the Column API,
each node would cost a JVM call, adding seconds to a job. Only identifiers and constants from code
are interpolated into SQL, never data.
"""

from collections.abc import Iterable, Mapping
from string import Formatter

# A Spark SQL expression string.
Sql = str

# HTML and XML special characters. The ampersand must come first to avoid double escaping.
_MARKUP_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}

# Dollar signs are Unicode-escaped because Spark substitutes "${name}" even inside quotes.
_LITERAL_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(name: str) -> Sql:
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> Sql:
    return "'" + text.translate(_LITERAL_ESCAPES) + "'"


def literal_list(strings: Iterable[str]) -> Sql:
    """Build a comma-separated list of literals for use in ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, strings))


def template(text: str, /, **values: Sql) -> Sql:
    """Fill the ``str.format``-style ``{name}`` placeholders in ``text``. Null if any value is."""
    parts = []
    for literal_text, field_name, _, _ in Formatter().parse(text):
        if literal_text:
            parts.append(literal(literal_text))
        if field_name:
            parts.append(values[field_name])
    return f"concat({', '.join(parts)})"


def concat_with_separator(separator: Sql, exprs: Iterable[Sql]) -> Sql:
    """Concatenate ``exprs`` with ``separator``, skipping nulls."""
    return f"concat_ws({separator}, {', '.join(exprs)})"


def regex_matches(text: Sql, pattern: str) -> Sql:
    return f"({text} RLIKE {literal(pattern)})"


def regex_replace(text: Sql, pattern: str, replacement: str) -> Sql:
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def replace_each(text: Sql, replacements: Mapping[str, str]) -> Sql:
    for old, new in replacements.items():
        text = f"replace({text}, {literal(old)}, {literal(new)})"
    return text


def escape_as_char_codes(text: Sql, char_class: str, code_format: str) -> Sql:
    """Replace each character matching ``char_class`` with its code, using ``code_format``."""
    char_code = f"format_string({literal(code_format)}, ascii(letter))"
    escaped_char = f"if({regex_matches('letter', char_class)}, {char_code}, letter)"
    escaped_text = (
        f"array_join(transform(split({text}, ''), letter -> {escaped_char}), '')"
    )
    return f"if({regex_matches(text, char_class)}, {escaped_text}, {text})"


def escape_markup(text: Sql) -> Sql:
    return replace_each(text, _MARKUP_ENTITIES)


def coalesce_dash(value: Sql) -> Sql:
    """Cast ``value`` to a string, replacing null with a dash."""
    return f"coalesce(CAST({value} AS STRING), '-')"


def concat_in_order(text: Sql, sort_key: Sql) -> Sql:
    """Concatenate a group's non-null strings in order. The caller must bound the group size."""
    return f"listagg({text}) WITHIN GROUP (ORDER BY {sort_key})"


def collect_in_order(value: Sql, sort_key: Sql) -> Sql:
    """Like ``concat_in_order``, but collect values of any type into an array."""
    entry = (
        f"if({value} IS NULL, NULL, struct({sort_key} AS position, {value} AS value))"
    )
    return f"sort_array(collect_list({entry})).value"
