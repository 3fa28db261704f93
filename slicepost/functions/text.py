"""Label formatting and strict parsing of typed values from strings."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, initcap, lit, lower, translate, trim

from slicepost.functions.sql import Sql, regex_matches

# The only accepted format for each type. Unlike "$", "\z" rejects a trailing newline.
_TYPE_PATTERNS = {
    "int": r"\A-?[0-9]{1,9}\z",
    "double": r"\A-?[0-9]+([.][0-9]+)?\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def concat_text(*parts: Column | str) -> Column:
    """Concatenate columns and string literals. The result is null if any column is null."""
    return concat(*map(lit, parts))


def coalesce_dash(text: Column | str) -> Column:
    """Replace null with a dash."""
    return coalesce(text, lit("-"))


def label(name: str) -> str:
    """Convert a name known at planning time to a label: ``total_cases`` to ``Total Cases``."""
    return " ".join(word.capitalize() for word in name.split("_"))


def format_label(name: Column | str) -> Column:
    """Like ``label``, but for names stored in a column."""
    return initcap(translate(name, "_", " "))


def normalize_text(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase the text for lenient comparisons."""
    return lower(trim(text))


def parse_strict(text: Sql, type_name: str) -> Sql:
    """Parse text as an ``int``, ``double``, ``date`` or ``string``. Returns null if malformed."""
    if type_name == "string":
        return text
    return f"if({regex_matches(text, _TYPE_PATTERNS[type_name])}, try_cast({text} AS {type_name}), NULL)"
