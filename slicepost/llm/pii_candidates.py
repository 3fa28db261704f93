"""PII candidate extraction and the labeling functions that vote on each candidate.

A labeling function returns 1 for PII, -1 for non-PII, or 0 to abstain. The functions may be noisy,
since their accuracies are estimated from the corpus.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "secret", "address", "name")

# Entries are (kind, cheap prefilter regex, full regex). (*SKIP) is only an optimisation: it avoids
# retrying from every later position in a run of characters that has already failed to match.
_BASE_PATTERNS = (
    ("email", "@", r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"),
    ("ip", r"\d\.\d+\.\d+\.\d", r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
    ("card", r"\d[\d -]{12}", r"[0-9](?:[ -]?[0-9])+"),
    ("phone", r"\+\d", r"\+[0-9][ ().0-9-]+[0-9]"),
)
_LOOSE_PATTERNS = (
    (
        "email",
        r"[(\[]at[)\]]",
        r"\b[\w.+-]{1,64} ?[(\[]at[)\]] ?[\w-]+(?:(?:\.| ?[(\[]dot[)\]] ?)\w+)+",
    ),
    (
        "iban",
        r"[A-Z]{2}\d\d",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    ),
    ("national_id", r"\d-\d\d-\d", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
    (
        "phone",
        r"\d{3}[ .-]\d{4}",
        r"(?:\([0-9]{2,4}\) ?|\b[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}\b",
    ),
    (
        "secret",
        # The full regex's \w also allows non-ASCII alphanumerics between the letter and the digit.
        r"[A-Za-z][_[:^ascii:]-]*\d|\d[_[:^ascii:]-]*[A-Za-z]",
        r"(?<![\w-])(?=[\w-]*?[0-9])(?=[\w-]*?[A-Za-z])[\w-]{8,}+",
    ),
    ("address", r"\d [A-Z][a-z]+ [A-Z]", r"\b[0-9]{1,5}(?: [A-Z][a-z]++){2,4}\b"),
    (
        "name",
        r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}",
        r"\b\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++){1,3}\b",
    ),
)

# Gazetteers: common given names, street types, email top-level domains and access key prefixes.
_GIVEN_NAMES = frozenset("""
    ahmed aisha alice ali amir ana andrea anna antonio barbara bob carlos carmen charles claire
    daniel david elena elizabeth emily emma erik eva fatima francisco george hannah hans helen ivan
    james jane jean jennifer john jorge josé joseph juan julia karen klaus lars laura linda lisa
    lucas luis maria marie martin mary maría michael mohammed nina olga olivia omar pablo patricia
    paul peter pierre priya richard robert sarah sofia sophie stefan susan thomas wei william yuki
    """.split())
_STREET_TYPES = frozenset(
    "ave avenue boulevard court drive lane place rd road st street way".split()
)
_MAIL_ENDINGS = frozenset("com de edu es fr gov io net org se uk".split())
_KEY_PREFIXES = ("AIza", "AKIA", "ghp_", "glpat-", "sk_live_", "xoxb-")

# Keywords indicating that a capitalised phrase is an organisation or location.
_IMPERSONAL = frozenset(
    "airport bank city college company county hospital inc institute ltd river university".split()
)

# Context keywords for each PII kind, followed by those that indicate a technical identifier.
_CUES = {
    "email": {"contact", "email", "mail", "write"},
    "ip": {"address", "client", "host", "ip", "login"},
    "card": {"amex", "card", "credit", "mastercard", "visa"},
    "phone": {"call", "cell", "fax", "mobile", "phone", "tel"},
    "iban": {"account", "iban", "transfer"},
    "national_id": {"security", "ssn", "taxpayer"},
    "secret": {"apikey", "bearer", "key", "passwd", "password", "secret", "token"},
    "address": {"address", "deliver", "lives", "resides", "ship"},
    "name": {"dear", "dr", "mr", "mrs", "ms", "name", "patient", "regards", "signed"},
}
_TECHNICAL = frozenset(
    "build checksum commit invoice isbn order part serial sku version".split()
)

_CONTEXT_CHARS, _CONTEXT_WORDS = 48, 3
_WORD = regex.compile(r"\p{L}+")
_NON_DIGIT = regex.compile("[^0-9]+")


class Candidate(NamedTuple):
    """A candidate PII span with code point offsets and the lowercased words in and around it.

    ``valid`` is the result of format validation, or None if there is no validator for the span.
    ``base`` marks valid matches of the base patterns, which are always treated as PII.
    """

    kind: str
    start: int
    end: int
    value: str
    valid: bool | None
    base: bool
    words: list[str]
    before: list[str]
    after: list[str]


def find_candidates(texts: pa.Array) -> Iterator[tuple[int, list[Candidate]]]:
    """Yield the row index and candidate spans of each text that matches a prefilter."""
    patterns = (*_BASE_PATTERNS, *_LOOSE_PATTERNS)
    compiled_patterns = [
        (kind, regex.compile(pattern)) for kind, _, pattern in patterns
    ]
    prefilter_hits = np.column_stack(
        [
            pc.match_substring_regex(texts, prefilter).fill_null(False)
            for _, prefilter, _ in patterns
        ]
    )
    for row in np.flatnonzero(prefilter_hits.any(axis=1)).tolist():
        text, candidates = texts[row].as_py(), []
        in_base_span = bytearray(len(text))
        for pattern_idx in np.flatnonzero(prefilter_hits[row]):
            kind, pattern = compiled_patterns[pattern_idx]
            is_base = pattern_idx < len(_BASE_PATTERNS)
            for match in pattern.finditer(text):
                start, end = match.span()
                valid = (
                    _passes_base_test(kind, match[0])
                    if is_base
                    else _is_valid_format(kind, match[0])
                )
                if is_base and valid:
                    in_base_span[start:end] = b"\1" * (end - start)
                elif 1 in in_base_span[start:end] or (
                    kind == "card" and end - start < 13
                ):
                    continue
                candidates.append(
                    _build_candidate(
                        kind, text, start, end, valid, bool(is_base and valid)
                    )
                )
        yield row, candidates


def well_formed(span: Candidate) -> int:
    return {True: 1, False: -1, None: 0}[span.valid]


def dialling_layout(span: Candidate) -> int:
    return int(
        span.kind == "phone"
        and bool(regex.search(r"(\) ?|\d-)\d{3}-\d{4}$", span.value))
    )


def random_looking(span: Candidate) -> int:
    """Vote for high-entropy secrets that also have a known prefix or a context keyword.

    Entropy alone is not enough, since hashes look just as random.
    """
    if span.kind != "secret" or not (listed(span) or announced(span)):
        return 0
    return int(len(span.value) >= 16 and len(set(span.value)) >= 8)


def listed(span: Candidate) -> int:
    match span.kind:
        case "name":
            return int(
                not (
                    _GIVEN_NAMES.isdisjoint(span.words[:-1])
                    or listed_as_impersonal(span)
                )
            )
        case "address":
            return int(not _STREET_TYPES.isdisjoint(span.words[1:]))
        case "email":
            return int(not _MAIL_ENDINGS.isdisjoint(span.words[-1:]))
    return int(span.kind == "secret" and span.value.startswith(_KEY_PREFIXES))


def listed_as_impersonal(span: Candidate) -> int:
    return -(span.kind == "name" and not _IMPERSONAL.isdisjoint(span.words))


def announced(span: Candidate) -> int:
    # Titles and greetings are capitalised, so the name regex captures them as the first word.
    context = [*span.before[-2:], span.words[0]] if span.kind == "name" else span.before
    return int(not _CUES[span.kind].isdisjoint(context))


def announced_as_technical(span: Candidate) -> int:
    return -(
        span.kind not in ("name", "email")
        and not _TECHNICAL.isdisjoint(span.before[-2:])
    )


# Labeling functions, in order: three pattern-based, two gazetteer-based and two context-based.
LABELERS = (
    well_formed,
    dialling_layout,
    random_looking,
    listed,
    listed_as_impersonal,
    announced,
    announced_as_technical,
)


def _build_candidate(
    kind: str, text: str, start: int, end: int, valid: bool | None, base: bool
) -> Candidate:
    before = _WORD.findall(text[max(start - _CONTEXT_CHARS, 0) : start].lower())[
        -_CONTEXT_WORDS:
    ]
    after = _WORD.findall(text[end : end + _CONTEXT_CHARS].lower())[:_CONTEXT_WORDS]
    value = text[start:end]
    return Candidate(
        kind,
        start,
        end,
        value,
        valid,
        base,
        _WORD.findall(value.lower()),
        before,
        after,
    )


def _passes_base_test(kind: str, value: str) -> bool:
    digits = _NON_DIGIT.sub("", value)
    match kind:
        case "ip":
            return all(
                int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split(".")
            )
        case "card":
            return 13 <= len(digits) <= 19 and _passes_luhn(digits)
        case "phone":
            return 9 <= len(digits) <= 15
    return True


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_valid_format(kind: str, value: str) -> bool | None:
    match kind:
        case "iban":
            rearranged = (value[4:] + value[:4]).replace(" ", "")
            return int("".join(str(int(char, 36)) for char in rearranged)) % 97 == 1
        case "national_id":
            return all(map(int, value.split("-"))) and not value.startswith(
                ("666", "9")
            )
    return None
