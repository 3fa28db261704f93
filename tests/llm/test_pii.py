"""All addresses, numbers, names and credentials in these tests are synthetic."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from slicepost.llm import pii_candidates
from slicepost.llm.pii import (
    estimate_reliabilities,
    find_personal_data,
    train_pii_model,
)
from slicepost.llm.pii_candidates import find_candidates
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

EXPECTED_MASKED_TEXTS = {
    "𝒱 write to jo.doe+x@mail.example.com.": "𝒱 write to <EMAIL>.",
    "from 10.0.255.1 but not 10.0.256.1": "from <IP> but not 10.0.256.1",
    "pay 4111 1111 1111 1111, not 4111 1111 1111 1112": "pay <CARD>, not 4111 1111 1111 1112",
    "call +1 (202) 555-0143 or (202) 555-0199": "call <PHONE> or <PHONE>",
    "jo (at) example (dot) org": "<EMAIL>",
    "account GB82 WEST 1234 5698 7654 32": "account <IBAN>",
    "ssn 123-45-6789": "ssn <NATIONAL_ID>",
    'password = "x7k2m9q4w8z1b5n3"': 'password = "<SECRET>"',
    "she met Maria Lindqvist at 12 Quarry Lane today": "she met <NAME> at <ADDRESS> today",
    "+4111111111111111 and a@1.2.3.4": "+<CARD> and <EMAIL>",
}
NON_PII_TEXTS = [
    "commit 9fceb02d0ae598e95dc970b74767f19372d61af8",
    "the Northern Lights over Martin University",
    "order 555 123 4567 of version 1.2.3",
    generate_text(0, 200),
]
TEXTS = [*EXPECTED_MASKED_TEXTS, *NON_PII_TEXTS]


def is_luhn_valid(digits):
    return (
        sum(sum(divmod(int(d) << n % 2, 10)) for n, d in enumerate(digits[::-1])) % 10
        == 0
    )


def find_pii_reference(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, _: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 13 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_pii_model(documents(spark, [*enumerate(TEXTS * 20), *EDGE_CASE_ROWS]))


TEXT_FRAGMENTS = [
    *"a.@+- (é7",
    "0",
    "00",
    "1.2",
    ".256",
    ".25",
    "x@y.z",
    "4111111111111111",
    "+1234",
    "٣",
]


@settings(deadline=None, database=None, max_examples=500)
@given(
    strategies.lists(strategies.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
)
def test_base_spans_match_reference_implementation(text):
    actual = [
        span[:3]
        for _, spans in find_candidates(pa.array([text]))
        for span in spans
        if span.base
    ]
    assert actual == find_pii_reference(text)


def test_prefilters_do_not_drop_candidates(monkeypatch):
    def collect_candidates():
        return [(row, span) for row, spans in find_candidates(texts) for span in spans]

    separators = ["", "_", "-", "__", "-_-", "é", "_é-", "٣", "字"]
    secrets = [
        template.format(sep)
        for sep in separators
        for template in ("2024{}summer", "summer{}2024")
    ]
    rng = np.random.default_rng(0)
    fragments = [*TEXT_FRAGMENTS, "_", "1 2 ", "summer", "Ab ", "(at)", "GB82", "555-"]
    random_texts = ["".join(rng.choice(fragments, 8)) for _ in range(3000)]
    texts = pa.array([*TEXTS, *secrets, "card 1234 5678 9012", *random_texts])
    prefiltered_candidates = collect_candidates()
    for name in "_BASE_PATTERNS", "_LOOSE_PATTERNS":
        unfiltered_patterns = [
            (kind, "", pattern) for kind, _, pattern in getattr(pii_candidates, name)
        ]
        monkeypatch.setattr(pii_candidates, name, unfiltered_patterns)
    assert prefiltered_candidates == collect_candidates()


def test_masks_password_with_leading_digits(spark, model):
    docs_df = documents(spark, [(1, "my password is 2024_summertime")])
    assert docs_df.select(model.masked("text")).first()[0] == "my password is <SECRET>"


def test_masks_pii_without_false_positives(spark, model):
    masked_rows = (
        documents(spark, enumerate([*TEXTS, None]))
        .select(model.masked("text"))
        .collect()
    )
    assert [text for (text,) in masked_rows] == [
        *EXPECTED_MASKED_TEXTS.values(),
        *NON_PII_TEXTS,
        None,
    ]


def test_handles_edge_case_rows_and_long_character_runs(spark, model):
    long_text = f"{'a' * 300_000}@ {'1' * 300_000}.2.3.4 {'0' * 5000}.1.1.1 x@y.example"
    actual = find_personal_data(
        documents(spark, [*EDGE_CASE_ROWS, (1, long_text)]), model
    ).collect()
    assert [tuple(row) for row in actual[:-1]] == [
        (doc_id, []) for doc_id, _ in EDGE_CASE_ROWS
    ]
    spans = [
        (span.kind, long_text[span.start : span.end][-11:], span.base)
        for span in actual[-1].spans
    ]
    assert spans == [("email", "x@y.example", True), ("ip", "00000.1.1.1", True)]


def test_model_trained_on_empty_input_masks_only_base_spans(spark):
    model = train_pii_model(documents(spark, []))
    assert find_personal_data(documents(spark, []), model).count() == 0
    docs_df = documents(spark, [(1, "Maria Lindqvist, m@x.example")])
    assert docs_df.select(model.masked("text")).first()[0] == "Maria Lindqvist, <EMAIL>"


def test_estimates_reliabilities_from_unlabelled_votes():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.55])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < true_reliabilities, labels, -labels) * (
        rng.random((50_000, 4)) < 0.7
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts, np.full(4, 0.8)) == pytest.approx(
        true_reliabilities, abs=0.02
    )
