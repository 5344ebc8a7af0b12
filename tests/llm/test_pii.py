"""Tests for PII detection. All names, addresses, numbers and credentials are synthetic."""

import random
import re

import numpy as np
import pytest

from gapwise.llm.pii import estimate_reliabilities, detect_pii, fit_span_model
from tests.compare import get_physical_plan
from tests.llm.made_up import EDGE_CASE_DOCS, create_docs_from_texts, prose


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


FIXED_RULES = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
)


def collect_pii_spans(spark, texts):
    docs = create_docs_from_texts(spark, texts)
    spans_by_doc = dict(
        detect_pii(docs, fit_span_model(docs)).select("doc_id", "spans").collect()
    )
    return [spans_by_doc[doc_id] for doc_id in range(len(texts))]


def test_certain_spans_match_reference_regexes(spark):
    rng = random.Random(8)
    parts = [
        "a",
        "@",
        ".",
        "-",
        " ",
        "+",
        "😀",
        "\n",
        "_",
        "x@y.org",
        "10.0.",
        "255",
        "256",
        "0007",
    ]
    parts += [
        "1.2.3.4",
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (202) 555-0100",
        "(",
        "9",
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(300)]
    for text, spans in zip(texts, collect_pii_spans(spark, texts)):
        expected = [
            (kind, *match.span())
            for kind, pattern, is_valid in FIXED_RULES
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        assert [
            (span.kind, span.start, span.end) for span in spans if span.certain
        ] == expected


def test_labeling_functions_add_spans_without_false_positives(spark):
    cases = {
        "Dear Zorvan Quell, thank you.": [("person", "Zorvan Quell")],
        "We met Maria Schmidt there.": [("person", "Maria Schmidt")],
        "Her SSN is 219-09-9999.": [("ssn", "219-09-9999")],
        "Call me at (202) 555-0143 today": [("local_phone", "(202) 555-0143")],
        "Call +1 (202) 555-0143": [("phone", "+1 (202) 555-0143")],
        "pay to DE89 3704 0044 0532 0130 00 now": [
            ("iban", "DE89 3704 0044 0532 0130 00")
        ],
        "amex 3782 822463 10005": [("card", "3782 822463 10005")],
        'db_password = "tr0ub4dor-3xy"': [("secret", "tr0ub4dor-3xy")],
        "born on 1970-01-31": [("birth_date", "1970-01-31")],
        "lives at 12 Nowhere Street": [("address", "12 Nowhere Street")],
        "released 2020-01-31 in New York by Quiet Harbour": [],
        "order 4111111111111112, version 300.1.2.3, at 1700000000004": [],
        "sha256: 0123456789abcdef0123 and https://example.org/page": [],
        prose(9): [],
    }
    for (text, expected), spans in zip(
        cases.items(), collect_pii_spans(spark, list(cases))
    ):
        assert [(span.kind, text[span.start : span.end]) for span in spans] == expected


def test_estimates_reliabilities_without_labels():
    rng = np.random.default_rng(9)
    true_reliabilities = np.array([0.95, 0.9, 0.8, 0.72])
    labels = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(rng.random((40_000, 4)) < true_reliabilities, labels, -labels)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimate = estimate_reliabilities(patterns, np.zeros(len(patterns), bool), counts)
    assert estimate == pytest.approx(true_reliabilities, abs=0.015)


def test_handles_edge_case_docs_and_empty_training_data(
    spark, odd_docs, no_docs, capsys
):
    model = fit_span_model(no_docs)
    stress_docs = create_docs_from_texts(
        spark, ["a@b.org " * 20_000, "x@" + "y." * 30_000 + "z"]
    )
    docs = odd_docs.unionByName(stress_docs, allowMissingColumns=True)
    result = detect_pii(docs, model)
    assert sorted(len(row.spans) for row in result.collect()) == [0] * len(
        EDGE_CASE_DOCS
    ) + [1, 20_000]
    assert not any(
        "Python" in name or "Exchange" in name
        for name in get_physical_plan(result, capsys)[0]
    )
