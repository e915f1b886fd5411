"""Tests for PII detection and masking. All addresses, numbers and credentials are synthetic."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import create_corpus_df, make_edge_case_documents
from tests.support import assert_rows, collect_rows
from tillwise.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    detect_pii_spans,
)


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def is_card(text: str) -> bool:
    luhn_digits = "".join(
        str(int(digit) * (1 + i % 2))
        for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        12 <= len(extract_digits(text)) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = [
    *"@@..+- ()_aZé٣\n\U0001f600",
    "1",
    "0",
    "255",
    "256",
    "1.2.",
    "0000",
    "4242 4242",
    "+1 555",
    "x@y.z",
]


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_pii_values(text: str) -> list[tuple[str, str]]:
    return [
        (pii_type, text[start:end])
        for pii_type, start, end in detect_pii_spans(pa.array([text]))[0]
    ]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=10, max_size=80).map("".join))
def test_parsers_match_regex_reference(text):
    assert detect_pii_spans(pa.array([text])) == [reference_pii_spans(text)]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("a@b.cd@e.fg", [("email", "a@b.cd")]),
        ("1.2.3.4@x.org", [("email", "1.2.3.4@x.org"), ("ip", "1.2.3.4")]),
        ("256.1.2.3.4 and 0255.0.0.1.", [("ip", "0255.0.0.1")]),
        ("4242-4242-4242-4242, 4242424242424241", [("card", "4242-4242-4242-4242")]),
        ("+1 (555) 010-0199. +12345678", [("phone", "+1 (555) 010-0199")]),
        ("ftp://ann:pw@host/ but https://example.org/@ann", [("login", "ann:pw")]),
        ("Tel: 555 0100, hotel: 5550100", [("local_phone", "555 0100")]),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 today",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN GB83WEST12345698765432", []),
        ("Account no. 0012-3456; account: 12", [("account", "0012-3456")]),
        (
            'api_token = "abc123def456". password: forgotten',
            [("secret", "abc123def456")],
        ),
    ],
)
def test_boundaries_and_validation(text, expected):
    assert detect_pii_values(text) == expected


@pytest.mark.parametrize("unit", ["1", "a@", "+", "999.", "iban ", "://", "token="])
def test_scans_repeated_anchors_in_linear_time(unit):
    assert detect_pii_values(unit * 20_000) == []


def test_spans_use_code_point_offsets_and_edge_cases_have_no_pii(spark):
    docs = create_corpus_df(
        spark, [(1, "\U0001f600é a@b.org 10.0.0.1@c.org"), *make_edge_case_documents()]
    )
    expected = [
        (1, (3, 11, 11), (10, 25, 19)),
        *((doc_id, (), ()) for doc_id, _ in make_edge_case_documents()),
    ]
    assert_rows(
        find_personal_data(docs).select("doc_id", "spans.start", "spans.end"), expected
    )
    masked_df = mask_personal_data(docs).select("doc_id", "text")
    assert_rows(
        masked_df, [(1, "\U0001f600é <EMAIL> <EMAIL>"), *make_edge_case_documents()]
    )


def test_empty_corpus_returns_no_rows(spark):
    assert collect_rows(find_personal_data(create_corpus_df(spark, []))) == []
