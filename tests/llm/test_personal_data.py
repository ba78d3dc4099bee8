"""Tests for the anchored PII parsers against reference regexes. All addresses, numbers and passwords are fake."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.personal_data import (
    BASE_KINDS,
    find_personal_data,
    personal_spans,
    redact_personal_data,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    identities,
    numbered,
    records,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        13 <= len(extract_digits(text)) <= 19
        and sum(value - 9 * (value > 9) for value in weighted) % 10 == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"@.+- ()_aZé😀٣0",
    "1.2",
    ".255",
    ".256",
    ".007",
    "555",
    "x@y.z",
    "4111 1111 1111 1111",
    "+1 (202) 555-01",
]


@settings(deadline=None, max_examples=1_000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_base_kind_spans_equal_leftmost_regex_matches(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert [
        span for span in personal_spans(text) if span.kind in BASE_KINDS
    ] == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "to zoé.x@example.com.",
            [("email", ".x@example.com"), ("intl_email", "zoé.x@example.com")],
        ),
        (
            "ftp://ann:not-real@localhost/ and http://example.com/",
            [("url_account", "ann:not-real")],
        ),
        ("Phone number: (202) 555-0143.", [("local_phone", "(202) 555-0143")]),
        ("hotel 202 555 0143", []),
        (
            "IP address 2001:db8::1. http://[2001:db8::2]/",
            [("ipv6", "2001:db8::1"), ("ipv6", "2001:db8::2")],
        ),
        (
            "Address: 12b St Anne's Road, Nowhere. We address the road",
            [("street", "12b St Anne's Road")],
        ),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 and more",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN: GB83 WEST 1234 5698 7654 32", []),
        ("Account no. 1234-5678, account 12", [("account", "1234-5678")]),
        ("SSN 078-05-1120, ssn 000-05-1120", [("ssn", "078-05-1120")]),
        ("0" * 5_000 + ".1.1.256", []),
        (
            'token = "0000fake"### DB_PASSWORD=not-real-1.',
            [("credential", "0000fake"), ("credential", "not-real-1")],
        ),
        (
            '{"apiKey": "fake0000"} /?token=0000fake&page=2',
            [("credential", "fake0000"), ("credential", "0000fake")],
        ),
        (
            "token = next_token(1), password: required, secret: 12345678, tokens = fake0000, token: a1, token",
            [],
        ),
        (
            "address-" * 50_000 + "address1-" * 50_000 + " ship to address: 1 Any Lane",
            [("street", "1 Any Lane")],
        ),
    ],
    ids=range(15),
)
def test_detects_validated_spans_from_url_schemes_and_keywords(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in personal_spans(text)
    ] == expected


def test_finds_and_redacts_pii_in_dataframe(spark):
    padding = "😀 word " * 100_000
    rows = (
        numbered([f"{padding}a@b.example", "from 10.0.0.1, or zoé.x@example.com!"])
        + EDGE_CASE_ROWS
    )
    actual = records(find_personal_data(make_corpus_df(spark, rows)))
    assert identities(actual) == Counter(rows)
    spans = {row["doc_id"]: row["spans"] for row in actual if row["spans"]}
    assert set(spans) == {0, 1}
    assert spans[0] == [{"kind": "email", "start": 700_000, "end": 700_011}]

    redacted = (
        numbered([f"{padding}<EMAIL>", "from <IP>, or <INTL_EMAIL>!"]) + EDGE_CASE_ROWS
    )
    assert identities(
        records(redact_personal_data(make_corpus_df(spark, rows)))
    ) == Counter(redacted)
    assert records(find_personal_data(make_corpus_df(spark, []))) == []
