"""Detect and redact personal data (PII) by parsing the text around anchors.

A single Aho-Corasick pass finds all anchors in a text: at-signs, plus signs, digits, URL schemes and keywords.
Small deterministic parsers then scan outwards from each anchor to find the value's boundaries and validate it.
There is no backtracking, text without anchors is scanned only once, and no shuffle is required.
"""

import ipaddress
import string
from collections.abc import Callable, Container
from functools import cache
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.workers import apply_text_udf

# Kinds detected by format alone. The others require a URL scheme or keyword, or extend one of these.
BASE_KINDS = ("email", "ip", "card", "phone")

# Parsers receive the text with ASCII letters lowercased.
_DIGITS = frozenset(string.digits)
_ALPHANUMERIC = _DIGITS | set(string.ascii_lowercase)
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | set("._%+-")
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | {"-"}
_PHONE_CHARS = _DIGITS | set(" ().-")
_USER_INFO_CHARS = _ALPHANUMERIC | set("-._~%!$&'()*+,;=:")
_IPV6_CHARS = _DIGITS | set("abcdef:.")
_CREDENTIAL_CHARS = (_ALPHANUMERIC | set(string.punctuation)) - set("\"'`&,;()<>[]{}")
_ASSIGNMENT_PADDING_CHARS = frozenset(" \t\"'")
_KEYWORD_SEPARATOR_CHARS = frozenset(" \t:=#.\"'[")
_KEYWORD_FILLERS = ("number", "address", "no", "nr", "is")
_STREET_TYPES = (
    "street",
    "st",
    "avenue",
    "ave",
    "road",
    "rd",
    "lane",
    "ln",
    "drive",
    "boulevard",
    "blvd",
    "square",
)


class Span(NamedTuple):
    """A personal data match, with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int


class _Candidate(NamedTuple):
    """A text range that matches a kind's format. It is not rescanned for that kind, even if it fails validation."""

    start: int
    end: int
    valid: bool


class _UnicodeCharSet:
    """A character set extended with all Unicode letters."""

    def __init__(self, characters: frozenset[str]):
        self._characters = characters

    def __contains__(self, char: str) -> bool:
        return char in self._characters or char.isalpha()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add `spans`, an array of (`kind`, `start`, `end`) structs, sorted in `KINDS` order and then by start.

    Spans of the same kind are leftmost, non-overlapping matches; spans of different kinds may overlap. Empty or null
    text has no spans. Rows are processed independently, so ids and duplicate rows do not affect the result.
    """
    spans = apply_text_udf(
        docs.sparkSession,
        personal_spans,
        "array<struct<kind: string, start: int, end: int>>",
    )
    return docs.withColumn("spans", spans)


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each match in `text` with a tag such as `<EMAIL>`. Overlapping matches share a tag; null stays null."""
    return docs.withColumn(
        "text",
        F.when(
            F.col("text").isNotNull(),
            apply_text_udf(docs.sparkSession, _redact_text, "string"),
        ),
    )


def personal_spans(text: str) -> list[Span]:
    """Return the personal data spans in a single text."""
    lowercased = text.encode().lower().decode()
    consumed_until = dict.fromkeys(KINDS, 0)
    spans = []
    for anchor, kinds in _build_automaton().iter(lowercased):
        for kind in kinds:
            if anchor >= consumed_until[kind] and (
                candidate := _RULES[kind].parse(
                    lowercased, anchor, consumed_until[kind]
                )
            ):
                consumed_until[kind] = candidate.end
                if candidate.valid:
                    spans.append(Span(kind, candidate.start, candidate.end))
    return sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))


def _redact_text(text: str) -> str:
    parts, cursor = [], 0
    for span in sorted(personal_spans(text), key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _skip_chars(text: str, position: int, allowed: Container[str]) -> int:
    while position < len(text) and text[position] in allowed:
        position += 1
    return position


def _scan_groups(
    text: str,
    start: int,
    allowed: Container[str],
    separators: str,
    most: int | None = None,
) -> list[str]:
    """Read up to `most` groups of allowed characters from `start`, delimited by single separator characters."""
    groups = []
    while len(groups) != most and (end := _skip_chars(text, start, allowed)) > start:
        groups.append(text[start:end])
        if end == len(text) or text[end] not in separators:
            break
        start = end + 1
    return groups


def _joined_length(groups: list[str]) -> int:
    return len(" ".join(groups))


def _parse_email_address(
    text: str,
    at_index: int,
    floor: int,
    local_chars: Container[str],
    label_chars: Container[str],
) -> _Candidate | None:
    start = at_index
    while start > floor and text[start - 1] in local_chars:
        start -= 1
    labels = _scan_groups(text, at_index + 1, label_chars, ".")
    return (
        _Candidate(start, at_index + 1 + _joined_length(labels), True)
        if start < at_index and len(labels) > 1
        else None
    )


def _parse_ascii_email(text: str, anchor: int, floor: int) -> _Candidate | None:
    return _parse_email_address(
        text, anchor, floor, _EMAIL_LOCAL_CHARS, _DOMAIN_LABEL_CHARS
    )


def _parse_international_email(text: str, anchor: int, floor: int) -> _Candidate | None:
    """Parse an email address with non-ASCII letters, which `_parse_ascii_email` matches partially at best."""
    candidate = _parse_email_address(
        text,
        anchor,
        floor,
        _UnicodeCharSet(_EMAIL_LOCAL_CHARS),
        _UnicodeCharSet(_DOMAIN_LABEL_CHARS),
    )
    return candidate and candidate._replace(
        valid=not text[candidate.start : candidate.end].isascii()
    )


def _parse_ipv4(text: str, anchor: int, floor: int) -> _Candidate | None:
    if anchor > floor and text[anchor - 1] in _DIGITS:
        return None
    octets = _scan_groups(text, anchor, _DIGITS, ".", most=4)
    if len(octets) < 4:
        return None
    return _Candidate(
        anchor,
        anchor + _joined_length(octets),
        all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets),
    )


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _parse_card(text: str, anchor: int, floor: int) -> _Candidate:
    groups = _scan_groups(text, anchor, _DIGITS, " -")
    digits = "".join(groups)
    return _Candidate(
        anchor,
        anchor + _joined_length(groups),
        13 <= len(digits) <= 19 and _passes_luhn(digits),
    )


def _scan_phone_number(text: str, start: int) -> tuple[int, int]:
    """Return the end offset and digit count of the phone number at `start`."""
    number = text[start : _skip_chars(text, start, _PHONE_CHARS)].rstrip(" ().-")
    return start + len(number), sum(map(str.isdigit, number))


def _parse_phone(text: str, anchor: int, floor: int) -> _Candidate | None:
    if text[anchor + 1 : anchor + 2] not in _DIGITS:
        return None
    end, digit_count = _scan_phone_number(text, anchor + 1)
    return _Candidate(anchor, end, 9 <= digit_count <= 15)


def _parse_url_user_info(text: str, anchor: int, floor: int) -> _Candidate:
    """Parse the username and optional password between a URL's scheme and host."""
    end = _skip_chars(text, anchor + 1, _USER_INFO_CHARS)
    return _Candidate(anchor + 1, end, end > anchor + 1 and text.startswith("@", end))


def _parse_credential(text: str, anchor: int, floor: int) -> _Candidate | None:
    """Parse the value assigned to a name ending in a keyword, e.g. `db_password`. It must have letters and digits."""
    operator_index = _skip_chars(text, anchor + 1, _ASSIGNMENT_PADDING_CHARS)
    if not text.startswith(("=", ":"), operator_index):
        return None
    start = _skip_chars(text, operator_index + 1, _ASSIGNMENT_PADDING_CHARS)
    value = text[start : _skip_chars(text, start, _CREDENTIAL_CHARS)].rstrip(".")
    has_letters_and_digits = any(map(str.isalpha, value)) and any(
        map(str.isdigit, value)
    )
    return _Candidate(
        start, start + len(value), len(value) >= 8 and has_letters_and_digits
    )


def _parse_local_phone(text: str, start: int) -> _Candidate:
    end, digit_count = _scan_phone_number(text, start)
    return _Candidate(start, end, 7 <= digit_count <= 15)


def _parse_ipv6(text: str, start: int) -> _Candidate:
    address = text[start : _skip_chars(text, start, _IPV6_CHARS)].rstrip(".")
    try:
        valid = not ipaddress.IPv6Address(address).is_unspecified
    except ValueError:
        valid = False
    return _Candidate(start, start + len(address), valid)


def _parse_street_address(text: str, start: int) -> _Candidate | None:
    """Parse a house number, a street name of up to four words and a street type."""
    if text[start : start + 1] not in _DIGITS:
        return None
    words = _scan_groups(
        text, start, _UnicodeCharSet(_DOMAIN_LABEL_CHARS | {"'"}), " ", most=6
    )
    word_count = next(
        (
            count
            for count in range(3, len(words) + 1)
            if words[count - 1] in _STREET_TYPES
        ),
        1,
    )
    return _Candidate(start, start + _joined_length(words[:word_count]), word_count > 1)


def _parse_iban(text: str, start: int) -> _Candidate | None:
    """Parse the longest sequence of groups that has a valid IBAN length and passes the mod-97 checksum."""
    groups = _scan_groups(text, start, _ALPHANUMERIC, " ", most=9)
    while groups:
        iban = "".join(groups)
        if 15 <= len(iban) <= 34 and iban[:2].isalpha() and iban[2:4].isdigit():
            if (
                int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
                == 1
            ):
                return _Candidate(start, start + _joined_length(groups), True)
        groups.pop()
    return None


def _parse_account_number(text: str, start: int) -> _Candidate:
    groups = _scan_groups(text, start, _DIGITS, " -")
    return _Candidate(
        start, start + _joined_length(groups), 6 <= len("".join(groups)) <= 20
    )


def _parse_social_security_number(text: str, start: int) -> _Candidate:
    groups = _scan_groups(text, start, _DIGITS, " -", most=3)
    digits = "".join(groups)
    in_valid_range = (
        "000" < digits[:3] < "900"
        and digits[:3] != "666"
        and digits[3:5] != "00"
        and digits[5:] != "0000"
    )
    return _Candidate(
        start,
        start + _joined_length(groups),
        list(map(len, groups)) in ([3, 2, 4], [9]) and in_valid_range,
    )


class _DetectionRule(NamedTuple):
    """The anchors and parser for one kind of personal data.

    `parse` receives the text, the index of the anchor's last character and the minimum allowed start offset.
    """

    anchors: tuple[str, ...]
    parse: Callable[[str, int, int], _Candidate | None]


def _make_keyword_rule(
    keywords: tuple[str, ...], parse_value: Callable[[str, int], _Candidate | None]
) -> _DetectionRule:
    """Build a rule for a value that follows a keyword, as in `account no.: 12345678`."""

    def parse(text: str, anchor: int, floor: int) -> _Candidate | None:
        keyword = max(
            (keyword for keyword in keywords if text.endswith(keyword, 0, anchor + 1)),
            key=len,
        )
        if (
            keyword[0].isalpha()
            and anchor >= len(keyword)
            and text[anchor - len(keyword)].isalnum()
        ):
            return None
        start = _skip_chars(text, anchor + 1, _KEYWORD_SEPARATOR_CHARS)
        for filler in _KEYWORD_FILLERS:
            if (
                text.startswith(filler, start)
                and text[start + len(filler) : start + len(filler) + 1]
                in _KEYWORD_SEPARATOR_CHARS
            ):
                start = _skip_chars(text, start + len(filler), _KEYWORD_SEPARATOR_CHARS)
        return parse_value(text, start)

    return _DetectionRule(keywords, parse)


_RULES = {
    "email": _DetectionRule(("@",), _parse_ascii_email),
    "ip": _DetectionRule(tuple(string.digits), _parse_ipv4),
    "card": _DetectionRule(tuple(string.digits), _parse_card),
    "phone": _DetectionRule(("+",), _parse_phone),
    "intl_email": _DetectionRule(("@",), _parse_international_email),
    "url_account": _DetectionRule(("://",), _parse_url_user_info),
    "credential": _DetectionRule(
        ("password", "passwd", "secret", "token", "api key", "api_key", "apikey"),
        _parse_credential,
    ),
    "local_phone": _make_keyword_rule(
        ("tel", "telephone", "phone", "mobile", "fax"), _parse_local_phone
    ),
    "ipv6": _make_keyword_rule(("://[", "ip", "ipv6", "inet6"), _parse_ipv6),
    "street": _make_keyword_rule(
        ("address", "lives at", "ship to"), _parse_street_address
    ),
    "iban": _make_keyword_rule(("iban",), _parse_iban),
    "account": _make_keyword_rule(
        ("account", "acct", "konto", "compte", "cuenta"), _parse_account_number
    ),
    "ssn": _make_keyword_rule(
        ("ssn", "social security"), _parse_social_security_number
    ),
}
KINDS = tuple(_RULES)


@cache
def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchor in {anchor for rule in _RULES.values() for anchor in rule.anchors}:
        automaton.add_word(
            anchor,
            tuple(kind for kind, rule in _RULES.items() if anchor in rule.anchors),
        )
    automaton.make_automaton()
    return automaton
