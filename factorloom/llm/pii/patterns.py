"""Regex matching and validation of PII in strict formats. All searches run in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
_NUMERIC_PATTERNS = {
    # The lookbehind avoids retrying the match at every position in a long run of digits.
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}


class Span(NamedTuple):
    """A PII span, with offsets in code points and an exclusive end."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Return the valid spans from ``find_pattern_matches``. Invalid matches are not retried with a shorter span."""
    return [
        span
        for span in find_pattern_matches(text)
        if is_valid(span.kind, text[span.start : span.end])
    ]


def find_pattern_matches(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind. Matches of different kinds may overlap."""
    cursor = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        if start < domain.start():
            yield Span("email", start, domain.end())
        cursor = domain.end() if start < domain.start() else domain.start()
    if _DIGIT.search(text):
        for kind, pattern in _NUMERIC_PATTERNS.items():
            yield from (Span(kind, *match.span()) for match in pattern.finditer(text))


def is_valid(kind: str, value: str) -> bool:
    """Validate a match: octet range for IPs, length and Luhn checksum for cards, and length for phone numbers."""
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    digits = extract_digits(value)
    if kind == "card":
        return 12 <= len(digits) <= 19 and _luhn_sum(digits) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def extract_digits(value: str) -> list[str]:
    """Return the ASCII digits in ``value``."""
    return _DIGIT.findall(value)


def _luhn_sum(digits: list[str]) -> int:
    return sum(
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
