"""Regex-based detection of personally identifiable information (PII)."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc


class Span(NamedTuple):
    """A labelled half-open range ``[start, end)`` of zero-based code point offsets."""

    kind: str
    start: int
    end: int


# To avoid rescanning long character runs, these patterns consume the whole run and leave the capture group
# unset if the suffix is missing. This finds the same matches as the naive pattern, in linear time.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
# One required fragment per PII kind: email address, IP address, card number and phone number, in that order.
_PREFILTER_PATTERN = (
    r"@[A-Za-z0-9-]+\.|[0-9](\.[0-9]+){3}|[0-9]([ -]?[0-9]){13}|\+[0-9]"
)

PATTERN_KINDS = ("email", "ip", "card", "phone")


def may_have_spans(texts: pa.Array) -> list[bool]:
    """Return whether each text could contain a match, as a cheap prefilter for ``find_pattern_spans``."""
    return pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield spans for email addresses, IPv4 addresses, card numbers and international phone numbers.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is discarded entirely.
    """
    if "@" in text:
        yield from (
            Span("email", *match.span()) for match in _EMAIL.finditer(text) if match[1]
        )
    if not _DIGIT.search(text):
        return
    for match in _IP.finditer(text):
        if match[1] and all(map(_is_valid_octet, match[0].split("."))):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text):
        if 14 <= len(digits := _DIGIT.findall(match[0])) <= 19 and _passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text):
        if 10 <= len(_DIGIT.findall(match[0])) <= 15:
            yield Span("phone", *match.span())


def _is_valid_octet(digits: str) -> bool:
    return len(digits.lstrip("0")) <= 3 and int(digits[-3:]) <= 255


def _passes_luhn(digits: list[str]) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
