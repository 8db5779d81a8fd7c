"""Regex-based PII detection: email addresses, IPv4 addresses, card numbers and international phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
# Each digit's contribution to the Luhn checksum when it is in a doubled position.
LUHN_DOUBLES = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

# Each pattern scans a long non-matching run only once, instead of retrying from every character in it.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){13,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII match: its code point offsets (end exclusive) and its kind."""

    start: int
    end: int
    kind: str


def pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost matches that pass validation, sorted by start. Different kinds may overlap."""
    return sorted(_find_validated_matches(text), key=lambda span: span.start)


def _find_validated_matches(text: str) -> Iterator[Span]:
    for match in _EMAIL.finditer(text) if "@" in text else ():
        if match[1]:
            yield Span(*match.span(), "email")
    for match in _IP.finditer(text):
        if match[1] and all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")
        ):
            yield Span(*match.span(), "ip")
    for match in _CARD.finditer(text):
        if len(_extract_digits(match[0])) <= 19 and passes_luhn(match[0]):
            yield Span(*match.span(), "card")
    for match in _PHONE.finditer(text):
        if 10 <= len(_extract_digits(match[0])) <= 15:
            yield Span(*match.span(), "phone")


def passes_luhn(number: str) -> bool:
    """Return whether the digits in `number` pass the Luhn checksum used for card numbers."""
    digits = [int(digit) for digit in _extract_digits(number)]
    return (
        sum(digits[::-2]) + sum(LUHN_DOUBLES[digit] for digit in digits[-2::-2])
    ) % 10 == 0


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)
