"""Rule-based PII detection using regular expressions and validation checks."""

import re
from collections.abc import Iterator
from typing import NamedTuple

# Kinds with a regex pattern come first in KINDS.
PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "id", "secret", "name", "address")

_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehinds do not change the results. They avoid retrying at every character of a long run.
_EMAIL_AT_BOUNDARY_PATTERN = re.compile(
    rf"(?<![A-Za-z0-9._%+-]){_EMAIL_PATTERN.pattern}"
)
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A PII span of a given kind, covering code points [`start`, `end`)."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Find the leftmost non-overlapping matches of each kind and drop those that fail validation.

    Spans of different kinds may overlap.
    """
    matches = {
        "email": _find_emails(text) if "@" in text else (),
        "ip": (
            match
            for match in _IP_PATTERN.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        "card": (
            match
            for match in _CARD_PATTERN.finditer(text)
            if _is_valid_card_number(_extract_digits(match))
        ),
        "phone": (
            match
            for match in _PHONE_PATTERN.finditer(text)
            if 8 <= len(_extract_digits(match)) <= 15
        ),
    }
    return [
        Span(kind, *match.span()) for kind in PATTERN_KINDS for match in matches[kind]
    ]


def luhn_sum(digits: str) -> int:
    """Compute the Luhn sum, which is a multiple of ten for a valid number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2])) + sum(doubled)


def _find_emails(text: str) -> Iterator[re.Match]:
    position = 0
    while match := _EMAIL_PATTERN.match(
        text, position
    ) or _EMAIL_AT_BOUNDARY_PATTERN.search(text, position):
        yield match
        position = match.end()


def _extract_digits(match: re.Match) -> str:
    return _NON_DIGIT_PATTERN.sub("", match[0])


def _is_octet(digits: str) -> bool:
    return not digits[:-3].strip("0") and int(digits[-3:]) <= 255


def _is_valid_card_number(digits: str) -> bool:
    return 16 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
