"""Rule-based PII detection with regex patterns and validators."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = digits[-2::-2].translate(str.maketrans("0123456789", "0246813579"))
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the IBAN's mod-97 remainder, which is 1 if its check digits are valid."""
    compact = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def has_octets(address: str) -> bool:
    parts = (part.lstrip("0") for part in address.split("."))
    return all((len(part), part) <= (3, "255") for part in parts)


def _is_card_number(number: str) -> bool:
    digits = extract_digits(number)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


# Pattern and validator per kind. To stay linear on long runs, the email pattern also consumes runs
# without a domain, which its validator rejects, and the IP pattern never starts mid-number.
_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        lambda text: "@" in text,
    ),
    "ip": (r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}", has_octets),
    "card": (r"[0-9](?:[ -]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
PATTERN_KINDS = tuple(_PATTERNS)


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping matches, skipping those that fail validation."""
    for kind, (pattern, validate) in _PATTERNS.items():
        for match in re.finditer(pattern, text):
            if validate(match[0]):
                yield Span(kind, *match.span())
