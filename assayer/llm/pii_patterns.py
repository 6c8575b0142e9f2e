"""Rule-based PII detection using regex patterns and validators."""

import re
from collections.abc import Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled text span, with offsets in code points and an exclusive end."""

    kind: str
    start: int
    end: int


def luhn_checksum(digits: str) -> int:
    """Return the Luhn checksum, which is a multiple of 10 for a valid card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2])) + sum(doubled)


def _digits(found: str) -> str:
    return re.sub("[^0-9]", "", found)


def _is_valid_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_valid_card(found: str) -> bool:
    digits = _digits(found)
    return 14 <= len(digits) <= 19 and luhn_checksum(digits) % 10 == 0


# Maps each kind to (required character, regex, validator). The email and IP patterns also consume
# incomplete matches, which the regex engine would otherwise rescan from every character.
_PATTERNS_BY_KIND = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)++)?"),
        lambda found: "@" in found,
    ),
    "ip": (".", re.compile(r"[0-9]+((\.[0-9]+){3})?"), _is_valid_ip),
    "card": ("", re.compile(r"[0-9]([ -]?[0-9])++"), _is_valid_card),
    "phone": (
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda found: 10 <= len(_digits(found)) <= 15,
    ),
}
PATTERN_KINDS = tuple(_PATTERNS_BY_KIND)


def find_pattern_spans(text: str) -> Iterator[Span]:
    """For each kind, yield the leftmost non-overlapping matches, skipping any that fail validation."""
    for kind, (required_char, pattern, is_valid) in _PATTERNS_BY_KIND.items():
        if required_char in text:
            matches = pattern.finditer(text)
            yield from (
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            )
