"""Detect direct identifiers (PII) in text: email addresses, IPv4 addresses, card numbers, phone numbers and listed names.

Every pattern runs in linear time, even on long runs of letters or digits.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple


class Span(NamedTuple):
    """A text span with code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int


class Detector(NamedTuple):
    """A regex detector that runs only on texts matching the ``cue`` prefilter.

    Each leftmost match of ``pattern`` is validated once. ``identify`` returns its canonical form, which is used to
    count mentions, or None if the match is invalid.
    """

    kind: str
    cue: re.Pattern[str]
    pattern: re.Pattern[str]
    identify: Callable[[str], str | None]


def _normalize_email(found: str) -> str | None:
    return found.lower() if "@" in found else None


def _normalize_ip(found: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _normalize_card_number(found: str) -> str | None:
    digits = re.sub("[^0-9]", "", found)
    if not 16 <= len(digits) <= 19:
        return None
    luhn_sum = sum(
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return digits if luhn_sum % 10 == 0 else None


def _normalize_phone(found: str) -> str | None:
    digits = re.sub("[^0-9]", "", found)
    return digits if 8 <= len(digits) <= 15 else None


DIGIT_PATTERN = re.compile("[0-9]")
DETECTORS = (
    # The domain is optional so that a run without one is consumed in one match instead of retried at every character.
    Detector(
        "email",
        re.compile("@"),
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        _normalize_email,
    ),
    Detector(
        "ip",
        re.compile(r"\.[0-9]"),
        re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _normalize_ip,
    ),
    Detector(
        "card",
        DIGIT_PATTERN,
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        _normalize_card_number,
    ),
    Detector(
        "phone",
        re.compile(r"\+"),
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        _normalize_phone,
    ),
)


def build_name_detector(names: Collection[str]) -> Detector:
    """Build a case-insensitive detector that matches the given names or phrases as whole words."""
    alternation = "|".join(
        map(re.escape, sorted(names, key=lambda name: (-len(name), name)))
    )
    pattern = re.compile(rf"(?<!\w)(?:{alternation})(?!\w)", re.IGNORECASE)
    return Detector("name", pattern, pattern, str.lower)


def find_identifiers(
    text: str, detectors: Sequence[Detector] = DETECTORS
) -> dict[Span, str]:
    """Map each detected span to its entity key, ordered by kind, then start. Spans of different kinds may overlap."""
    return {
        Span(kind, *match.span()): f"{kind}:{value}"
        for kind, prefilter, pattern, normalize in detectors
        if prefilter.search(text)
        for match in pattern.finditer(text)
        if (value := normalize(match[0]))
    }
