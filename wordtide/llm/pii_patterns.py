"""Regex patterns and validators for structured PII: email and IP addresses, card and phone numbers."""

import re

PATTERN_KINDS = ("email", "ip", "card", "phone")

# The second alternative in _EMAIL and the lookbehind in _IP skip non-matching runs, so long runs take linear time.
_EMAIL = re.compile(
    r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
)
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Every valid match contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for the leftmost matches that pass validation, ordered by kind, then start.

    Matches of the same kind never overlap, and substrings of a rejected match are not retried.
    """
    emails = (
        match for match in _EMAIL.finditer(text if "@" in text else "") if match[1]
    )
    ips = (
        match
        for match in _IP.finditer(text)
        if all(map(_is_octet, match[0].split(".")))
    )
    cards = (match for match in _CARD.finditer(text) if _is_card(_digits(match[0])))
    phones = (
        match for match in _PHONE.finditer(text) if 8 <= len(_digits(match[0])) <= 15
    )
    matches_by_kind = zip(PATTERN_KINDS, (emails, ips, cards, phones))
    return [
        (kind, *match.span()) for kind, matches in matches_by_kind for match in matches
    ]


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_octet(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def _is_card(digits: str) -> bool:
    """Return whether the number has 16 to 19 digits and passes the Luhn check."""
    terms = (
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(digits))
    )
    return 16 <= len(digits) <= 19 and sum(terms) % 10 == 0
