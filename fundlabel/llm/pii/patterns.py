"""Regex detection of fixed-format PII. Each kind is matched independently, leftmost first, and then validated."""

import re
from collections.abc import Iterator

PII_KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "person",
    "address",
    "national_id",
    "iban",
    "secret",
)
"""PII kinds in span sort order. Only the first four have a regex pattern."""

Span = tuple[str, int, int]

# Lookbehinds and possessive quantifiers keep matching linear on long runs; they do not change what matches.
_LOCAL_PART_CHAR = r"[A-Za-z0-9._%+-]"
_EMAIL_PATTERN = re.compile(
    rf"{_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_EMAIL_AT_BOUNDARY_PATTERN = re.compile(
    rf"(?<!{_LOCAL_PART_CHAR}){_EMAIL_PATTERN.pattern}"
)
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")


def find_patterns(text: str) -> list[Span]:
    """Return (kind, start, end) spans in code points, sorted by kind and start. Invalid matches are not retried."""
    matches_by_kind = {
        "email": _find_emails(text) if "@" in text else [],
        "ip": (
            match
            for match in _IP_PATTERN.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        "card": (
            match
            for match in _CARD_PATTERN.finditer(text)
            if _is_card(extract_digits(match[0]))
        ),
        "phone": (
            match
            for match in _PHONE_PATTERN.finditer(text)
            if 8 <= len(extract_digits(match[0])) <= 15
        ),
    }
    return [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]


def extract_digits(text: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", text)


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield email matches. One may start inside a run of local-part characters only where the previous match ended."""
    position = 0
    while match := _EMAIL_PATTERN.match(
        text, position
    ) or _EMAIL_AT_BOUNDARY_PATTERN.search(text, position):
        yield match
        position = match.end()


def _is_octet(digits: str) -> bool:
    return not digits[:-3].strip("0") and int(digits[-3:]) <= 255


def _is_card(digits: str) -> bool:
    return 16 <= len(digits) <= 19 and passes_luhn(digits)
