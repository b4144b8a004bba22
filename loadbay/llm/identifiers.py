"""Detect PII in text: email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

_EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_EMAIL_AT_POSITION = re.compile(_EMAIL)
# Match only at the start of a run of local-part characters, so searching long runs stays linear.
_EMAIL_AT_BOUNDARY = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
# Match the issuer's first digit at a word boundary. A lookahead captures the remaining digits,
# either contiguous or in groups of four, without consuming them.
_STANDARD_CARD = re.compile(
    r"[2-6](?<!\w.)(?=([0-9]{12,18}|[0-9]{3}(?:[ -][0-9]{4}){3})\b)"
)
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A half-open range ``[start, end)`` of code point offsets in a text."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return the leftmost matches of each kind that pass validation, ordered by kind and start."""
    return [
        Span(kind, *match.span())
        for kind, (find_matches, is_valid) in _DETECTORS.items()
        for match in find_matches(text)
        if is_valid(match[0])
    ]


def find_adjacent_identifiers(text: str, found: list[Span]) -> list[Span]:
    """Return identifiers missing from ``found`` because they are adjacent to other digits.

    A phone number followed by a card number matches as one run of digits, too long for either.
    To handle this, cards are also matched as complete digit groups, and all detectors are rerun
    after known matches are masked.
    """
    additional_spans: list[Span] = []
    text = _mask_spans(text, found)
    new_spans = _find_standard_cards(text) or (find_identifiers(text) if found else [])
    while new_spans:
        additional_spans += [span._replace(kind="identifier") for span in new_spans]
        text = _mask_spans(text, new_spans)
        new_spans = find_identifiers(text)
    return sorted(additional_spans)


def _find_standard_cards(text: str) -> list[Span]:
    spans = (
        Span("card", match.start(), match.end(1))
        for match in _STANDARD_CARD.finditer(text)
    )
    return [span for span in spans if _is_card(text[span.start : span.end])]


def _mask_spans(text: str, spans: list[Span]) -> str:
    characters = list(text) if spans else [text]
    for _, start, end in spans:
        characters[start:end] = "\0" * (end - start)
    return "".join(characters)


def _find_emails(text: str) -> Iterator[re.Match]:
    pos = 0
    while text.find("@", pos) >= 0:
        if not (
            match := _EMAIL_AT_POSITION.match(text, pos)
            or _EMAIL_AT_BOUNDARY.search(text, pos)
        ):
            return
        pos = match.end()
        yield match


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = [int(digit) for digit in reversed(found) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= sum(map(str.isdigit, found)) <= 15


_DETECTORS: dict[
    str, tuple[Callable[[str], Iterator[re.Match]], Callable[[str], bool]]
] = {
    "email": (_find_emails, bool),
    "ip": (_IP.finditer, _is_ip),
    "card": (_CARD.finditer, _is_card),
    "phone": (_PHONE.finditer, _is_phone),
}
IDENTIFIER_KINDS = tuple(_DETECTORS)
