"""Patterns for detecting direct identifiers (PII) in UTF-8 text. Each runs in linear time."""

import re
import string
from collections.abc import Iterator

_DIGITS = string.digits.encode()
_NOT_DIGITS = bytes(set(range(256)) - set(_DIGITS))
_LOCAL_PART_CHARACTERS = (string.ascii_letters + string.digits + "._%+-").encode()
_DOMAIN = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Also consume numbers that do not start an IP address, so the regex does not retry from each digit.
_NUMBER_OR_IP = re.compile(rb"[0-9][0-9]*+((?:\.[0-9]++){3})?")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int]


def _find_emails(text: bytes) -> Iterator[Span]:
    """Match the domain first and scan backwards, since almost any word could start a local part."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield start, domain.end()


def _find_ip_addresses(text: bytes) -> Iterator[Span]:
    for match in _NUMBER_OR_IP.finditer(text):
        octets = (octet.lstrip(b"0") for octet in match[0].split(b"."))
        if match[1] and all((len(octet), octet) <= (3, b"255") for octet in octets):
            yield match.span()


def _passes_luhn(digits: bytes) -> bool:
    values = [digit - _DIGITS[0] for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def _find_card_numbers(text: bytes) -> Iterator[Span]:
    for match in _CARD.finditer(text):
        digits = match[0].translate(None, _NOT_DIGITS)
        if 12 <= len(digits) <= 19 and _passes_luhn(digits):
            yield match.span()


def _find_phone_numbers(text: bytes) -> Iterator[Span]:
    for match in _PHONE.finditer(text):
        if 9 <= len(match[0].translate(None, _NOT_DIGITS)) <= 15:
            yield match.span()


_FINDERS = {
    "email": _find_emails,
    "ip": _find_ip_addresses,
    "card": _find_card_numbers,
    "phone": _find_phone_numbers,
}
IDENTIFIER_KINDS = tuple(_FINDERS)


def find_identifiers(text: bytes) -> list[tuple[str, int, int]]:
    """Return the kind and byte span of each identifier. Spans of different kinds may overlap.

    Within a kind, matches are found left to right and do not overlap. A match that fails validation
    (octet range, Luhn checksum or digit count) is discarded entirely.
    """
    kinds = IDENTIFIER_KINDS if any(digit in text for digit in _DIGITS) else ["email"]
    return [(kind, *span) for kind in kinds for span in _FINDERS[kind](text)]


def canonicalise_identifier(kind: str, raw_value: bytes) -> bytes:
    """Return the canonical form: digits only for card and phone numbers, otherwise lowercase."""
    return (
        raw_value.translate(None, _NOT_DIGITS)
        if kind in ("card", "phone")
        else raw_value.lower()
    )
