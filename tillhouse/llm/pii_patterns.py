"""Regex detection of fixed-format PII: email addresses, IP addresses, card numbers and phone numbers."""

from typing import NamedTuple

import regex

PATTERN_KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int


# A match that fails at the start of a run also fails inside it. (*SKIP) avoids those retries, keeping search linear.
_EMAIL = regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}")
_CARD = regex.compile(r"[0-9](?:[ -]?[0-9]++)++")
_PHONE = regex.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = regex.compile("[0-9]")


def pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches that pass validation, sorted by start and then kind."""
    detectors = [("email", _EMAIL, bool)] if "@" in text else []
    if _DIGIT.search(text):
        detectors += [
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ]
    spans = [
        Span(kind, *m.span())
        for kind, pattern, is_valid in detectors
        for m in pattern.finditer(text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span.start)


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    """Check that the match has 12 to 19 digits and a valid Luhn checksum."""
    digits = found.replace(" ", "").replace("-", "")
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        12 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
    )


def _is_phone(found: str) -> bool:
    return 9 <= sum(map(str.isdigit, found)) <= 15
