"""Find candidate PII spans and extract their format and context features.

Every pattern runs in linear time in the text length, regardless of the input.
"""

from __future__ import annotations

import ipaddress
import itertools
import re
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 32
MAX_DIGIT_GROUPS = 6

# Context keywords that indicate each PII kind, and keywords that indicate non-PII values.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "write to", "contact", "courriel", "correo"),
    "ip": ("ip", "host", "client", "server", "address", "login from"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
}
NON_PII_KEYWORDS = tuple(
    "order invoice version isbn serial total id section see ref".split()
)

_KEYWORD_PATTERNS = {
    kind: re.compile(rf"\b(?:{'|'.join(keywords)})\b", re.IGNORECASE)
    for kind, keywords in {**CONTEXT_KEYWORDS, "other": NON_PII_KEYWORDS}.items()
}
# Consume the whole local part even if no domain follows: no later start within it could match.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
_ANY_AT = re.compile(r"@|[\[({ ](?:at|AT)[\])} ]")
_LOOSE_EMAIL = re.compile(
    rf"(?<![\w.%+-])(?=([\w.%+-]{{1,64}}+(?: dot \w{{1,64}}+)?{_AT}"
    rf"[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,5}}))",
    re.IGNORECASE,
)
_LOOSE_IP = re.compile(
    r"(?<![\w:])(?:[0-9]{1,3}(?:(?:\.|\[\.\]|\(\.\))[0-9]{1,3}){3}"
    r"|[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4})(?!\w)"
)
_DIGITS = re.compile(r"[0-9]+")
_GROUP = re.compile(r"\([0-9]++\)|\+?[0-9]++")
_NUMBERS = re.compile(rf"(?:{_GROUP.pattern})(?:[ ./-]?(?:\([0-9]++\)|[0-9]++))*+")
_DIGIT_BEFORE = re.compile(r"[0-9][ ()./-]{0,2}$")
_DIGIT_AFTER = re.compile(r"[ ()./-]{0,2}[0-9]")


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def strict_spans(text: str) -> list[Span]:
    """Return spans in an unambiguous PII format, leftmost and non-overlapping within each kind."""
    spans = []
    if "@" in text:
        spans += [
            Span("email", *match.span()) for match in _EMAIL.finditer(text) if match[1]
        ]
    if _DIGITS.search(text):
        rules = (
            ("ip", _IP, _are_octets),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        )
        for kind, pattern, is_valid in rules:
            matches = pattern.finditer(text)
            spans += [
                Span(kind, *m.span())
                for m in matches
                if is_valid(_DIGITS.findall(m[0]))
            ]
    return spans


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield spans that match loose PII patterns. They may overlap, and most are false positives."""
    if _ANY_AT.search(text):
        yield from (
            Span("email", *match.span(1)) for match in _LOOSE_EMAIL.finditer(text)
        )
    if not _DIGITS.search(text):
        return
    yield from (Span("ip", *match.span()) for match in _LOOSE_IP.finditer(text))
    for number_match in _NUMBERS.finditer(text):
        groups = list(_GROUP.finditer(text, *number_match.span()))
        for i, first in enumerate(groups):
            window = groups[i : i + MAX_DIGIT_GROUPS]
            digit_counts = itertools.accumulate(
                len(group[0].strip("+()")) for group in window
            )
            for last, num_digits in zip(window, digit_counts):
                if 7 <= num_digits <= 15:
                    yield Span("phone", first.start(), last.end())
                if 13 <= num_digits <= 19:
                    yield Span("card", first.start(), last.end())


def extract_span_features(text: str, span: Span) -> list[float]:
    """Return features for a span's format, adjacent text and distance to preceding keywords."""
    value = text[span.start : span.end].lower()
    before = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + CONTEXT_CHARS]
    groups = _DIGITS.findall(value) or [""]
    digits = "".join(groups)
    sizes = [len(group) for group in groups]
    suffix = re.split(r"\W", value)[-1]
    return [
        *(span.kind == kind for kind in PII_KINDS),
        *(
            len(value),
            len(digits),
            len(groups),
            sizes[0],
            sizes[-1],
            min(sizes),
            max(sizes),
        ),
        *(value.count(separator) for separator in (*" .-/:(+@[", " at ", "dot")),
        int(digits[:1] or -1),
        passes_luhn(digits),
        _is_ip_address(value),
        len(suffix) * suffix.isalpha(),
        before[-1:].isalnum(),
        after[:1].isalnum(),
        after[:1] in ("/", "@"),
        before.lower().endswith(" dot "),
        bool(_DIGIT_BEFORE.search(before)),
        bool(_DIGIT_AFTER.match(after)),
        _keyword_distance(before, span.kind),
        _keyword_distance(before, "other"),
    ]


def passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def _are_octets(groups: list[str]) -> bool:
    return all(
        len(group.lstrip("0")) <= 3 and int(group[-3:]) <= 255 for group in groups
    )


def _is_card(groups: list[str]) -> bool:
    return 13 <= sum(map(len, groups)) <= 19 and passes_luhn("".join(groups))


def _is_phone(groups: list[str]) -> bool:
    return 9 <= sum(map(len, groups)) <= 15


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(re.sub(r"[\[\]()]", "", value))
    except ValueError:
        return False
    return True


def _keyword_distance(before: str, kind: str) -> int:
    distances = (
        len(before) - match.end() for match in _KEYWORD_PATTERNS[kind].finditer(before)
    )
    return min(distances, default=CONTEXT_CHARS)
