"""Regex patterns for rule-based PII detection and high-recall candidate generation.

Every pattern runs in time linear in the text length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A code point range ``[start, end)``, with ``score`` as the probability that it is PII of the given ``kind``."""

    kind: str
    start: int
    end: int
    score: float = 1.0


CERTAIN_KINDS = ("email", "ip", "card", "phone")

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_ANCHORED_EMAIL = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = r"(?: ?[\[(]at[\])] ?| at | @ )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
# A candidate is the capture group if there is one, else the whole match. The model resolves overlapping candidates.
_CANDIDATE_PATTERNS = [
    (
        "spelled_email",
        re.compile(
            rf"(?<![\w.+-])[\w.+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}\w{{2,63}}+){{1,4}}"
        ),
    ),
    (
        "local_phone",
        re.compile(
            r"(?<![\w+])(?:\([0-9]{2,5}\)|[0-9]{2})(?:[ ./-]?[0-9]){5,10}(?!\w)"
        ),
    ),
    ("national_id", re.compile(r"(?<!\w)[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?!\w)")),
    ("account", re.compile(r"(?<!\w)[0-9](?:[ .-]?[0-9]){7,18}(?!\w)")),
    (
        "account",
        re.compile(
            r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)"
        ),
    ),
    (
        "ipv6",
        re.compile(r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"),
    ),
    (
        "birth_date",
        re.compile(r"(?<!\w)[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{2,4}(?!\w)"),
    ),
    (
        "secret",
        re.compile(r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+={0,2}"),
    ),
    ("secret", re.compile(r"""[:=] ?["']?([^\s"',;]{6,}+)""")),
]
CANDIDATE_KINDS = tuple(dict.fromkeys(kind for kind, _ in _CANDIDATE_PATTERNS))

# Prefiltering by line is safe: no pattern matches across lines, and every match contains one of these substrings.
_PREFILTER = re.compile(r"[0-9@:=\[(]| at |dot ")


def find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each line that passes the prefilter."""
    end = 0
    while match := _PREFILTER.search(text, end):
        end = text.find("\n", match.end()) + 1 or len(text)
        yield text.rfind("\n", 0, match.start()) + 1, end


def find_rule_based_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches per kind. Matches that fail validation are dropped, not retried."""
    position = start
    while match := _EMAIL.match(text, position, end) or _ANCHORED_EMAIL.search(
        text, position, end
    ):
        position = match.end()
        yield Span("email", *match.span())
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text, start, end)
            if is_valid(match[0])
        )


def find_candidate_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield every span that loosely matches the format of one of ``CANDIDATE_KINDS``."""
    for kind, pattern in _CANDIDATE_PATTERNS:
        yield from (
            Span(kind, *match.span(pattern.groups))
            for match in pattern.finditer(text, start, end)
        )


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in ``value``."""
    return re.sub("[^0-9]+", "", value)


def is_card(value: str) -> bool:
    """Return whether ``value`` contains 13 to 19 digits that pass the Luhn check."""
    digits = extract_digits(value)
    weighted = (
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and sum(weighted) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if the IBAN is valid."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _is_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15
