"""Feature extraction for the PII classifier, based on a candidate span's format and surrounding context."""

from __future__ import annotations

import ipaddress
import re

from tillflow.llm.pii.patterns import (
    CANDIDATE_KINDS,
    Span,
    extract_digits,
    iban_remainder,
    is_card,
)

# Cue words that typically precede each kind of PII, in English, German, French and Spanish.
CUES = {
    "spelled_email": "email mail contact write kontakt courriel correo".split(),
    "local_phone": "phone tel telephone call mobile cell fax telefon handy téléphone portable teléfono móvil".split(),
    "national_id": "ssn security passport taxpayer ausweis passeport pasaporte".split(),
    "account": "account iban card visa mastercard konto karte compte carte cuenta tarjeta".split(),
    "ipv6": "ip host client address adresse dirección".split(),
    "birth_date": "born birth birthday dob geboren geburtsdatum naissance nacimiento".split(),
    "secret": "token key secret password passwd pwd bearer apikey passwort contraseña".split(),
}
# Cue words that typically precede non-PII numbers and codes.
NON_PII_CUES = """
    order invoice isbn sku version build commit checksum sha total price population ticket page published
    updated time ratio serial size mode color bestellung rechnung commande facture pedido factura
""".split()
# API key prefixes of some widely used services.
KEY_PREFIXES = ("AKIA", "AIza", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-")

_CONTEXT_LENGTH = 48
_NO_CUE_DISTANCE = 99
_LETTERS = re.compile(r"[^\W\d_]+")
_ALNUM_GROUP = re.compile(r"[^\W_]+")


def features(text: str, span: Span) -> list[float]:
    """Return the fixed-length feature vector for a candidate span."""
    value = text[span.start : span.end]
    left_context = text[max(span.start - _CONTEXT_LENGTH, 0) : span.start]
    right_context = text[span.end : span.end + 2]
    group_lengths = [len(group) for group in _ALNUM_GROUP.findall(value)] or [0]
    preceding_words = _LETTERS.findall(left_context.lower())[::-1]
    return [
        *[span.kind == kind for kind in CANDIDATE_KINDS],
        len(value),
        len(extract_digits(value)),
        sum(map(str.isalpha, value)) / len(value),
        sum(map(str.isupper, value)) / len(value),
        len(set(value)),
        len(group_lengths),
        group_lengths[0],
        group_lengths[len(group_lengths) // 2],
        group_lengths[-1],
        *[value.count(separator) for separator in " -./"],
        "(" in value or "[" in value,
        value.startswith("0"),
        _passes_validation(span.kind, value),
        left_context.rstrip("\"' ").endswith((":", "=")),
        bool(
            re.search(r"[0-9][ .:/-]\Z", left_context)
            or re.match(r"[ .:/-][0-9]", right_context)
        ),
        _cue_distance(preceding_words, CUES[span.kind]),
        _cue_distance(preceding_words, NON_PII_CUES),
    ]


def _cue_distance(words: list[str], cues: list[str]) -> int:
    return next(
        (distance for distance, word in enumerate(words) if word in cues),
        _NO_CUE_DISTANCE,
    )


def _passes_validation(kind: str, value: str) -> bool:
    """Return whether the value passes a checksum or format check that is unlikely to succeed by chance."""
    if kind == "account":
        return iban_remainder(value) == 1 if value[0].isalpha() else is_card(value)
    if kind == "ipv6":
        try:
            ipaddress.IPv6Address(value)
        except ValueError:
            return False
        return True
    if kind == "spelled_email":
        return bool(re.search(r"[\[(]at[\])]|\bdot\b", value))
    return kind == "secret" and value.startswith(KEY_PREFIXES)
