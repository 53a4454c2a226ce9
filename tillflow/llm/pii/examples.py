"""Synthetic labelled training data, for use when no hand-labelled data exists. All values are random.

Each text contains either PII or a non-PII hard negative. PII in a distinctive format may appear without a cue
word, while PII in an ambiguous format always follows one. Negatives follow a non-PII cue or a random word.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator

from tillflow.llm.pii.features import CUES, NON_PII_CUES, KEY_PREFIXES
from tillflow.llm.pii.patterns import CANDIDATE_KINDS, Span, iban_remainder

LabelledText = tuple[str, list[Span]]

# In the templates below, each placeholder expands to a random character from its alphabet, and ~ to a random word.
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "&": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}
_DATES = ["19##-0%-1#", "1#.0%.19##", "0%/2#/19##", "%/%/##", "20##-1#-0%"]
_DISTINCTIVE_FORMATS = {
    "spelled_email": [
        "~ [at] ~ [dot] com",
        "~.~(at)~.org",
        "~ at ~ dot net",
        "~##[at]~[dot]de",
        "~ (at) ~ (dot) fr",
    ],
    "local_phone": [
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "0% ## ## ## ##",
        "(0%#) #### ####",
    ],
    "national_id": ["%##-##-####"],
    "account": [
        "^^00 #### #### #### #### ##",
        "^^00^^^^##############",
        "^^00 #### #### #### #### ####",
    ],
    "ipv6": [
        "2&&&:&&&&:&&&&:&&&&:&&&&:&&&:&&&&:&&&&",
        "2&&&:&&&::&&&&:&",
        "fe80::&&&&:&&&&:&&&&:&&&&",
        "2&&&:&&&::&",
    ],
    "birth_date": [],
    "secret": [
        prefix + placeholder * length
        for prefix in KEY_PREFIXES
        for placeholder, length in (("*#", 9), ("^#", 8), ("*", 36))
    ],
}
_AMBIGUOUS_FORMATS = {
    "spelled_email": ["~ at ~.com"],
    "local_phone": [
        "%#########",
        "%## %## ####",
        "%##-####",
        "0%# #######",
        "%## ### ###",
    ],
    "national_id": ["%########", "%## ## ####"],
    "account": [
        "%#########",
        "%###############",
        "%### #### #### ####",
        "%###-####-####-####",
    ],
    "ipv6": [],
    "birth_date": _DATES,
    "secret": [
        "&" * 32,
        "&" * 40,
        "&" * 64,
        "*#" * 12,
        "*" * 44,
        "~##!",
        "^~_%###",
        "~~#",
    ],
}
_NON_PII_FORMATS = [
    *[
        "1#:%#:##",
        "%.##.####",
        "%#.###.###",
        "19##-20##",
        "978-#-###-#####-#",
        "%# %# %# %# %#",
        "%##.######",
    ],
    *[
        "^^##############",
        "~~",
        "https://~.org/~/%###",
        "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&",
        "~_~_~_v%",
    ],
]
_CUE_SEPARATORS = [
    " ",
    " ",
    ": ",
    ": ",
    " is ",
    " number ",
    " no. ",
    " me on ",
    "=",
    " = ",
    ' = "',
    ': "',
]


def generate_synthetic_examples(count: int, seed: int = 0) -> Iterator[LabelledText]:
    """Yield ``count`` texts with their PII spans. About half contain no PII."""
    rng = random.Random(seed)
    for _ in range(count):
        kind = rng.choice(CANDIDATE_KINDS)
        distinctive, ambiguous = _DISTINCTIVE_FORMATS[kind], _AMBIGUOUS_FORMATS[kind]
        is_pii = rng.random() < 0.5
        if is_pii:
            formats = rng.choice([group for group in (distinctive, ambiguous) if group])
            cues = (
                CUES[kind]
                if formats is ambiguous or rng.random() < 0.4
                else [_random_word(rng)]
            )
        else:
            formats = rng.choice(
                [group for group in (ambiguous, ambiguous, _NON_PII_FORMATS) if group]
            )
            cues = rng.choice([NON_PII_CUES, [_random_word(rng)]])
        value = _fill_template(rng, rng.choice(formats))
        prefix = f"{_random_words(rng)} {rng.choice([str.lower, str.title, str.upper])(rng.choice(cues))}{rng.choice(_CUE_SEPARATORS)}"
        suffix = '"' if prefix.endswith('"') else rng.choice(["", "", ",", ";"])
        spans = [Span(kind, len(prefix), len(prefix) + len(value))] if is_pii else []
        yield f"{prefix}{value}{suffix} {_random_words(rng)}", spans


def _fill_template(rng: random.Random, template: str) -> str:
    value = "".join(
        _random_word(rng) if char == "~" else rng.choice(_ALPHABETS.get(char, char))
        for char in template
    )
    is_iban = template.startswith("^^00")
    return (
        f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}" if is_iban else value
    )


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))


def _random_words(rng: random.Random) -> str:
    return " ".join(_random_word(rng) for _ in range(rng.randint(0, 6)))
