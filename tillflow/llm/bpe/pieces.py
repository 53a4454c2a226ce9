r"""Pre-tokenization for byte-level BPE: splits text into pieces whose boundaries no token can cross.

The pieces are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each boundary depends only on a few surrounding characters, so a stream can be split
without buffering an entire piece.
"""

from __future__ import annotations

import functools
import sys

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

from tillflow.llm.arrays import to_code_points

# A boundary is determined by four characters of at most four bytes each.
CONTEXT_BYTES = 16

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SURROGATES = range(0xD800, 0xE000)
_UNICODE_PLANE_SIZE = 0x10000


def find_piece_starts(data: np.ndarray, text_boundaries: np.ndarray) -> np.ndarray:
    """Return the start offset of each piece in UTF-8 ``data``. ``text_boundaries`` holds the offsets between texts."""
    offsets = np.flatnonzero((data & 0xC0) != 0x80)
    code_points = to_code_points(data.tobytes().decode())
    char_classes = _build_character_class_table().take(code_points)
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[np.searchsorted(offsets, text_boundaries)] = is_text_boundary[
        0
    ] = is_text_boundary[-1] = True

    is_start = is_text_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    # Split the last whitespace character before a word from its run, and attach it to the word if it is U+0020.
    is_space_before_word = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_boundary[1:-1]
    )
    is_start[:-2] |= is_space_before_word
    is_start[1:-1] &= ~(is_space_before_word & (code_points[:-1] == ord(" ")))

    apostrophe_idx = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        match_idx = apostrophe_idx
        for distance, letter in enumerate(suffix, 1):
            match_idx = match_idx[~is_text_boundary[match_idx + distance]]
            match_idx = match_idx[code_points[match_idx + distance] == ord(letter)]
        is_start[match_idx + 1], is_start[match_idx + 1 + len(suffix)] = False, True
    return offsets[np.flatnonzero(is_start[:-1])]


@functools.cache
def _build_character_class_table() -> np.ndarray:
    """Classify every code point with the ``tokenizers`` regex engine, whose Unicode version may not match Python's."""
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for start in range(0, len(char_classes), _UNICODE_PLANE_SIZE):
        plane = "".join(
            chr(point)
            for point in range(start, start + _UNICODE_PLANE_SIZE)
            if point not in _SURROGATES
        )
        for char_class, negated_pattern in (
            (_LETTER, r"\P{L}+"),
            (_NUMBER, r"\P{N}+"),
            (_SPACE, r"\S+"),
        ):
            char_classes[
                to_code_points(Replace(Regex(negated_pattern), "").normalize_str(plane))
            ] = char_class
    return char_classes
