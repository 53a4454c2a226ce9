"""Tokenize batches of passages and extract spelling features for each distinct word."""

from __future__ import annotations

import functools
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd

from tillflow.llm.arrays import to_code_points, lengths_to_offsets, concat_ranges, mix64

SPELLING_BITS = 17
SPELLING_FEATURES = 1 << SPELLING_BITS

_CODE_POINT_BITS = 21
_POSITION_MULTIPLIERS = mix64(np.arange(1, 65, dtype=np.uint64))
# Each kind of feature has its own multiplier, so the same letters hash differently across kinds.
_UNIGRAM, _BIGRAM, _TRIGRAM, _PREFIX, _SUFFIX = mix64(
    np.arange(101, 106, dtype=np.uint64)
) | np.uint64(1)


class WordBatch:
    """A batch of passages tokenized into lowercase words (runs of letters).

    ``counts`` holds the word count of each passage, and ``starts`` and ``ends`` each word's offsets within its
    passage. ``types`` maps each word to an ID shared by identical words, and ``hashes`` holds each type's hash.
    """

    def __init__(self, passages: Sequence[str]):
        self._letters = _build_lowercase_table().take(
            to_code_points(" ".join(["", *passages, ""]))
        )
        starts, ends = np.flatnonzero(np.diff(self._letters > 0)).reshape(-1, 2).T + 1
        passage_starts = (
            lengths_to_offsets([len(passage) + 1 for passage in passages]) + 1
        )
        self.counts = np.diff(np.searchsorted(starts, passage_starts))
        self.starts = starts - np.repeat(passage_starts[:-1], self.counts)
        self.ends = self.starts + ends - starts

        positions = concat_ranges(
            np.zeros(len(starts) + 1, np.int64),
            np.diff(starts, prepend=0, append=len(self._letters)),
        )
        self.types, self.hashes = pd.factorize(
            np.add.reduceat(
                self._letters * _POSITION_MULTIPLIERS[positions & 63], starts
            )
        )
        representatives = np.empty(len(self.hashes), np.int64)
        representatives[self.types] = np.arange(len(starts))
        self._type_starts = starts[representatives]
        self._type_ends = ends[representatives]

    def spelling(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hashed n-grams (three per letter), hashed affixes (two per type) and lengths of the word types.

        The n-grams span one to three characters and include word boundaries. Affixes have up to three letters.
        """
        lengths = self._type_ends - self._type_starts
        indices = concat_ranges(self._type_starts, lengths)
        offsets = lengths_to_offsets(lengths)
        unigrams = self._letters[indices].astype(np.uint64)
        bigrams = unigrams << np.uint64(_CODE_POINT_BITS) | self._letters[indices - 1]
        trigrams = bigrams << np.uint64(_CODE_POINT_BITS) | self._letters[indices + 1]
        prefixes = trigrams[offsets[:-1] + (lengths > 1)]
        suffixes = trigrams[offsets[1:] - 1 - (lengths > 1)]
        ngrams = np.stack((unigrams * _UNIGRAM, bigrams * _BIGRAM, trigrams * _TRIGRAM))
        affixes = np.stack((prefixes * _PREFIX, suffixes * _SUFFIX))
        shift = np.uint64(64 - SPELLING_BITS)
        return (
            (ngrams >> shift).view(np.int64),
            (affixes >> shift).view(np.int64),
            lengths,
        )


@functools.cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalpha() else 0 for char in characters),
        np.uint32,
    )
