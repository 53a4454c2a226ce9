"""Compute word shingle sets, stored as sorted 64-bit hashes, and their MinHash signatures."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillflow.llm.arrays import (
    sliding_uint64_windows,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    mix64,
)

_SHINGLE_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 1024


def compute_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> list[np.ndarray]:
    """Return the hashes of each text's distinct shingles of ``shingle_words`` words, after ASCII lowercasing.

    A shorter text yields a single shingle of all its words, and a text with no words yields none.
    """
    word_hashes, offsets = _hash_words(*flatten_bytes(pc.ascii_lower(texts)))
    word_counts = np.diff(offsets)
    # Zero-pad each text so that short texts still fill one shingle.
    padded_offsets = lengths_to_offsets(word_counts + shingle_words)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes
    shingles = padded
    for shift in range(1, shingle_words):
        shingles = shingles[:-1] * _SHINGLE_HASH_MULTIPLIER + padded[shift:]
    shingles = mix64(shingles)
    sizes = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    sorted_hashes = (
        np.sort(shingles[start : start + size])
        for start, size in zip(padded_offsets, sizes, strict=False)
    )
    return [hashes[find_run_starts(hashes)] for hashes in sorted_hashes]


def generate_permutations(count: int) -> np.ndarray:
    """Generate ``count`` odd multipliers, each defining one MinHash permutation."""
    return (
        mix64(
            np.arange(1, count + 1, dtype=np.uint64) * _SHINGLE_HASH_MULTIPLIER
        ).astype(np.uint32)
        | 1
    )[:, None]


def compute_signature(shingles: np.ndarray, permutations: np.ndarray) -> np.ndarray:
    """Return the minimum shingle per permutation. Keeping its full hash avoids chance collisions in a large corpus."""
    while len(shingles) > max(_SHINGLES_PER_BATCH, 4 * len(permutations)):
        chunks = np.array_split(
            shingles,
            math.ceil(len(shingles) / max(_SHINGLES_PER_BATCH, 4 * len(permutations))),
        )
        shingles = np.concatenate(
            [compute_signature(chunk, permutations) for chunk in chunks]
        )
    return shingles[(permutations * shingles.astype(np.uint32)).argmin(axis=1)]


def match_threshold(coordinates: int, similarity: float, miss_rate: float) -> int:
    """Return the highest match count threshold whose false negative rate at ``similarity`` is at most ``miss_rate``."""
    binomial_pmf = (
        math.comb(coordinates, matches)
        * similarity**matches
        * (1 - similarity) ** (coordinates - matches)
        for matches in range(coordinates)
    )
    return sum(
        1 for miss_prob in itertools.accumulate(binomial_pmf) if miss_prob <= miss_rate
    )


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word in eight-byte chunks and return the hashes with each text's offset into them."""
    in_word = np.concatenate(
        ([False], (data != 0x20) & ((data < 0x09) | (data > 0x0D)), [False])
    )
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    lengths = ends - starts
    chunk_counts = (lengths + 7) >> 3
    word_ids = np.repeat(np.arange(len(starts)), chunk_counts)
    chunk_offsets = lengths_to_offsets(chunk_counts)
    byte_offsets = 8 * (np.arange(len(word_ids)) - chunk_offsets[word_ids])
    remaining = lengths[word_ids] - byte_offsets
    chunks = sliding_uint64_windows(data)[starts[word_ids] + byte_offsets] << (
        8 * np.maximum(8 - remaining, 0)
    ).astype(np.uint64)
    prefix_sums = np.concatenate(
        (
            np.zeros(1, np.uint64),
            np.cumsum(
                mix64(chunks + remaining.astype(np.uint64) * _SHINGLE_HASH_MULTIPLIER)
            ),
        )
    )
    return np.diff(prefix_sums[chunk_offsets]), np.searchsorted(starts, offsets)
