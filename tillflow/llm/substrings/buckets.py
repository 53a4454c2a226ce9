"""Partition suffixes by minimizer, so that suffixes with the same prefix share a bucket.

A suffix's bucket is the minimum hash among the short substrings (anchors) of its prefix (Roberts et al.,
"Reducing storage requirements for biological sequence comparison", 2004). Unlike with bucketing by leading
bytes, adjacent suffixes usually share a bucket, so a run of them can be shuffled as one contiguous slice of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillflow.llm.arrays import sliding_uint64_windows, find_run_starts

# Each position within a chunk is packed into a 32-bit integer with the high bits of its hash.
_POSITION_BITS = 16
_CHUNK_SIZE = 1 << 15
MAX_LENGTH = (1 << _POSITION_BITS) - _CHUNK_SIZE

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class SuffixRuns:
    """Runs of consecutive suffixes, stored as parallel arrays of start offsets, suffix counts and bucket keys."""

    starts: np.ndarray
    counts: np.ndarray
    buckets: np.ndarray

    def __getitem__(self, indexer: np.ndarray) -> SuffixRuns:
        return SuffixRuns(
            self.starts[indexer], self.counts[indexer], self.buckets[indexer]
        )

    def ends(self, length: int) -> np.ndarray:
        """Return the exclusive end offset of the ``length``-byte prefix of each run's last suffix."""
        return self.starts + self.counts + length - 1


def bucket_suffixes(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_length: int
) -> SuffixRuns:
    """Group suffixes with at least ``length`` bytes left in their text into one run per minimizer occurrence.

    Two suffixes with the same ``length``-byte prefix are placed in different runs of the same bucket.
    """
    starts = [np.empty(0, np.int64)]
    buckets = [np.empty(0, np.int64)]
    last_minimizer = -1
    for chunk_start in range(0, len(data) - length + 1, _CHUNK_SIZE):
        hashes = _substring_hashes(
            data[chunk_start : chunk_start + _CHUNK_SIZE + length - 1], anchor_length
        )
        minimizers = _minimizer_positions(hashes, length - anchor_length + 1)
        run_starts = find_run_starts(minimizers)[
            int(chunk_start + int(minimizers[0]) == last_minimizer) :
        ]
        starts.append(chunk_start + run_starts)
        buckets.append(hashes[minimizers[run_starts]].view(np.int64))
        last_minimizer = chunk_start + int(minimizers[-1])
    starts = np.concatenate(starts)
    buckets = np.concatenate(buckets)

    limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate((starts, offsets, limits)))
    boundaries = boundaries[find_run_starts(boundaries)]
    valid = np.flatnonzero(
        boundaries[:-1]
        < limits[np.searchsorted(offsets, boundaries[:-1], side="right") - 1]
    )
    return SuffixRuns(
        boundaries[valid],
        np.diff(boundaries)[valid],
        buckets[np.searchsorted(starts, boundaries[valid], side="right") - 1],
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes = sliding_uint64_windows(data)[:-7] * np.uint64(_HASH_MULTIPLIER)
    hashes ^= hashes >> np.uint64(32)
    for level, shift in enumerate(_doubling_shifts(8, length), 1):
        hashes = (
            hashes[:-shift] * np.uint64(pow(_HASH_MULTIPLIER, 2**level, 2**64))
            + hashes[shift:]
        )
    return hashes


def _minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each sliding window of ``width`` hashes, by high bits only."""
    packed = (hashes >> np.uint64(32 + _POSITION_BITS)).astype(np.uint32) << np.uint32(
        _POSITION_BITS
    )
    packed |= np.arange(len(hashes), dtype=np.uint32)
    for shift in _doubling_shifts(1, width):
        packed = np.minimum(packed[:-shift], packed[shift:])
    return packed & np.uint32((1 << _POSITION_BITS) - 1)


def _doubling_shifts(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts at which to combine a window with itself to grow it from ``width`` to ``target_width``."""
    while width < target_width:
        yield min(width, target_width - width)
        width *= 2
