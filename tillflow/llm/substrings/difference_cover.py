"""Blockwise suffix sorting with a difference cover (Karkkainen, "Fast BWT in small space", 2007).

Only the suffixes at the cover's residues are ranked in advance. For any two positions, a shift of less than one
period moves both into the cover, so two suffixes that tie on their first bytes are ordered by a single rank
comparison, regardless of their common prefix length. Buckets of suffixes can then be sorted independently.
"""

from __future__ import annotations

import itertools

import numpy as np

from tillflow.llm.arrays import sliding_uint64_windows, find_run_starts

PERIOD = 7
COVER = (0, 1, 3)


def shift_into_cover(left: int, right: int) -> int:
    """Return the smallest shift that moves both residues into the cover."""
    return next(
        shift
        for shift in range(PERIOD)
        if {(left + shift) % PERIOD, (right + shift) % PERIOD} <= set(COVER)
    )


class SuffixSorter:
    """Sorts arbitrary subsets of a text's suffixes."""

    def __init__(self, text: np.ndarray):
        self._bytes_at = sliding_uint64_windows(text, ">")
        self._sample_ranks = self._rank_sample()

    def argsort(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the indices that sort ``suffixes``, given as distinct start positions."""
        prefix_keys = self._heads(suffixes)
        order = np.argsort(prefix_keys)
        group_sizes = np.diff(find_run_starts(prefix_keys[order]), append=len(order))
        tied_idx = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        prefix_ranks = np.repeat(np.arange(len(group_sizes)), group_sizes)[tied_idx]
        order[tied_idx[self._places(suffixes[order[tied_idx]], prefix_ranks)]] = order[
            tied_idx
        ]
        return order

    def share_prefix(
        self, left: np.ndarray, right: np.ndarray, length: int
    ) -> np.ndarray:
        """Return a mask of the suffix pairs whose first ``length`` bytes match.

        ``length`` must be at least 8, and every suffix must have at least ``length`` bytes.
        """
        match_idx = np.arange(len(left))
        for offset in (length - 8, *range(0, length - 8, 8)):
            match_idx = match_idx[
                self._bytes_at[left[match_idx] + offset]
                == self._bytes_at[right[match_idx] + offset]
            ]
        is_match = np.zeros(len(left), bool)
        is_match[match_idx] = True
        return is_match

    def _heads(self, suffixes: np.ndarray) -> np.ndarray:
        """Pack the first ``PERIOD`` bytes and the prefix length into a sort key, so shorter suffixes sort first."""
        prefix_lengths = np.minimum(len(self._bytes_at) - suffixes, PERIOD).astype(
            np.uint64
        )
        return self._bytes_at[suffixes] & ~np.uint64(0xFF) | prefix_lengths

    def _rank_sample(self) -> np.ndarray:
        """Rank the sampled suffixes from 1 by prefix doubling. A trailing 0 is the end-of-text sentinel."""
        positions = (np.arange(0, len(self._bytes_at), PERIOD)[:, None] + COVER).ravel()
        keys = self._heads(positions[positions < len(self._bytes_at)])
        count, step = len(keys), len(COVER)
        ranks = np.zeros(count + 1, np.int64)
        tied_idx = np.arange(count)
        rank_slots = np.arange(1, count + 1)
        while len(tied_idx):
            order = np.argsort(keys)
            tied_idx = tied_idx[order]
            group_starts = find_run_starts(keys[order])
            group_sizes = np.diff(group_starts, append=len(tied_idx))
            ranks[tied_idx] = np.repeat(rank_slots[group_starts], group_sizes)
            still_tied = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
            tied_idx = tied_idx[still_tied]
            rank_slots = rank_slots[still_tied]
            keys = ranks[tied_idx] << 32 | ranks[np.minimum(tied_idx + step, count)]
            step = 2 * step
        return ranks

    def _places(self, suffixes: np.ndarray, prefix_ranks: np.ndarray) -> np.ndarray:
        """Return each suffix's 0-based rank within ``suffixes``, given the ascending ranks of their prefix keys.

        Each residue class is sorted separately, and the classes are then merged pairwise.
        """
        periods, residues = np.divmod(suffixes, PERIOD)

        def build_keys(
            indices: np.ndarray, residue: int, other_residue: int
        ) -> np.ndarray:
            carry, cover_residue = divmod(
                residue + shift_into_cover(residue, other_residue), PERIOD
            )
            sample_idx = (periods[indices] + carry) * len(COVER) + COVER.index(
                cover_residue
            )
            return prefix_ranks[indices] << 32 | self._sample_ranks[sample_idx]

        ranks = np.empty(len(suffixes), np.int64)
        classes = []
        for residue in range(PERIOD):
            indices = np.flatnonzero(residues == residue)
            classes.append(indices[np.argsort(build_keys(indices, residue, residue))])
            ranks[classes[-1]] = np.arange(len(indices))
        for left, right in itertools.combinations(range(PERIOD), 2):
            left_keys = build_keys(classes[left], left, right)
            right_keys = build_keys(classes[right], right, left)
            ranks[classes[left]] += np.searchsorted(right_keys, left_keys)
            ranks[classes[right]] += np.searchsorted(left_keys, right_keys)
        return ranks
