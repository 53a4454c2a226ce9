"""BPE merge rules: lookahead computation and vectorized tokenization of byte windows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from tillflow.llm.arrays import lengths_to_offsets, find_run_starts

_NO_RULE = np.uint32(2**32 - 1)


def compute_required_lookahead(rules: Sequence[tuple[bytes, bytes]]) -> int:
    """Return the number of bytes that must follow a token to guarantee that further input cannot change it.

    New input can absorb the last token into a merge, which can undo or trigger a merge of the previous token,
    and so on. Each step back requires a later rule whose right side starts with the token just affected, so the
    longest such chain bounds the lookahead (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
    """
    lookaheads: dict[bytes, int] = {}
    for left, right in rules:
        right_lookahead = max(
            lookaheads.get(right[:length], 0) for length in range(1, len(right) + 1)
        )
        lookaheads[left] = max(lookaheads.get(left, 0), len(left) + right_lookahead)
    return max(lookaheads.values(), default=0)


class MergeList:
    """Ranked BPE merge rules. Each token must be produced exactly once, before any rule uses it."""

    def __init__(self, ids: Mapping[bytes, int], rules: Sequence[tuple[bytes, bytes]]):
        known_tokens = {bytes([value]) for value in range(256)}
        for left, right in rules:
            if (
                left not in known_tokens
                or right not in known_tokens
                or left + right in known_tokens
            ):
                raise ValueError(
                    f"the merge of {left!r} and {right!r} is out of order, so no lookahead suffices"
                )
            known_tokens.add(left + right)
        self.lookahead = compute_required_lookahead(rules)
        self._byte_ids = np.array(
            [ids[bytes([value])] for value in range(256)], np.int32
        )
        self._results = np.array([ids[left + right] for left, right in rules], np.int32)
        first_uses = {
            token: rank
            for rank, rule in reversed(list(enumerate(rules)))
            for token in rule
        }
        self._next_uses = np.array(
            [*[first_uses.get(b"".join(rule), _NO_RULE) for rule in rules], _NO_RULE],
            np.uint32,
        )
        self._id_count = max(ids.values()) + 1
        self._pairs = pd.Index(
            [ids[left] * self._id_count + ids[right] for left, right in rules],
            dtype=np.int64,
        )
        self._byte_pair_ranks = self._ranks(
            np.repeat(self._byte_ids, 256), np.tile(self._byte_ids, 256)
        )

    def apply(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokenize the non-empty windows concatenated in ``data``; return the token ID starting at each byte, or -1.

        All windows are processed in lockstep. Each iteration applies a window's lowest-rank rule wherever it
        matches. It also merges every pair whose rank is lower than that of both adjacent pairs and of all rules
        that use tokens not yet produced, since no other merge can preempt such a pair.
        """
        tokens = self._byte_ids.take(data)
        active = np.arange(len(data))
        ranks = np.append(
            self._byte_pair_ranks.take(data[:-1].astype(np.int64) * 256 + data[1:]),
            _NO_RULE,
        )
        ranks[np.cumsum(lengths) - 1] = _NO_RULE
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks != _NO_RULE
            next_use_ranks = np.minimum.reduceat(
                self._next_uses.take(ranks, mode="clip"), offsets[:-1]
            )
            is_safe_merge = ranks < np.repeat(next_use_ranks, lengths)
            is_safe_merge[1:] &= ranks[1:] < ranks[:-1]
            is_safe_merge[:-1] &= ranks[:-1] < ranks[1:]
            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(((ranks == target_ranks) & keep_mask) | is_safe_merge)
            )
            tokens[active[merge_idx]] = self._results.take(ranks[merge_idx])
            tokens[active[merge_idx + 1]] = -1

            keep_mask[merge_idx + 1] = False
            keep_idx = np.flatnonzero(keep_mask)
            index_map = lengths_to_offsets(keep_mask)
            active = active[keep_idx]
            ranks = ranks[keep_idx]
            result_idx = index_map[merge_idx]
            lengths = np.diff(index_map[offsets])[min_ranks != _NO_RULE]
            stale_idx = np.concatenate(
                (
                    result_idx[result_idx > 0] - 1,
                    result_idx[result_idx < len(active) - 1],
                )
            )
            ranks[stale_idx] = self._ranks(
                tokens[active[stale_idx]], tokens[active[stale_idx + 1]]
            )
            ranks[np.cumsum(lengths) - 1] = _NO_RULE
        return tokens

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(
            left.astype(np.int64) * self._id_count + right
        ).astype(np.uint32)


def _drop_overlapping_pairs(pair_idx: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in ``aaaa``), starting from the left."""
    run_starts = find_run_starts(pair_idx - np.arange(len(pair_idx)))
    if len(run_starts) == len(pair_idx):
        return pair_idx
    first_in_run = np.repeat(
        pair_idx[run_starts], np.diff(run_starts, append=len(pair_idx))
    )
    return pair_idx[(pair_idx - first_in_run) % 2 == 0]
