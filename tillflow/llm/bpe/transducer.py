"""Streaming byte-level BPE transducer that converts between UTF-8 bytes and token ids.

Input is read in chunks, and each pre-tokenized piece is processed with a bounded sliding window. A token is
emitted once the piece ends or the merge list's lookahead has been read, and processing resumes after the last
emitted token. Apart from the input and output, memory usage is therefore independent of text and word length.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

from tillflow.llm.arrays import (
    split_by_weight,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from tillflow.llm.bpe.merges import MergeList
from tillflow.llm.bpe.pieces import CONTEXT_BYTES, find_piece_starts

CHUNK_BYTES = 2 << 20

_WINDOW_BATCH_BYTES = 64 << 10
_MIN_ADVANCE_BYTES = 4096
_DECODE_CHUNK_IDS = 1 << 16

# Vocabulary files store these bytes as is and map all other bytes to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Transducer:
    """BPE encoder and decoder for the vocabulary ``ids``, ``merge_rules`` in rank order, and ``special_tokens``."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merge_rules: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[bytes, int],
        chunk_bytes: int = CHUNK_BYTES,
        advance_bytes: int = _MIN_ADVANCE_BYTES,
    ):
        self.merges = MergeList(ids, merge_rules)
        self._special = dict(special_tokens)
        self._special_pattern = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or b"(?!)"
        )
        id_to_token = {
            token_id: token
            for token, token_id in (*ids.items(), *special_tokens.items())
        }
        # An extra empty entry at the end is the placeholder for all unknown ids.
        token_bytes = [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 2)
        ]
        self._spellings, self._spelling_offsets = flatten_bytes(pa.array(token_bytes))
        self._lengths = np.diff(self._spelling_offsets)
        self._window = self.merges.lookahead + int(self._lengths.max()) + advance_bytes
        self._chunk = max(chunk_bytes, self._window)

    @classmethod
    def from_json(cls, content: bytes, **size_options: int) -> Transducer:
        """Build a transducer from a ``tokenizers`` JSON file. Only plain byte-level BPE is supported."""
        config = json.loads(content)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model["type"], pre_tokenizer.get("type"), config["normalizer"])
            != ("BPE", "ByteLevel", None)
            or (pre_tokenizer["add_prefix_space"], pre_tokenizer.get("use_regex", True))
            != (False, True)
            or any(map(model.get, unsupported_options))
            or any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError(
                "only byte-level BPE without a normalizer, prefixes or suffixes is supported"
            )
        codepoint_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
        )

        def token_to_bytes(token: str) -> bytes:
            return token.translate(codepoint_to_byte).encode("latin-1")

        merge_pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        return cls(
            {
                token_to_bytes(token): token_id
                for token, token_id in model["vocab"].items()
            },
            [
                (token_to_bytes(left), token_to_bytes(right))
                for left, right in merge_pairs
            ],
            {token["content"].encode(): token["id"] for token in added_tokens},
            **size_options,
        )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts delimited by ``offsets`` in ``data``, returning the token ids and their per-text offsets."""
        special_matches = [
            (*match.span(), self._special[bytes(match[0])])
            for start, end in zip(
                offsets[:-1].tolist(), offsets[1:].tolist(), strict=True
            )
            for match in self._special_pattern.finditer(data.data, start, end)
        ]
        starts, ends, special_ids = np.array(special_matches, np.int64).reshape(-1, 3).T
        boundaries = np.unique(np.concatenate((offsets, starts, ends)))
        ids = np.concatenate([np.empty(0, np.int32), *self._stream(data, boundaries)])

        # Special tokens were encoded as separate texts; replace each resulting token span with its single id.
        byte_offsets = lengths_to_offsets(self._lengths.take(ids))
        span_starts = np.searchsorted(byte_offsets, starts)
        span_ends = np.searchsorted(byte_offsets, ends)
        ids[span_starts] = special_ids
        drop_indices = concat_ranges(span_starts + 1, span_ends - span_starts - 1)
        id_offsets = np.searchsorted(byte_offsets, offsets)
        return np.delete(ids, drop_indices), id_offsets - np.searchsorted(
            drop_indices, id_offsets
        )

    def decode(
        self, ids: np.ndarray, chunk_ids: int = _DECODE_CHUNK_IDS
    ) -> Iterator[str]:
        """Decode ``ids`` to text in chunks. Only an incomplete UTF-8 sequence is buffered between chunks."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        unknown_id = len(self._lengths) - 1
        for start in range(0, len(ids), chunk_ids):
            chunk = ids[start : start + chunk_ids].astype(np.int64)
            chunk[(chunk < 0) | (chunk > unknown_id)] = unknown_id
            yield decoder.decode(
                self._spellings[
                    concat_ranges(self._spelling_offsets[chunk], self._lengths[chunk])
                ].tobytes()
            )
        yield decoder.decode(b"", final=True)

    def _stream(self, data: np.ndarray, boundaries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the token ids for each chunk of ``data``."""
        position = 0
        while position < len(data):
            end = min(position + self._chunk, len(data))
            low = _find_character_start(data, position - CONTEXT_BYTES)
            high = _find_character_start(data, end + CONTEXT_BYTES)
            starts = low + find_piece_starts(
                data[low:high],
                boundaries[(boundaries >= low) & (boundaries <= high)] - low,
            )
            piece_offsets = np.concatenate(
                ([position], starts[(starts > position) & (starts < end)], [end])
            )
            if end < len(data) and len(piece_offsets) == 2:
                tokens = self._stable_tokens(
                    data[position:end], piece_offsets - position, is_complete=False
                )
                tokens = tokens[tokens >= 0]
                position += int(self._lengths[tokens].sum())
            else:
                complete_offsets = (
                    piece_offsets if end == len(data) else piece_offsets[:-1]
                )
                tokens = self._encode_pieces(to_binary_array(data, complete_offsets))
                position = int(complete_offsets[-1])
            yield tokens

    def _encode_pieces(self, pieces: pa.Array) -> np.ndarray:
        """Encode complete pieces, tokenizing each distinct piece only once."""
        dict_encoded = pieces.dictionary_encode()
        data, offsets = flatten_bytes(dict_encoded.dictionary)
        tokens = self._stable_tokens(data, offsets, is_complete=True)
        tokens_by_piece = pa.LargeListArray.from_arrays(
            lengths_to_offsets(tokens >= 0)[offsets], tokens[tokens >= 0]
        )
        return tokens_by_piece.take(dict_encoded.indices).flatten().to_numpy()

    def _stable_tokens(
        self, data: np.ndarray, offsets: np.ndarray, is_complete: bool
    ) -> np.ndarray:
        """Tokenize pieces with a sliding window, returning each stable token's id at its first byte and -1 elsewhere."""
        emitted = np.full(len(data), -1, np.int32)
        for batch in split_by_weight(
            np.minimum(np.diff(offsets), self._window), _WINDOW_BATCH_BYTES
        ):
            cursors = offsets[:-1][batch]
            ends = offsets[1:][batch]
            while len(cursors):
                sizes = np.minimum(ends - cursors, self._window)
                positions = concat_ranges(cursors, sizes)
                is_last = cursors + sizes == ends
                tokens = self.merges.apply(data[positions], sizes)
                stable_ends = np.where(
                    is_last & is_complete, ends, cursors + sizes - self.merges.lookahead
                )
                lengths = self._lengths[tokens]
                is_stable = positions + lengths <= np.repeat(stable_ends, sizes)
                emitted[positions[is_stable]] = tokens[is_stable]
                cursors = cursors + np.add.reduceat(
                    lengths * is_stable, lengths_to_offsets(sizes)[:-1]
                )
                cursors, ends = cursors[~is_last], ends[~is_last]
        return emitted


def _find_character_start(data: np.ndarray, offset: int) -> int:
    """Return the nearest UTF-8 character boundary in ``data`` at or before ``offset``."""
    offset = min(max(offset, 0), len(data))
    while 0 < offset < len(data) and data[offset] & 0xC0 == 0x80:
        offset -= 1
    return offset
