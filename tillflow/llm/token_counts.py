"""Token counting with a ``tokenizers`` or ``sentencepiece`` tokenizer.

The Python workers return only counts. Texts are split at boundaries that no token crosses, so the tokenizer
never holds the full encoding of a long text in memory, and repeated pieces are encoded only once.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from tillflow.llm.arrays import split_by_weight, lengths_to_offsets
from tillflow.llm.batches import with_computed_columns
from tillflow.llm.vocabularies import read_vocabulary

Encoder = Callable[[list[str]], list[int]]
Splitter = Callable[[pa.Array], pa.ListArray]

_TEXT_BATCH_BYTES = 4 << 20
_ENCODER_BATCH_BYTES = 64 << 10
_REMEMBERED_PIECES = 600_000
_MAX_CACHED_LENGTH = 32
_PASSAGE_LENGTH = 4096

# Sample texts covering every type of split boundary and the tokenizer edge cases around them.
_PROBE_TEXTS = [
    "It's one of the  most\tcommon cases,\n\nin New York: 12 345 (or 6.7) ... isn't it? ",
    " é ́x ΟΔΟΣ Σ 漢字，漢字。 a b\x0b\x0cc\r\n<|endoftext|> </s> <s>x2 'll",
]


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of the text, excluding BOS, EOS and padding tokens.

    ``tokenizer_path`` is a ``tokenizers`` ``.json`` file or a ``sentencepiece`` ``.model`` file. Special tokens
    within a text get the library's default handling. Null or empty text has zero tokens, and no truncation
    is applied. A span of text with no safe split boundary is encoded as a single chunk.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(tokenizer_path)
    )
    is_json = tokenizer_path.endswith(".json")

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        return [
            _get_token_counter(broadcast_vocabulary.value, is_json).count(
                texts.fill_null("")
            )
        ]

    return with_computed_columns(
        docs, text_col, count_batch, "n_tokens long", _TEXT_BATCH_BYTES
    )


class TokenCounter:
    """Counts tokens in chunks, splitting only at boundary types that preserve the tokenizer's counts."""

    def __init__(self, encoder: Encoder):
        self._encoder = encoder
        self._known: dict[str, int] = {}
        self.splits_words = self._is_safe(pc.ascii_split_whitespace)
        # Split before a single space, on a single space that the tokenizer reinserts, or after a run of letters.
        candidates = (
            r"(?<=\w)(?= \w)",
            r"(?<=\w) (?=\w)",
            r"(?<=[A-Za-z一-龥])(?=[0-9,.:?，。])",
        )
        safe_patterns = [
            p
            for p in candidates
            if self._is_safe(functools.partial(_split_all, re.compile(p)))
        ]
        self.boundary = re.compile("|".join(safe_patterns)) if safe_patterns else None

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        if not self.splits_words:
            return self._count_pieces(texts.to_pylist())
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        counts = self._count_remembering(dict_encoded.dictionary.to_pylist())[
            dict_encoded.indices.to_numpy()
        ]
        return _sum_runs(counts, words.value_lengths().to_numpy())

    def _is_safe(self, splitter: Splitter) -> bool:
        return [
            sum(self._encoder(pieces))
            for pieces in splitter(pa.array(_PROBE_TEXTS)).to_pylist()
        ] == self._encoder(_PROBE_TEXTS)

    def _count_remembering(self, words: list[str]) -> np.ndarray:
        counts = np.fromiter(
            map(self._known.get, words, itertools.repeat(-1)), np.int64, len(words)
        )
        cache_misses = np.flatnonzero(counts < 0)
        uncached_words = [words[index] for index in cache_misses.tolist()]
        counts[cache_misses] = self._count_pieces(uncached_words)
        if len(self._known) > _REMEMBERED_PIECES:
            # Evict the newest entries first, since frequent words tend to be cached early.
            for _ in range(len(self._known) - _REMEMBERED_PIECES * 3 // 4):
                self._known.popitem()
        new_entries = zip(uncached_words, counts[cache_misses].tolist(), strict=True)
        self._known.update(
            entry for entry in new_entries if len(entry[0]) <= _MAX_CACHED_LENGTH
        )
        return counts

    def _count_pieces(self, pieces: list[str]) -> np.ndarray:
        chunks_by_piece = [self._passages(piece) for piece in pieces]
        chunks = list(itertools.chain.from_iterable(chunks_by_piece))
        sizes = pc.binary_length(pa.array(chunks, pa.large_string())).to_numpy()
        counts = [
            n
            for batch in split_by_weight(sizes, _ENCODER_BATCH_BYTES)
            for n in self._encoder(chunks[batch])
        ]
        return _sum_runs(counts, list(map(len, chunks_by_piece)))

    def _passages(self, text: str) -> Sequence[str]:
        if len(text) <= _PASSAGE_LENGTH or not self.boundary:
            return (text,)
        chunks, start = [], 0
        while match := self.boundary.search(text, start + _PASSAGE_LENGTH):
            chunks.append(text[start : match.start()])
            start = match.end()
        return [*chunks, text[start:]]


def make_length_encoder(vocabulary: bytes, is_json: bool) -> Encoder:
    """Build a function that maps a batch of texts to their token counts."""
    if not is_json:
        processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        return lambda texts: list(map(len, processor.encode(texts, num_threads=1)))
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: list(
        map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
    )


@functools.lru_cache(maxsize=1)
def _get_token_counter(vocabulary: bytes, is_json: bool) -> TokenCounter:
    return TokenCounter(make_length_encoder(vocabulary, is_json))


def _split_all(boundary: re.Pattern, texts: pa.Array) -> pa.ListArray:
    return pa.array([boundary.split(text) for text in texts.to_pylist()])


def _sum_runs(values: Sequence[int], lengths: Sequence[int]) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])
