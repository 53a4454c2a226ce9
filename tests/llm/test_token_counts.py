"""Test chunked token counts against full-text encoding by the tokenizer libraries."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    collect_column,
    create_documents_df,
    load_generated_rows,
    collect_sorted_rows,
    generate_text,
)
from tests.support import get_physical_plan, get_scale_dir
from tillflow.llm import token_counts
from tillflow.llm.queries import (
    COUNTING_TOKENIZER,
    ENCODING_TOKENIZER,
    run_token_counts,
)
from tillflow.llm.token_counts import TokenCounter, count_tokens, make_length_encoder
from tillflow.llm.vocabularies import resolve_tokenizer_path

FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1f",
    "\xa0",
    "'",
    "s",
    "Σ",
    "İ",
    "e",
    "́",
    "7",
    "!",
    "<|endoftext|>",
]


def make_reference_token_counter(tokenizer_name):
    if tokenizer_name.endswith(".model"):
        processor = SentencePieceProcessor(
            model_file=resolve_tokenizer_path(tokenizer_name)
        )
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def word_counters():
    encoder = make_length_encoder(
        Path(resolve_tokenizer_path(COUNTING_TOKENIZER)).read_bytes(), is_json=True
    )
    return TokenCounter(encoder), make_reference_token_counter(COUNTING_TOKENIZER)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=20).map(
            "".join
        ),
        max_size=4,
    )
)
def test_splitting_on_whitespace_preserves_token_counts(word_counters, texts):
    counter, reference_counter = word_counters
    assert counter.splits_words
    assert counter.count(pa.array(texts, pa.string())).tolist() == list(
        map(reference_counter, texts)
    )


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, ENCODING_TOKENIZER, "piece_bpe_32k.model"]
)
def test_counts_match_reference_for_edge_case_and_long_texts(spark, name):
    rng = random.Random(0)
    mixed_text = "".join(
        rng.choices([*FRAGMENTS, " word", " word", "漢字。", "a,"], k=40_000)
    )
    texts = [
        *EDGE_CASE_TEXTS * 2,
        generate_text(rng, 40_000),
        mixed_text,
        "漢字，" * 9000,
        "ab1" * 9000,
        "z" * 20_000,
    ]
    result = count_tokens(
        create_documents_df(spark, texts), resolve_tokenizer_path(name)
    )
    assert collect_column(result, "n_tokens") == list(
        map(make_reference_token_counter(name), texts)
    )


def test_batches_are_balanced_by_bytes_and_memory_is_bounded(monkeypatch):
    def encode_one_token_per_letter(texts):
        batch_sizes.append(sum(map(len, texts)))
        return [sum(map(str.isalpha, text)) for text in texts]

    monkeypatch.setattr(token_counts, "_REMEMBERED_PIECES", 100)
    batch_sizes, rng = [], random.Random(1)
    counter = TokenCounter(encode_one_token_per_letter)
    for text in (
        generate_text(rng, 50_000),
        "ab," * 200_000,
        generate_text(rng, 50_000),
    ):
        assert counter.count(pa.array([text])).tolist() == [sum(map(str.isalpha, text))]
    assert max(batch_sizes) < 80_000


def test_texts_are_not_split_when_tokenizer_has_no_safe_boundaries():
    counter = TokenCounter(lambda texts: [1] * len(texts))
    assert counter.count(pa.array(["a b, " * 5000])).tolist() == [1]


def test_handles_empty_input_and_preserves_other_columns(spark):
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    assert count_tokens(create_documents_df(spark, []), tokenizer_path).collect() == []
    assert_preserves_other_columns(
        lambda df: count_tokens(df, tokenizer_path),
        create_documents_df(spark, ["a"], [None]),
        ["n_tokens"],
    )


def test_generated_documents_match_reference_without_shuffle(spark):
    result = run_token_counts(spark, get_scale_dir("sf0.001"))
    reference_counter = make_reference_token_counter(COUNTING_TOKENIZER)
    for row, doc in zip(
        collect_sorted_rows(result),
        load_generated_rows("documents", "sf0.001"),
        strict=True,
    ):
        token_count = reference_counter(doc["text"])
        assert list(row.values()) == [
            doc["doc_id"],
            len(doc["text"].encode()),
            token_count,
            token_count > 2048,
        ]
    assert "Exchange" not in get_physical_plan(result)
