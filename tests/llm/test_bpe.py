"""Test the streaming BPE transducer against the ``tokenizers`` library and a whole-word reference implementation."""

from __future__ import annotations

import hashlib
import itertools
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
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
from tillflow.llm.arrays import flatten_bytes
from tillflow.llm.bpe import decode_tokens, encode_texts
from tillflow.llm.bpe.merges import compute_required_lookahead
from tillflow.llm.bpe.transducer import Transducer
from tillflow.llm.queries import (
    COUNTING_TOKENIZER,
    ENCODING_TOKENIZER,
    run_bpe_round_trip,
)
from tillflow.llm.vocabularies import resolve_tokenizer_path

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "'",
    "s",
    "l",
    "re",
    "a",
    "1",
    "!",
    "é",
    "漢",
    "😀",
    "\xa0",
    "\x1c",
    "՘",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(ENCODING_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def short_sighted(path):
    """Return a transducer with the smallest window and chunk sizes that the merge list allows."""
    return Transducer.from_json(Path(path).read_bytes(), chunk_bytes=1, advance_bytes=0)


def encode(transducer, texts):
    ids, offsets = transducer.encode(*flatten_bytes(pa.array(texts, pa.string())))
    return [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]


def reference_bpe_merge(word, rules):
    tokens = [bytes([value]) for value in word]
    for rule in rules:
        i = 0
        while i < len(tokens) - 1:
            if (tokens[i], tokens[i + 1]) == rule:
                tokens[i : i + 2] = [b"".join(rule)]
            i += 1
    return tokens


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
            "".join
        ),
        max_size=5,
    )
)
def test_encoding_matches_library_on_arbitrary_texts(short_sighted, library, texts):
    assert encode(short_sighted, texts) == [library.encode(text).ids for text in texts]


def test_encoding_is_independent_of_chunk_and_window_boundaries(short_sighted, library):
    rng = random.Random(0)
    alphabets = [FRAGMENTS, "a", "ab", "etaoins", "-=_*", " \n", "ÃÂ", "漢字😀", "0123"]
    texts = ["".join(rng.choices(alphabet, k=6000)) for alphabet in alphabets]
    assert encode(short_sighted, texts) == [library.encode(text).ids for text in texts]


def test_chained_merge_rules_require_full_length_lookahead():
    rules = [(b"e", b"f"), (b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b")]
    assert (
        reference_bpe_merge(b"abcde", rules)[0]
        != reference_bpe_merge(b"abcdef", rules)[0]
    )
    assert (
        compute_required_lookahead(rules),
        compute_required_lookahead(rules[::-1]),
    ) == (5, 1)


@pytest.mark.parametrize("seed", range(25))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng = random.Random(seed)
    vocab = [b"a", b"b", b"c"]
    rules = []
    while len(rules) < 12:
        rule = rng.choice(vocab[:6]), rng.choice(vocab[:6])
        if b"".join(rule) not in vocab:
            rules.append(rule)
            vocab.append(b"".join(rule))
    tokens = [bytes([value]) for value in range(256)] + vocab[3:]
    transducer = Transducer(
        {token: token_id for token_id, token in enumerate(tokens)},
        rules,
        {},
        100,
        advance_bytes=0,
    )
    word = "".join(rng.choices("abc", k=600))
    assert [
        tokens[token_id] for token_id in encode(transducer, [word])[0]
    ] == reference_bpe_merge(word.encode(), rules)


def test_decoding_preserves_state_between_tokens(short_sighted, library):
    rng = random.Random(1)
    # Random IDs deliberately produce invalid UTF-8, with split and truncated multi-byte characters.
    ids = library.encode("😀漢 é").ids + [
        rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(3000)
    ]
    expected = library.decode(ids, skip_special_tokens=False)
    assert "".join(short_sighted.decode(np.array(ids), chunk_ids=1)) == expected


def test_round_trips_edge_case_and_very_long_texts(spark, path, library):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        generate_text(random.Random(2), 400_000),
        "x" * 100_000,
        " " * 50_000 + "y",
    ]
    result = decode_tokens(encode_texts(create_documents_df(spark, texts), path), path)
    for row, text in zip(collect_sorted_rows(result), texts, strict=True):
        assert row["token_ids"] == library.encode(text or "").ids
        assert (row["n_tokens"], row["decoded"]) == (len(row["token_ids"]), text or "")


@pytest.mark.parametrize("packed", [False, True])
def test_fused_round_trip_matches_separate_encode_and_decode(spark, path, packed):
    docs = create_documents_df(spark, EDGE_CASE_TEXTS)
    result = encode_texts(docs, path, packed=packed, round_trip=True)
    two_step_result = decode_tokens(encode_texts(docs, path, packed=packed), path)
    assert (
        2 * get_physical_plan(result).count("MapInArrow")
        == get_physical_plan(two_step_result).count("MapInArrow")
        > 0
    )
    assert collect_sorted_rows(result) == collect_sorted_rows(two_step_result)


def test_decoding_skips_null_and_unknown_ids(spark, path):
    df = spark.createDataFrame(
        [(0, None), (1, [64, None, -5, 10**6, 65])], "doc_id long, token_ids array<int>"
    )
    assert collect_column(decode_tokens(df, path), "decoded") == ["", "ab"]


def test_handles_empty_input_and_preserves_other_columns(spark, path):
    assert (
        decode_tokens(
            encode_texts(create_documents_df(spark, []), path), path
        ).collect()
        == []
    )
    docs = create_documents_df(spark, EDGE_CASE_TEXTS, [None] * len(EDGE_CASE_TEXTS))
    assert_preserves_other_columns(
        lambda df: encode_texts(df, path, packed=True), docs, ["token_ids", "n_tokens"]
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_texts(
            create_documents_df(spark, []), resolve_tokenizer_path(COUNTING_TOKENIZER)
        )


def test_round_trips_generated_documents_without_shuffle(spark, library):
    result = run_bpe_round_trip(spark, get_scale_dir("sf0.001"))
    for row, doc in zip(
        collect_sorted_rows(result),
        load_generated_rows("documents", "sf0.001"),
        strict=True,
    ):
        ids = np.array(library.encode(doc["text"]).ids, "<u4")
        digests = [
            hashlib.sha256(data).hexdigest() for data in (ids, doc["text"].encode())
        ]
        assert list(row.values()) == [doc["doc_id"], len(ids), *digests]
    assert "Exchange" not in get_physical_plan(result)
