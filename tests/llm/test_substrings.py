"""Test substring deduplication against a brute-force reference and suffix sorting against the built-in sort."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import GroupedData

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    create_documents_df,
    replace_random_words,
    load_generated_rows,
    collect_sorted_rows,
    generate_text,
)
from tests.support import get_physical_plan, get_scale_dir
from tillflow.llm.queries import run_substring_dedup
from tillflow.llm.substrings import remove_repeated_substrings
from tillflow.llm.substrings.difference_cover import (
    COVER,
    PERIOD,
    SuffixSorter,
    shift_into_cover,
)


def brute_force_dedup(texts, min_length):
    """Return the removed spans and retained bytes for each text, keeping first occurrences in input order."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removal_mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", removal_mask)
        ]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask, strict=True)
                    if not is_removed
                ),
            )
        )
    return results


def collect_dedup_results(df):
    return [
        (row["removed_spans"], row["kept_bytes"]) for row in collect_sorted_rows(df)
    ]


def test_every_residue_pair_has_common_shift_into_difference_cover():
    for first, second in itertools.product(range(PERIOD), repeat=2):
        shift = shift_into_cover(first, second)
        assert (first + shift) % PERIOD in COVER and (second + shift) % PERIOD in COVER


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 20, b"\0" * 15]), max_size=40
    ),
    st.randoms(),
)
def test_sorts_any_suffix_subset_lexicographically(parts, rng):
    text = b"".join(parts)
    suffixes = np.array(
        random.Random(rng.random()).sample(range(len(text)), len(text) * 3 // 4),
        np.int64,
    )
    order = SuffixSorter(np.frombuffer(text, np.uint8)).argsort(suffixes)
    assert suffixes[order].tolist() == sorted(
        suffixes.tolist(), key=lambda start: text[start:]
    )


def test_duplicate_must_reach_min_length_within_one_document(spark):
    passage = generate_text(random.Random(1), 40)[:100]
    texts = [
        passage,
        "<" + passage[:99] + ">",
        "<" + passage + ">",
        passage[:50],
        passage[50:],
        "z" * 101,
    ]
    spans = [
        spans
        for spans, _ in collect_dedup_results(
            remove_repeated_substrings(create_documents_df(spark, texts))
        )
    ]
    assert spans == [
        [],
        [],
        [{"start": 0, "end": 101}],
        [],
        [],
        [{"start": 1, "end": 101}],
    ]


@pytest.mark.parametrize(
    ("length", "crowded_runs"),
    [(100, (1024, 65536)), (100, (3, 20)), (8, (3, 20)), (21, (2, 9))],
)
def test_matches_brute_force_for_duplicates_shared_passages_and_edge_cases(
    spark, length, crowded_runs
):
    rng = random.Random(length)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 30)
    texts = [
        *[original] * 12,
        *[replace_random_words(rng, original, 3) for _ in range(25)],
        *[
            f"{generate_text(rng, rng.randint(0, 20))} {passage[rng.randint(0, 60) :]}é{generate_text(rng, 9)}"
            for _ in range(90)
        ],
        *[
            pattern * rng.randint(10, 120)
            for pattern in ("a", "ab", "\0", "äö ", "abcdefg", "😀")
            for _ in range(3)
        ],
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    result = remove_repeated_substrings(
        create_documents_df(spark, texts),
        length,
        shard_bytes=1000,
        crowded_runs=crowded_runs,
    )
    assert collect_dedup_results(result) == brute_force_dedup(texts, length)


def test_matches_brute_force_for_long_texts(spark):
    rng = random.Random(2)
    long_text = generate_text(rng, 60_000)
    texts = [
        long_text + long_text[1000:90_000],
        "y" * 300_000,
        replace_random_words(rng, long_text, 500),
    ]
    assert collect_dedup_results(
        remove_repeated_substrings(create_documents_df(spark, texts))
    ) == brute_force_dedup(texts, 100)


def test_handles_duplicate_rows_and_null_ids(spark):
    text = "b" + generate_text(random.Random(3), 30)
    other_text = "a" + generate_text(random.Random(4), 30)
    result = remove_repeated_substrings(
        create_documents_df(
            spark, [other_text, text, text, other_text], [None, 7, 7, 9]
        )
    )
    actual = sorted((row.doc_id or 99, row.kept_bytes) for row in result.collect())
    assert actual == [(7, b""), (7, text.encode()), (9, other_text.encode()), (99, b"")]


@pytest.mark.parametrize("shared_id", [None, 7])
def test_rows_with_same_id_are_distributed_across_shards_in_order(
    spark, monkeypatch, either_join_path, shared_id
):
    def spy_apply_in_arrow(grouped_data, *args):
        shard_sizes.extend(row["count"] for row in grouped_data.count().collect())
        return original_apply(grouped_data, *args)

    original_apply = GroupedData.applyInArrow
    shard_sizes = []
    rng = random.Random(5)
    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply_in_arrow)
    passage = generate_text(rng, 30)
    texts = [
        *[
            f"{generate_text(rng, 5)} {passage[rng.randint(0, 60) :]}"
            for _ in range(150)
        ],
        *[generate_text(rng, 30)] * 150,
        None,
    ]
    rows = [
        *[(shared_id, text) for text in texts],
        (3, passage[:120]),
        (9, passage),
        (9, texts[0]),
    ]
    rng.shuffle(rows)
    docs_df = create_documents_df(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    result = remove_repeated_substrings(docs_df, shard_bytes=2000).collect()

    rows.sort(key=lambda row: (row[0] or 99, row[1] or ""))
    expected = [
        (*row, kept_bytes)
        for row, (_, kept_bytes) in zip(
            rows, brute_force_dedup([text for _, text in rows], 100), strict=True
        )
    ]
    assert Counter((row.doc_id, row.text, row.kept_bytes) for row in result) == Counter(
        expected
    )
    assert sum(shard_sizes) == len(rows) and max(shard_sizes) < 30


def test_handles_empty_input_and_preserves_other_columns(spark):
    assert remove_repeated_substrings(create_documents_df(spark, [])).collect() == []
    output_columns = ["removed_spans", "kept_bytes"]
    assert_preserves_other_columns(
        remove_repeated_substrings,
        create_documents_df(spark, EDGE_CASE_TEXTS),
        output_columns,
    )


def test_generated_documents_match_brute_force_with_single_file_scan(spark):
    texts = [row["text"] for row in load_generated_rows("documents")]
    result = run_substring_dedup(spark, get_scale_dir("sf0.01"))
    assert sorted(map(tuple, result.collect())) == [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (text, (spans, kept_bytes)) in enumerate(
            zip(texts, brute_force_dedup(texts, 100), strict=True)
        )
    ]
    assert (
        get_physical_plan(result).partition("== Initial Plan ==")[0].count("FileScan")
        == 1
    )
