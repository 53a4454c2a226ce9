"""Test MinHash near-duplicate grouping against brute-force pairwise Jaccard similarity of shingle sets."""

from __future__ import annotations

import itertools
import random
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    collect_column,
    create_documents_df,
    replace_random_words,
    load_generated_rows,
    collect_sorted_rows,
    generate_text,
    find_connected_components,
    split_words,
)
from tests.support import get_scale_dir
from tillflow.llm.minhash import group_near_duplicates
from tillflow.llm.minhash.shingles import (
    match_threshold,
    generate_permutations,
    compute_shingle_sets,
    compute_signature,
)
from tillflow.llm.queries import run_minhash_near_duplicates

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text, width):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_dedup(texts, width):
    shingle_sets = [get_shingles(text, width) for text in texts]

    def is_near_duplicate(a, b):
        min_size, max_size = sorted((len(a), len(b)))
        return (
            min_size
            and 5 * min_size >= 4 * max_size
            and 100 * len(a & b) >= 80 * len(a | b)
        )

    pairs = itertools.combinations(range(len(shingle_sets)), 2)
    components = find_connected_components(
        range(len(shingle_sets)),
        [
            (a, b)
            for a, b in pairs
            if is_near_duplicate(shingle_sets[a], shingle_sets[b])
        ],
    )
    return [
        (len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in components.items()
    ]


def collect_dedup_results(result):
    return [
        (row["n_shingles"], row["component_id"], row["kept"])
        for row in collect_sorted_rows(result)
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("aAbÄä\0 \n\xa0", max_size=30), min_size=1, max_size=5
    ),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed_sets = [
        set(hashes.tolist())
        for hashes in compute_shingle_sets(pa.array(texts, pa.string()), width)
    ]
    for a, b in itertools.product(range(len(texts)), repeat=2):
        assert len(hashed_sets[a] & hashed_sets[b]) == len(
            get_shingles(texts[a], width) & get_shingles(texts[b], width)
        )


@pytest.mark.parametrize("union", [10, 3000])
def test_signature_collisions_follow_binomial_distribution_assumed_by_threshold(union):
    rng = np.random.default_rng(0)
    permutations = generate_permutations(128)
    match_counts = []
    for _ in range(400):
        values = rng.integers(2**64, size=union, dtype=np.uint64)
        first = np.sort(values[union // 10 :])
        second = np.sort(values[: -union // 10])
        match_counts.append(
            (
                compute_signature(first, permutations)
                == compute_signature(second, permutations)
            ).sum()
        )
    assert np.mean(match_counts) == pytest.approx(128 * 0.8, abs=1)
    assert np.std(match_counts) == pytest.approx((128 * 0.8 * 0.2) ** 0.5, rel=0.15)
    assert min(match_counts) > match_threshold(128, 0.8, 1e-6) > 70


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words[:count]) for count in (66, 82, 102, 127, 160)]
    # With three-word shingles, the set sizes are 64, 80, 100, 125 and 158.
    assert collect_column(
        group_near_duplicates(create_documents_df(spark, texts), 3), "component_id"
    ) == [0, 0, 0, 0, 4]


@pytest.mark.parametrize(
    ("width", "block_size", "broadcast_bytes"), [(2, 1024, "10m"), (5, 12, "-1")]
)
def test_matches_brute_force_on_large_groups_with_outliers_and_edge_cases(
    spark, configure, width, block_size, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    rng = random.Random(width)
    original = generate_text(rng, 200)
    shared_prefix = generate_text(rng, 60)
    long_text = generate_text(rng, 50_000)
    edit_chain = list(
        itertools.accumulate(
            range(40),
            lambda text, _: replace_random_words(rng, text, 2),
            initial=original,
        )
    )
    texts = [
        *[original] * 30,
        original.upper().replace(" ", "\n"),
        *[
            replace_random_words(rng, original, rng.randint(1, 24 // width + 2))
            for _ in range(80)
        ],
        *edit_chain,
        *[
            f"{shared_prefix} {generate_text(rng, rng.randint(1, 25))}"
            for _ in range(60)
        ],
        *[generate_text(rng, rng.randint(1, 100)) for _ in range(30)],
        *[long_text, replace_random_words(rng, long_text, 200)],
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    result = group_near_duplicates(
        create_documents_df(spark, texts), width, block_size=block_size
    )
    assert collect_dedup_results(result) == brute_force_dedup(texts, width)


def test_keeps_one_document_per_group_with_duplicate_rows_and_null_ids(spark):
    docs = create_documents_df(
        spark, ["a b", "a b", "A B", "c d", "e f"], [4, 4, None, None, 4]
    )
    actual = [
        (row.doc_id, row.text, row.component_id, row.kept)
        for row in group_near_duplicates(docs).collect()
    ]
    assert sorted(actual, key=lambda row: (row[1], row[3])) == [
        (None, "A B", 4, False),
        (4, "a b", 4, False),
        (4, "a b", 4, True),
        (None, "c d", None, True),
        (4, "e f", 4, True),
    ]


def test_handles_empty_input_and_preserves_other_columns(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).collect() == []
    output_columns = ["n_shingles", "component_id", "kept"]
    assert_preserves_other_columns(
        group_near_duplicates,
        create_documents_df(spark, EDGE_CASE_TEXTS),
        output_columns,
    )


def test_rejects_threshold_too_low_for_signatures(spark):
    with pytest.raises(ValueError):
        group_near_duplicates(create_documents_df(spark, []), threshold=0.05)


def test_matches_brute_force_on_generated_documents(spark):
    texts = [row["text"] for row in load_generated_rows("documents")]
    assert collect_dedup_results(
        run_minhash_near_duplicates(spark, get_scale_dir("sf0.01"))
    ) == brute_force_dedup(texts, 2)
