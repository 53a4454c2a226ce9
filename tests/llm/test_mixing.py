"""Test source targets against a reference budget redistribution, and samples against systematic sampling guarantees."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    assert_preserves_other_columns,
    collect_column,
    load_generated_rows,
    collect_sorted_rows,
    split_words,
)
from tests.support import get_scale_dir
from tillflow.llm.mixing import mix_sources, plan_mix
from tillflow.llm.queries import TRAINING_MIX, run_source_mix


def create_corpus_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def compute_redistributed_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while capped_sources := [
        source
        for source in weights
        if remaining_budget * weights[source] / sum(weights.values())
        > 2 * sizes[source]
    ]:
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]
    return targets | {
        source: remaining_budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def assert_matches_training_mix(docs, rows):
    rows_by_source = defaultdict(list)
    for (text, source), row in zip(docs, rows, strict=True):
        assert row["size"] == len(split_words(text))
        rows_by_source[source].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_redistributed_targets(sizes).items():
        source_rows, rate = rows_by_source[source], target / (sizes[source] or 1)
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(
            row["taken"]
            in (row["size"] * math.floor(rate), row["size"] * math.ceil(rate))
            for row in source_rows
        )
        assert abs(sum(row["taken"] for row in source_rows) - target) <= max(
            row["size"] for row in source_rows
        )


def test_handles_skew_and_edge_case_sources_and_texts(spark, either_join_path):
    rng = random.Random(0)
    sources = ["hot"] * 4 + ["", "Z", "é", "�", "😀", None]
    docs = [("w " * rng.randint(0, 40), rng.choice(sources)) for _ in range(2000)]
    docs += [(None, "hot"), (" ", "wordless"), ("long " * 100_000, "hot")]
    corpus_df = create_corpus_df(
        spark, [(doc_id, *doc) for doc_id, doc in enumerate(docs)]
    )
    result = plan_mix(corpus_df, **TRAINING_MIX).selectExpr(
        "*", "size * copies AS taken"
    )
    assert_matches_training_mix(docs, collect_sorted_rows(result))


def test_sampling_depends_on_seed_but_not_partitioning(spark, configure):
    docs = create_corpus_df(spark, [(doc_id, "a b", "only") for doc_id in range(200)])
    copies = collect_column(plan_mix(docs, {"only": 1}, budget=0.5), "copies")
    configure("spark.sql.shuffle.partitions", "3")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert (
        sum(copies) == 100
        and collect_column(
            plan_mix(docs.repartition(5), {"only": 1}, budget=0.5), "copies"
        )
        == copies
    )
    assert (
        collect_column(plan_mix(docs, {"only": 1}, budget=0.5, seed=1), "copies")
        != copies
    )


def test_emits_one_row_per_copy_with_duplicate_rows_and_null_ids(spark):
    rows = [(1, "a", "up")] * 10 + [(None, "b", None)] * 20 + [(2, "c", "unnamed")] * 10
    result = mix_sources(
        create_corpus_df(spark, rows), {"up": 7, None: 1}, max_copies=3
    )
    assert Counter(map(tuple, result.collect())) == {
        (1, "a", "up"): 30,
        (None, "b", None): 10,
    }


def test_handles_empty_input_and_preserves_other_columns(spark):
    assert mix_sources(create_corpus_df(spark, []), [1]).collect() == []
    output_columns = ["size", "source_size", "target", "copies"]
    assert_preserves_other_columns(
        lambda df: plan_mix(df, [1]),
        create_corpus_df(spark, [(1, "a", "s")]),
        output_columns,
    )


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(create_corpus_df(spark, []), [1, -1])


def test_matches_training_mix_on_generated_documents(spark):
    docs = [(row["text"], row["source"]) for row in load_generated_rows("documents")]
    assert_matches_training_mix(
        docs, collect_sorted_rows(run_source_mix(spark, get_scale_dir("sf0.01")))
    )
