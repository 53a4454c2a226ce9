"""Test insult learning: recovery of injected words, robustness to duplicates and held-out toxicity detection."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import avg, col, lit, regexp_count

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import get_scale_dir
from tillflow.llm.insults import learn_insults
from tillflow.llm.quality import make_abuse_rule, evaluate_quality
from tillflow.llm.queries import read_table
from tillflow.llm.text_measures import build_word_pattern

# The insults are made up for the tests.
SYNTHETIC_INSULTS = ["grömpf", "злюк"]


def create_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, toxic int")


def generate_labelled_corpus(rng):
    toxic_texts = [
        f"{generate_text(rng, 30)} Grömpf, {generate_text(rng, 30)} ЗЛЮК!"
        for _ in range(20)
    ]
    return [*toxic_texts, *(generate_text(rng, 60) for _ in range(180))], [1] * 20 + [
        0
    ] * 180


def test_learns_injected_insults_among_edge_case_rows_without_python_udfs(spark, plans):
    rng = random.Random(0)
    texts, toxic = generate_labelled_corpus(rng)
    edge_cases = [*EDGE_CASE_TEXTS, generate_text(rng, 60_000), "x" * 100_000]
    docs = create_documents_df(spark, texts + edge_cases).union(
        create_documents_df(spark, texts[:2], [0, None])
    )
    labels = create_labels_df(
        spark,
        [
            *enumerate(toxic + [0] * len(edge_cases)),
            (0, 0),
            (1, 1),
            (50, None),
            (None, 1),
            (999, 1),
        ],
    )
    conflicting_columns = {
        name: lit(name) for name in ("id", "key", "words", "word", "all")
    }
    assert (
        learn_insults(
            docs.withColumns({**conflicting_columns, "toxic": lit(1)}),
            labels.withColumns(conflicting_columns),
        )
        == SYNTHETIC_INSULTS
    )
    assert plans and not any(
        name in plan for plan in plans for name in ("Python", "InArrow", "Pandas")
    )


def test_toxic_near_duplicates_do_not_cause_false_positives(spark):
    rng = random.Random(1)
    texts, toxic = generate_labelled_corpus(rng)
    duplicates = [texts[0]] * 200 + [
        replace_random_words(rng, texts[0], 1) for _ in range(1000)
    ]
    labels = create_labels_df(spark, enumerate(toxic + [1] * len(duplicates)))
    assert (
        sorted(learn_insults(create_documents_df(spark, texts + duplicates), labels))
        == SYNTHETIC_INSULTS
    )


def test_learns_rare_insult_after_common_insults(spark):
    rng = random.Random(4)
    texts, toxic = generate_labelled_corpus(rng)
    rare_insult_texts = [f"{generate_text(rng, 60)} ñarf" for _ in range(3)]
    labels = create_labels_df(spark, enumerate(toxic + [1] * len(rare_insult_texts)))
    assert learn_insults(
        create_documents_df(spark, texts + rare_insult_texts), labels
    ) == [*SYNTHETIC_INSULTS, "ñarf"]


def test_respects_max_words_and_max_examples_across_partitions(spark):
    texts, toxic = generate_labelled_corpus(random.Random(2))
    docs = create_documents_df(spark, texts).repartition(7)
    labels = create_labels_df(spark, enumerate(toxic))
    assert learn_insults(docs, labels, max_words=1) == SYNTHETIC_INSULTS[:1]
    assert learn_insults(docs, labels, max_examples=5) == []


@pytest.mark.parametrize(
    "toxic",
    [[], [0] * 200, [1] * 200, [0, 1] * 100],
    ids=["none", "clean", "toxic", "unrelated"],
)
def test_uninformative_labels_yield_no_insults(spark, toxic):
    texts, _ = generate_labelled_corpus(random.Random(3))
    assert (
        learn_insults(
            create_documents_df(spark, texts), create_labels_df(spark, enumerate(toxic))
        )
        == []
    )


def test_handles_empty_input(spark):
    assert (
        learn_insults(
            create_documents_df(spark, []), create_labels_df(spark, [(0, 1), (1, 0)])
        )
        == []
    )


def test_word_pattern_matches_whole_words_in_any_case_and_script(spark):
    expected_counts = {
        "ab ABC abcd a": 2,
        "Größe GRÖßE größer": 2,
        "ЗЛЮК-злюка": 1,
        "a.b axb": 1,
        "ab́ 𐐨𐐀": 1,
        "": 0,
    }
    patterns = {
        "some": build_word_pattern(["abc", "AB", "größe", "злюк", "a.b", "𐐨𐐨", ""]),
        "none": build_word_pattern([]),
    }
    count_columns = {
        name: regexp_count("text", lit(pattern)) for name, pattern in patterns.items()
    }
    result = create_documents_df(spark, list(expected_counts)).withColumns(
        count_columns
    )
    assert (collect_column(result, "some"), collect_column(result, "none")) == (
        [*expected_counts.values()],
        [0] * len(expected_counts),
    )


def test_rejects_held_out_toxic_documents_with_few_false_positives(spark):
    docs, labels = (
        read_table(spark, get_scale_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    rule = make_abuse_rule(learn_insults(docs, labels.where(~is_held_out)))
    result = evaluate_quality(docs.join(labels.where(is_held_out), "doc_id"), [rule])
    rejection_rates = dict(
        result.groupBy("toxic").agg(avg((~col("kept")).cast("int"))).collect()
    )
    assert rejection_rates[1] >= 0.9 and rejection_rates[0] <= 0.002
