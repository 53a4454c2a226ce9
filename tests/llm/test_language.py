"""Test forward-backward against path enumeration, and language identification on held-out and code-switched texts."""

from __future__ import annotations

import itertools
import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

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
from tillflow.llm.language import fit_language_model, identify_languages
from tillflow.llm.language.crf import forward_backward
from tillflow.llm.queries import read_table, run_language_id

# Two synthetic languages that share some syllables and the word "la".
SYLLABLES = {"north": "sk ør en ka la mi".split(), "south": "ão zi ue ka la mi".split()}


def generate_language_text(rng, language, num_words):
    return " ".join(
        rng.choice(["la", *[generate_text(rng, 1, SYLLABLES[language])] * 4])
        for _ in range(num_words)
    )


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, generate_language_text(rng, language, 60), language)
        for doc_id, language in enumerate(["north"] * 400 + ["south"] * 60)
    ]
    rows += [
        (None, "skør", "north"),
        (1, None, "none"),
        (2, "123", "digits"),
        (3, "ziue", None),
    ]
    return fit_language_model(create_labelled_df(spark, rows), passages_per_language=50)


def test_marginals_and_transition_counts_match_path_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 3])
    scores = rng.normal(size=(3, lengths.sum()))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for columns in np.split(np.arange(lengths.sum()), np.cumsum(lengths)):
        paths = [
            np.array(path, int)
            for path in itertools.product(range(3), repeat=len(columns))
        ]
        weights = np.exp(
            [
                scores[path, columns].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            marginals[path, columns] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    for actual, expected in zip(
        forward_backward(scores, transitions, lengths),
        (marginals, transition_counts),
        strict=True,
    ):
        np.testing.assert_allclose(actual, expected)


def test_detects_code_switches_and_labels_shared_words_by_context(spark, model):
    north = "skør enørka la la ensk ørsk"
    south = "zião ueão la la zizi ãoue"
    (row,) = collect_sorted_rows(
        identify_languages(
            create_documents_df(spark, [f"😀 {north}, {south}. {north}"]), model
        )
    )
    assert [
        (span["lang"], row["text"][span["start"] : span["end"]])
        for span in row["lang_spans"]
    ] == [
        ("north", north),
        ("south", south),
        ("north", north),
    ]
    assert (row["lang_pred"], row["score"]) == ("north", pytest.approx(2 / 3, abs=0.05))


def test_handles_edge_case_and_very_long_texts_without_truncation(spark, model):
    rng = random.Random(1)
    long_texts = [
        f"{generate_language_text(rng, 'north', 30_000)} {generate_language_text(rng, 'south', 90_000)}",
        "ør" * 200_000,
        "1 " * 50_000 + "zião",
    ]
    texts = [*long_texts, "12 + 3 ́ 😀", *EDGE_CASE_TEXTS * 2]
    rows = collect_sorted_rows(
        identify_languages(create_documents_df(spark, texts), model)
    )
    assert model.languages == ["north", "south"]
    assert [row["lang_pred"] for row in rows[:3]] == ["south", "north", "south"]
    for row, text in zip(rows, texts, strict=True):
        if any(map(str.isalpha, text or "")):
            assert row["lang_pred"] in model.languages and 0.5 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["lang_spans"]) == ("und", 0, [])


def test_predicts_undetermined_without_labels_and_rejects_too_many_languages(spark):
    empty_model = fit_language_model(create_labelled_df(spark, []))
    assert collect_column(
        identify_languages(create_documents_df(spark, ["skør"]), empty_model),
        "lang_pred",
    ) == ["und"]
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(
            create_labelled_df(spark, [(1, language, language) for language in "abc"]),
            max_languages=2,
        )


def test_handles_empty_input_and_preserves_other_columns(spark, model):
    assert identify_languages(create_documents_df(spark, []), model).collect() == []
    output_columns = ["lang_pred", "score", "lang_spans"]
    assert_preserves_other_columns(
        lambda df: identify_languages(df, model),
        create_documents_df(spark, ["1"], [None]),
        output_columns,
    )


def test_held_out_predictions_are_accurate_without_label_leakage(spark, tmp_path):
    result = run_language_id(spark, get_scale_dir("sf0.01"))
    docs = load_generated_rows("documents")
    rows = collect_sorted_rows(result)
    assert [row["held_out"] for row in rows] == [
        zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2 for doc in docs
    ]
    is_correct = [
        row["lang_pred"] == doc["lang"]
        for row, doc in zip(rows, docs, strict=True)
        if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.98
    assert "Exchange" not in get_physical_plan(result)

    is_held_out = col("doc_id").isin([row["doc_id"] for row in rows if row["held_out"]])
    column_overrides = {
        "lang": when(is_held_out, "xx").otherwise(col("lang")),
        "source": lit("other"),
    }
    read_table(spark, get_scale_dir("sf0.01"), "documents").withColumns(
        column_overrides
    ).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(run_language_id(spark, str(tmp_path))) == [
        pytest.approx(row) for row in rows
    ]
