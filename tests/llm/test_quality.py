"""Test quality metrics against a Python reference, rule ordering and short-circuiting, and accuracy against labels."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql.functions import raise_error

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    collect_column,
    create_documents_df,
    load_generated_rows,
    collect_sorted_rows,
    generate_text,
    split_words,
)
from tests.support import get_physical_plan, get_scale_dir
from tillflow.llm import quality
from tillflow.llm.quality import (
    DEFAULT_RULES,
    TOO_SHORT,
    RuleEstimate,
    QualityRule,
    sort_by_rejection_throughput,
    estimate_rules,
    evaluate_quality,
)
from tillflow.llm.queries import run_quality_rules
from tillflow.llm.text_measures import INSULTS

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_for_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(0)
    long_text = generate_text(rng, 60_000)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n", "😀#\r\n"], k=size))
        for size in range(0, 400, 4)
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *repetitive_texts,
        "a " * 8,
        "a " * 9,
        long_text,
        f"{long_text} {long_text[5000:9000]}",
        "w " * 60_000,
    ]
    rows = collect_sorted_rows(
        evaluate_quality(create_documents_df(spark, texts), report=METRIC_COLUMNS)
    )
    assert [tuple(row[name] for name in METRIC_COLUMNS) for row in rows] == list(
        map(compute_reference_metrics, texts)
    )


def test_each_rule_rejects_matching_low_quality_text(spark):
    rng = random.Random(1)
    clean_text = generate_text(rng, 100)
    # The low-quality texts and insults are synthetic test data.
    texts_by_rule = {
        None: f"{clean_text} Only a stupid price: 5 $ & 3 %.\nYes.\nYes.",
        "too_short": generate_text(rng, 19),
        "repeated_phrases": f"{clean_text} {clean_text[:200]}",
        "repeated_lines": "\n".join(
            f"{generate_text(rng, 9)}\nRead more" for _ in range(12)
        ),
        "symbols": clean_text.replace(" ", " | "),
        "shouting": clean_text.upper(),
        "few_letters": " ".join(str(rng.random())[:8] for _ in range(50)),
        "word_length": " ".join(
            generate_text(rng, 5).replace(" ", "") for _ in range(30)
        ),
        "abuse": f"You idiot, {clean_text} What a MORON!",
    }
    rows = collect_sorted_rows(
        evaluate_quality(create_documents_df(spark, list(texts_by_rule.values())))
    )
    assert [(row["rejected_by"], row["kept"]) for row in rows] == [
        (name, name is None) for name in texts_by_rule
    ]


def test_insult_count_matches_whole_words_case_insensitively(spark):
    # The insults are synthetic test data.
    expected_counts = {
        " ".join(INSULTS): len(INSULTS),
        "IDIOTS,Scumbag!\n1jerk_": 3,
        "dumbbell éscum trashé": 0,
        None: 0,
    }
    assert collect_column(
        evaluate_quality(
            create_documents_df(spark, list(expected_counts)), report=["n_insults"]
        ),
        "n_insults",
    ) == [*expected_counts.values()]


def test_rules_are_ordered_by_rejection_throughput(spark):
    rule_stats = {
        "dear": (90, 30.0),
        "idle": (0, 2.0),
        "cheap": (10, 1.0),
        "free": (0, 1.0),
    }
    estimates = [
        RuleEstimate(QualityRule(name, TOO_SHORT.rejects), *stats)
        for name, stats in rule_stats.items()
    ]
    assert [
        estimate.rule.name for estimate in sort_by_rejection_throughput(estimates)
    ] == ["cheap", "dear", "free", "idle"]

    texts_df = create_documents_df(
        spark, ["short one"] * 7 + [generate_text(random.Random(2), 50)]
    ).select("text")
    top_estimate = sort_by_rejection_throughput(
        estimate_rules(texts_df, DEFAULT_RULES[::-1], (), sample_size=100)
    )[0]
    assert (top_estimate.rule, top_estimate.rejected) == (TOO_SHORT, 7)


def test_rule_evaluation_short_circuits_after_rejection(spark, monkeypatch):
    raising_rule = QualityRule(
        "trap", lambda metrics: raise_error(metrics["n_words"].cast("string")).isNull()
    )
    monkeypatch.setattr(
        quality,
        "estimate_rules",
        lambda *_: [
            RuleEstimate(raising_rule, 1, 1.0),
            RuleEstimate(TOO_SHORT, 2, 1.0),
        ],
    )
    assert (
        collect_column(
            evaluate_quality(create_documents_df(spark, [None, "", "few words"])),
            "rejected_by",
        )
        == ["too_short"] * 3
    )


def test_handles_empty_input_and_preserves_other_columns(spark):
    assert evaluate_quality(create_documents_df(spark, [])).collect() == []
    docs_df = create_documents_df(spark, ["a", "a"], [None, None])
    output_columns = [*METRIC_COLUMNS, "rejected_by", "kept"]
    assert_preserves_other_columns(
        lambda df: evaluate_quality(df, report=METRIC_COLUMNS), docs_df, output_columns
    )


def test_generated_documents_match_labels_without_shuffle_or_python_udfs(spark):
    result = run_quality_rules(spark, get_scale_dir("sf0.01"))
    rows = collect_sorted_rows(result)
    for row, doc in zip(rows, load_generated_rows("documents"), strict=True):
        word_count, *_, repeated_word_count = metrics = compute_reference_metrics(
            doc["text"]
        )
        assert tuple(row[name] for name in METRIC_COLUMNS) == metrics
        assert row["base_failed"] == (
            word_count < 20 or 100 * repeated_word_count > 30 * word_count
        )
        assert not (row["base_failed"] and row["kept"])
    labeled_rows = [
        (label, rows[label["doc_id"]]) for label in load_generated_rows("labels")
    ]
    clean_kept_flags = [
        row["kept"]
        for label, row in labeled_rows
        if label["quality"] and not label["toxic"] and not row["base_failed"]
    ]
    low_quality_kept_flags = [
        row["kept"] for label, row in labeled_rows if not label["quality"]
    ]
    assert sum(clean_kept_flags) >= 0.99 * len(clean_kept_flags) and sum(
        low_quality_kept_flags
    ) <= 0.05 * len(low_quality_kept_flags)
    assert not any(
        name in get_physical_plan(result)
        for name in ("Exchange", "Python", "Arrow", "Pandas")
    )
