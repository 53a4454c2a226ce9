"""Quality rules as a short-circuit cascade, using only Spark SQL expressions.

A document is rejected by the first rule it fails, and later rules are skipped. Rule order affects only the
cost, not which documents are kept. Cost is lowest when rules with the most rejections per unit cost run first
(Hellerstein and Stonebraker, "Predicate migration", 1993). Selectivity and cost are estimated on a sample.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    regexp_count,
    try_divide,
    when,
)

from tillflow.llm.frames import AliasedInput, split_words
from tillflow.llm.text_measures import INSULTS, MEASURES, build_word_pattern
from tillflow.operators.evaluation import materialize, with_pushdown_barrier

# Differences in run time below this are noise.
_MIN_SECONDS = 0.001


@dataclass(frozen=True)
class Measures:
    """Accessor for ``MEASURES`` by name. Those in ``stored`` are read from columns; the rest are computed inline."""

    stored: Collection[str] = ()

    def __getitem__(self, name: str) -> Column:
        return (
            col(name)
            if name in self.stored
            else MEASURES[name](col("text"), col("words")).cast("long")
        )

    def exceeds(
        self, numerator: str, percent: int, denominator: str, allowance: int = 0
    ) -> Column:
        """Check if measure ``numerator`` exceeds ``percent`` of measure ``denominator`` by more than ``allowance``."""
        return 100 * (self[numerator] - allowance) > percent * self[denominator]

    def matches(self, pattern: str) -> Column:
        """Count the matches of a regular expression in the text."""
        return regexp_count("text", lit(pattern))


@dataclass(frozen=True)
class QualityRule:
    """A named predicate that is true for documents to reject."""

    name: str
    rejects: Callable[[Measures], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection count and run time, measured on a sample."""

    rule: QualityRule
    rejected: int
    seconds: float


def make_abuse_rule(extra_insults: Iterable[str] = ()) -> QualityRule:
    """Build a rule rejecting text with at least two insults and at least one per 200 words. Includes ``INSULTS``."""
    pattern = build_word_pattern([*INSULTS, *extra_insults])
    return QualityRule(
        "abuse", lambda m: m.matches(pattern) >= greatest(lit(2), m["n_words"] / 200)
    )


TOO_SHORT = QualityRule("too_short", lambda m: m["n_words"] < 20)
REPEATED_PHRASES = QualityRule(
    "repeated_phrases", lambda m: m.exceeds("n_repeat_words", 30, "n_words")
)
STRUCTURAL_RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    QualityRule(
        "repeated_lines", lambda m: m.exceeds("n_dup_lines", 30, "n_lines", allowance=2)
    ),
    QualityRule(
        "symbols", lambda m: m.exceeds("n_symbols", 10, "n_words", allowance=2)
    ),
    QualityRule("shouting", lambda m: m.exceeds("n_capitals", 50, "word_chars")),
    QualityRule("few_letters", lambda m: m.exceeds("n_non_letters", 50, "word_chars")),
    QualityRule(
        "word_length",
        lambda m: ~try_divide(m["word_chars"], m["n_words"]).between(2, 15),
    ),
)
DEFAULT_RULES = (*STRUCTURAL_RULES, make_abuse_rule())


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    text_col: str = "text",
    report: Sequence[str] = (),
    sample_size: int = 500,
) -> DataFrame:
    """Add the measures named in ``report``, plus ``rejected_by`` and ``kept``, in one pass without a shuffle.

    ``kept`` is true if every rule passes, and is independent of the sample of about ``sample_size`` documents.
    ``rejected_by`` names the first failing rule, which may vary between runs if several rules fail.

    Null or empty text has 0 for every measure and is rejected as too short. A rule that evaluates to null passes.
    Duplicate rows get the same result.
    """
    aliased = AliasedInput(docs)
    texts = aliased.rows.withColumn("text", aliased.text(text_col))
    measures = Measures(report)
    rejection_reason = when(lit(False), lit(None).cast("string"))
    for estimate in sort_by_rejection_throughput(
        estimate_rules(texts.select("text"), rules, report, sample_size)
    ):
        rejection_reason = rejection_reason.when(
            estimate.rule.rejects(measures), estimate.rule.name
        )
    evaluated = with_pushdown_barrier(
        _with_measures(texts, report), rejected_by=rejection_reason
    )
    return aliased.restore(
        evaluated, *report, "rejected_by", kept=col("rejected_by").isNull()
    )


def estimate_rules(
    texts: DataFrame,
    rules: Sequence[QualityRule],
    report: Sequence[str],
    sample_size: int,
) -> list[RuleEstimate]:
    """Benchmark each rule on a sample of the ``text`` column. Measures in ``report`` are precomputed and not timed."""
    fraction = min(sample_size / max(texts.count(), 1), 1.0)
    sample = materialize(
        _with_measures(texts.sample(fraction, seed=0), report).repartition(1)
    )

    def run_benchmark(condition: Column) -> tuple[int, float]:
        count_query = sample.agg(count_if(condition))
        start_time = time.perf_counter()
        return count_query.collect()[0][0], time.perf_counter() - start_time

    overhead = min(run_benchmark(col("text").isNull())[1] for _ in range(2))
    results = [(rule, *run_benchmark(rule.rejects(Measures(report)))) for rule in rules]
    return [
        RuleEstimate(rule, rejected, max(seconds - overhead, _MIN_SECONDS))
        for rule, rejected, seconds in results
    ]


def sort_by_rejection_throughput(
    estimates: Sequence[RuleEstimate],
) -> list[RuleEstimate]:
    """Sort by rejections per second, descending, breaking ties by lowest run time."""
    return sorted(
        estimates,
        key=lambda estimate: (-estimate.rejected / estimate.seconds, estimate.seconds),
    )


def _with_measures(texts: DataFrame, report: Sequence[str]) -> DataFrame:
    with_words = with_pushdown_barrier(texts, words=split_words(col("text")))
    return (
        with_pushdown_barrier(with_words, **{name: Measures()[name] for name in report})
        if report
        else with_words
    )
