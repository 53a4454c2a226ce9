"""Learn the abuse rule's word list from labelled documents, using only Spark SQL expressions.

A static word list covers a single language. Labels identify additional words, in any language, that occur
almost exclusively in toxic documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    broadcast,
    col,
    count,
    count_if,
    explode,
    first,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tillflow.llm.frames import AliasedInput
from tillflow.llm.text_measures import LETTER, phrase_hashes
from tillflow.operators.evaluation import (
    materialize,
    materialize_with_metrics,
    with_pushdown_barrier,
)

_SHINGLE_WORDS = 5
_NUM_MINHASHES = 8
# Longer runs of letters are either sentences without spaces or noise.
_MAX_WORD_LENGTH = 64


def learn_insults(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_words: int = 1000,
    min_share: float = 0.75,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> list[str]:
    """Return up to ``max_words`` lowercase words that indicate toxic documents, in discovery order.

    Training uses the full texts of at most ``max_examples`` labelled ids, sampled by hash. A word is selected
    if at least ``min_share`` of the examples containing it are toxic, with enough support that fewer than one
    false positive is expected across the vocabulary. Toxic examples containing at least two learned words are
    then excluded and the search is repeated, so that a common language can't mask a rare one.

    Null and unmatched labels are ignored, and conflicting labels resolve to toxic. Duplicate rows, identical
    texts and near duplicates count as one example. Null and empty texts contribute nothing, and the result is
    empty unless there are both toxic and non-toxic examples. Ties are broken lexicographically.
    """
    texts_df = materialize(
        _build_training_examples(
            AliasedInput(docs),
            AliasedInput(labels),
            max_examples,
            id_col,
            text_col,
            label_col,
        )
    )
    deduplicated_df = texts_df.join(
        broadcast(_deduplicate_examples(texts_df)), "key", "semi"
    )
    examples_df = materialize(
        deduplicated_df.select("toxic", array_distinct("words").alias("words"))
    )
    learned_words: list[str] = []
    while len(learned_words) < max_words:
        is_covered = col("toxic") & (
            size(F.filter("words", lambda word: word.isin(learned_words))) >= 2
        )
        new_words = _find_toxic_words(
            examples_df.filter(~is_covered),
            min_share,
            learned_words,
            max_words - len(learned_words),
        )
        if not new_words:
            break
        learned_words += new_words
    return learned_words


def _find_toxic_words(
    examples_df: DataFrame, min_share: float, known_words: list[str], limit: int
) -> list[str]:
    """Return up to ``limit`` words significantly associated with toxic examples, excluding ``known_words``."""
    word_counts_df, totals = materialize_with_metrics(
        examples_df.select("toxic", explode("words").alias("word"))
        .filter(length("word") <= _MAX_WORD_LENGTH)
        .groupBy("word")
        .agg(count_if("toxic").alias("toxic"), count("*").alias("all")),
        vocabulary=count("*"),
        toxic=F.sum("toxic"),
        all=F.sum("all"),
    )
    if not totals["toxic"] or totals["toxic"] == totals["all"]:
        return []
    toxic_rate = col("toxic") / col("all")
    base_rate = totals["toxic"] / totals["all"]
    score = col("all") * _kl_divergence(toxic_rate, base_rate)
    candidates_df = word_counts_df.filter(
        (toxic_rate >= max(min_share, base_rate))
        & (score > math.log(totals["vocabulary"]))
    )
    top_words_df = (
        candidates_df.filter(~col("word").isin(known_words))
        .orderBy(score.desc(), "word")
        .limit(limit)
    )
    return [row["word"] for row in top_words_df.collect()]


def _build_training_examples(
    docs: AliasedInput,
    labels: AliasedInput,
    limit: int,
    id_col: str,
    text_col: str,
    label_col: str,
) -> DataFrame:
    """Sample up to ``limit`` labelled ids and return each distinct text's hash ``key``, ``words`` and ``toxic`` label."""
    valid_labels_df = labels.rows.select(
        labels[id_col].alias("id"), labels[label_col].cast("boolean").alias("toxic")
    ).dropna()
    sampled_labels_df = (
        valid_labels_df.groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("id"), "id")
        .limit(limit)
    )
    words = regexp_extract_all(lower(first("text")), lit(f"{LETTER}+"), 0)
    return (
        docs.rows.select(docs[id_col].alias("id"), docs.text(text_col).alias("text"))
        .join(broadcast(sampled_labels_df), "id")
        .groupBy(xxhash64("text").alias("key"))
        .agg(words.alias("words"), F.max("toxic").alias("toxic"))
    )


def _deduplicate_examples(examples_df: DataFrame) -> DataFrame:
    """Deduplicate examples on each MinHash value in turn and return the remaining keys.

    Without this, every word of a toxic text with many near duplicates would be misclassified as an insult.
    """
    words = col("words")
    minhash_cols = [f"least_{seed}" for seed in range(_NUM_MINHASHES)]
    shingles = when(size(words) >= _SHINGLE_WORDS, phrase_hashes(words, _SHINGLE_WORDS))

    def compute_minhash(name: str) -> Column:
        return array_min(
            transform("shingles", lambda shingle: xxhash64(lit(name), shingle))
        ).alias(name)

    shingled_df = with_pushdown_barrier(
        examples_df, shingles=shingles.otherwise(array(xxhash64(words)))
    )
    # Signatures are small and the example count is bounded, so one task can deduplicate without further shuffles.
    signatures_df = shingled_df.select(
        "key", *map(compute_minhash, minhash_cols)
    ).repartition(1)
    for name in minhash_cols:
        signatures_df = (
            signatures_df.groupBy(name)
            .agg(F.min(struct("key", *minhash_cols)).alias("first"))
            .select("first.*")
        )
    return signatures_df.select("key")


def _kl_divergence(rate: Column, base_rate: float) -> Column:
    """Compute the Bernoulli KL divergence D: n draws at ``base_rate`` reach a higher ``rate`` with probability <= exp(-nD)."""

    def compute_term(observed: Column, expected: float) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    return compute_term(rate, base_rate) + compute_term(1 - rate, 1 - base_rate)
