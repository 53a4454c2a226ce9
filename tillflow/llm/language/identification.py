"""Train the language identification model on a bounded sample and apply it to every word of a DataFrame."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    substring,
    when,
    xxhash64,
)

from tillflow.llm.arrays import split_by_weight, find_run_starts
from tillflow.llm.batches import with_computed_columns
from tillflow.llm.frames import AliasedInput
from tillflow.llm.language.crf import LanguageModel
from tillflow.llm.language.words import WordBatch
from tillflow.operators.ranking import top_k_per_group

UNDETERMINED = "und"
PASSAGE_LENGTH = 1000

# Each passage is one CRF sequence. Split at whitespace where possible.
_PASSAGE_PATTERN = re.compile(
    rf".{{1,{PASSAGE_LENGTH}}}(?:\s|\Z)|.{{1,{PASSAGE_LENGTH}}}", re.DOTALL
)
# Inference batch size, measured in characters times the number of languages.
_STEP_SIZE = 1 << 21


def fit_language_model(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
    passages_per_language: int = 600,
    max_languages: int = 128,
) -> LanguageModel:
    """Train a model on at most ``passages_per_language`` documents for each language in ``label_col``.

    Each sampled document contributes one passage of up to ``PASSAGE_LENGTH`` characters from a random offset.
    IDs only seed the sampling, so the model is independent of partitioning. Rows with no label or no letters
    are ignored; if none remain, the model has no languages. More than ``max_languages`` distinct labels raise
    ``ValueError``, which bounds the size of both the sample and the broadcast model.
    """
    aliased = AliasedInput(docs)
    labeled_df = aliased.rows.select(
        aliased[label_col].cast("string").alias("language"),
        make_valid_utf8(aliased.text(text_col)).alias("text"),
        xxhash64(aliased[id_col]).alias("lot"),
    ).filter(col("language").isNotNull() & col("text").rlike(r"\p{L}"))
    counts = labeled_df.groupBy("language").count().limit(max_languages + 1).collect()
    if len(counts) > max_languages:
        raise ValueError(f"{label_col} holds more than {max_languages} languages")

    # Downsample first so that even the largest language can be ranked in a single task.
    moduli = [
        when(col("language") == name, max(count // (2 * passages_per_language), 1))
        for name, count in counts
    ]
    downsampled_df = labeled_df.filter(pmod("lot", coalesce(*moduli, lit(1))) == 0)
    start = (
        pmod(F.hash("lot"), greatest(length("text") - PASSAGE_LENGTH + 1, lit(1))) + 1
    )
    passages_df = downsampled_df.withColumn(
        "text", substring("text", start, PASSAGE_LENGTH)
    )
    sample_df = top_k_per_group(
        passages_df, ["language"], ["lot", "text"], passages_per_language
    )
    return LanguageModel.fit(
        sorted(map(tuple, sample_df.select("language", "text").collect()))
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Label words with forward-backward and add ``lang_pred``, ``score`` and ``lang_spans``, without a shuffle.

    ``lang_pred`` is the language with the largest expected share of the words, and ``score`` is that share. Ties
    go to the name that sorts first. ``lang_spans`` lists runs of words in the same language as end-exclusive
    code point offsets. A text that is null or has no letters gets ``und`` with score 0, as does every text if
    the model has no languages.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(batch: pa.Array) -> list:
        words_by_language, spans = label_texts(
            broadcast_model.value, batch.fill_null("").to_pylist()
        )
        shares = words_by_language / np.maximum(words_by_language.sum(axis=0), 1)
        # Prepend a zero row for UNDETERMINED, which argmax selects only when every language's share is zero.
        shares = np.vstack((np.zeros(len(batch)), shares))
        names = pa.array([UNDETERMINED, *broadcast_model.value.languages])
        return [names.take(shares.argmax(axis=0)), shares.max(axis=0), spans]

    output_schema = "lang_pred string, score double, lang_spans array<struct<lang: string, start: long, end: long>>"
    return with_computed_columns(
        docs, text_col, predict_batch, output_schema, batch_bytes=4 << 20
    )


def label_texts(
    model: LanguageModel, texts: Sequence[str]
) -> tuple[np.ndarray, list[list[tuple[str, int, int]]]]:
    """Return expected word counts by language (rows) and text (columns), and each text's language spans."""
    totals = np.zeros((len(model.languages), len(texts)))
    spans = [[] for _ in texts]
    if not model.languages:
        return totals, spans
    bounds = [
        (i, *match.span())
        for i, text in enumerate(texts)
        for match in _PASSAGE_PATTERN.finditer(text)
    ]
    text_ids, starts, ends = np.array(bounds, np.int64).reshape(-1, 3).T
    for chunk in split_by_weight(
        ends - starts, _STEP_SIZE // max(len(model.languages), 4)
    ):
        words = WordBatch([texts[i][start:end] for i, start, end in bounds[chunk]])
        marginals = model.marginals(words)
        word_text_ids, offsets = np.repeat(text_ids[chunk], words.counts), np.repeat(
            starts[chunk], words.counts
        )
        totals += [np.bincount(word_text_ids, probs, len(texts)) for probs in marginals]

        labels = marginals.argmax(axis=0)
        run_starts = find_run_starts(word_text_ids * len(model.languages) + labels)
        for first, last in zip(
            run_starts, np.append(run_starts, len(labels))[1:] - 1, strict=True
        ):
            text_spans = spans[word_text_ids[first]]
            language = model.languages[labels[first]]
            start = (
                text_spans.pop()[1]
                if text_spans and text_spans[-1][0] == language
                else int(offsets[first] + words.starts[first])
            )
            text_spans.append((language, start, int(offsets[last] + words.ends[last])))
    return totals, spans
