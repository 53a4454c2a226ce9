"""Document pipeline stages built on the corpus operators, and a runner that applies them in sequence.

Documents have at least ``doc_id``, ``text`` and ``source``. Every stage handles nulls in any column, empty and
very long texts, duplicate rows and empty tables. Columns pass through unchanged unless documented otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tillflow.llm.bpe import encode_texts
from tillflow.llm.frames import AliasedInput
from tillflow.llm.minhash import group_near_duplicates
from tillflow.llm.pii import redact_personal_data
from tillflow.llm.quality import DEFAULT_RULES, QualityRule, evaluate_quality
from tillflow.workspace import Workspace

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataFrame:
    """Keep the documents that pass every quality rule. Null and empty texts are dropped as too short."""
    aliased = AliasedInput(docs)
    return aliased.restore(
        evaluate_quality(aliased.rows, rules, text_col=aliased.alias_of("text")).filter(
            "kept"
        )
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group, and one copy of any duplicate row.

    Texts without words never match other documents, so they are kept.
    """
    aliased = AliasedInput(docs)
    grouped = group_near_duplicates(
        aliased.rows,
        id_col=aliased.alias_of("doc_id"),
        text_col=aliased.alias_of("text"),
    )
    return aliased.restore(grouped.filter("kept"))


def redact_documents(docs: DataFrame) -> DataFrame:
    """Replace the PII in each document with placeholder tags.

    ``n_chars``, if present, is updated for redacted rows. Other rows, including those with null text, are unchanged.
    """
    aliased = AliasedInput(docs)
    redacted_values = {"text": col("redacted"), "n_chars": length("redacted")}
    column_updates = {
        aliased.alias_of(name): when(size("pii_spans") > 0, value).otherwise(
            aliased[name]
        )
        for name, value in redacted_values.items()
        if name in docs.columns
    }
    return aliased.restore(
        redact_personal_data(
            aliased.rows, text_col=aliased.alias_of("text")
        ).withColumns(column_updates)
    )


def tokenize_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the IDs decode back to the text).

    Null or empty text yields no tokens.
    """
    aliased = AliasedInput(docs)
    tokens = encode_texts(
        aliased.rows, tokenizer_path, aliased.alias_of("text"), round_trip=True
    )
    round_trip = col("decoded") == aliased.text("text")
    return aliased.restore(tokens, "token_ids", "n_tokens", round_trip=round_trip).drop(
        "text"
    )


def run_stages(
    docs: DataFrame,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply the named stages in order, and return a DataFrame that reads the last stage's output.

    Each result is written as Parquet under ``output_dir``, by default a new directory on the cluster's shared
    storage, and read back for the next stage, so losing an executor never forces an earlier stage to be recomputed.
    """
    spark = docs.sparkSession
    workspace = Workspace(spark, output_dir)
    for name, stage in stages:
        result = stage(spark, docs, data_dir)
        path = workspace.path(name)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
