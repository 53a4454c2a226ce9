"""Pipeline that turns raw documents into a tokenized training mix.

Filters run first to reduce the input to later stages. Redaction runs before mixing so that an upsampled
document is only redacted once. Every stage except the last preserves its input columns. See
``tillflow.llm.stages`` for edge-case handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.llm import stages
from tillflow.llm.mixing import mix_sources
from tillflow.llm.queries import (
    ENCODING_TOKENIZER,
    TRAINING_MIX,
    build_quality_rules,
    read_table,
)
from tillflow.llm.vocabularies import resolve_tokenizer_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    If the ``labels`` table exists, the abuse rule uses it to learn abusive terms in the corpus's languages.
    """
    return stages.drop_low_quality(docs, build_quality_rules(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle similarity of at least 0.8)."""
    return stages.drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags, leaving all other text unchanged."""
    return stages.redact_documents(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source (including null) to its target, emitting a document at most twice with its original ID."""
    return mix_sources(docs, **TRAINING_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its tokens and verify the round trip. Null or empty text yields no tokens."""
    return stages.tokenize_documents(docs, resolve_tokenizer_path(ENCODING_TOKENIZER))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("source_mix", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table in ``sf_dir``, writing each stage's output to a new directory."""
    return stages.run_stages(
        read_table(spark, sf_dir, "documents"), STAGES, sf_dir, output_dir
    )
