"""Jobs that run the corpus operators on a directory of Parquet tables, each returning one audit row per input row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tillflow import filesystem
from tillflow.llm import bpe, language, pii, quality
from tillflow.llm.embeddings import link_embeddings
from tillflow.llm.extraction import extract_main_text
from tillflow.llm.insults import learn_insults
from tillflow.llm.minhash import group_near_duplicates
from tillflow.llm.mixing import plan_mix
from tillflow.llm.substrings import remove_repeated_substrings
from tillflow.llm.token_counts import count_tokens
from tillflow.llm.vocabularies import resolve_tokenizer_path

ENCODING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
TRAINING_MIX = {"weights": (3, 1, 2), "budget": 1.5, "max_copies": 2.0}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_quality_rules(
    docs: DataFrame, data_dir: str
) -> tuple[quality.QualityRule, ...]:
    """Return the default rules, extended with insults learned from ``docs`` if ``data_dir`` has a ``labels`` table."""
    spark = docs.sparkSession
    if not filesystem.exists(spark, f"{data_dir}/labels.parquet"):
        return quality.DEFAULT_RULES
    return (
        *quality.STRUCTURAL_RULES,
        quality.make_abuse_rule(
            learn_insults(docs, read_table(spark, data_dir, "labels"))
        ),
    )


def _read_documents(
    spark: SparkSession, data_dir: str, *more_columns: str
) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *more_columns
    )


def _n_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")


def run_embedding_near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Return each vector's neighbour count, near-duplicate group, and whether it is the group's representative."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return link_embeddings(vectors, threshold).select(
        "vec_id", "n_links", "component_id", "kept"
    )


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's rule-based PII spans, plus all its detected spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return pii.redact_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.CERTAIN_KINDS
        ],
        sha2(serialize_spans(filter_spans(*pii.CERTAIN_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("pii_spans")).alias("spans"),
    )


def run_minhash_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Return each document's shingle count, near-duplicate group, and whether it is the group's representative."""
    grouped = group_near_duplicates(_read_documents(spark, data_dir), shingle_words)
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The ``held_out`` quarter of the documents is excluded from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = _read_documents(spark, data_dir, "lang").withColumn("held_out", held_out)
    model = language.fit_language_model(docs.filter("NOT held_out"))
    return language.identify_languages(docs.drop("lang"), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def run_html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def run_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, and digests of its token IDs and decoded text."""
    path = resolve_tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir)
    return bpe.encode_texts(
        _read_documents(spark, data_dir), path, packed=True, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the training mix, with its source's size and target."""
    mix_plan = plan_mix(_read_documents(spark, data_dir, "source"), **TRAINING_MIX)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", expr("size * copies AS taken")
    )


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main measures, whether it is too short or repetitive, and whether it passes all rules."""
    report = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    measures = quality.Measures(report)
    base_failed = quality.TOO_SHORT.rejects(
        measures
    ) | quality.REPEATED_PHRASES.rejects(measures)
    docs = _read_documents(spark, data_dir)
    evaluated = quality.evaluate_quality(
        docs, build_quality_rules(docs, data_dir), report=report
    )
    return evaluated.select("doc_id", *report, base_failed.alias("base_failed"), "kept")


def run_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``limit`` tokens."""
    token_counts = count_tokens(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return token_counts.select(
        "doc_id", _n_bytes(), "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def run_substring_dedup(
    spark: SparkSession, data_dir: str, length: int = 100
) -> DataFrame:
    """Return the number of duplicate bytes and spans removed from each document, and a digest of what remains."""
    return remove_repeated_substrings(_read_documents(spark, data_dir), length).select(
        "doc_id",
        _n_bytes(),
        (_n_bytes() - F.length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
