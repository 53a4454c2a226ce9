"""Test the corpus pipeline end to end: each stage filters or transforms the previous stage's output."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import replace_random_words, generate_text
from tillflow.llm.queries import ENCODING_TOKENIZER
from tillflow.llm.vocabularies import resolve_tokenizer_path

EXTRA_COLUMNS = ("kept", "rejected_by", "component_id", "redacted", "size", "copies")


def write_documents(spark, data_dir, rows):
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string"
    )
    docs = docs.withColumns(
        {
            "n_chars": length("text").cast("long"),
            **{name: lit(name) for name in EXTRA_COLUMNS},
        }
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    return docs


def test_pipeline_filters_deduplicates_redacts_mixes_and_encodes(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [generate_text(rng, 200) for _ in range(30)] + [
        generate_text(rng, 5000)
    ]
    # The email address is made up for the test.
    pii_text = f"{generate_text(rng, 50)} ann@example.org"
    dirty_texts = [
        pii_text,
        None,
        "",
        "spam " * 100,
        clean_texts[0].upper(),
        clean_texts[1],
        replace_random_words(rng, clean_texts[2], 2),
    ]
    rows = [
        (doc_id, text, None, ("a", "b", None)[doc_id % 3])
        for doc_id, text in enumerate(clean_texts + dirty_texts)
    ]
    docs = write_documents(spark, tmp_path, [*rows, rows[3]])

    encoded = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
    stage_outputs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(result.dtypes == docs.dtypes for result in stage_outputs)
    filtered, deduplicated, redacted, mixed = (
        result.orderBy("doc_id").collect() for result in stage_outputs
    )

    assert [row.doc_id for row in filtered] == sorted([*range(32), 3, 36, 37])
    assert [row.text for row in deduplicated] == [*clean_texts, pii_text]
    assert redacted[:-1] == deduplicated[:-1]
    assert (redacted[-1].text, redacted[-1].n_chars) == (
        pii_text[:-15] + "[EMAIL]",
        len(pii_text) - 8,
    )
    assert set(mixed) <= set(redacted) and max(Counter(mixed).values()) == 2
    assert all(row[name] == name for row in mixed for name in EXTRA_COLUMNS)

    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(ENCODING_TOKENIZER)
    )
    expected = [(row.doc_id, reference_tokenizer.encode(row.text).ids) for row in mixed]
    assert sorted((row.doc_id, row.token_ids) for row in encoded) == expected
    assert all(row.round_trip for row in encoded)


def test_quality_stage_learns_from_labels_to_drop_unlabelled_toxic_documents(
    spark, tmp_path
):
    rng = random.Random(1)
    # The insult is made up for the test.
    texts = [
        generate_text(rng, 60) + (" Grömpf, grömpf!" if doc_id % 10 == 0 else "")
        for doc_id in range(200)
    ]
    docs = write_documents(
        spark,
        tmp_path,
        [(doc_id, text, None, None) for doc_id, text in enumerate(texts)],
    )
    labels = spark.range(100).selectExpr("id AS doc_id", "int(id % 10 = 0) AS toxic")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    filtered = corpus_pipeline.filter_quality(spark, docs, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in filtered) == [
        doc_id for doc_id in range(200) if doc_id % 10
    ]


def test_handles_empty_input(spark, tmp_path):
    write_documents(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
