"""Small test corpora and naive reference implementations of the operators. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import get_scale_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r ",
    "word",
    "a\x00b \x1c\x1f c\xa0d e\u0085f",
    "İstanbul ΟΔΟΣ Straße ǅ é ́x",
    "漢字とかな、한글。😀👩‍👩‍👧 \U0010ffff﻿",
    "it's we'll 'll ''s I'M 1234 5.6e7 ٣½",
    "<|endoftext|> a<|endoftext|><|startoftext|>b <|ENDOFTEXT|> </s>",
]

# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMN_NAMES = """
    id node group tile shard bucket row words size end due lot weight content text_hash hash_a keeper input_0
    _salt _slice _right_id a.b `quoted`
""".split()


def generate_text(
    rng: random.Random,
    num_words: int,
    syllables: Sequence[str] = "ka lo mi ne su ta ri po ve da".split(),
) -> str:
    """Generate ``num_words`` space-separated words from random syllables."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1) + "x"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns. IDs default to a sequence starting at 0."""
    ids = list(range(len(texts)) if ids is None else ids)
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )


def load_generated_rows(table_name: str, scale: str = "sf0.01") -> list[dict]:
    """Load the rows of a generated table, sorted by its first column."""
    arrow_table = pq.read_table(f"{get_scale_dir(scale)}/{table_name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def collect_column(df: DataFrame, column_name: str) -> list:
    """Collect the values of one column, sorted by the DataFrame's first column."""
    return [row[column_name] for row in collect_sorted_rows(df)]


def collect_sorted_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, sorted by the first column with nulls last."""
    arrow_table = df.toArrow()
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def assert_preserves_other_columns(
    operator, df: DataFrame, output_cols: Sequence[str]
) -> None:
    """Assert that ``operator`` overwrites columns named like its outputs and passes all others through unchanged."""
    passthrough_names = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in output_cols
    ]
    extra_cols = [lit(name).alias(name) for name in passthrough_names] + [
        create_map(lit("k"), lit(1)).alias("tags")
    ]
    result_df = operator(
        df.select(
            "*",
            *extra_cols,
            *[lit("stale").alias(name.upper()) for name in output_cols],
        )
    )
    assert result_df.columns == [*df.columns, *passthrough_names, "tags", *output_cols]
    rows = result_df.collect()
    assert rows and all(row[name] == name for row in rows for name in passthrough_names)
    assert all(row["tags"] == {"k": 1} and "stale" not in row for row in rows)


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    edges = list(edges)
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels
