"""Group near-duplicate documents with an inverted-index join.

1. Deduplicate documents with identical shingle sets into a single node.
2. Index each node by every (coordinate, value) pair of its signature. Two nodes that match on enough
   coordinates must also match on one of the rarest few of each, so prefix filtering keeps only those postings
   and drops the long posting lists of common shingles (Chaudhuri, Ganti and Kaushik, ICDE 2006).
3. Merge the members of each short posting list with skipping. Long lists are never scanned: a pair's collisions
   in them are counted from its signatures, as in DivideSkip (Li, Lu and Lu, ICDE 2008). A member also skips the
   whole run it is already connected to. Pairs that reach the match threshold form candidate clusters.
4. Verify edges within each cluster against the full shingle sets. Their connected components are the groups.

Steps 3 and 4 process tiles of bounded size and emit spanning forests instead of all pairs.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    first,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from tillflow.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets
from tillflow.llm.batches import with_computed_columns
from tillflow.llm.frames import AliasedInput, eager_shuffle_cleanup
from tillflow.llm.minhash.linking import PairPredicate, build_spanning_edges
from tillflow.llm.minhash.shingles import (
    match_threshold,
    generate_permutations,
    compute_shingle_sets,
    compute_signature,
)
from tillflow.operators.evaluation import materialize
from tillflow.operators.graph import connected_components
from tillflow.operators.joins import Lookup

_ROW_KEY = ["id", "text_hash"]
# When sizing a block of texts, this many bytes count as one additional document.
_BYTES_PER_SLOT = 2048
_WORDS_PER_STEP = 1 << 17


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    coordinates: int = 128,
    miss_rate: float = 1e-6,
    block_size: int = 1024,
) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Adds ``n_shingles``, the size of the set; ``component_id``, the smallest ID in the connected component; and
    ``kept``, which is true for the one document in each component with that ID.

    There are no false positives, and the threshold is inclusive. Signatures of ``coordinates`` values miss a
    pair at the threshold with probability at most ``miss_rate``, and more similar pairs far less often. Each
    task compares blocks of about ``block_size`` documents.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words``
    words yields one shingle. A text that is null or has no words yields none and never matches. Null IDs sort
    last. Among rows with the same ID and text, only one is kept.
    """
    min_matches = (
        match_threshold(coordinates, threshold, miss_rate) if 0 < threshold <= 1 else 0
    )
    if min_matches < 1 or shingle_words < 1:
        raise ValueError(
            f"{coordinates} coordinates can't find {shingle_words}-word shingle sets at {threshold}"
        )
    aliased = AliasedInput(docs)
    text = aliased.text(text_col)
    keyed_df = aliased.rows.withColumns(
        {"id": aliased.sortable_id(id_col), "text_hash": xxhash64(text)}
    )
    texts_df = keyed_df.select(*_ROW_KEY, text.alias("text"))

    with eager_shuffle_cleanup(docs.sparkSession):
        sketches_df = materialize(
            _compute_sketches(texts_df, shingle_words, coordinates)
        )
        nodes_df = materialize(_build_distinct_nodes(sketches_df))
        prefixes_df = materialize(_apply_prefix_filter(nodes_df, min_matches))
        clusters_df = connected_components(
            _find_candidate_edges(prefixes_df, min_matches, block_size)
        )
        members_df = materialize(_get_cluster_texts(clusters_df, prefixes_df, texts_df))
        components_df = connected_components(
            _find_verified_edges(members_df, shingle_words, threshold, block_size)
        )
        results_lookup = Lookup(
            _compute_dedup_results(sketches_df, nodes_df, components_df), _ROW_KEY
        )

    is_first = row_number().over(Window.partitionBy(*_ROW_KEY).orderBy("id")) == 1
    has_smallest_id = col("keeper.id") == col("id")
    return aliased.restore(
        results_lookup.join(keyed_df, skewed=False),
        "n_shingles",
        component_id=when(has_smallest_id, aliased[id_col].cast("long")).otherwise(
            col("keeper.id")
        ),
        kept=has_smallest_id & (col("keeper.text_hash") == col("text_hash")) & is_first,
    )


def _compute_sketches(
    texts_df: DataFrame, shingle_words: int, coordinates: int
) -> DataFrame:
    """Compute each document's shingle count, shingle set ``fingerprint`` and MinHash ``signature``.

    ``codes`` stores one byte per coordinate. That is enough to count collisions: it may overcount slightly by
    chance, but never undercounts.
    """
    permutations = generate_permutations(coordinates)

    def sketch_batch(batch: pa.Array) -> list:
        sets = compute_shingle_sets(batch, shingle_words)
        signatures = [
            compute_signature(shingles, permutations) if len(shingles) else shingles
            for shingles in sets
        ]
        values = np.concatenate(signatures)
        offsets = lengths_to_offsets(list(map(len, signatures)))
        return [
            [len(shingles) for shingles in sets],
            [hashlib.sha256(shingles).digest()[:16] for shingles in sets],
            pa.ListArray.from_arrays(offsets, values.view(np.int64)),
            to_binary_array((values >> np.uint64(56)).astype(np.uint8), offsets),
        ]

    output_schema = (
        "n_shingles long, fingerprint binary, signature array<long>, codes binary"
    )
    return with_computed_columns(texts_df, "text", sketch_batch, output_schema).drop(
        "text"
    )


def _build_distinct_nodes(sketches_df: DataFrame) -> DataFrame:
    """Assign a ``node`` ID to each distinct shingle set, with its row count (``copies``) and min key (``keeper``)."""
    return (
        sketches_df.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min(struct(*_ROW_KEY)).alias("keeper"),
            count("*").alias("copies"),
            first("signature").alias("signature"),
            first("codes").alias("codes"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _apply_prefix_filter(nodes_df: DataFrame, min_matches: int) -> DataFrame:
    """Return the nodes that could have a match, with the posting ``lists`` to search for it.

    A match shares ``min_matches`` posting lists, so at least one is outside the node's ``min_matches - 1`` longest.
    """
    postings_df = nodes_df.select("node", posexplode("signature")).select(
        "node", xxhash64("pos", "col").alias("list")
    )
    shared_lists = Lookup(
        postings_df.groupBy("list")
        .agg(count("*").alias("length"))
        .filter("length > 1"),
        ["list"],
    )
    longest_first = Window.partitionBy("node").orderBy(desc("length"), "list")
    prefixes_df = (
        shared_lists.join(postings_df)
        .withColumn("place", row_number().over(longest_first))
        .filter(col("place") >= min_matches)
        .groupBy("node")
        .agg(collect_list("list").alias("lists"), F.sum("length").alias("centrality"))
    )
    return prefixes_df.join(
        nodes_df.select("node", "keeper", "codes").hint("merge"), "node"
    )


def _find_candidate_edges(
    prefixes_df: DataFrame, min_matches: int, block_size: int
) -> DataFrame:
    def make_collision_predicate(payloads: pa.ChunkedArray) -> PairPredicate:
        codes = flatten_bytes(payloads)[0].reshape(len(payloads), -1)
        return (
            lambda left, right: np.count_nonzero(codes[left] == codes[right], axis=1)
            >= min_matches
        )

    members_df = prefixes_df.selectExpr(
        "explode(lists) AS group",
        "node",
        "centrality",
        "codes AS payload",
        "1 AS weight",
    )
    return build_spanning_edges(
        members_df, make_collision_predicate, block_size, batch_weight=8 * block_size
    )


def _get_cluster_texts(
    clusters_df: DataFrame, prefixes_df: DataFrame, texts_df: DataFrame
) -> DataFrame:
    """Look up a representative text for each node in a candidate cluster."""
    cluster_nodes_df = clusters_df.join(prefixes_df.hint("merge"), "node")
    keys_df = cluster_nodes_df.selectExpr(
        "keeper.*", "component AS group", "node", "centrality"
    )
    weight = octet_length("text").cast("long") + _BYTES_PER_SLOT
    joined_df = Lookup(keys_df, _ROW_KEY).join(texts_df, skewed=False)
    return joined_df.select(
        "group",
        "node",
        "centrality",
        col("text").alias("payload"),
        weight.alias("weight"),
    )


def _find_verified_edges(
    members_df: DataFrame, shingle_words: int, threshold: float, block_size: int
) -> DataFrame:
    cutoff = Fraction(threshold).limit_denominator(10**6)

    def make_jaccard_predicate(texts: pa.ChunkedArray) -> PairPredicate:
        sets = compute_shingle_sets(texts, shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        bitsets = _build_shared_shingle_bitsets(sets, sizes)

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            overlap = np.zeros(len(left), np.int64)
            chunk_size = max(_WORDS_PER_STEP // bitsets.shape[1], 1)
            for chunk in (
                slice(start, start + chunk_size)
                for start in range(0, len(left), chunk_size)
            ):
                overlap[chunk] = np.bitwise_count(
                    bitsets[left[chunk]] & bitsets[right[chunk]]
                ).sum(axis=1)
            return (
                overlap * cutoff.denominator
                >= (sizes[left] + sizes[right] - overlap) * cutoff.numerator
            )

        return is_similar

    return build_spanning_edges(
        members_df, make_jaccard_predicate, block_size * _BYTES_PER_SLOT, batch_weight=1
    )


def _build_shared_shingle_bitsets(
    sets: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Encode each set as a bitset over the shingles that occur in at least two of the sets."""
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (doc_freqs > 1)[shingle_ids]
    columns = lengths_to_offsets(doc_freqs > 1)
    bitsets = np.zeros((len(sets), columns[-1] // 64 + 1), np.uint64)
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    columns = columns[shingle_ids[is_shared]]
    np.add.at(
        bitsets.ravel(),
        rows * bitsets.shape[1] + columns // 64,
        np.uint64(1) << (columns % 64).astype(np.uint64),
    )
    return bitsets


def _compute_dedup_results(
    sketches_df: DataFrame, nodes_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Return each distinct row key with its ``n_shingles`` and its component's canonical row key (``keeper``)."""
    duplicates_df = materialize(
        nodes_df.join(components_df.hint("merge"), "node", "left")
        .filter("component IS NOT NULL OR copies > 1")
        .select(
            "fingerprint", "keeper", coalesce("component", "node").alias("component")
        )
    )
    component_lookup = Lookup(
        duplicates_df.groupBy("component").agg(F.min("keeper").alias("keeper")),
        ["component"],
    )
    canonical_lookup = Lookup(
        component_lookup.join(duplicates_df.drop("keeper")).drop("component"),
        ["fingerprint"],
    )
    joined_df = canonical_lookup.join(sketches_df.drop("signature", "codes"), "left")
    return joined_df.select(
        *_ROW_KEY, "n_shingles", coalesce("keeper", struct(*_ROW_KEY)).alias("keeper")
    ).distinct()
