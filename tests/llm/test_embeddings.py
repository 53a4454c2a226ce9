"""Test the embedding range join against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.support import (
    assert_preserves_other_columns,
    load_generated_rows,
    collect_sorted_rows,
    find_connected_components,
)
from tests.support import get_scale_dir
from tillflow.llm.embeddings import link_embeddings
from tillflow.llm.embeddings.pivots import PivotCells, l2_normalize
from tillflow.llm.queries import run_embedding_near_duplicates


def create_embeddings_df(spark, vectors, ids=None):
    rows = zip(range(len(vectors)) if ids is None else ids, vectors, strict=True)
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def brute_force_dedup(vectors, threshold=0.9):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    components = find_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (adjacency[vec_id].sum() - 1, component_id, vec_id == component_id)
        for vec_id, component_id in components.items()
    ]


def collect_dedup_results(result):
    return [
        (row["n_links"], row["component_id"], row["kept"])
        for row in collect_sorted_rows(result)
    ]


@pytest.mark.parametrize(
    ("dimensions", "threshold", "broadcast_bytes"), [(3, 0.995, "10m"), (24, 0.9, "-1")]
)
def test_matches_brute_force_across_cells_with_duplicates_and_dense_cluster(
    spark, configure, dimensions, threshold, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    rng = np.random.default_rng(dimensions)
    base_vectors = rng.normal(size=(400, dimensions))
    neighbours = base_vectors[rng.integers(30, size=200)] + rng.normal(
        scale=0.33, size=(200, dimensions)
    )
    dense_cluster = base_vectors[0] + rng.normal(scale=0.01, size=(250, dimensions))
    vectors = rng.permutation(
        np.concatenate(
            (
                base_vectors,
                neighbours,
                dense_cluster,
                base_vectors[[1] * 60],
                base_vectors[2:9] * 3,
            )
        )
    )
    result = link_embeddings(
        create_embeddings_df(spark, vectors.tolist()),
        threshold,
        cell_size=30,
        block_numbers=1500,
    )
    assert collect_dedup_results(result) == brute_force_dedup(vectors, threshold)


def test_vectors_far_from_boundaries_are_not_replicated_to_other_cells():
    vectors = np.repeat(np.eye(8), 20, axis=0) + np.random.default_rng(0).normal(
        scale=0.06, size=(160, 8)
    )
    primary_regions, replica_mask = PivotCells(np.eye(8), 0.95).route(vectors)
    replicated_indices, replica_regions = np.nonzero(replica_mask)
    assert (primary_regions // 2).tolist() == np.repeat(np.arange(8), 20).tolist()
    assert (
        0 < len(replicated_indices) < 160
        and (replica_regions == primary_regions[replicated_indices] + 1).all()
    )


def test_near_duplicates_share_one_core_region_without_replication():
    near_duplicates = 1 + np.random.default_rng(0).normal(scale=0.05, size=(500, 64))
    primary_regions, replica_mask = PivotCells(near_duplicates[:20], 0.9).route(
        near_duplicates
    )
    assert (primary_regions == 1).all() and not replica_mask.any()


@pytest.mark.parametrize("threshold", [-0.5, 0.3, 0.9, 0.99])
@pytest.mark.parametrize("dimensions", [2, 3, 6])
def test_every_similar_pair_is_colocated_exactly_once(dimensions, threshold):
    vectors = l2_normalize(
        np.random.default_rng(dimensions).normal(size=(1500, dimensions))
    )
    primary_regions, replica_mask = PivotCells(vectors[:30], threshold).route(vectors)
    adjacency = vectors @ vectors.T >= threshold
    same_region = primary_regions[:, None] == primary_regions
    assert (
        (
            same_region.astype(int)
            + replica_mask[:, primary_regions]
            + replica_mask[:, primary_regions].T
        )[adjacency]
        == 1
    ).all()
    assert adjacency[same_region & (primary_regions % 2 == 1)].all()


def test_handles_invalid_vectors_threshold_ties_and_extreme_magnitudes(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, None],
        [math.nan, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    # The first two have a cosine similarity of exactly 0.9; the third is just below the threshold with both.
    borderline = [
        [3.0, 1.0, 0.0, 0.0],
        [3.0, 0.0, 1.0, 0.0],
        [3.0, 0.0, 0.0, 1.0000001],
    ]
    scaled = [[1e300, 1e300], [1e-300, 1e-300], [-1.0, -1.0], [1.0]]
    assert collect_dedup_results(
        link_embeddings(
            create_embeddings_df(spark, invalid + borderline + scaled), cell_size=2
        )
    ) == [
        *[(0, vec_id, True) for vec_id in range(8)],
        *[(1, 8, True), (1, 8, False), (0, 10, True)],
        *[(1, 11, True), (1, 11, False), (0, 13, True), (0, 14, True)],
    ]


def test_handles_duplicate_rows_and_null_ids(spark):
    df = create_embeddings_df(
        spark, [[1.0, 0.0], [1.0, 0.0], [1.0, 0.1], [0.0, 1.0]], [5, 5, None, None]
    )
    actual = sorted(
        (row.embedding, row.n_links, row.component_id, row.kept)
        for row in link_embeddings(df).collect()
    )
    assert [row[1:] for row in actual] == [
        (0, None, True),
        (2, 5, True),
        (2, 5, True),
        (2, 5, False),
    ]


def test_handles_empty_input_and_preserves_other_columns(spark, without_broadcasts):
    assert link_embeddings(create_embeddings_df(spark, [])).collect() == []
    df = create_embeddings_df(spark, [[1.0, 2.0]] * 40)
    assert_preserves_other_columns(
        link_embeddings, df, ["n_links", "component_id", "kept"]
    )


def test_matches_brute_force_on_generated_embeddings(spark):
    vectors = np.array([row["embedding"] for row in load_generated_rows("embeddings")])
    assert collect_dedup_results(
        run_embedding_near_duplicates(spark, get_scale_dir("sf0.01"), 0.4)
    ) == brute_force_dedup(vectors, 0.4)
