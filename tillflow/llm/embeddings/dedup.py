"""Range join that groups embedding vectors into near-duplicate clusters.

On the unit sphere, a minimum cosine similarity is equivalent to a maximum distance. Pivots partition the sphere
into Voronoi cells, and a vector's home cell is that of its nearest pivot. By the triangle inequality, it can
match a vector in another cell only if it lies within that distance of their boundary, so only then is it
replicated there. Each cell is then joined independently (Sarma, He and Chaudhuri, "ClusterJoin", VLDB 2014).

Identical vectors are deduplicated before the join, near duplicates around a pivot are counted without being
compared, and oversized cells are split into tiles. Tasks do not emit matching pairs: each tile outputs a link
count per vector and a spanning forest of the links.

Pruning effectiveness depends on the data. Clustered vectors are rarely replicated. Vectors spread uniformly
over many dimensions lie near every boundary, which makes the cost quadratic in the number of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from tillflow.llm.arrays import lengths_to_offsets, union_components
from tillflow.llm.batches import add_library_to_worker_path
from tillflow.llm.embeddings.pivots import TOLERANCE, PivotCells, l2_normalize
from tillflow.llm.frames import AliasedInput, eager_shuffle_cleanup
from tillflow.llm.tiles import replicate_to_tiles
from tillflow.operators.evaluation import materialize, materialize_with_metrics
from tillflow.operators.graph import connected_components
from tillflow.operators.joins import Lookup

_FINGERPRINT_COLUMNS = ["hash_a", "hash_b"]
_MIN_PIVOTS = 4
_STRIP_ROWS = 128
# Per-row overhead added to a vector's dimension when sizing blocks.
_ROW_WEIGHT = 32


def link_embeddings(
    rows: DataFrame,
    threshold: float = 0.9,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cell_size: int = 2048,
    max_pivots: int = 2048,
    block_numbers: int = 1 << 20,
) -> DataFrame:
    """Link all vectors whose cosine similarity, in double precision, is at least ``threshold``.

    Adds ``n_links``, the number of other rows linked directly; ``component_id``, the minimum id in the connected
    component; and ``kept``, whether the row has that id. One pivot is sampled per ``cell_size`` distinct vectors,
    capped at ``max_pivots`` to bound the broadcast size, and each task compares blocks of about ``block_numbers``
    vector elements. These tuning parameters do not affect the result.

    Vectors that are null, empty, all zero, or contain a null or non-finite value are never linked, and neither are
    vectors of different dimensions. Duplicate rows link to each other. A null id is treated as the largest id.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold lies between -1 and 1")
    add_library_to_worker_path(rows.sparkSession)
    aliased = AliasedInput(rows)
    vector = aliased[vector_col].cast("array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    hashed_df = aliased.rows.withColumns(
        {
            name: when(is_valid, xxhash64(lit(name), vector))
            for name in _FINGERPRINT_COLUMNS
        }
    )
    row_id = aliased.sortable_id(id_col)

    with eager_shuffle_cleanup(rows.sparkSession):
        distinct_df = (
            hashed_df.filter("hash_a IS NOT NULL")
            .groupBy(*_FINGERPRINT_COLUMNS)
            .agg(
                F.min(row_id).alias("id"),
                count("*").alias("copies"),
                first(vector).alias("vector"),
            )
        )
        nodes_df, metrics = materialize_with_metrics(
            distinct_df.withColumn("node", monotonically_increasing_id()),
            nodes=count("*"),
        )
        num_pivots = min(
            max(math.ceil(metrics["nodes"] / cell_size), _MIN_PIVOTS), max_pivots
        )
        routed_df = materialize(
            _assign_regions(
                nodes_df,
                _sample_pivots(nodes_df, metrics["nodes"], num_pivots, threshold),
                threshold,
            )
        )
        tile_links_df = (
            replicate_to_tiles(
                _explode_region_members(routed_df),
                block_numbers,
                bipartite=col("is_core"),
            )
            .groupBy("tile")
            .applyInArrow(
                lambda tile: _join_tile(tile, threshold),
                "node long, links long, root long",
            )
        )
        links_df = materialize(tile_links_df.union(_build_core_edges(routed_df)))
        results_lookup = Lookup(
            _compute_dedup_results(nodes_df, links_df), _FINGERPRINT_COLUMNS
        )

    is_kept = coalesce(col("smallest") == row_id, lit(True))
    return aliased.restore(
        results_lookup.join(hashed_df, "left"),
        n_links=coalesce("n_links", lit(0)),
        component_id=when(is_kept, aliased[id_col].cast("long")).otherwise(
            col("smallest")
        ),
        kept=is_kept,
    )


def _sample_pivots(
    nodes_df: DataFrame, num_nodes: int, num_pivots: int, threshold: float
) -> dict[int, PivotCells]:
    """Sample pivots deterministically and return their cells, keyed by vector dimension."""
    sample_modulus = max(num_nodes // (4 * num_pivots), 1)
    sample_df = (
        nodes_df.filter(pmod("hash_a", lit(sample_modulus)) == 0)
        .orderBy("hash_b")
        .limit(num_pivots)
        .select("vector")
    )
    return {
        dim: PivotCells(_to_scaled_matrix(group), threshold)
        for dim, group in _group_by_dimension(sample_df.toArrow())
    }


def _assign_regions(
    nodes_df: DataFrame, cells_by_dim: Mapping[int, PivotCells], threshold: float
) -> DataFrame:
    """Assign each vector its ``home`` and replica (``visited``) regions. Dimensions with no pivot get an arbitrary one."""
    broadcast_cells = nodes_df.sparkSession.sparkContext.broadcast(cells_by_dim)

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, _STRIP_ROWS)
            for batch in batches
            for start in range(0, len(batch), _STRIP_ROWS)
        )
        for chunk in chunks:
            for dim, group in _group_by_dimension(chunk):
                cells = broadcast_cells.value.get(dim) or PivotCells(
                    np.ones((1, dim)), threshold
                )
                home_regions, replica_mask = cells.route(_to_scaled_matrix(group))
                replica_regions = pa.ListArray.from_arrays(
                    lengths_to_offsets(replica_mask.sum(axis=1)),
                    np.nonzero(replica_mask)[1],
                )
                yield group.append_column("home", pa.array(home_regions)).append_column(
                    "visited", replica_regions
                )

    schema = (
        "node long, copies long, vector array<double>, home long, visited array<long>"
    )
    return nodes_df.select("node", "copies", "vector").mapInArrow(route_batches, schema)


def _explode_region_members(routed_df: DataFrame) -> DataFrame:
    """Explode each vector into one row for its home region and one ``passive`` row per replica region."""
    return routed_df.select(
        "*", explode(array_prepend("visited", col("home"))).alias("region")
    ).selectExpr(
        "node",
        "copies",
        "vector",
        "xxhash64(size(vector), region) AS group",
        "region % 2 = 1 AS is_core",
        "region <> home AS passive",
        f"size(vector) + {_ROW_WEIGHT} AS weight",
    )


def _build_core_edges(routed_df: DataFrame) -> DataFrame:
    """Return link counts and roots, in the ``_join_tile`` schema, for the members of each core, which form a clique."""
    members_df = routed_df.filter("home % 2 = 1").selectExpr(
        "node", "copies", "xxhash64(size(vector), home) AS core"
    )
    cores_df = members_df.groupBy("core").agg(
        F.sum("copies").alias("all_copies"), F.min("node").alias("root")
    )
    linked_df = (
        Lookup(cores_df, ["core"]).join(members_df).filter("all_copies > copies")
    )
    return linked_df.selectExpr("node", "all_copies - copies AS links", "root")


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare the vectors in a tile and return each linked node with its linked row count and component ``root``."""
    nodes, copies, sides = (
        tile[name].to_numpy() for name in ("node", "copies", "side")
    )
    vectors = _to_scaled_matrix(tile)
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    right_normalized = l2_normalize(vectors[right]).T
    link_counts = np.zeros(len(nodes), np.int64)
    labels = np.arange(len(nodes))
    for start in range(0, len(left), _STRIP_ROWS):
        chunk = left[start : start + _STRIP_ROWS]
        similarities = (l2_normalize(vectors[chunk]) @ right_normalized).ravel()
        candidates = np.flatnonzero(similarities >= threshold - TOLERANCE)
        src = chunk[candidates // len(right)]
        dst = right[candidates % len(right)]
        is_link = np.ones(len(candidates), bool)
        # Normalization adds rounding error, so recheck borderline pairs on the unnormalized vectors. Exact ties link.
        borderline = np.flatnonzero(similarities[candidates] < threshold + TOLERANCE)
        for batch in np.array_split(borderline, len(borderline) // _STRIP_ROWS + 1):
            a, b = src[batch], dst[batch]
            is_link[batch] = (vectors[a] * vectors[b]).sum(axis=1) / np.sqrt(
                squared_norms[a] * squared_norms[b]
            ) >= threshold
        is_link &= (src < dst) | (sides[src] != 0)
        src, dst = src[is_link], dst[is_link]
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        union_components(labels, src, dst)
    return pa.table(
        {"node": nodes, "links": link_counts, "root": nodes[labels]}
    ).filter(link_counts > 0)


def _compute_dedup_results(nodes_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Compute ``n_links`` and the component's minimum id (``smallest``) for each vector with a link or duplicate."""
    edges_df = links_df.filter("node <> root").selectExpr(
        "node AS source", "root AS target"
    )
    linked_nodes_df = (
        links_df.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(connected_components(edges_df), "node")
    )
    members_df = materialize(
        Lookup(linked_nodes_df, ["node"])
        .join(nodes_df.drop("vector"), "left", skewed=False)
        .withColumn("component", coalesce("component", "node"))
        .withColumn("n_links", expr("coalesce(links, 0) + copies - 1"))
        .filter("n_links > 0")
    )
    min_id_lookup = Lookup(
        members_df.groupBy("component").agg(F.min("id").alias("smallest")),
        ["component"],
    )
    return min_id_lookup.join(members_df).select(
        *_FINGERPRINT_COLUMNS, "n_links", "smallest"
    )


def _group_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    dims = np.asarray(pc.list_value_length(rows["vector"]))
    return ((dim, rows.filter(dims == dim)) for dim in np.unique(dims).tolist())


def _to_scaled_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Stack same-dimension vectors, scaling each by a power of two. This is exact and prevents overflow when squaring."""
    vectors = np.asarray(pc.list_flatten(rows["vector"])).reshape(len(rows), -1)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)
