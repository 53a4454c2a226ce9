"""Build spanning forests from a pairwise predicate within groups of any size.

Only connectivity matters, so pairs that are already connected are skipped. A group of near duplicates therefore
costs about one comparison per member rather than one per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillflow.llm.arrays import (
    split_by_weight,
    concat_ranges,
    find_run_starts,
    union_components,
)
from tillflow.llm.batches import rebatch_by_key
from tillflow.llm.tiles import replicate_to_tiles
from tillflow.operators.evaluation import materialize, materialize_with_metrics
from tillflow.operators.joins import Lookup

# Takes two arrays of row indices and returns a boolean mask of the pairs that match.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

_PAIRS_PER_BATCH = 1 << 14


def build_spanning_edges(
    members_df: DataFrame,
    make_predicate: Callable[[pa.ChunkedArray], PairPredicate],
    block_weight: int,
    batch_weight: int,
) -> DataFrame:
    """Return ``source`` to ``target`` edges with the same connectivity as all matching pairs within groups.

    Each member has a ``group``, a ``node``, the ``payload`` the predicate reads, a ``weight``, and a ``centrality``
    that is high if it is likely to have many matches. One predicate is built per batch of about ``batch_weight``.

    A group whose total weight exceeds ``block_weight`` is split into blocks, and its most central member, the hub,
    is replicated to each. Members connected to the hub in their block need no comparison with one another. The
    remaining (``loose``) members are then compared with every other member of the group, so no match is missed.
    """

    def link_within_tiles(tiles_df: DataFrame) -> DataFrame:
        def link_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in rebatch_by_key(batches, "tile", "weight", batch_weight):
                yield _link_tiles(table, make_predicate(table["payload"]))

        return (
            tiles_df.repartition("tile")
            .sortWithinPartitions("tile", desc("centrality"), desc("node"))
            .select("tile", "side", "group", "node", "payload", "weight", "needs_hub")
            .mapInArrow(
                link_partition, "group long, node long, root long, loose boolean"
            )
        )

    group_stats_df = members_df.groupBy("group").agg(
        ceil(F.sum("weight") / block_weight).alias("blocks"),
        F.max(struct("centrality", "node"))["node"].alias("hub"),
    )
    sized_df = Lookup(group_stats_df.filter("blocks > 1"), ["group"]).join(
        members_df, "left"
    )
    hashed_block = array(pmod(xxhash64("node"), col("blocks")))
    blocks = when(col("node") == col("hub"), expr("sequence(0, blocks - 1)")).otherwise(
        hashed_block
    )
    blocked_df = sized_df.withColumn("block", explode(blocks)).withColumns(
        {
            "tile": xxhash64("group", "block"),
            "side": lit(0),
            "needs_hub": col("hub").isNotNull(),
        }
    )
    edges_df, metrics = materialize_with_metrics(
        link_within_tiles(blocked_df), loose=count_if("loose")
    )
    if metrics["loose"]:
        disconnected_lookup = Lookup(
            edges_df.filter("loose").select("group", "node", "loose").distinct(),
            ["group", "node"],
        )
        flagged_df = disconnected_lookup.join(
            sized_df.filter("hub IS NOT NULL"), "left", skewed=False
        )
        flagged_df = materialize(
            flagged_df.withColumns(
                {"passive": col("loose").isNull(), "needs_hub": lit(False)}
            )
        )
        edges_df = edges_df.union(
            link_within_tiles(replicate_to_tiles(flagged_df, block_weight))
        )
    return (
        edges_df.filter("node <> root")
        .selectExpr("node AS source", "root AS target")
        .distinct()
    )


def _link_tiles(table: pa.Table, is_match: PairPredicate) -> pa.RecordBatch:
    """Find each node's ``root`` within its tile, and flag nodes disconnected from a required hub as ``loose``."""
    nodes = table["node"].to_numpy()
    sides = table["side"].to_numpy()
    rows = np.arange(len(table))
    starts = find_run_starts(table["tile"].to_numpy())
    sizes = np.diff(starts, append=len(table))
    tile_starts = np.repeat(starts, sizes)
    tile_ends = np.repeat(starts + sizes, sizes)
    labels = rows.copy()

    def union_matching_pairs(left: np.ndarray, right: np.ndarray) -> None:
        candidates = np.flatnonzero(labels[left] != labels[right])
        matches = candidates[is_match(left[candidates], right[candidates])]
        union_components(labels, left[matches], right[matches])

    union_matching_pairs(tile_starts, rows)
    # Sort by component so that each row can skip the rows it is already connected to.
    order = np.argsort(labels, kind="stable")
    run_ends = np.searchsorted(labels[order], labels[order], side="right")
    n_pairs = tile_ends - run_ends
    for chunk in split_by_weight(n_pairs, _PAIRS_PER_BATCH):
        left, right = (
            np.repeat(order[chunk], n_pairs[chunk]),
            order[concat_ranges(run_ends[chunk], n_pairs[chunk])],
        )
        should_compare = sides[left] * sides[right] <= 0
        union_matching_pairs(left[should_compare], right[should_compare])

    disconnected = table["needs_hub"].to_numpy() & (labels != tile_starts)
    edges = pa.record_batch(
        {
            "group": table["group"].to_numpy(),
            "node": nodes,
            "root": nodes[labels],
            "loose": disconnected,
        }
    )
    return edges.filter(disconnected | (labels != rows))
