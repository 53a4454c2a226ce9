"""Iterative graph algorithms over edge tables with non-null ``source`` and ``target`` columns.

Each iteration uses a few joins and aggregations with map-side combine, so a node's neighbours are never
collected in one place. Each result is checkpointed, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, pmod, sequence

from tillflow.functions.aggregates import sum_or_zero
from tillflow.operators.evaluation import materialize, materialize_with_metrics
from tillflow.operators.joins import Lookup, get_broadcast_limit
from tillflow.operators.skew import salt_buckets_per_key

_EDGES_PER_TASK = 2_000_000


def with_outgoing_weight(edges: DataFrame) -> DataFrame:
    """Add ``leaving``, the total outgoing ``weight`` of each edge's source. Reads ``edges`` twice."""
    return Lookup(
        edges.groupBy("source").agg(F.sum("weight").alias("leaving")), ["source"]
    ).join(edges)


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, running a fixed number of iterations from uniform scores.

    A node distributes its score over its outgoing edges in proportion to their ``weight``; dangling nodes
    distribute theirs uniformly over all nodes. Scores sum to 1.

    Teleport and dangling mass is redistributed uniformly in each iteration, so the scores form a power series
    with one term per redistribution. All redistributions propagate identically up to a scalar coefficient, so
    a vector of ones is propagated with a single plan, compiled once, and the terms are weighted at the end.
    """
    edges = materialize(edges)
    damped_probability = (col("weight") / col("leaving") * damping).alias("share")
    transitions = with_outgoing_weight(edges).select(
        col("source").alias("node"), "target", damped_probability
    )

    def build_term(node_mass: DataFrame) -> Lookup:
        return Lookup(
            node_mass.toDF("node", "amount"), ["node"], total=sum_or_zero("amount")
        )

    # The first term contains every node, so its size is an upper bound for the later ones.
    terms = [
        build_term(
            edges.select(explode(array("source", "target")), lit(1.0)).distinct()
        )
    ]
    # Every broadcast is collected on the driver first, so their combined size must stay within the limit.
    can_broadcast = terms[0].summary["bytes"] * iterations <= get_broadcast_limit(
        edges.sparkSession
    )
    transitions, join_edges = (
        _prepare_broadcast_join if can_broadcast else _prepare_partitioned_join
    )(transitions)
    try:
        for _ in range(iterations):
            terms.append(
                build_term(
                    join_edges(terms[-1])
                    .groupBy("target")
                    .agg(expr("sum(share * amount)"))
                )
            )
    finally:
        transitions.unpersist()

    coefficients = _redistribution_amounts([term.summary["total"] for term in terms])
    weighted = [
        term.table.withColumn("size", lit(coefficient))
        for term, coefficient in zip(terms, coefficients, strict=True)
    ]
    return (
        reduce(DataFrame.union, weighted)
        .groupBy("node")
        .agg(expr("sum(amount * size) AS score"))
    )


def _prepare_broadcast_join(
    edges: DataFrame,
) -> tuple[DataFrame, Callable[[Lookup], DataFrame]]:
    """Return the cached edges and a reusable function that joins them to a broadcast node table."""
    # Range partitioning by target keeps most sums local to a task, while still splitting a high-degree node's edges.
    edges = materialize(edges.repartitionByRange("target", "node")).persist()
    return edges, lambda nodes: nodes.join(edges)


def _prepare_partitioned_join(
    edges: DataFrame,
) -> tuple[DataFrame, Callable[[Lookup], DataFrame]]:
    """Salt, partition, sort and cache the edges once; return them with a join function that shuffles only nodes."""
    edges, metrics = materialize_with_metrics(edges, edges=count("*"))
    # Every task emits one partial sum per target, so fewer, larger partitions shuffle less data.
    num_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        math.ceil(metrics["edges"] / _EDGES_PER_TASK),
    )
    salt_buckets = salt_buckets_per_key(edges, ["node"])
    salt_buckets = lit(1) if salt_buckets is None else salt_buckets
    salted = edges.withColumn("salt", pmod(F.hash("target"), salt_buckets))
    salted = (
        salted.repartition(num_partitions, "node", "salt")
        .sortWithinPartitions("node", "salt")
        .persist()
    )
    salt_values = explode(sequence(lit(0), salt_buckets - 1))
    return salted, lambda nodes: salted.join(
        nodes.table.withColumn("salt", salt_values).hint("merge"), ["node", "salt"]
    )


def _redistribution_amounts(term_totals: list[float]) -> list[float]:
    """Return the mass each iteration adds to every node so that scores sum to 1, latest iteration first."""
    num_nodes, *propagated_totals = term_totals
    amounts: list[float] = []
    for _ in term_totals:
        propagated_mass = sum(
            amount * total
            for amount, total in zip(amounts, propagated_totals, strict=False)
        )
        amounts.insert(0, (1 - propagated_mass) / max(num_nodes, 1))
    return amounts


def connected_components(edges: DataFrame, max_local_edges: int = 100_000) -> DataFrame:
    """Label each ``node`` with its connected ``component``, identified by one of the component's nodes.

    Edges are undirected. The algorithm uses randomized contraction: each node merges into the neighbour that
    comes first in a new pseudo-random order. Each iteration removes a constant fraction of the nodes, so even
    a long chain takes only O(log n) iterations (Boegeholz, Brand and Todor, "In-database
    connected component analysis", ICDE 2020). Once the contracted graph has at most ``max_local_edges`` edges,
    a single task finishes with union-find, which avoids a long tail of nearly empty iterations.
    """
    edges = materialize(edges.select("source", "target"))
    assignments = None
    for seed in itertools.count():
        leaders = Lookup(_select_leaders(edges, seed), ["node"])
        assignments = (
            materialize(_replace_with_leaders(assignments, "at", leaders))
            if seed
            else leaders.table.toDF("member", "at")
        )
        source_contracted = _replace_with_leaders(edges, "source", leaders)
        contracted = _replace_with_leaders(
            (
                source_contracted
                if leaders.is_broadcast
                else materialize(source_contracted)
            ),
            "target",
            leaders,
        )
        edges, metrics = materialize_with_metrics(
            contracted.where("source <> target").distinct(), edges=count("*")
        )
        if metrics["edges"] <= max_local_edges:
            break
    if metrics["edges"]:
        assignments = materialize(
            _replace_with_leaders(
                assignments, "at", Lookup(_local_components(edges), ["node"])
            )
        )
    return assignments.toDF("node", "component")


def _local_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's smallest node (``leader``). The graph must fit in a single task."""

    def run_union_find(batches):
        parents = {}

        def find_root(node):
            while parents.setdefault(node, node) != node:
                parents[node] = node = parents[parents[node]]
            return node

        for batch in batches:
            for endpoints in zip(batch["source"], batch["target"], strict=True):
                min_root, max_root = sorted(map(find_root, endpoints))
                parents[max_root] = min_root
        yield pd.DataFrame(
            [(node, find_root(node)) for node in parents], columns=["node", "leader"]
        )

    node_type = edges.schema["source"].dataType.simpleString()
    return edges.coalesce(1).mapInPandas(
        run_union_find, f"node {node_type}, leader {node_type}"
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``leader``: the node with the lowest seeded hash among itself and its neighbours."""
    source_key, target_key = (
        f"struct(xxhash64({seed}, {endpoint}) AS lot, {endpoint} AS name)"
        for endpoint in ("source", "target")
    )
    candidates = edges.selectExpr(
        "explode(array(source, target)) AS node",
        f"least({source_key}, {target_key}) AS first",
    )
    return candidates.groupBy("node").agg(expr("min(first).name AS leader"))


def _replace_with_leaders(df: DataFrame, node_col: str, leaders: Lookup) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, leaving unmatched nodes unchanged."""
    joined = leaders.join(df.withColumnRenamed(node_col, "node"), "left")
    return joined.selectExpr(
        *[
            f"coalesce(leader, node) AS {name}" if name == node_col else name
            for name in df.columns
        ]
    )
