"""Cluster clients by their purchases, using a mixture of product distributions fitted by classification EM.

Each iteration counts products per cluster (``taste``) and reassigns every client to its most likely cluster.
Products map to a fixed number of feature slots, which bounds the size of the collected and broadcast counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    arrow_udf,
    col,
    collect_list,
    explode,
    flatten,
    least,
    lit,
    pmod,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from tillflow.operators.evaluation import materialize

# The most popular products each get a dedicated slot; the rest are bucketed into as many shared slots.
_DEDICATED_SLOTS = 8192
_SLOTS = 2 * _DEDICATED_SLOTS
# Total pseudo-count added to each cluster, distributed by global popularity.
_SMOOTHING = 200.0
# Cap on a client's total weight, in products, so that a gateway IP can't dominate a cluster.
_MAX_CLIENT_WEIGHT = 20.0
_HOLDOUT_MODULUS = 8
# Clients are scored in blocks of about this many slots, which bounds memory per task.
_SLOTS_PER_BLOCK = 4096


def learn_tastes(
    baskets: DataFrame, num_clusters: int, iterations: int
) -> tuple[DataFrame, float]:
    """Cluster clients, given ``baskets`` with a ``client_ip`` and its products' popularity ranks (``places``).

    A client may have several baskets, but its products must be unique across them.

    Returns each ``client_ip`` with its cluster (``taste``), number of ``products`` and per-product weight (``voice``),
    along with the mixture weight of cluster popularity versus global popularity. The mixture weight maximizes
    the likelihood of products held out during training, so it is near 0 if clients don't differ.
    """

    def to_slot(rank: Column) -> Column:
        return (
            when(rank < _DEDICATED_SLOTS, rank)
            .otherwise(_DEDICATED_SLOTS + rank % _DEDICATED_SLOTS)
            .cast("int")
        )

    slots = flatten(collect_list(array_distinct(transform("places", to_slot))))
    clients = (
        baskets.groupBy("client_ip")
        .agg(
            F.sum(size("places")).alias("products"),
            sort_array(array_distinct(slots)).alias("slots"),
        )
        .withColumn(
            "held_out",
            F.filter(
                "slots",
                lambda slot: xxhash64("client_ip", slot) % _HOLDOUT_MODULUS == 0,
            ),
        )
        .withColumn("training", array_except("slots", "held_out"))
        .withColumn("voice", least(lit(1.0), _MAX_CLIENT_WEIGHT / col("products")))
        .withColumn("taste", pmod(F.hash("client_ip"), num_clusters))
    )
    clients = materialize(clients)
    for _ in range(iterations):
        clients = _reassign_clusters(
            clients, "training", _sum_slot_weights(clients, "training", num_clusters)
        )
    mixture_weight = _fit_mixture_weight(
        _sum_slot_weights(clients, "training", num_clusters),
        _sum_slot_weights(clients, "held_out", num_clusters),
    )
    clients = _reassign_clusters(
        clients, "slots", _sum_slot_weights(clients, "slots", num_clusters)
    )
    return clients.select("client_ip", "taste", "products", "voice"), mixture_weight


def _sum_slot_weights(
    clients: DataFrame, slots_col: str, num_clusters: int
) -> np.ndarray:
    """Sum client weights into a slot-by-cluster matrix, rounded to remove the effect of summation order."""
    totals = (
        clients.select(explode(slots_col).alias("slot"), "taste", "voice")
        .groupBy("slot", "taste")
        .sum("voice")
    )
    slots, clusters, weights = (
        column.to_numpy() for column in totals.toArrow().columns
    )
    slot_weights = np.zeros((_SLOTS, num_clusters), np.float32)
    slot_weights[slots, clusters] = weights.round(3)
    return slot_weights


def _global_shares(slot_weights: np.ndarray) -> np.ndarray:
    slot_totals = slot_weights.sum(axis=1, keepdims=True) + 0.01
    return slot_totals / slot_totals.sum()


def _reassign_clusters(
    clients: DataFrame, slots_col: str, slot_weights: np.ndarray
) -> DataFrame:
    """Assign each client to its most likely cluster, using leave-one-out counts to avoid favouring its current one."""
    prior = _SMOOTHING * _global_shares(slot_weights)
    broadcast_model = clients.sparkSession.sparkContext.broadcast(
        (slot_weights, prior, np.log(slot_weights.astype(float) + prior))
    )
    cluster_totals = (slot_weights.sum(axis=0) + _SMOOTHING).astype(float)

    def predict_block(
        client_slots: np.ndarray, clusters: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the most likely cluster per row of ``client_slots``, a block of clients with equal slot counts."""
        counts, prior, log_counts = broadcast_model.value
        row_indices = np.arange(len(client_slots))
        length = client_slots.shape[1]
        leave_one_out_counts = np.maximum(
            counts[client_slots, clusters[:, None]] - weights[:, None], 0
        )
        client_log_counts = log_counts[client_slots]
        client_log_counts[row_indices, :, clusters] = np.log(
            leave_one_out_counts + prior[client_slots, 0]
        )
        log_totals = np.tile(np.log(cluster_totals), (len(client_slots), 1))
        log_totals[row_indices, clusters] = np.log(
            cluster_totals[clusters] - length * weights
        )
        return (client_log_counts.sum(axis=1) - length * log_totals).argmax(axis=1)

    @arrow_udf("int")
    def predict_clusters(
        slot_lists: pa.Array, clusters: pa.Array, weights: pa.Array
    ) -> pa.Array:
        flat_slots = slot_lists.flatten().to_numpy()
        lengths = slot_lists.value_lengths().to_numpy()
        offsets = lengths.cumsum() - lengths
        clusters = clusters.to_numpy().copy()
        weights = weights.to_numpy()
        for length in np.unique(lengths[lengths > 0]):
            row_indices = np.flatnonzero(lengths == length)
            block_size = max(_SLOTS_PER_BLOCK // length, 1)
            for block in np.split(
                row_indices, range(block_size, len(row_indices), block_size)
            ):
                clusters[block] = predict_block(
                    flat_slots[offsets[block, None] + np.arange(length)],
                    clusters[block],
                    weights[block],
                )
        return pa.array(clusters)

    return materialize(
        clients.withColumn("taste", predict_clusters(slots_col, "taste", "voice"))
    )


def _fit_mixture_weight(training: np.ndarray, held_out: np.ndarray) -> float:
    slots, clusters = np.nonzero(held_out)
    cluster_probs = (
        training[slots, clusters] / np.maximum(training.sum(axis=0), 1)[clusters]
    )
    global_probs = _global_shares(training)[slots, 0]
    held_out_counts = held_out[slots, clusters]
    return max(
        (i / 20 for i in range(20)),
        key=lambda w: held_out_counts
        @ np.log(w * cluster_probs + (1 - w) * global_probs),
    )
