"""Tiled pairwise comparison within groups that may be too large for one task, without materializing the pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    pmod,
    sequence,
    signum,
    when,
    xxhash64,
)

from tillflow.operators.joins import Lookup


def replicate_to_tiles(
    members: DataFrame, block_weight: int, bipartite: Column | bool = False
) -> DataFrame:
    """Replicate each member to every ``tile`` in which it is compared with other members of its ``group``.

    Members are hashed by ``node`` into blocks with a total ``weight`` of about ``block_weight``. A tile holds
    one or two blocks. Each pair is compared in exactly one tile, except that two ``passive`` members are never
    compared. In a ``bipartite`` group, two active (non-passive) members are not compared either.
    ``side`` is 0 in a single-block tile. In a two-block tile it is -1 or 1, and only opposite sides are compared.
    """

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("weight")).otherwise(0)) / block_weight)

    is_passive = col("passive")
    active_blocks = col("active_blocks")
    passive_blocks = col("passive_blocks")
    block_counts = members.groupBy("group").agg(
        count_blocks(~is_passive).alias("active_blocks"),
        count_blocks(is_passive).alias("passive_blocks"),
    )
    node_hash = xxhash64("node")
    block = col("block")
    partner = col("partner")
    first_partner = when(~is_passive & bipartite, active_blocks).otherwise(0)
    last_partner = (
        when(is_passive, active_blocks).otherwise(active_blocks + passive_blocks) - 1
    )
    partner_blocks = when(
        first_partner <= last_partner, sequence(first_partner, last_partner)
    )
    return (
        Lookup(block_counts.filter(active_blocks > 0), ["group"])
        .join(members)
        .withColumn(
            "block",
            when(is_passive, active_blocks + pmod(node_hash, passive_blocks)).otherwise(
                pmod(node_hash, active_blocks)
            ),
        )
        .withColumn("partner", explode(partner_blocks))
        .select(
            *members.columns,
            xxhash64("group", least(block, partner), greatest(block, partner)).alias(
                "tile"
            ),
            signum(block - partner).cast("byte").alias("side"),
        )
    )
