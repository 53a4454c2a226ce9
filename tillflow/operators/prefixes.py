"""Conversions between IPv4 addresses, address ranges and CIDR prefixes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, sequence, when

from tillflow.functions import ipv4

# Prefix lengths grouped by octet, longest prefixes first.
_OCTET_TIERS = (range(25, 33), range(17, 25), range(9, 17), range(0, 9))


def prefix_totals(
    addresses: DataFrame, prefix_lengths: Iterable[int], sum_cols: Sequence[str]
) -> DataFrame:
    """Sum ``sum_cols`` for every prefix of the given lengths that contains an ``address``.

    Returns ``network_size``, ``network`` and the sums. Each octet tier is rolled up from the previous
    one, so a row is exploded into at most eight copies rather than one per prefix length.
    """
    prefix_lengths = set(prefix_lengths)
    sum_exprs = [F.sum(name).alias(name) for name in sum_cols]
    totals, exploded_tiers = addresses, []
    for tier in _OCTET_TIERS:
        if tier[-1] < ipv4.BITS:
            totals = totals.groupBy(
                ipv4.mask_ip("address", tier[-1]).alias("address")
            ).agg(*sum_exprs)
        tier_lengths = lit(sorted(prefix_lengths.intersection(tier))).cast("array<int>")
        exploded_tiers.append(
            totals.select(
                "address", *sum_cols, explode(tier_lengths).alias("network_size")
            )
        )
    network = ipv4.mask_ip("address", "network_size").alias("network")
    return (
        reduce(DataFrame.unionByName, exploded_tiers)
        .groupBy("network_size", network)
        .agg(*sum_exprs)
    )


def ranges_to_networks(ranges: DataFrame) -> DataFrame:
    """Split each half-open range ``[range_start, range_end)`` into a minimal set of CIDR networks.

    Adds ``first_address`` and ``network_size``. For a given prefix length, all networks in a range except
    the first and last merge into supernets. The first is needed if it is the upper half of its supernet,
    and the last if it is the lower half.
    """
    block_size = ipv4.block_size("network_size")
    candidates = ranges.withColumn(
        "network_size", explode(sequence(lit(0), lit(ipv4.BITS)))
    )
    aligned_start = ipv4.mask_ip(col("range_start") + block_size - 1, "network_size")
    aligned_end = ipv4.mask_ip("range_end", "network_size")
    first_network = when(aligned_start.bitwiseAND(block_size) != 0, aligned_start)
    last_network = when(
        aligned_end.bitwiseAND(block_size) != 0, aligned_end - block_size
    )
    return (
        candidates.filter(aligned_start < aligned_end)
        .withColumn("first_address", explode(array(first_network, last_network)))
        .filter(col("first_address").isNotNull())
    )
