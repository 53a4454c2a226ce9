"""Validation of client IP addresses and CIDR blocks, and traffic aggregation by prefix."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    count,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from tillflow.functions import ipv4
from tillflow.functions.aggregates import sum_or_zero
from tillflow.operators.evaluation import materialize_with_metrics
from tillflow.operators.prefixes import prefix_totals
from tillflow.plans.geo_views import filter_valid_blocks, with_network
from tillflow.plans.purchase_views import address_totals, with_address
from tillflow.sources.tables import Tables

ALL_LENGTHS = range(ipv4.BITS + 1)


def parse_client_addresses(purchases: DataFrame, strict: bool = False) -> DataFrame:
    """Return each distinct ``client_ip`` with its validity, integer value, canonical form and purchase count.

    With ``strict``, a malformed address fails the job; nulls are still allowed.
    """
    clients = purchases.groupBy("client_ip").agg(count("*").alias("purchases"))
    return with_address(clients, strict).select(
        "client_ip",
        ipv4.is_valid_ip("client_ip").alias("is_valid"),
        col("address").alias("ip_number"),
        ipv4.number_to_ip("address").alias("canonical_ip"),
        "purchases",
    )


def parse_cidr_blocks(blocks: DataFrame, strict: bool = False) -> DataFrame:
    """Return each distinct ``network`` with its validity, parsed components and address range.

    An address without a prefix length is invalid as a network, but ``address`` is still populated. With
    ``strict``, an invalid network fails the job; nulls are still allowed.
    """
    networks = blocks.groupBy("network").agg(count("*").alias("block_rows"))
    first_address = ipv4.mask_ip("address", "network_size")
    return with_network(networks, strict).select(
        "network",
        ipv4.is_valid_cidr("network").alias("is_valid"),
        "address",
        "network_size",
        first_address.alias("first_address"),
        ipv4.last_address("address", "network_size").alias("last_address"),
        (col("address") != first_address).alias("has_host_bits"),
        "block_rows",
    )


def distinct_prefix_lengths(blocks: DataFrame) -> DataFrame:
    """Return the distinct prefix lengths of the valid networks as ``network_size``."""
    return filter_valid_blocks(blocks).select("network_size").distinct()


def prefix_traffic(
    purchases: DataFrame, prefix_lengths: range = ALL_LENGTHS[1:]
) -> DataFrame:
    """Aggregate purchases, distinct addresses and spend for every prefix with traffic, for subnet lookups."""
    addresses = address_totals(purchases).withColumn("addresses", lit(1).cast("long"))
    return prefix_totals(
        addresses, prefix_lengths, ["purchases", "addresses", "money_spent"]
    )


def prefix_length_profile(purchases: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the block count and matched traffic for each prefix length in the blocks table.

    ``client_networks`` counts the networks of that length with any purchase, whether or not they are in
    ``blocks``. ``matched_purchases`` counts the purchases in those that are.
    """
    traffic = prefix_totals(address_totals(purchases), ALL_LENGTHS, ["purchases"])
    valid_blocks = filter_valid_blocks(blocks).select(
        "network_size", col("address").alias("network"), lit(1).alias("block")
    )
    networks = (
        traffic.unionByName(valid_blocks, allowMissingColumns=True)
        .groupBy("network_size", "network")
        .agg(count("block").alias("block_rows"), F.sum("purchases").alias("purchases"))
    )
    profile = networks.groupBy("network_size").agg(
        F.sum("block_rows").alias("blocks"),
        count("purchases").alias("client_networks"),
        sum_or_zero(when(col("block_rows") > 0, col("purchases"))).alias(
            "matched_purchases"
        ),
    )
    return profile.filter(col("blocks") > 0)


def hierarchical_heavy_networks(
    purchases: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find the networks that are hierarchical heavy hitters among purchases with a valid address.

    A network is a heavy hitter if its ``own_purchases``, which exclude those of heavy-hitter subnets, reach
    ``min_share`` of the total. Only networks whose full count reaches that share can qualify, and there are at
    most ``1 / min_share`` of those per prefix length, so the longest-prefix-first pass runs over a bounded list.
    """
    addresses, metrics = materialize_with_metrics(
        address_totals(purchases).select("address", "purchases"),
        purchases=sum_or_zero("purchases"),
    )
    threshold = math.ceil(Fraction(str(min_share)) * metrics["purchases"])
    candidates = prefix_totals(addresses, ALL_LENGTHS, ["purchases"]).filter(
        col("purchases") >= threshold
    )
    longest_first = sort_array(
        collect_list(struct("network_size", "network", "purchases")), asc=False
    )

    def add_if_heavy(acc: Column, candidate: Column) -> Column:
        subnets = F.filter(
            acc,
            lambda x: ipv4.mask_ip(x.network, candidate.network_size)
            == candidate.network,
        )
        own_purchases = aggregate(
            subnets,
            candidate.purchases,
            lambda remaining, x: remaining - x.own_purchases,
        )
        appended = array_append(
            acc, candidate.withField("own_purchases", own_purchases)
        )
        return when(own_purchases >= threshold, appended).otherwise(acc)

    initial = array().cast(
        "array<struct<network_size:int,network:bigint,purchases:bigint,own_purchases:bigint>>"
    )
    heavy_hitters = candidates.agg(longest_first.alias("all")).select(
        inline(aggregate("all", initial, add_if_heavy))
    )
    return heavy_hitters.select(
        ipv4.format_cidr("network", "network_size").alias("network"),
        "own_purchases",
        "purchases",
    )


def run_parse_client_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every client address and convert it to its integer and canonical forms."""
    return parse_client_addresses(Tables(spark, data_dir).purchases)


def run_parse_cidr_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every network in the blocks table and compute its address range."""
    return parse_cidr_blocks(Tables(spark, data_dir).blocks)


def run_distinct_prefix_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct prefix lengths in the blocks table."""
    return distinct_prefix_lengths(Tables(spark, data_dir).blocks)


def run_prefix_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll purchases up to every enclosing prefix of length 1 to 32."""
    return prefix_traffic(Tables(spark, data_dir).purchases)


def run_prefix_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the block count and matched traffic for each prefix length."""
    tables = Tables(spark, data_dir)
    return prefix_length_profile(tables.purchases, tables.blocks)


def run_hierarchical_heavy_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most specific networks that each account for at least 0.5% of purchases."""
    return hierarchical_heavy_networks(Tables(spark, data_dir).purchases)
