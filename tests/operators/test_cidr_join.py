"""Test the CIDR containment join and prefix operators against direct range comparisons."""

from __future__ import annotations

import random
from collections import Counter
from ipaddress import IPv4Address, summarize_address_range

import pytest

from tests.support import assert_same_rows, get_physical_plan
from tillflow.operators.cidr_join import BlockIndex, NarrowestBlockIndex
from tillflow.operators.prefixes import prefix_totals, ranges_to_networks

BLOCK_SCHEMA = "first_address long, network_size int"


def span(prefix_length):
    return 1 << (32 - prefix_length)


def generate_blocks_and_boundary_addresses():
    """Return nested CIDR blocks of every prefix length and the addresses on both sides of each boundary."""
    seed_addresses = [0, 2**31, 2**32 - 1, *random.Random(0).sample(range(2**32), 3)]
    blocks = [
        (address // span(prefix_length) * span(prefix_length), prefix_length)
        for address in seed_addresses
        for prefix_length in range(33)
    ]
    boundaries = [
        boundary
        for start, prefix_length in blocks
        for boundary in (start, start + span(prefix_length))
    ]
    return blocks, [
        None,
        *(
            address
            for boundary in boundaries
            for address in (boundary - 1, boundary)
            if 0 <= address < 2**32
        ),
    ]


def find_containing_blocks(address, blocks):
    return [
        (start, prefix_length)
        for start, prefix_length in blocks
        if address is not None and 0 <= address - start < span(prefix_length)
    ]


@pytest.mark.parametrize("match", [BlockIndex.match_addresses, BlockIndex.match_rows])
def test_matches_all_blocks_containing_address(spark, match, either_join_path):
    blocks, addresses = generate_blocks_and_boundary_addresses()
    index = BlockIndex(spark.createDataFrame(blocks, BLOCK_SCHEMA))
    result = match(index, spark.createDataFrame(zip(addresses), "address long"))
    assert_same_rows(
        result,
        [
            (address, *block)
            for address in addresses
            for block in find_containing_blocks(address, blocks)
        ],
    )


def test_attaches_longest_prefix_match(spark, either_join_path):
    blocks, addresses = generate_blocks_and_boundary_addresses()
    blocks = {
        (start, prefix_length) for start, prefix_length in blocks if prefix_length > 3
    }
    index = NarrowestBlockIndex(spark.createDataFrame(blocks, BLOCK_SCHEMA))
    result = index.attach(
        spark.createDataFrame(zip(addresses), "address long"), "block"
    )
    assert_same_rows(
        result.select("address", "block.first_address", "block.network_size"),
        [
            (
                address,
                *max(find_containing_blocks(address, blocks), default=(None, None)),
            )
            for address in addresses
        ],
    )


def test_small_index_uses_broadcast_join_without_shuffle(spark):
    blocks_df = spark.createDataFrame([(0, 0), (256, 24)], BLOCK_SCHEMA)
    addresses_df = spark.range(10**6).toDF("address")
    for result in (
        BlockIndex(blocks_df).match_rows(addresses_df),
        NarrowestBlockIndex(blocks_df).attach(addresses_df, "block"),
    ):
        assert "BroadcastHashJoin" in get_physical_plan(
            result
        ) and "hashpartitioning" not in get_physical_plan(result)


@pytest.mark.parametrize("lengths", [range(33), [24], []])
def test_prefix_totals(spark, lengths):
    rng = random.Random(1)
    rows = [
        (rng.choice([0, 2**31, 2**32 - 2**18]) + rng.randrange(2**18), rng.randrange(9))
        for _ in range(200)
    ]
    expected = Counter()
    for address, amount in rows:
        for prefix_length in lengths:
            expected[
                prefix_length, address // span(prefix_length) * span(prefix_length)
            ] += amount
    result = prefix_totals(
        spark.createDataFrame(rows, "address long, amount long"), lengths, ["amount"]
    )
    assert_same_rows(result, [(*prefix, amount) for prefix, amount in expected.items()])


def test_ranges_to_networks_matches_standard_library(spark):
    rng = random.Random(2)
    ranges = [(0, 2**32), (0, 1), (1, 2**32), (1, 2**32 - 1), (2**31, 2**32)]
    ranges += [
        tuple(sorted(rng.sample(range(limit), 2)))
        for limit in (8, 300, 2**32)
        for _ in range(30)
    ]
    result = ranges_to_networks(
        spark.createDataFrame(ranges, "range_start long, range_end long")
    )
    expected = [
        (start, end, network.prefixlen, int(network.network_address))
        for start, end in ranges
        for network in summarize_address_range(IPv4Address(start), IPv4Address(end - 1))
    ]
    assert_same_rows(
        result.select("range_start", "range_end", "network_size", "first_address"),
        expected,
    )
