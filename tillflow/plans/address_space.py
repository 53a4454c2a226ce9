"""Address space analysis of the CIDR blocks table: overlaps, gaps, coverage and CIDR aggregation.

All jobs use the same blocks as the country report: well-formed, without host bits, and with a country
name. Most are sweep-line algorithms over block boundaries. A sweep processes each /16 in parallel, and
only one or two rows from each of the 65,536 /16s are combined in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, shiftright, struct, when

from tillflow.functions import ipv4
from tillflow.functions.aggregates import sum_or_zero
from tillflow.operators.cidr_join import BlockIndex
from tillflow.operators.evaluation import materialize
from tillflow.operators.prefixes import ranges_to_networks
from tillflow.operators.sequences import with_previous, with_running_sums
from tillflow.plans.geo_views import country_entries
from tillflow.plans.purchase_views import address_totals
from tillflow.sources.tables import Tables
from tillflow.workspace import Workspace


def overlapping_blocks(blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Find pairs of overlapping blocks, which cause the country report to double-count purchases.

    Two CIDR blocks overlap only if one contains the other, so looking up each block's first address is
    enough. For identical networks, the outer block is the one whose country name sorts first.
    """
    entries = materialize(country_entries(blocks, locations))
    inner_blocks = entries.select(
        col("first_address").alias("address"),
        col("network_size").alias("inner_size"),
        col("country_name").alias("inner_country"),
        col("block_rows").alias("inner_rows"),
    )
    is_outer = (col("network_size") < col("inner_size")) | (
        (col("network_size") == col("inner_size"))
        & (col("country_name") < col("inner_country"))
    )
    overlaps = BlockIndex(entries).match_addresses(inner_blocks).filter(is_outer)
    return overlaps.select(
        ipv4.format_cidr("first_address", "network_size").alias("outer_network"),
        col("country_name").alias("outer_country"),
        ipv4.format_cidr("address", "inner_size").alias("inner_network"),
        "inner_country",
        col("block_rows").alias("outer_rows"),
        "inner_rows",
        ipv4.block_size("inner_size").alias("shared_addresses"),
    )


def flatten_blocks_to_ranges(blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Split the whole address space into disjoint, maximal ranges with one country each, or null for a gap.

    Countries are assigned by longest prefix match; ties go to the country name that sorts first.
    """
    entries = materialize(country_entries(blocks, locations))
    boundaries = _block_boundaries(entries).select("address")
    match_priority = struct(-col("network_size"), "country_name").alias("claim")
    matches = (
        BlockIndex(entries)
        .match_addresses(boundaries)
        .select("address", match_priority)
    )
    best_matches = (
        boundaries.unionByName(matches, allowMissingColumns=True)
        .groupBy("address")
        .agg(F.min("claim")["country_name"].alias("country_name"))
    )
    lagged = with_previous(
        best_matches, [], ["address", "country_name"], _address_slice()
    )
    change_points = lagged.filter(
        col("address").isin(0, ipv4.ADDRESS_COUNT)
        | ~col("country_name").eqNullSafe(col("previous.country_name"))
    )
    return _ranges_between(change_points.drop("previous"), [], ["country_name"]).select(
        col("range_start").alias("first_address"),
        (col("range_end") - 1).alias("last_address"),
        "previous.country_name",
    )


def country_address_coverage(blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Count each country's listed addresses, distinct addresses and addresses shared with other countries."""
    entries = materialize(country_entries(blocks, locations))
    segments = _ranges_between(_block_boundaries(entries).select("address"), []).select(
        col("range_start").alias("address"),
        (col("range_end") - col("range_start")).alias("covered"),
    )
    matches = (
        BlockIndex(entries)
        .match_addresses(segments)
        .select("address", "covered", "country_name")
        .distinct()
    )
    is_contested = count("*").over(Window.partitionBy("address")) > 1
    coverage = matches.withColumn("contested", when(is_contested, col("covered")))
    return (
        entries.unionByName(coverage, allowMissingColumns=True)
        .groupBy("country_name")
        .agg(
            F.sum("block_rows").alias("blocks"),
            F.sum(col("block_rows") * ipv4.block_size("network_size")).alias(
                "listed_addresses"
            ),
            F.sum("covered").alias("covered_addresses"),
            sum_or_zero("contested").alias("contested_addresses"),
        )
    )


def collapse_country_blocks(blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Collapse each country's blocks into a minimal set of CIDR networks covering exactly the same addresses."""
    keys = ["country_name"]
    boundaries = _with_depth(
        _block_boundaries(country_entries(blocks, locations), keys), keys
    )
    depth = col("depth")
    previous_depth = col("depth") - col("step")
    endpoints = boundaries.filter((depth == 0) != (previous_depth == 0)).select(
        *keys, "address", "depth"
    )
    covered_ranges = _ranges_between(endpoints, keys).filter(depth == 0)
    return ranges_to_networks(covered_ranges).select(
        "country_name",
        ipv4.format_cidr("first_address", "network_size").alias("network"),
        ipv4.block_size("network_size").alias("addresses"),
    )


def nearest_block_for_unlocated(
    purchases: DataFrame, blocks: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return the nearest block's ``distance`` and country for each client address that matches no block.

    Gaps between blocks are indexed as networks tagged with the country on each side, so a single lookup
    finds both the unmatched addresses and their adjacent blocks. Ties go to the country name that sorts first.
    """
    boundaries = _with_depth(_block_boundaries(country_entries(blocks, locations)), [])
    gaps = (
        _ranges_between(boundaries, [], ["depth", "ending"])
        .filter(col("previous.depth") == 0)
        .select("range_start", "range_end", "previous.ending", "starting")
    )
    unlocated = BlockIndex(ranges_to_networks(gaps)).match_addresses(
        address_totals(purchases)
    )

    def make_candidate(country_col: str, distance: Column) -> Column:
        candidate = struct(
            distance.alias("distance"), col(country_col).alias("country_name")
        )
        return when(col(country_col).isNotNull(), candidate)

    previous_block = make_candidate("ending", col("address") - col("range_start") + 1)
    next_block = make_candidate("starting", col("range_end") - col("address"))
    nearest = unlocated.withColumn("nearest", least(previous_block, next_block))
    return nearest.select(col("address").alias("ip_number"), "purchases", "nearest.*")


def _address_slice() -> Column:
    return shiftright("address", 16)


def _block_boundaries(entries: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return every ``address`` that is the start or exclusive end of a block.

    ``step`` is the net change in the number of open blocks. ``starting`` and ``ending`` are the minimum country
    names of the blocks that start and end there. Without ``keys``, both ends of the address space are included.
    """
    country = col("country_name")
    starts = entries.select(
        *keys,
        col("first_address").alias("address"),
        lit(1).alias("step"),
        country.alias("starting"),
    )
    end_exclusive = col("first_address") + ipv4.block_size("network_size")
    ends = entries.select(
        *keys,
        end_exclusive.alias("address"),
        lit(-1).alias("step"),
        country.alias("ending"),
    )
    events = starts.unionByName(ends, allowMissingColumns=True)
    if not keys:
        sentinels = entries.sparkSession.range(
            0, ipv4.ADDRESS_COUNT + 1, ipv4.ADDRESS_COUNT, numPartitions=1
        )
        events = events.unionByName(sentinels.toDF("address"), allowMissingColumns=True)
    boundaries = events.groupBy(*keys, "address").agg(
        sum_or_zero("step").alias("step"),
        F.min("starting").alias("starting"),
        F.min("ending").alias("ending"),
    )
    return materialize(boundaries)


def _with_depth(boundaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``depth``, the number of blocks that contain the boundary's address."""
    return with_running_sums(
        boundaries, keys, ["address"], {"depth": col("step")}, _address_slice()
    )


def _ranges_between(
    boundaries: DataFrame, keys: Sequence[str], lag_cols: Sequence[str] = ()
) -> DataFrame:
    """Build ranges from consecutive boundaries, with the start boundary's ``lag_cols`` in ``previous``."""
    lagged = with_previous(boundaries, keys, ["address", *lag_cols], _address_slice())
    ranges = lagged.filter(col("previous").isNotNull()).withColumn(
        "range_start", col("previous.address")
    )
    return ranges.withColumnRenamed("address", "range_end")


def run_overlapping_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the overlapping blocks that make the country report count a purchase more than once."""
    tables = Tables(spark, data_dir)
    return overlapping_blocks(tables.blocks, tables.locations)


def run_flatten_blocks_to_ranges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the lookup table that maps disjoint address ranges to countries."""
    tables = Tables(spark, data_dir)
    ranges = flatten_blocks_to_ranges(tables.blocks, tables.locations)
    return Workspace(spark, output_dir).replace_table("country_ranges", ranges)


def run_country_address_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each country's address coverage and its overlap with other countries."""
    tables = Tables(spark, data_dir)
    return country_address_coverage(tables.blocks, tables.locations)


def run_collapse_country_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the blocks table into a minimal set of CIDR blocks per country."""
    tables = Tables(spark, data_dir)
    return collapse_country_blocks(tables.blocks, tables.locations)


def run_nearest_block_for_unlocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a country for each client address that matches no block."""
    tables = Tables(spark, data_dir)
    return nearest_block_for_unlocated(
        tables.purchases, tables.blocks, tables.locations
    )
