"""Shared views of the GeoIP block and location tables.

The reports do not use longest-prefix matching: a purchase is counted once for every block that contains its
IP address. Indexes therefore collapse duplicate blocks into one entry and store their count in ``block_rows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tillflow.functions import ipv4
from tillflow.functions.columns import ColumnOrName
from tillflow.functions.text import is_non_empty
from tillflow.operators.cidr_join import BlockIndex
from tillflow.operators.evaluation import with_pushdown_barrier
from tillflow.operators.joins import Lookup


def filter_places_with_country(locations: DataFrame) -> DataFrame:
    """Keep locations with a non-empty ``country_name``, which excludes continent-level records."""
    return locations.filter(is_non_empty("country_name"))


def join_places(
    blocks: DataFrame,
    locations: DataFrame,
    join_key: str = "geoname_id",
    how: str = "inner",
) -> DataFrame:
    """Join blocks to the locations referenced by ``join_key``, which may be heavily skewed towards one location."""
    location_id = col(join_key).cast("long")
    keyed_locations = locations.filter("geoname_id IS NOT NULL").withColumnRenamed(
        "geoname_id", join_key
    )
    return Lookup(keyed_locations.withColumn(join_key, location_id), [join_key]).join(
        blocks.withColumn(join_key, location_id), how
    )


def enrich_blocks_with_places(
    blocks: DataFrame, locations: DataFrame, keep_unnamed: bool = False
) -> DataFrame:
    """Inner join blocks to their locations, requiring a country name unless ``keep_unnamed`` is set."""
    return join_places(
        blocks, locations if keep_unnamed else filter_places_with_country(locations)
    )


def with_network(blocks: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``network`` into ``address`` and ``network_size`` columns, keeping all rows."""
    return with_pushdown_barrier(
        blocks, cidr=ipv4.parse_cidr("network", strict)
    ).selectExpr("* EXCEPT (cidr)", "cidr.*")


def filter_valid_blocks(blocks: DataFrame) -> DataFrame:
    """Keep blocks with a well-formed ``network``, adding ``address`` and ``network_size``."""
    return with_network(blocks).filter("network_size IS NOT NULL")


def filter_canonical_blocks(blocks: DataFrame) -> DataFrame:
    """Keep valid blocks with no host bits set, adding ``first_address``. Other blocks never match an address."""
    is_canonical = ipv4.mask_ip("address", "network_size") == col("address")
    return (
        filter_valid_blocks(blocks)
        .filter(is_canonical)
        .withColumnRenamed("address", "first_address")
    )


def block_entries(blocks: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Group canonical blocks by network and ``group_cols``, with the row count in ``block_rows``."""
    grouped = filter_canonical_blocks(blocks).groupBy(
        "first_address", "network_size", *group_cols
    )
    return grouped.agg(count("*").alias("block_rows"))


def country_entries(
    blocks: DataFrame, locations: DataFrame, *group_cols: ColumnOrName
) -> DataFrame:
    """Return ``block_entries`` grouped by ``country_name`` and any additional block or location columns."""
    return block_entries(
        enrich_blocks_with_places(blocks, locations), "country_name", *group_cols
    )


def build_country_index(
    blocks: DataFrame, locations: DataFrame, *group_cols: ColumnOrName
) -> BlockIndex:
    """Build an index over ``country_entries`` for IP address lookups."""
    return BlockIndex(country_entries(blocks, locations, *group_cols))
