"""Purchase geolocation: IP-to-CIDR matching and its effect on the country report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, when

from tillflow import schemas
from tillflow.functions.aggregates import sum_or_zero
from tillflow.functions.money import merge_totals
from tillflow.functions.text import is_non_empty
from tillflow.operators.cidr_join import BlockIndex, NarrowestBlockIndex
from tillflow.operators.evaluation import materialize
from tillflow.operators.ranking import top_k_per_group
from tillflow.plans.geo_views import (
    block_entries,
    join_places,
    filter_places_with_country,
    enrich_blocks_with_places,
    filter_canonical_blocks,
    filter_valid_blocks,
)
from tillflow.plans.purchase_views import (
    filter_valid_address,
    all_client_totals,
    client_totals,
    with_address,
)
from tillflow.sources.files import parse_geo_lines
from tillflow.sources.tables import Tables
from tillflow.workspace import Workspace

_PLACE_COLUMNS = ("network_size", "geoname_id", "country_name", "city_name")


def join_blocks_locations(blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Inner join blocks to their location names, leaving ``network`` unparsed."""
    enriched_blocks = enrich_blocks_with_places(blocks, locations, keep_unnamed=True)
    return enriched_blocks.select(
        "network", "geoname_id", "continent_name", "country_name", "city_name"
    )


def country_networks(blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Build the network-to-country lookup table, with one row per valid block that has a country name.

    ``network`` is the block's address as an unsigned integer, with host bits preserved.
    """
    networks = filter_valid_blocks(enrich_blocks_with_places(blocks, locations))
    return networks.select(
        "network_size", col("address").alias("network"), "country_name"
    )


def join_ip_to_cidr(purchases: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join each distinct ``client_ip`` to every distinct ``network`` containing it, preserving both raw strings."""
    matches = BlockIndex(block_entries(blocks, "network")).match_addresses(
        client_totals(purchases)
    )
    return matches.select(
        "client_ip", "network", "network_size", "purchases", "block_rows"
    )


def price_with_countries(
    purchases: DataFrame, blocks: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return each purchase's raw price once per matching block that has a country name."""
    return price_by_block(
        purchases, filter_canonical_blocks(enrich_blocks_with_places(blocks, locations))
    )


def price_by_block(purchases: DataFrame, networks: DataFrame) -> DataFrame:
    """Compute ``price_with_countries`` from blocks with ``first_address``, ``network_size`` and ``country_name``."""
    index = BlockIndex(
        networks.groupBy("first_address", "network_size", "country_name").count()
    )
    prices = filter_valid_address(purchases).select(
        "address", col("product_price").alias("money_spent")
    )
    exploded_matches = index.match_rows(prices).withColumn(
        "block", explode(sequence(lit(1), "count"))
    )
    return exploded_matches.select("country_name", "money_spent")


def build_primary_place_index(
    blocks: DataFrame, locations: DataFrame
) -> NarrowestBlockIndex:
    """Build an index that resolves each IP address to its primary location by longest-prefix match.

    Only blocks with a country name are considered. Ties are broken by the smallest ``geoname_id``.
    """
    block_locations = filter_canonical_blocks(
        enrich_blocks_with_places(blocks, locations)
    ).select("first_address", *_PLACE_COLUMNS)
    deduplicated = top_k_per_group(
        block_locations, ["first_address", "network_size"], ["geoname_id"], 1
    )
    return NarrowestBlockIndex(deduplicated.drop("rank"))


def locate_purchases(
    purchases: DataFrame, blocks: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return exactly one row per purchase, enriched with its primary location (null if unmatched)."""
    geolocated = build_primary_place_index(blocks, locations).attach(
        with_address(purchases), "place"
    )
    return geolocated.select(
        *purchases.columns, *[f"place.{name}" for name in _PLACE_COLUMNS]
    )


def spend_by_primary_country(
    purchases: DataFrame, blocks: DataFrame, locations: DataFrame
) -> DataFrame:
    """Aggregate purchases and spend by primary country, grouping unmatched purchases under null.

    Unlike the country report, this counts every purchase exactly once, so it reconciles with the overall total.
    """
    geolocated = build_primary_place_index(blocks, locations).attach(
        materialize(all_client_totals(purchases)), "place"
    )
    return geolocated.groupBy("place.country_name").agg(*merge_totals())


def geo_release_moves(
    purchases: DataFrame,
    old_blocks: DataFrame,
    new_blocks: DataFrame,
    locations: DataFrame,
) -> DataFrame:
    """Aggregate the clients, purchases and spend whose primary country changes between GeoIP releases.

    A null country means the address is unmatched. Includes changes that cancel out in the country totals.
    """
    clients = client_totals(purchases)
    for country_col, blocks in (
        ("old_country", old_blocks),
        ("new_country", new_blocks),
    ):
        geolocated = build_primary_place_index(blocks, locations).attach(
            materialize(clients), country_col
        )
        clients = geolocated.withColumn(country_col, col(f"{country_col}.country_name"))
    return (
        clients.filter(~col("old_country").eqNullSafe(col("new_country")))
        .groupBy("old_country", "new_country")
        .agg(count("*").alias("clients"), *merge_totals())
    )


def reconcile_located_spend(
    purchases: DataFrame, blocks: DataFrame, locations: DataFrame
) -> DataFrame:
    """Reconcile the country report with total spend by aggregating all purchases by match ``status``.

    A purchase is counted ``once`` or ``several`` times, or excluded as ``missing_address``,
    ``malformed_address``, ``no_country`` (no matching block resolves to a country) or ``no_place`` (no
    matching block with a location ID). ``money_reported`` is the spend as counted by the country report.
    """
    countries = filter_places_with_country(locations).select(
        "geoname_id", "country_name"
    )
    enriched_blocks = join_places(
        blocks.filter("geoname_id IS NOT NULL"), countries, how="left"
    )
    entries = (
        filter_canonical_blocks(enriched_blocks)
        .groupBy("first_address", "network_size")
        .agg(count("country_name").alias("hits"))
    )
    clients = all_client_totals(purchases)
    client_matches = (
        clients.unionByName(
            BlockIndex(entries).match_addresses(clients), allowMissingColumns=True
        )
        .groupBy("client_ip", "address")
        .agg(
            F.sum("hits").alias("hits"),
            F.max("purchases").alias("rows"),
            F.max("money_spent").alias("money"),
        )
    )
    match_count = col("hits")
    status = (
        when(~is_non_empty("client_ip"), "missing_address")
        .when(col("address").isNull(), "malformed_address")
        .when(match_count > 1, "several")
        .when(match_count == 1, "once")
        .when(match_count == 0, "no_country")
        .otherwise("no_place")
    )
    return client_matches.groupBy(status.alias("status")).agg(
        F.sum("rows").alias("purchases"),
        sum_or_zero("money").alias("money_spent"),
        sum_or_zero(col("money") * match_count).alias("money_reported"),
    )


def run_join_blocks_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join GeoIP blocks to their location names."""
    tables = Tables(spark, data_dir)
    return join_blocks_locations(tables.blocks, tables.locations)


def run_country_networks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the network-to-country ORC lookup table."""
    tables = Tables(spark, data_dir)
    networks = country_networks(tables.blocks, tables.locations)
    return Workspace(spark, output_dir).replace_table(
        "country_networks", networks, "orc"
    )


def run_join_ip_to_cidr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all CIDR blocks that contain each client IP address."""
    tables = Tables(spark, data_dir)
    return join_ip_to_cidr(tables.purchases, tables.blocks)


def run_price_with_countries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the ORC table of purchase prices paired with the country of each matching block."""
    tables = Tables(spark, data_dir)
    prices = price_with_countries(tables.purchases, tables.blocks, tables.locations)
    return Workspace(spark, output_dir).replace_table(
        "price_with_countries", prices, "orc"
    )


def run_locate_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of purchases enriched with their primary location."""
    tables = Tables(spark, data_dir)
    geolocated = locate_purchases(tables.purchases, tables.blocks, tables.locations)
    return Workspace(spark, output_dir).replace_table("located_purchases", geolocated)


def run_spend_by_primary_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by country, counting every purchase exactly once."""
    tables = Tables(spark, data_dir)
    return spend_by_primary_country(tables.purchases, tables.blocks, tables.locations)


def run_geo_release_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the next GeoIP release reassigns clients between countries."""
    tables = Tables(spark, data_dir)
    next_release = parse_geo_lines(tables.block_lines, schemas.GEO_BLOCK)
    return geo_release_moves(
        tables.purchases, tables.blocks, next_release, tables.locations
    )


def run_reconcile_located_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the purchases that the country report excludes or counts multiple times."""
    tables = Tables(spark, data_dir)
    return reconcile_located_spend(tables.purchases, tables.blocks, tables.locations)
