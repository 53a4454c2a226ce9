"""Breakdowns of the country report by day, location, product, subnet and connection type.

As in that report, a purchase is counted once for every CIDR block that contains its IP address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count_distinct,
    desc,
    expr,
    floor,
    lit,
    split,
    unix_date,
    when,
)

from tillflow import schemas
from tillflow.functions import ipv4
from tillflow.functions.aggregates import grouping_level_name, sum_or_zero
from tillflow.functions.money import (
    decimal_price,
    finite_price,
    is_finite,
    merge_totals,
    overflow_price,
)
from tillflow.functions.times import (
    local_hour,
    get_supported_time_zones,
    parse_zoned_time,
)
from tillflow.operators.cidr_join import BlockIndex
from tillflow.operators.evaluation import with_pushdown_barrier
from tillflow.operators.ranking import top_k_per_group
from tillflow.plans.geo_views import (
    block_entries,
    build_country_index,
    join_places,
    filter_places_with_country,
)
from tillflow.plans.purchase_views import (
    filter_valid_address,
    client_totals,
    filter_valid_date,
)
from tillflow.plans.reports import products_sold_order
from tillflow.sources.files import parse_geo_lines
from tillflow.sources.tables import Tables

_PLACE_LEVELS = {
    "city": ("continent_name", "country_name", "city_name"),
    "country": ("continent_name", "country_name"),
    "continent": ("continent_name",),
    "total": (),
}


def daily_country_spend(
    purchases: DataFrame, blocks: DataFrame, locations: DataFrame
) -> DataFrame:
    """Aggregate daily purchases and spend by country, with seven-day rolling and cumulative spend."""
    geolocated = build_country_index(blocks, locations).match_addresses(
        client_totals(filter_valid_date(purchases), "purchase_date")
    )
    daily_totals = geolocated.groupBy("country_name", "purchase_date").agg(
        *merge_totals(times="block_rows")
    )
    date_window = Window.partitionBy("country_name").orderBy(unix_date("purchase_date"))
    return daily_totals.fillna({"money_spent": 0.0}).select(
        "*",
        F.sum("money_spent")
        .over(date_window.rangeBetween(-6, Window.currentRow))
        .alias("money_7_days"),
        F.sum("money_spent").over(date_window).alias("money_to_date"),
    )


def geo_spend_rollup(
    purchases: DataFrame, blocks: DataFrame, locations: DataFrame
) -> DataFrame:
    """Roll up purchases and spend by city, country, continent and overall. Locations with identical names merge."""
    rollup_cols = _PLACE_LEVELS["city"]
    index = build_country_index(blocks, locations, "continent_name", "city_name")
    city_totals = (
        index.match_addresses(client_totals(purchases))
        .groupBy(*rollup_cols)
        .agg(*merge_totals("block_rows"))
    )
    rollup_totals = city_totals.rollup(*rollup_cols).agg(
        grouping_level_name(_PLACE_LEVELS), *merge_totals()
    )
    return rollup_totals.select("level", *rollup_cols, "purchases", "money_spent")


def proxy_and_foreign_spend(
    purchases: DataFrame, blocks: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return each country's total spend and the amounts with unreliable geolocation.

    These amounts come from anonymous proxies, satellite providers, or blocks registered in another country.
    The three categories may overlap.
    """
    registered_countries = filter_places_with_country(locations).select(
        "geoname_id", col("country_name").alias("registered_in")
    )
    unreliable_geo_flags = {
        "proxy": col("is_anonymous_proxy"),
        "satellite": col("is_satellite_provider"),
        "foreign": col("registered_in") != col("country_name"),
    }
    enriched_blocks = join_places(
        blocks, registered_countries, "registered_country_geoname_id", "left"
    )
    index = build_country_index(
        enriched_blocks,
        locations,
        *[flag.alias(name) for name, flag in unreliable_geo_flags.items()],
    )
    weighted_spend = col("money_spent") * col("block_rows")
    return (
        index.match_addresses(client_totals(purchases))
        .groupBy("country_name")
        .agg(
            F.sum(col("purchases") * col("block_rows")).alias("purchases"),
            sum_or_zero(weighted_spend).alias("money_spent"),
            *[
                sum_or_zero(when(col(name), weighted_spend)).alias(f"{name}_money")
                for name in unreliable_geo_flags
            ],
        )
    )


def spend_by_map_cell(purchases: DataFrame, blocks: DataFrame) -> DataFrame:
    """Aggregate purchases, distinct IP addresses and spend on a one-degree grid using block coordinates."""
    blocks_with_coords = blocks.filter(
        col("latitude").between(-90, 90) & col("longitude").between(-180, 180)
    )
    cell_cols = [
        floor(axis).cast("int").alias(f"cell_{axis}")
        for axis in ("latitude", "longitude")
    ]
    geolocated = BlockIndex(
        block_entries(blocks_with_coords, *cell_cols)
    ).match_addresses(client_totals(purchases))
    purchase_count, total_spend = merge_totals(times="block_rows")
    address_count = count_distinct("address").alias("addresses")
    return geolocated.groupBy("cell_latitude", "cell_longitude").agg(
        purchase_count, address_count, total_spend
    )


def top_products_per_country(
    purchases: DataFrame, blocks: DataFrame, locations: DataFrame, k: int = 10
) -> DataFrame:
    """Return each country's top ``k`` products by purchase count, across categories, with their spend."""
    sales = filter_valid_address(purchases).select(
        "address", "product_name", finite_price().alias("price")
    )
    totals = (
        build_country_index(blocks, locations)
        .match_rows(sales)
        .groupBy("country_name", "product_name")
        .agg(
            F.sum("block_rows").alias("products_sold"),
            F.sum(col("price") * col("block_rows")).alias("money_spent"),
        )
    )
    top_products = top_k_per_group(
        totals, ["country_name"], products_sold_order("product_name"), k, "product_rank"
    )
    return top_products.select(
        "country_name", "product_rank", "product_name", "products_sold", "money_spent"
    )


def top_subnets_per_country(
    purchases: DataFrame,
    blocks: DataFrame,
    locations: DataFrame,
    k: int = 10,
    prefix_length: int = 24,
) -> DataFrame:
    """Return each country's top ``k`` subnets by spend, counting only purchases with a finite price.

    Sums are exact so that equal spend produces a tie. Ties are broken by the lowest subnet address.
    """
    by_client = purchases.filter(is_finite()).groupBy("client_ip")
    measures = {"purchases": lit(1), "exact": decimal_price(), "huge": overflow_price()}
    totals = filter_valid_address(
        by_client.agg(*[F.sum(value).alias(name) for name, value in measures.items()])
    )
    subnet_totals = (
        build_country_index(blocks, locations)
        .match_addresses(totals)
        .groupBy("country_name", ipv4.mask_ip("address", prefix_length).alias("subnet"))
        .agg(
            *[expr(f"sum({name} * block_rows) AS {name}") for name in measures],
            expr("count(DISTINCT address) addresses"),
        )
        .withColumn("money_spent", col("exact").cast("double") + col("huge"))
    )
    order_by = [desc("money_spent"), desc("exact"), "subnet"]
    top_subnets = top_k_per_group(
        subnet_totals, ["country_name"], order_by, k, "subnet_rank"
    )
    subnet = ipv4.format_cidr("subnet", prefix_length).alias("subnet")
    return top_subnets.select(
        "country_name", "subnet_rank", subnet, "purchases", "addresses", "money_spent"
    )


def local_hour_profile(
    purchases: DataFrame, blocks: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compute each country's distribution of purchases by the client's local hour.

    A purchase is counted only if its entire ``tstmp`` is a timestamp with a zone offset, since other values
    do not identify an instant. ``local_hour`` is null for locations without a supported IANA time zone.
    """
    supported_zones = split(
        lit(" ".join(get_supported_time_zones(purchases.sparkSession))), " "
    )
    time_zone = col("time_zone")
    cleaned_locations = locations.withColumn(
        "time_zone", when(array_contains(supported_zones, time_zone), time_zone)
    )
    timestamped = with_pushdown_barrier(
        purchases, instant=parse_zoned_time("tstmp")
    ).filter(col("instant").isNotNull())
    sales = filter_valid_address(timestamped).select("address", "instant")
    hourly_counts = (
        build_country_index(blocks, cleaned_locations, "time_zone")
        .match_rows(sales)
        .groupBy("country_name", local_hour("instant", time_zone).alias("local_hour"))
        .agg(F.sum("block_rows").alias("purchases"))
    )
    country_total = F.sum("purchases").over(Window.partitionBy("country_name"))
    return hourly_counts.withColumn("share", col("purchases") / country_total)


def geo_release_impact(
    purchases: DataFrame,
    old_blocks: DataFrame,
    new_blocks: DataFrame,
    locations: DataFrame,
) -> DataFrame:
    """Compare each country's purchases and spend under two GeoIP releases in a single pass."""
    old_release, new_release = (
        blocks.select("network", "geoname_id", lit(release).alias("release"))
        for release, blocks in (("old", old_blocks), ("new", new_blocks))
    )
    geolocated = build_country_index(
        old_release.union(new_release), locations, "release"
    ).match_addresses(client_totals(purchases))
    agg_exprs = [
        sum_or_zero(
            when(col("release") == release, col(source_col) * col("block_rows"))
        ).alias(f"{release}_{metric}")
        for metric, source_col in (("purchases", "purchases"), ("money", "money_spent"))
        for release in ("old", "new")
    ]
    return geolocated.groupBy("country_name").agg(*agg_exprs)


def run_daily_country_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily spend by country, with seven-day rolling and cumulative totals."""
    tables = Tables(spark, data_dir)
    return daily_country_spend(tables.purchases, tables.blocks, tables.locations)


def run_geo_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report purchases and spend by city, country and continent."""
    tables = Tables(spark, data_dir)
    return geo_spend_rollup(tables.purchases, tables.blocks, tables.locations)


def run_proxy_and_foreign_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each country's spend has unreliable geolocation."""
    tables = Tables(spark, data_dir)
    return proxy_and_foreign_spend(tables.purchases, tables.blocks, tables.locations)


def run_spend_by_map_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases and spend on a one-degree latitude/longitude grid."""
    tables = Tables(spark, data_dir)
    return spend_by_map_cell(tables.purchases, tables.blocks)


def run_top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten best-selling products in each country."""
    tables = Tables(spark, data_dir)
    return top_products_per_country(tables.purchases, tables.blocks, tables.locations)


def run_top_subnets_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten /24 subnets by spend in each country."""
    tables = Tables(spark, data_dir)
    return top_subnets_per_country(tables.purchases, tables.blocks, tables.locations)


def run_local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each country's purchases by local hour."""
    tables = Tables(spark, data_dir)
    return local_hour_profile(tables.purchases, tables.blocks, tables.locations)


def run_geo_release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the country totals would change under the next GeoIP release."""
    tables = Tables(spark, data_dir)
    next_release = parse_geo_lines(tables.block_lines, schemas.GEO_BLOCK)
    return geo_release_impact(
        tables.purchases, tables.blocks, next_release, tables.locations
    )
