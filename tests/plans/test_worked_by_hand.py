"""Tests for each analysis against hand-computed results on a small dataset."""

from __future__ import annotations

import math
from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    block,
    make_location,
    make_purchase,
    collect_rows,
    table,
)
from tillflow.plans import address_space, addresses, clients, geo_spend, locating, sales

FIRST, SECOND, NINTH = (date(2020, 3, day) for day in (1, 2, 9))
BASE_ADDRESS = 10 << 24

LOCATIONS = [
    make_location(1, "Arden", "Ash", zone="America/New_York"),
    make_location(2, "Brill", None, continent="Isles", zone="Nowhere/Land"),
    make_location(3, None),
]
# Arden has two adjacent blocks; Brill's block overlaps the upper half of the first. The last block has no country.
BLOCKS = [
    block("10.0.0.0/24", 1, latitude=-0.5, longitude=7.9),
    block("10.0.1.0/24", 1, registered=2, satellite=True, latitude=-0.1, longitude=7.0),
    block("10.0.0.128/25", 2, proxy=True),
    block("10.0.9.0/24", 3),
]
PURCHASES = [
    make_purchase("cup", "home", 1.0, f"{FIRST}T12:00:00.000Z", "10.0.0.1"),
    make_purchase("cup", "home", 2.0, f"{SECOND}T12:00:00.000Z", "10.0.0.1"),
    make_purchase("pen", "office", 4.0, f"{SECOND}T15:00:00.000+03:00", "10.0.0.200"),
    make_purchase("pen", "office", math.nan, f"{SECOND}T12:00:00.000Z", "10.0.9.1"),
    make_purchase("rug", "home", 8.0, f"{NINTH}T12:00:00.000Z", "10.0.1.1"),
    make_purchase("rug", "home", 85.0, None, "unknown"),
]

CASES = {
    geo_spend.daily_country_spend: [
        ("Arden", FIRST, 1, 1.0, 1.0, 1.0),
        ("Arden", SECOND, 2, 6.0, 7.0, 7.0),
        ("Arden", NINTH, 1, 8.0, 8.0, 15.0),
        ("Brill", SECOND, 1, 4.0, 4.0, 4.0),
    ],
    geo_spend.geo_spend_rollup: [
        ("city", "Mainland", "Arden", "Ash", 4, 15.0),
        ("city", "Isles", "Brill", None, 1, 4.0),
        ("country", "Mainland", "Arden", None, 4, 15.0),
        ("country", "Isles", "Brill", None, 1, 4.0),
        ("continent", "Mainland", None, None, 4, 15.0),
        ("continent", "Isles", None, None, 1, 4.0),
        ("total", None, None, None, 5, 19.0),
    ],
    geo_spend.proxy_and_foreign_spend: [
        ("Arden", 4, 15.0, 0.0, 8.0, 8.0),
        ("Brill", 1, 4.0, 4.0, 0.0, 0.0),
    ],
    geo_spend.top_products_per_country: [
        ("Arden", 1, "cup", 2, 3.0),
        ("Arden", 2, "pen", 1, 4.0),
        ("Arden", 3, "rug", 1, 8.0),
        ("Brill", 1, "pen", 1, 4.0),
    ],
    geo_spend.top_subnets_per_country: [
        ("Arden", 1, "10.0.1.0/24", 1, 1, 8.0),
        ("Arden", 2, "10.0.0.0/24", 3, 2, 7.0),
        ("Brill", 1, "10.0.0.0/24", 1, 1, 4.0),
    ],
    # 12:00 UTC is 07:00 in New York, or 08:00 after daylight saving time starts on March 8.
    geo_spend.local_hour_profile: [
        ("Arden", 7, 3, 0.75),
        ("Arden", 8, 1, 0.25),
        ("Brill", None, 1, 1.0),
    ],
    locating.reconcile_located_spend: [
        ("once", 3, 11.0, 11.0),
        ("several", 1, 4.0, 8.0),
        ("no_country", 1, 0.0, 0.0),
        ("malformed_address", 1, 85.0, 0.0),
    ],
    locating.spend_by_primary_country: [
        ("Arden", 3, 11.0),
        ("Brill", 1, 4.0),
        (None, 2, 85.0),
    ],
    address_space.nearest_block_for_unlocated: [
        (BASE_ADDRESS + 9 * 256 + 1, 1, 7 * 256 + 2, "Arden")
    ],
}
GEO_CASES = {
    address_space.overlapping_blocks: [
        ("10.0.0.0/24", "Arden", "10.0.0.128/25", "Brill", 1, 1, 128)
    ],
    address_space.flatten_blocks_to_ranges: [
        (0, BASE_ADDRESS - 1, None),
        (BASE_ADDRESS, BASE_ADDRESS + 127, "Arden"),
        (BASE_ADDRESS + 128, BASE_ADDRESS + 255, "Brill"),
        (BASE_ADDRESS + 256, BASE_ADDRESS + 511, "Arden"),
        (BASE_ADDRESS + 512, 2**32 - 1, None),
    ],
    address_space.country_address_coverage: [
        ("Arden", 2, 512, 512, 128),
        ("Brill", 1, 128, 128, 128),
    ],
    address_space.collapse_country_blocks: [
        ("Arden", "10.0.0.0/23", 512),
        ("Brill", "10.0.0.128/25", 128),
    ],
}
SALES_CASES = {
    sales.daily_top_categories: [
        (FIRST, "home", 1, 1, None),
        (SECOND, "office", 2, 1, None),
        (SECOND, "home", 1, 2, 1),
        (NINTH, "home", 1, 1, None),
    ],
    sales.trending_products: [
        (FIRST, 1, "cup", 1, 0, 2.0),
        (SECOND, 1, "pen", 2, 0, 3.0),
        (SECOND, 2, "cup", 1, 1, 1.5),
        (NINTH, 1, "rug", 1, 0, 2.0),
    ],
    sales.category_day_cube: [
        ("category_day", "home", FIRST, 1, 1, 1, 1.0),
        ("category_day", "home", SECOND, 1, 1, 1, 2.0),
        ("category_day", "home", NINTH, 1, 1, 1, 8.0),
        ("category_day", "home", None, 1, 1, 1, 85.0),
        ("category_day", "office", SECOND, 2, 1, 2, 4.0),
        ("category", "home", None, 4, 2, 3, 96.0),
        ("category", "office", None, 2, 1, 2, 4.0),
        ("day", None, FIRST, 1, 1, 1, 1.0),
        ("day", None, SECOND, 3, 2, 3, 6.0),
        ("day", None, NINTH, 1, 1, 1, 8.0),
        ("day", None, None, 1, 1, 1, 85.0),
        ("total", None, None, 6, 3, 5, 100.0),
    ],
    sales.category_price_stats: [
        (
            "home",
            4,
            24.0,
            math.sqrt((23**2 + 22**2 + 16**2 + 61**2) / 3),
            1.0,
            1.75,
            5.0,
            27.25,
            85.0,
        ),
        ("office", 1, 4.0, None, 4.0, 4.0, 4.0, 4.0, 4.0),
    ],
    sales.product_revenue_classes: [
        ("rug", 93.0, 1, 0.93, "A"),
        ("pen", 4.0, 2, 0.97, "B"),
        ("cup", 3.0, 3, 1.0, "C"),
    ],
    clients.client_retention: [
        (FIRST, 0, 1, 1, 1.0),
        (FIRST, 1, 1, 1, 1.0),
        (SECOND, 0, 2, 2, 1.0),
        (NINTH, 0, 1, 1, 1.0),
    ],
}


@pytest.fixture
def shop(spark):
    rows_by_table = {
        "purchases": PURCHASES,
        "geo_blocks": BLOCKS,
        "geo_locations": LOCATIONS,
    }
    return [table(spark, name, rows) for name, rows in rows_by_table.items()]


@pytest.mark.parametrize("analysis", CASES)
def test_geolocated_purchases(shop, analysis):
    assert_same_rows(analysis(*shop), CASES[analysis])


@pytest.mark.parametrize("analysis", GEO_CASES)
def test_address_space(shop, analysis):
    assert_same_rows(analysis(*shop[1:]), GEO_CASES[analysis])


@pytest.mark.parametrize("analysis", SALES_CASES)
def test_sales(shop, analysis):
    assert_same_rows(analysis(shop[0]), SALES_CASES[analysis])


def test_map_cell_coordinates_are_floored(shop):
    assert_same_rows(geo_spend.spend_by_map_cell(*shop[:2]), [(-1, 7, 4, 3, 15.0)])


def test_geo_release_reassigns_spend_when_blocks_swap_countries(spark, shop):
    purchases_df, blocks_df, locations_df = shop
    new_blocks_df = table(
        spark, "geo_blocks", [block("10.0.0.0/24", 1), block("10.0.1.0/24", 2)]
    )
    impact_df = geo_spend.geo_release_impact(
        purchases_df, blocks_df, new_blocks_df, locations_df
    )
    assert_same_rows(impact_df, [("Arden", 4, 3, 15.0, 7.0), ("Brill", 1, 1, 4.0, 8.0)])
    reassignments_df = locating.geo_release_moves(
        purchases_df, blocks_df, new_blocks_df, locations_df
    )
    assert_same_rows(
        reassignments_df, [("Brill", "Arden", 1, 1, 4.0), ("Arden", "Brill", 1, 1, 8.0)]
    )


def test_low_volume_addresses_roll_up_into_heavy_hitter_networks(spark):
    counts = {
        "10.0.0.0": 989,
        "10.0.0.4": 3,
        "10.0.0.7": 3,
        "10.0.0.9": 4,
        "10.0.0.200": 1,
    }
    purchases_df = table(
        spark,
        "purchases",
        [make_purchase(ip=ip) for ip, count in counts.items() for _ in range(count)],
    )
    expected = [
        ("10.0.0.0/32", 989, 989),
        ("10.0.0.4/30", 6, 6),
        ("10.0.0.0/24", 5, 1000),
    ]
    assert_same_rows(addresses.hierarchical_heavy_networks(purchases_df), expected)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_extreme_price_is_included_and_other_sums_stay_exact(
    spark, shop, configure, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    rows = [
        make_purchase("a", price=0.3),
        make_purchase("b", price=0.1),
        make_purchase("b", price=0.2),
    ]
    purchases_df = table(
        spark, "purchases", [*rows, make_purchase("z", price=1e40, ip="10.0.1.1")]
    )
    assert_same_rows(
        sales.product_revenue_classes(purchases_df),
        [("z", 1e40, 1, 1.0, "A"), ("a", 0.3, 2, 1.0, "C"), ("b", 0.3, 3, 1.0, "C")],
    )
    subnets_df = geo_spend.top_subnets_per_country(purchases_df, *shop[1:]).select(
        "subnet_rank", "money_spent"
    )
    assert sorted(collect_rows(subnets_df)) == [(1, 1e40), (2, 0.6)]
