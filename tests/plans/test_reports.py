"""Tests for the three reports: sort order, tie-breaking, options and physical plans."""

from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import (
    assert_same_rows,
    block,
    make_location,
    get_physical_plan,
    make_purchase,
    collect_rows,
    get_scale_dir,
    table,
)
from tillflow.plans import addresses, reports
from tillflow.sources.tables import Tables


def create_purchases_df(spark, counts):
    rows = [
        make_purchase(name, category)
        for category, name, count in counts
        for _ in range(count)
    ]
    return table(spark, "purchases", rows)


def collect_country_report(spark, prices, networks, **options):
    return collect_rows(
        reports.top_spending_countries(
            table(
                spark,
                "purchases",
                [make_purchase(price=price, time="", ip=ip) for ip, price in prices],
            ),
            table(
                spark,
                "geo_blocks",
                [
                    block(network, geoname_id)
                    for geoname_id, (network, _) in enumerate(networks)
                ],
            ),
            table(
                spark,
                "geo_locations",
                [
                    make_location(geoname_id, name)
                    for geoname_id, (_, name) in enumerate(networks)
                ],
            ),
            **options,
        )
    )


def test_categories_are_sorted_by_count_descending(spark):
    counts = [
        ("tools", "drill", 2),
        ("gadgets", "smartphone", 1),
        ("cloth", "boots", 2),
        ("cloth", "shirt", 1),
    ]
    assert collect_rows(reports.top_categories(create_purchases_df(spark, counts))) == [
        ("cloth", 3),
        ("tools", 2),
        ("gadgets", 1),
    ]


def test_ties_are_broken_by_name_ascending_nulls_first(spark):
    purchases_df = create_purchases_df(
        spark, [(category, "lamp", 1) for category in ("b", "a", "B", "", None)]
    )
    assert collect_rows(reports.top_categories(purchases_df, k=4)) == [
        (None, 1),
        ("", 1),
        ("B", 1),
        ("a", 1),
    ]


def test_returns_top_ten_products_per_category(spark):
    counts = [
        (f"aisle {category}", f"item {item:02d}", 1 + (item == 11))
        for category in range(12)
        for item in range(12)
    ]
    expected = [row for row in counts if row[1] not in ("item 09", "item 10")]
    assert_same_rows(
        reports.top_products_per_category(create_purchases_df(spark, counts)), expected
    )


def test_null_product_names_are_counted_by_default(spark):
    purchases_df = create_purchases_df(spark, [("home", None, 2), ("home", "", 1)])
    assert collect_rows(reports.top_categories(purchases_df)) == [("home", 3)]
    assert collect_rows(reports.top_categories(purchases_df, count_unnamed=False)) == [
        ("home", 1)
    ]
    assert collect_rows(reports.top_products_per_category(purchases_df, k=1)) == [
        ("home", None, 2)
    ]
    assert collect_rows(
        reports.top_products_per_category(purchases_df, k=1, count_unnamed=False)
    ) == [("home", "", 1)]


def test_country_lookup_handles_addresses_across_sign_bit(spark, either_join_path):
    networks = [
        ("127.231.0.0/16", "A"),
        ("128.0.0.0/8", "B"),
        ("127.111.1.120/32", "C"),
        ("127.233.3.0/24", "D"),
    ]
    prices = [
        ("127.231.1.2", 300.0),
        ("127.231.6.2", 100.0),
        ("128.255.1.3", 150.0),
        ("128.0.0.1", 22.0),
    ]
    prices += [("127.111.1.120", 420.0), ("127.111.1.121", 9.0), ("127.233.3.24", None)]
    assert collect_country_report(spark, prices, networks) == [
        ("C", 420),
        ("A", 400),
        ("B", 172),
        ("D", None),
    ]


def test_nested_and_duplicate_blocks_match_but_blocks_with_host_bits_do_not(spark):
    networks = [
        ("0.0.0.0/0", "World"),
        *[("10.1.0.0/16", "Twice")] * 2,
        ("10.1.2.3/8", "Host bits"),
    ]
    prices = [("10.1.2.3", 5.0), ("200.0.0.1", 1.0), ("10.1.2", 100.0)]
    assert collect_country_report(spark, prices, networks) == [
        ("Twice", 10),
        ("World", 6),
    ]


def test_null_and_empty_country_names_are_dropped_by_default(spark):
    networks = [("1.0.0.0/8", ""), ("2.0.0.0/8", None)]
    prices = [("1.0.0.1", 2.0), ("2.0.0.1", 1.0)]
    assert collect_country_report(spark, prices, networks) == []
    assert collect_country_report(spark, prices, networks, keep_unnamed=True) == [
        ("", 2),
        (None, 1),
    ]


def test_stored_reports_are_returned_sorted(spark, awkward_dir, workspace):
    def nulls_first(text):
        return (text is not None, text or "")

    for job, sort_key in (
        (reports.run_top_categories, lambda row: (-row[1], nulls_first(row[0]))),
        (
            reports.run_top_products_per_category,
            lambda row: (nulls_first(row[0]), -row[2], nulls_first(row[1])),
        ),
        (reports.run_top_spending_countries, lambda row: (-row[1], row[0])),
    ):
        rows = collect_rows(job(spark, awkward_dir, workspace.root))
        assert len(rows) >= 10 and rows == sorted(rows, key=sort_key)


def test_single_pass_reports_match_individual_reports(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    inputs = (tables.purchases, tables.blocks, tables.locations)
    all_reports = reports.build_all_reports(*inputs, k=3)
    assert collect_rows(all_reports[reports.TOP_CATEGORIES]) == collect_rows(
        reports.top_categories(tables.purchases, 3)
    )
    assert_same_rows(
        all_reports[reports.TOP_PRODUCTS],
        collect_rows(reports.top_products_per_category(tables.purchases, 3)),
    )
    assert_same_rows(
        all_reports[reports.TOP_COUNTRIES],
        collect_rows(reports.top_spending_countries(*inputs, 3)),
    )


def test_plans_prune_columns_and_apply_top_k_before_shuffle(spark):
    tables = Tables(spark, get_scale_dir("sf0.001"))
    categories_plan = get_physical_plan(reports.top_categories(tables.purchases))
    assert (
        "TakeOrderedAndProject" in categories_plan
        and "struct<product_category:string>" in categories_plan
    )

    products_plan = get_physical_plan(
        reports.top_products_per_category(tables.purchases)
    )
    assert "row_number(), 10, Partial" in products_plan

    countries_plan = get_physical_plan(
        reports.top_spending_countries(
            tables.purchases, tables.blocks, tables.locations
        )
    )
    assert (
        countries_plan.count("FileScan") == 1
        and "struct<product_price:double,client_ip:string>" in countries_plan
    )


@pytest.mark.parametrize(
    ("parse", "name", "row"),
    [
        (
            addresses.parse_client_addresses,
            "purchases",
            lambda ip: make_purchase(ip=ip),
        ),
        (addresses.parse_cidr_blocks, "geo_blocks", lambda network: block(network, 1)),
    ],
)
def test_strict_validation_fails_on_malformed_text_but_not_on_null(
    spark, parse, name, row
):
    assert len(parse(table(spark, name, [row(None)]), strict=True).collect()) == 1
    with pytest.raises(SparkRuntimeException, match="malformed IPv4"):
        parse(table(spark, name, [row("256.18.1.0")]), strict=True).count()


def test_geoname_join_drops_null_keys_and_accepts_narrower_key_types(spark):
    blocks_df = spark.createDataFrame(
        [("1.0.0.0/8", None), ("1.0.0.0/8", 1)], "network string, geoname_id int"
    )
    locations_df = table(
        spark,
        "geo_locations",
        [make_location(None, "Nowhere"), make_location(1, "Arden")],
    )
    purchases_df = table(spark, "purchases", [make_purchase(ip="1.2.3.4")])
    assert collect_rows(
        reports.top_spending_countries(purchases_df, blocks_df, locations_df)
    ) == [("Arden", 10.0)]
