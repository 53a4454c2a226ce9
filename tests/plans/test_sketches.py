"""Tests that sketch estimates stay within their error bounds, including on inputs too large for exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.support import (
    add_parquet_file,
    make_purchase,
    collect_rows,
    run_sql,
    get_scale_dir,
)
from tillflow.plans import sketches
from tillflow.sources.tables import TABLE_SCHEMAS, Tables
from tillflow.specs import with_shared_definitions


@pytest.fixture(scope="module", params=["generated", "awkward", "crowded"])
def data_dir(request, awkward_dir, tmp_path_factory):
    if request.param != "crowded":
        return awkward_dir if request.param == "awkward" else get_scale_dir("sf0.01")
    rng = np.random.default_rng(0)
    dataset_dir = tmp_path_factory.mktemp("crowded")
    rows = [
        make_purchase(
            f"item {product}",
            f"aisle {category}",
            price,
            f"2020-03-0{1 + client % 3}T12:00:00.000Z",
            str(client),
        )
        for category in range(5)
        for product, price, client in zip(
            rng.zipf(1.1, 50_000),
            rng.lognormal(category, 1, 50_000),
            rng.integers(4000 * category, 20_000 + 8000 * category, 50_000),
            strict=True,
        )
    ]
    for table_name in TABLE_SCHEMAS:
        for file_index in range(4):
            add_parquet_file(
                dataset_dir,
                table_name,
                rows[file_index::4] if table_name == "purchases" else [],
            )
    return str(dataset_dir)


def test_distinct_clients_at_every_grouping_level(spark, data_dir):
    query = """
        SELECT ['category_day', 'category', 'day', 'total'][grouping(product_category, purchase_date) + 1],
               product_category, purchase_date, count(*), count(DISTINCT client_ip)
        FROM client_sales GROUP BY CUBE (product_category, purchase_date)
    """
    exact = {
        row[:3]: row[3:] for row in run_sql(data_dir, with_shared_definitions(query))[1]
    }
    estimated = {
        row[:3]: row[3:]
        for row in collect_rows(sketches.run_approx_daily_clients(spark, data_dir))
    }
    assert estimated == {
        group: (purchases, pytest.approx(clients, rel=0.05, abs=2))
        for group, (purchases, clients) in exact.items()
    }


def test_price_quantiles(spark, data_dir):
    prices = defaultdict(list)
    for _, category, price, _, _ in collect_rows(Tables(spark, data_dir).purchases):
        if price is not None and math.isfinite(price):
            prices[category].append(price)
    result = collect_rows(sketches.run_approx_price_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in result} == {
        category: len(values) for category, values in prices.items()
    }
    for category, count, *estimates in result:
        sorted_prices = sorted(prices[category])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert (
                sorted_prices[min_rank - 1] <= estimate <= sorted_prices[max_rank - 1]
            )


def test_frequent_products(spark, data_dir):
    exact_counts = Counter(
        name for name, *_ in collect_rows(Tables(spark, data_dir).purchases) if name
    )
    total = exact_counts.total()
    result = collect_rows(sketches.run_approx_frequent_products(spark, data_dir))
    assert {name for name, _, _ in result} >= {
        name for name, count in exact_counts.items() if count >= 0.002 * total
    }
    for name, estimate, total_sold in result:
        assert total_sold == total and exact_counts[name] >= 0.001 * total
        assert abs(estimate - exact_counts[name]) <= 0.001 * total


def test_category_overlap(spark, data_dir):
    clients = defaultdict(set)
    for _, category, _, _, client in collect_rows(Tables(spark, data_dir).purchases):
        if category and client:
            clients[category].add(client)
    exact_jaccard = {
        (a, b): len(clients[a] & clients[b]) / len(clients[a] | clients[b])
        for a, b in combinations(sorted(clients), 2)
    }
    result = collect_rows(sketches.run_approx_category_overlap(spark, data_dir))
    assert len(result) == len(exact_jaccard)
    assert max(abs(estimate - exact_jaccard[a, b]) for a, b, estimate in result) <= 0.02
