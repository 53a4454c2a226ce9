"""Test model properties that accuracy metrics do not capture."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, lit, when

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    block,
    make_purchase,
    collect_rows,
    get_scale_dir,
    table,
)
from tillflow.functions.times import event_date
from tillflow.models import recommendations, tastes
from tillflow.models.demand import forecast_hourly_demand
from tillflow.models.imputation import predict_missing_category, predict_missing_price
from tillflow.models.recommendations import (
    recommend_for_clients,
    recommend_next_products,
)
from tillflow.models.returning import predict_returning_clients
from tillflow.models.segments import segment_clients
from tillflow.models.suspicion import score_suspicious_clients
from tillflow.sources.tables import Tables
from tillflow.specs import with_shared_definitions

CUTOFF = date(2020, 3, 12)


def timestamp_at(offset_minutes):
    return datetime(2020, 3, 6) + timedelta(minutes=offset_minutes)


def collect_recommendations(df):
    products_by_key = defaultdict(list)
    for key, _, product, *_ in sorted(collect_rows(df)):
        products_by_key[key].append(product)
    return products_by_key


@pytest.mark.parametrize(
    ("model", "altered", "learned"),
    [
        (
            predict_missing_category,
            {"product_category": "other"},
            ["product_name", "predicted_category"],
        ),
        (
            predict_missing_price,
            {"product_price": 1.0},
            ["product_name", "product_category", "predicted_price"],
        ),
        (
            forecast_hourly_demand,
            {"product_category": "other"},
            ["product_category", "hour_of_day", "forecast"],
        ),
        (
            predict_returning_clients,
            {"client_ip": "other"},
            ["client_ip", "probability"],
        ),
        (recommend_next_products, {"product_name": "other"}, ["*"]),
    ],
)
def test_no_data_leakage_from_rows_on_or_after_cutoff(spark, model, altered, learned):
    purchases_df = Tables(spark, get_scale_dir("sf0.001")).purchases
    is_held_out = event_date("tstmp") >= CUTOFF
    modified_df = purchases_df.withColumns(
        {
            name: when(is_held_out, value).otherwise(col(name))
            for name, value in altered.items()
        }
    )
    expected, actual = (
        set(collect_rows(model(df, CUTOFF).select(*learned)))
        for df in (purchases_df, modified_df)
    )
    assert actual == expected


def test_imputes_new_variant_category_and_price_from_product_family(spark):
    rows = [
        make_purchase("desk lamp", "light", 40.0),
        make_purchase("Desk Lamp X200", None, None),
        make_purchase("rug", "", 0.0),
    ]
    rows += [make_purchase("cup", "kitchen", price) for price in (2.0, 2.0, 2.0, 200.0)]
    purchases_df = table(spark, "purchases", rows)
    assert_same_rows(
        predict_missing_category(purchases_df, CUTOFF).filter("uncategorized > 0"),
        [("Desk Lamp X200", 1, "light"), ("rug", 1, "kitchen")],
    )
    prices = dict(
        collect_rows(
            predict_missing_price(purchases_df, CUTOFF).select(
                "product_name", "predicted_price"
            )
        )
    )
    assert prices == pytest.approx(
        {"desk lamp": 40, "Desk Lamp X200": 40, "cup": 2, "rug": 2}, rel=0.005
    )


def test_imputation_returns_null_without_training_data(spark):
    purchases_df = table(spark, "purchases", [make_purchase(time=None)])
    assert collect_rows(predict_missing_category(purchases_df, CUTOFF)) == [
        ("lamp", 0, None)
    ]
    assert collect_rows(predict_missing_price(purchases_df, CUTOFF)) == [
        ("lamp", "home", 0, None)
    ]


def test_models_handle_minimal_data(spark):
    purchases_df = table(
        spark,
        "purchases",
        [make_purchase(name, ip=ip) for name in "ab" for ip in ("one", "two")],
    )
    assert (
        len({segment for *_, segment in collect_rows(segment_clients(purchases_df))})
        == 1
    )
    assert all(
        0 < row[-1] < 1
        for row in collect_rows(predict_returning_clients(purchases_df, CUTOFF))
    )
    assert collect_rows(recommend_next_products(purchases_df, CUTOFF)) == [
        ("a", 1, "b")
    ]


def test_recommendations_fill_top_k_and_exclude_purchased_products(
    spark, data_dir, sales
):
    histories = defaultdict(set)
    for sale in sales:
        if sale.client and sale.name:
            histories[sale.client].add(sale.name)
    catalogue = set().union(*histories.values())
    recommendations_by_client = collect_recommendations(
        recommend_for_clients(Tables(spark, data_dir).purchases)
    )
    for client, history in histories.items():
        valid_products = {
            product
            for product in recommendations_by_client[client]
            if product in catalogue and product not in history
        }
        assert (
            len(recommendations_by_client[client])
            == len(valid_products)
            == min(10, len(catalogue) - len(history))
        )


def test_recommendations_match_brute_force_scoring(spark, monkeypatch):
    def cluster_by_ip_length(client_products_df, *_):
        clients_df = client_products_df.groupBy("client_ip").agg(
            F.count("*").alias("products")
        )
        return (
            clients_df.withColumns({"taste": length("client_ip"), "voice": lit(1.0)}),
            0.25,
        )

    query = """
        WITH
        bought AS (
            SELECT DISTINCT client_ip, length(client_ip) AS taste, product_name
            FROM sales WHERE client_ip <> '' AND product_name <> ''
        ),
        shares AS (SELECT product_name, count(*) / sum(count(*)) OVER () AS share FROM bought GROUP BY product_name),
        likings AS (
            SELECT taste, product_name, count(*) / sum(count(*)) OVER (PARTITION BY taste) AS liking
            FROM bought GROUP BY taste, product_name
        )
        SELECT client_ip, round(0.75 * share + 0.25 * coalesce(liking, 0), 12) AS score
        FROM (SELECT * FROM (SELECT DISTINCT client_ip, taste FROM bought), shares)
        ANTI JOIN bought USING (client_ip, product_name)
        LEFT JOIN likings USING (taste, product_name)
        QUALIFY row_number() OVER (PARTITION BY client_ip ORDER BY score DESC) <= 10
    """
    monkeypatch.setattr(recommendations, "learn_tastes", cluster_by_ip_length)
    data_dir = get_scale_dir("sf0.001")
    scores_df = recommend_for_clients(Tables(spark, data_dir).purchases).select(
        "client_ip", "score"
    )
    assert_matches_sql(scores_df, data_dir, with_shared_definitions(query))


def count_shuffled_rows(plan):
    """Return the total shuffle records written by the Exchange nodes of an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_recommendations_are_exact_and_skip_candidate_shuffle_for_short_histories(
    spark, monkeypatch
):
    # With a cluster weight of zero, recommendations are ranked by global popularity alone.
    monkeypatch.setattr(
        recommendations,
        "learn_tastes",
        lambda *args: (tastes.learn_tastes(*args)[0], 0.0),
    )
    rng = random.Random(0)
    product_names = [f"product {i:03d}" for i in range(260)]
    histories = {f"client {i}": rng.sample(product_names, 3) for i in range(3000)}
    histories |= {
        f"buyer of {count}": product_names[:count] for count in (200, 201, 255, 260)
    } | {"gateway": product_names[:40]}
    rows = [
        make_purchase(name, ip=client)
        for client, history in histories.items()
        for name in history
    ]
    rows += [make_purchase(name, ip="gateway") for name in histories["gateway"]] * 50
    buyer_counts = Counter(name for history in histories.values() for name in history)
    best_sellers = sorted(product_names, key=lambda name: (-buyer_counts[name], name))

    result = recommend_for_clients(table(spark, "purchases", rows), tastes=2, steps=1)
    assert sorted(row[:3] for row in result.collect()) == sorted(
        (client, rank, name)
        for client, history in histories.items()
        for rank, name in enumerate(
            islice((name for name in best_sellers if name not in history), 10), 1
        )
    )
    assert (
        0
        < count_shuffled_rows(result._jdf.queryExecution().executedPlan())
        < 2 * len(histories)
    )


def test_batched_cluster_reassignment_matches_per_client_scoring(spark):
    rng = random.Random(0)
    history_lengths = [0, 5000, *rng.choices([1, 2, 40], k=600)]
    rows = [
        (i, rng.sample(range(6000), n), i % 5, 20 / max(n, 20))
        for i, n in enumerate(history_lengths)
    ]
    clients_df = spark.createDataFrame(
        rows, "client int, slots array<int>, taste int, voice double"
    ).coalesce(1)
    slot_weights = tastes._sum_slot_weights(clients_df, "slots", 5)
    prior = tastes._SMOOTHING * tastes._global_shares(slot_weights)
    cluster_totals = slot_weights.sum(axis=0) + tastes._SMOOTHING

    def find_most_likely_cluster(slots, current_cluster, weight):
        client_weights = weight * (np.arange(5) == current_cluster)
        probabilities = (
            np.maximum(slot_weights[slots] - client_weights, 0) + prior[slots]
        ) / (cluster_totals - len(slots) * client_weights)
        return (
            int(np.log(probabilities).sum(axis=0).argmax())
            if slots
            else current_cluster
        )

    reassigned_df = tastes._reassign_clusters(clients_df, "slots", slot_weights).select(
        "client", "taste"
    )
    assert_same_rows(
        reassigned_df,
        [(client, find_most_likely_cluster(*fields)) for client, *fields in rows],
    )


def test_recommendations_rank_cluster_preferences_above_best_sellers(
    spark, either_join_path
):
    rng = random.Random(0)
    profiles = {"camper": ("TPSLMN", 40), "cook": ("ABCDEF", 160)}
    rows = [
        make_purchase(name, ip=f"{profile} {i}")
        for profile, (product_names, client_count) in profiles.items()
        for i in range(client_count)
        for name in rng.sample(product_names, 4)
    ]
    recommendations_by_client = collect_recommendations(
        recommend_for_clients(table(spark, "purchases", rows), k=2, tastes=2)
    )
    assert len(recommendations_by_client) == 200
    assert all(
        set(products) < set(profiles[client.split()[0]][0])
        for client, products in recommendations_by_client.items()
    )


@pytest.mark.parametrize(
    ("name", "least_gain"), [("app_purchases", 4), ("purchases", 1)]
)
def test_recommendation_hit_rate_meets_or_exceeds_popularity_baseline(
    spark, name, least_gain
):
    purchases_df = spark.read.parquet(f"{get_scale_dir('sf0.01')}/{name}.parquet")
    purchases_df = purchases_df.filter("client_ip <> '' AND product_name <> ''")
    training_df = purchases_df.filter(event_date("tstmp") < CUTOFF)
    held_out_df = purchases_df.filter(event_date("tstmp") >= CUTOFF)
    training_pairs, held_out_pairs = (
        set(collect_rows(df.select("client_ip", "product_name")))
        for df in (training_df, held_out_df)
    )
    buyer_counts = Counter(product for _, product in training_pairs)
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    def recommend_unpurchased_best_sellers(client):
        return islice(
            (
                pair
                for product in best_sellers
                if (pair := (client, product)) not in training_pairs
            ),
            10,
        )

    baseline_pairs = {
        pair
        for client in {client for client, _ in training_pairs}
        for pair in recommend_unpurchased_best_sellers(client)
    }
    recommended_pairs = set(
        collect_rows(
            recommend_for_clients(training_df).select("client_ip", "suggested_product")
        )
    )
    assert (
        len(held_out_pairs & recommended_pairs)
        >= least_gain * len(held_out_pairs & baseline_pairs)
        > 0
    )


def test_training_data_overrides_returning_client_prior(spark):
    def make_purchases(client, *days):
        return [make_purchase(time=datetime(2020, 3, day), ip=client) for day in days]

    # In this dataset, bulk buyers never return.
    rows = [
        row
        for i in range(2000)
        for row in make_purchases(f"bulk {i}", *[7] * 4)
        + make_purchases(f"steady {i}", 6, 8, 10)
    ]
    result = predict_returning_clients(table(spark, "purchases", rows), CUTOFF)
    scores = dict(collect_rows(result.select("client_ip", "probability")))
    assert scores["steady 0"] > 0.5 > scores["bulk 0"]


def test_old_purchases_contribute_to_forecast(spark):
    rows = [
        make_purchase(category="rare", time=datetime(2020, 1, 20, 9)),
        make_purchase(time=datetime(2020, 3, 11, 9)),
    ]
    forecasts_df = forecast_hourly_demand(
        table(spark, "purchases", rows), CUTOFF
    ).filter("hour_of_day = 9")
    forecast_by_category = dict(
        collect_rows(forecasts_df.select("product_category", "forecast"))
    )
    assert 0 < forecast_by_category["rare"] < forecast_by_category["home"]


def test_synthetic_bots_score_highest_with_expected_main_signal(spark):
    rng = random.Random(0)

    def generate_purchases(ip, count, minutes=90, category=None, price=None):
        start_minute = rng.randrange(5000)
        return [
            make_purchase(
                category=category or rng.choice("abcdefgh"),
                price=rng.lognormvariate(3, 0.5) if price is None else price,
                time=timestamp_at(start_minute + rng.randrange(minutes)),
                ip=ip,
            )
            for _ in range(count)
        ]

    shopper_rows = [
        row
        for host in range(200)
        for row in generate_purchases(f"10.0.0.{host}", rng.randint(1, 8))
    ]
    bot_rows = generate_purchases(
        "10.9.0.1", 300, category="tickets"
    ) + generate_purchases("10.9.0.2", 3, price=0.01)
    bot_rows += generate_purchases("10.9.0.3", 3, price=90_000.0) + generate_purchases(
        "unknown", 60, minutes=20_000
    )
    proxy_and_control_rows = [
        make_purchase(ip=ip, price=20.0) for ip in ("10.7.0.1", "10.8.0.1")
    ]
    blocks = [
        block("10.7.0.0/16", 1, proxy=True),
        block("10.7.0.0/24", 1, proxy=True),
        block("10.0.0.0/8", 1),
    ]

    purchases_df = table(
        spark, "purchases", shopper_rows + bot_rows + proxy_and_control_rows
    )
    result = score_suspicious_clients(purchases_df, table(spark, "geo_blocks", blocks))
    ranked = result.orderBy(desc("suspicion")).collect()
    assert len(ranked) == 206
    assert {row.client_ip: row.main_signal for row in ranked[:4]} == {
        "10.9.0.1": "monotony",
        "10.9.0.2": "low_prices",
        "10.9.0.3": "high_prices",
        "unknown": "endurance",
    }
    scores = {row.client_ip: (row.suspicion, row.main_signal) for row in ranked}
    assert (scores["10.7.0.1"], scores["10.8.0.1"]) == ((1.0, "proxy"), (0.0, None))


def test_single_purchases_are_rarely_suspicious_and_gateway_scores_highest(spark):
    tables = Tables(spark, get_scale_dir("sf0.01"))
    scores = score_suspicious_clients(tables.purchases, tables.blocks).collect()
    single_purchase_scores = [row.suspicion for row in scores if row.purchases == 1]
    assert sum(score > 3 for score in single_purchase_scores) < 0.01 * len(
        single_purchase_scores
    )
    assert max(scores, key=lambda row: row.suspicion) == max(
        scores, key=lambda row: row.purchases
    )
