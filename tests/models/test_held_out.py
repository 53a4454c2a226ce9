"""Test each model's output coverage and compare its performance with a simple baseline on held-out days."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise
from statistics import mean, median

import numpy as np

from tests.support import assert_same_rows, collect_rows, get_scale_dir
from tillflow.models import (
    demand,
    imputation,
    recommendations,
    returning,
    segments,
    suspicion,
)

TWELFTH = date(2020, 3, 12)
THIRTEENTH = date(2020, 3, 13)


def split(sales, cutoff):
    dated_sales = [sale for sale in sales if sale.day]
    return [sale for sale in dated_sales if sale.day < cutoff], [
        sale for sale in dated_sales if sale.day >= cutoff
    ]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def get_most_frequent(values, k=1):
    counts = Counter(values)
    return sorted(counts, key=lambda value: (-counts[value], value))[:k]


def compute_roc_auc(scores, labels):
    scores = np.array(scores, dtype=float)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels][None, :]).mean() + 1) / 2


def test_category_imputation_accuracy_is_within_tolerance_of_mode_baseline(
    spark, data_dir, sales
):
    result = collect_rows(imputation.run_predict_missing_category(spark, data_dir))
    missing_flags = group_by_key(
        (sale.name, not sale.category) for sale in sales if sale.name
    )
    assert_same_rows(
        [row[:2] for row in result],
        [(name, sum(flags)) for name, flags in missing_flags.items()],
    )

    training, held_out = split(
        [sale for sale in sales if sale.name and sale.category], THIRTEENTH
    )
    predictions = {name: category for name, _, category in result}
    assert set(predictions.values()) <= {sale.category for sale in training}
    categories_by_product = group_by_key(
        (sale.name, sale.category) for sale in training
    )
    global_mode = get_most_frequent(sale.category for sale in training)
    baseline_accuracy = mean(
        [sale.category]
        == (get_most_frequent(categories_by_product[sale.name]) or global_mode)
        for sale in held_out
    )
    assert (
        mean(predictions[sale.name] == sale.category for sale in held_out)
        >= baseline_accuracy - 0.05
    )


def test_price_imputation_error_is_within_tolerance_of_median_baseline(
    spark, data_dir, sales
):
    result = collect_rows(imputation.run_predict_missing_price(spark, data_dir))
    missing_flags = group_by_key(
        ((sale.name, sale.category), (sale.price or 0) <= 0) for sale in sales
    )
    assert_same_rows(
        [row[:3] for row in result],
        [(*key, sum(flags)) for key, flags in missing_flags.items()],
    )
    predictions = {(name, category): price for name, category, _, price in result}
    assert all(0 < price < math.inf for price in predictions.values())

    training, held_out = split(
        [sale for sale in sales if (sale.price or 0) > 0], THIRTEENTH
    )
    prices_by_product = group_by_key((sale.name, sale.price) for sale in training)
    prices_by_category = group_by_key((sale.category, sale.price) for sale in training)
    all_prices = [sale.price for sale in training]

    def compute_mean_abs_log_error(predict):
        return mean(abs(math.log(predict(sale) / sale.price)) for sale in held_out)

    baseline_error = compute_mean_abs_log_error(
        lambda sale: median(
            prices_by_product[sale.name]
            or prices_by_category[sale.category]
            or all_prices
        )
    )
    assert (
        compute_mean_abs_log_error(lambda sale: predictions[sale.name, sale.category])
        <= baseline_error + 0.03
    )


def test_hourly_demand_forecast_outperforms_previous_day_baseline(
    spark, data_dir, sales
):
    result = collect_rows(demand.run_forecast_hourly_demand(spark, data_dir))
    counts = Counter(
        (sale.category, sale.day, sale.time.hour) for sale in sales if sale.day
    )
    categories = {
        sale.category for sale in split(sales, THIRTEENTH)[0] if sale.category
    }
    assert_same_rows(
        [
            (category, hour, actual, previous)
            for category, hour, _, actual, previous in result
        ],
        [
            (
                category,
                hour,
                counts[category, THIRTEENTH, hour],
                counts[category, TWELFTH, hour],
            )
            for category in categories
            for hour in range(24)
        ],
    )
    forecast, actual, previous = np.array([row[2:] for row in result]).T
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    assert ((forecast - actual) ** 2).sum() < ((previous - actual) ** 2).sum()


def test_segmentation_inertia_does_not_exceed_median_split_baseline(
    spark, data_dir, sales
):
    result = collect_rows(segments.run_segment_clients(spark, data_dir))
    expected = [
        (
            client,
            math.log1p(len(purchases)),
            math.log1p(len({sale.category for sale in purchases if sale.category})),
            math.log1p(
                mean([sale.price for sale in purchases if (sale.price or 0) > 0] or [0])
            ),
        )
        for client, purchases in group_by_key(
            (sale.client, sale) for sale in sales if sale.client
        ).items()
    ]
    assert_same_rows([row[:4] for row in result], expected)

    features = np.array([row[1:4] for row in result])
    labels = np.array([row[4] for row in result])
    assert set(labels) <= set(range(8))

    def compute_squared_centroid_distances(assignments):
        cluster_ids, cluster_indices = np.unique(assignments, return_inverse=True)
        distances = np.array(
            [
                (
                    (features - features[assignments == cluster_id].mean(axis=0)) ** 2
                ).sum(axis=1)
                for cluster_id in cluster_ids
            ]
        )
        return distances[cluster_indices, np.arange(len(features))], distances.min(
            axis=0
        )

    assigned_distances, nearest_distances = compute_squared_centroid_distances(labels)
    assert np.mean(assigned_distances == nearest_distances) >= 0.95
    assert (
        assigned_distances.sum()
        <= compute_squared_centroid_distances(
            (features > np.median(features, axis=0)) @ [1, 2, 4]
        )[0].sum()
    )


def test_returning_client_auc_is_within_tolerance_of_purchase_count_baseline(
    spark, data_dir, sales
):
    result = collect_rows(returning.run_predict_returning_clients(spark, data_dir))
    training, held_out = split([sale for sale in sales if sale.client], TWELFTH)
    returning_clients = {
        sale.client for sale in held_out if sale.day <= date(2020, 3, 14)
    }
    counts_by_client = Counter(sale.client for sale in training)
    assert_same_rows(
        [row[:3] for row in result],
        [
            (client, count, client in returning_clients)
            for client, count in counts_by_client.items()
        ],
    )

    _, purchase_counts, has_returned, probabilities = zip(*result, strict=True)
    assert all(0 <= probability <= 1 for probability in probabilities)
    assert (
        compute_roc_auc(probabilities, has_returned)
        >= compute_roc_auc(purchase_counts, has_returned) - 0.03
    )


def test_next_product_hit_rate_meets_or_exceeds_transition_count_baseline(
    spark, data_dir, sales
):
    histories = group_by_key(
        (sale.client, (sale.time, sale.name))
        for sale in sales
        if sale.client and sale.name and sale.day
    )
    transitions = [
        (start, end, source, target)
        for history in histories.values()
        for (start, source), (end, target) in pairwise(sorted(history))
        if source != target and end - start <= timedelta(minutes=30)
    ]
    cutoff = datetime(2020, 3, 13)
    successors = group_by_key(
        (source, target) for _, end, source, target in transitions if end < cutoff
    )
    training_products = {
        name
        for history in histories.values()
        for time, name in history
        if time < cutoff
    }

    result = collect_rows(recommendations.run_recommend_next_products(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in result],
        [(name, rank) for name in successors for rank in range(1, 11)],
    )
    recommendations_by_product = group_by_key(
        (name, recommendation) for name, _, recommendation in result
    )
    assert all(
        len(set(products) & training_products - {name}) == 10
        for name, products in recommendations_by_product.items()
    )

    held_out = [
        (source, target) for start, _, source, target in transitions if start >= cutoff
    ]
    baseline_hits = sum(
        target in get_most_frequent(successors[source], 10)
        for source, target in held_out
    )
    assert (
        sum(target in recommendations_by_product[source] for source, target in held_out)
        >= baseline_hits
    )


def test_bot_detection_auc_exceeds_purchase_count_baseline(spark):
    table_names = ("app_purchases", "geo_blocks", "address_reviews")
    purchases_df, blocks_df, reviews_df = (
        spark.read.parquet(f"{get_scale_dir('sf0.01')}/{name}.parquet")
        for name in table_names
    )
    reviewed_df = suspicion.score_suspicious_clients(purchases_df, blocks_df).join(
        reviews_df, "client_ip"
    )
    labeled_df = reviewed_df.filter("verdict IN ('bot', 'shopper')").selectExpr(
        "suspicion", "purchases", "verdict = 'bot'"
    )
    scores, purchase_counts, is_bot = zip(*collect_rows(labeled_df), strict=True)
    assert compute_roc_auc(scores, is_bot) > max(
        0.85, compute_roc_auc(purchase_counts, is_bot)
    )
