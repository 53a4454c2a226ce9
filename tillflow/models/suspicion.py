"""Anomaly scores for client IPs whose purchase behaviour suggests a bot or gateway."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    grouping,
    least,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillflow.functions.money import positive_price
from tillflow.functions.text import is_non_empty
from tillflow.functions.times import event_time, time_bucket
from tillflow.operators.cidr_join import BlockIndex
from tillflow.operators.evaluation import (
    materialize_with_metrics,
    with_pushdown_barrier,
)
from tillflow.plans.geo_views import block_entries
from tillflow.plans.purchase_views import filter_valid_address, filter_has_client
from tillflow.sources.tables import Tables

# Robust z-scores up to this threshold are considered normal and add nothing to the score.
_Z_SCORE_THRESHOLD = 1.0
_PROXY_WEIGHT = 1.0

# Additive smoothing: ratios assume this many extra normal purchases per client.
_SMOOTHING_COUNT = 3

# Cap on the price sample size, so that a small shift in the mean stops gaining significance with volume.
_FULL_CONFIDENCE_PRICE_COUNT = 25

# Lower bound on a signal's robust standard deviation, for signals where most clients have the same value.
_MIN_SPREAD = 0.2

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def client_behaviour(purchases: DataFrame) -> DataFrame:
    """Aggregate each client's volume, hourly peak, active hours, category and price statistics in one pass."""
    hour = time_bucket(event_time("tstmp"), timedelta(hours=1))
    dimensions = ("hour", "product_category")
    subtotals = (
        with_pushdown_barrier(filter_has_client(purchases), hour=hour)
        .groupingSets(
            [["client_ip", dimension] for dimension in dimensions],
            "client_ip",
            *dimensions,
        )
        .agg(
            (grouping("hour") == 0).alias("is_hour"),
            count("*").alias("rows"),
            count(positive_price()).alias("priced"),
            F.sum(log(positive_price())).alias("log_prices"),
        )
    )

    def sum_over_hours(col_name: str) -> Column:
        return F.sum(when(col("is_hour"), col(col_name)))

    return subtotals.groupBy("client_ip").agg(
        sum_over_hours("rows").alias("purchases"),
        count("hour").alias("active_hours"),
        F.max(when(col("hour").isNotNull(), col("rows")).otherwise(0)).alias(
            "busiest_hour"
        ),
        count_if(is_non_empty("product_category")).alias("categories"),
        F.max(when(is_non_empty("product_category"), col("rows")).otherwise(0)).alias(
            "in_main_category"
        ),
        (sum_over_hours("rows") - sum_over_hours("priced")).alias("unpriced"),
        exp(try_divide(sum_over_hours("log_prices"), sum_over_hours("priced"))).alias(
            "typical_price"
        ),
    )


def score_suspicious_clients(purchases: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return each client's behaviour metrics, non-negative ``suspicion`` score and ``main_signal``.

    Each signal is converted to a robust z-score (median and IQR), so bots don't distort the baseline. The
    score is the L2 norm of the amounts by which the z-scores exceed the threshold, with a fixed extra component
    for IPs in an anonymous proxy block. Scores above 3 warrant review.
    """
    clients, metrics = materialize_with_metrics(
        client_behaviour(purchases), log_price=avg(log("typical_price"))
    )
    proxy_index = BlockIndex(block_entries(blocks.filter("is_anonymous_proxy")))
    proxy_clients = proxy_index.match_addresses(filter_valid_address(clients)).select(
        "client_ip", lit(True).alias("via_proxy")
    )

    signal_scores = _deviations(clients, _signals(metrics["log_price"] or 0.0))
    signal_scores["proxy"] = col("via_proxy").cast("int") * _PROXY_WEIGHT
    top_signal = greatest(
        *[
            struct(col(name).alias("size"), lit(name).alias("name"))
            for name in signal_scores
        ]
    )
    return (
        clients.join(proxy_clients.distinct(), "client_ip", "left")
        .fillna({"via_proxy": False})
        .withColumns(signal_scores)
        .withColumn("suspicion", sqrt(sum(col(name) ** 2 for name in signal_scores)))
        .withColumn("main_signal", when(col("suspicion") > 0, top_signal["name"]))
        .drop(*signal_scores)
    )


def _signals(baseline_log_price: float) -> dict[str, Column]:
    """Build the anomaly signal expressions, keyed by name. Higher values are more suspicious."""
    purchases = col("purchases")
    in_main_category = col("in_main_category")
    # Scale by sample size: an unusual mean price is more significant over many purchases than over one.
    confidence = sqrt(
        least(purchases - col("unpriced"), lit(_FULL_CONFIDENCE_PRICE_COUNT))
    )
    price_shift = (log("typical_price") - baseline_log_price) * confidence
    return {
        "volume": log1p(purchases),
        "pace": log1p("busiest_hour"),
        "endurance": log1p("active_hours"),
        "variety": log1p("categories"),
        "monotony": log(
            (in_main_category + 1) / (purchases - in_main_category + _SMOOTHING_COUNT)
        ),
        "missing_prices": col("unpriced") / (purchases + _SMOOTHING_COUNT),
        "high_prices": price_shift,
        "low_prices": -price_shift,
    }


def _deviations(clients: DataFrame, signals: dict[str, Column]) -> dict[str, Column]:
    """Return how far each signal's robust z-score exceeds the threshold, or 0 if it doesn't or is null."""
    signal_quartiles = clients.withColumns(signals).approxQuantile(
        list(signals), [0.25, 0.5, 0.75], 0.0001
    )
    deviations = {}
    for (name, signal), quartiles in zip(
        signals.items(), signal_quartiles, strict=True
    ):
        q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
        robust_std = max((q3 - q1) / _NORMAL_IQR, _MIN_SPREAD)
        deviations[name] = greatest(
            (signal - median) / robust_std - _Z_SCORE_THRESHOLD, lit(0.0)
        )
    return deviations


def run_score_suspicious_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score client IPs by how anomalous their purchase behaviour is."""
    tables = Tables(spark, data_dir)
    return score_suspicious_clients(tables.purchases, tables.blocks)
