"""Approximate aggregations that run in one pass with bounded memory, shuffling mergeable sketches instead of rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from tillflow.functions.aggregates import grouping_level_name
from tillflow.functions.money import is_finite
from tillflow.functions.text import is_non_empty
from tillflow.operators.joins import Lookup
from tillflow.operators.sequences import with_position
from tillflow.plans.purchase_views import (
    filter_valid_date,
    filter_has_client,
    filter_has_product,
)
from tillflow.plans.sales import CATEGORY_DAY_LEVELS
from tillflow.sources.tables import Tables
from tillflow.workspace import Workspace

_PRICE_QUANTILES = {"p50_price": 0.5, "p90_price": 0.9, "p99_price": 0.99}
_MERGE_FAN_IN = 256


def build_client_sketches(purchases: DataFrame, log_size: int = 13) -> DataFrame:
    """Compute the exact ``purchases`` count and a HyperLogLog ``sketch`` of clients per category and day.

    Each sketch has ``2 ** log_size`` registers; the default uses 4 KB and has a relative error of about 1.2%.
    """
    grouped = filter_valid_date(filter_has_client(purchases)).groupBy(
        "product_category", "purchase_date"
    )
    return grouped.agg(
        count("*").alias("purchases"),
        hll_sketch_agg("client_ip", log_size).alias("sketch"),
    )


def estimate_clients(sketches: DataFrame) -> DataFrame:
    """Roll up sketches into purchase counts and estimated distinct ``clients`` by category, day, both and overall.

    Filter ``sketches`` first to query any other subset of categories and days.
    """
    keys = CATEGORY_DAY_LEVELS["category_day"]
    by_level = sketches.cube(*keys).agg(
        grouping_level_name(CATEGORY_DAY_LEVELS),
        F.sum("purchases").alias("purchases"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("clients"),
    )
    return by_level.select("level", *keys, "purchases", "clients")


def approx_price_quantiles(
    purchases: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate p50, p90 and p99 of finite prices per category, within a relative rank error of ``rank_error``."""
    estimates = percentile_approx(
        "product_price", list(_PRICE_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    quantiles = [estimates[i].alias(name) for i, name in enumerate(_PRICE_QUANTILES)]
    return (
        purchases.filter(is_finite())
        .groupBy("product_category")
        .agg(count("*").alias("priced"), *quantiles)
    )


def approx_frequent_products(
    purchases: DataFrame, min_share: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Find products with at least ``min_share`` of all sales that have a product name, regardless of cardinality.

    The error in ``products_sold`` is less than ``error * total_sold``, and products with a share below
    ``min_share - error`` are never returned. The per-task frequent-items sketches are merged in two stages
    so that no single task reads all of them.
    """
    # The sketch's error is at most 3.5 / max_items_tracked of the total; this keeps it below ``error / 2``.
    max_items_tracked = lit(math.ceil(8 / error))
    max_results = lit(math.ceil(1 / max(min_share - error, error)))
    partial_sketches = (
        filter_has_product(purchases)
        .groupBy(pmod(spark_partition_id(), _MERGE_FAN_IN))
        .agg(
            call_function(
                "approx_top_k_accumulate", col("product_name"), max_items_tracked
            ).alias("sketch"),
            count("*").alias("sold"),
        )
    )
    # Group by a constant so that empty input, which has no sketch to merge, produces no rows.
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("sold").alias("total_sold"),
    )
    top_items = inline(
        call_function("approx_top_k_estimate", col("sketch"), max_results)
    )
    products = merged.select(
        top_items.alias("product_name", "products_sold"), "total_sold"
    )
    return products.filter(
        col("products_sold") >= col("total_sold") * (min_share - error / 2)
    )


def approx_category_overlap(purchases: DataFrame, log_size: int = 13) -> DataFrame:
    """Estimate the Jaccard similarity of the client sets for each pair of categories.

    Each category's clients are aggregated into a theta sketch of ``2 ** log_size`` hashes; the default gives
    a standard error of 0.006. Pairs are generated between sketches, one per output row, never per client.
    """
    sales = filter_has_client(purchases).filter(is_non_empty("product_category"))
    sketches = sales.groupBy("product_category").agg(
        theta_sketch_agg("client_ip", log_size).alias("sketch")
    )
    numbered = with_position(sketches, [], ["product_category"], "number")
    category_struct = struct(
        "product_category", "sketch", theta_sketch_estimate("sketch").alias("clients")
    )
    category_lookup = Lookup(
        numbered.select("number", category_struct.alias("side")), ["number"]
    )

    right_ids = purchases.sparkSession.range(
        2, category_lookup.summary["rows"] + 1
    ).toDF("number")
    right_categories = category_lookup.join(right_ids, skewed=False).withColumnRenamed(
        "side", "b"
    )
    with_left_ids = right_categories.withColumn(
        "number", explode(sequence(lit(1), col("number") - 1))
    )
    pairs = category_lookup.join(with_left_ids, skewed=False).withColumnRenamed(
        "side", "a"
    )
    intersections = pairs.withColumn(
        "both", theta_sketch_estimate(theta_intersection("a.sketch", "b.sketch"))
    )
    union_size = greatest(
        col("a.clients") + col("b.clients") - col("both"), col("both")
    )
    return intersections.select(
        col("a.product_category").alias("category_a"),
        col("b.product_category").alias("category_b"),
        (col("both") / union_size).alias("overlap"),
    )


def run_approx_daily_clients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store client sketches per category and day, and use them to estimate distinct clients at each grouping level."""
    sketches = build_client_sketches(Tables(spark, data_dir).purchases)
    return estimate_clients(
        Workspace(spark, output_dir).replace_table("client_sketches", sketches)
    )


def run_approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 prices per category."""
    return approx_price_quantiles(Tables(spark, data_dir).purchases)


def run_approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best-selling products in bounded memory."""
    return approx_frequent_products(Tables(spark, data_dir).purchases)


def run_approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the client overlap for each pair of categories."""
    return approx_category_overlap(Tables(spark, data_dir).purchases)
