"""Imputation of missing purchase categories and prices.

Both models back off from the most specific grouping level to the most general. The product family is the level
between product name and category: it groups spellings and variants, so that a new variant of a known
product is recognised. Both models train only on purchases dated before ``train_until``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    lit,
    log,
    percentile,
    rint,
    when,
)

from tillflow.functions.money import positive_price
from tillflow.functions.names import product_family
from tillflow.functions.text import is_non_empty
from tillflow.operators.evaluation import materialize
from tillflow.operators.joins import Lookup
from tillflow.operators.ranking import top_k, top_k_per_group
from tillflow.plans.purchase_views import filter_has_product, with_purchase_date
from tillflow.sources.tables import Tables

# Default training cutoff date (exclusive).
TRAIN_UNTIL = date(2020, 3, 13)

# Log prices are bucketed in 0.5% steps to bound the median's aggregation state.
_BUCKETS_PER_LOG_UNIT = 200

# Number of sales at which a product's per-category price and its overall price get equal weight.
_CATEGORY_PRICE_SALES = 50


def predict_missing_category(purchases: DataFrame, train_until: date) -> DataFrame:
    """Return each product name with its ``uncategorized`` row count and its ``predicted_category``.

    Each training sale is one vote for its category. The most frequent category in the product's family adds
    half a vote, which breaks ties and covers unseen names. The final fallback is the most frequent category overall.
    """
    has_category = is_non_empty("product_category")
    grouped = with_purchase_date(filter_has_product(purchases)).groupBy(
        "product_name", "product_category"
    )
    counts = grouped.agg(
        count_if(has_category & (col("purchase_date") < train_until)).alias("votes"),
        count_if(~has_category).alias("uncategorized"),
    )
    counts = materialize(counts.withColumn("family", product_family("product_name")))
    votes = F.sum("votes").alias("votes")
    vote_order = [desc("votes"), asc("product_category")]
    train_df = counts.filter(col("votes") > 0)

    family_modes = top_k_per_group(
        train_df.groupBy("family", "product_category").agg(votes),
        ["family"],
        vote_order,
        1,
    )
    products = counts.groupBy("product_name", "family").agg(
        F.sum("uncategorized").alias("uncategorized")
    )
    family_votes = (
        Lookup(family_modes, ["family"])
        .join(products)
        .select("product_name", "product_category", lit(0.5))
    )
    all_votes = train_df.select("product_name", "product_category", "votes").union(
        family_votes
    )
    vote_totals = all_votes.groupBy("product_name", "product_category").agg(votes)
    top_categories = top_k_per_group(vote_totals, ["product_name"], vote_order, 1)

    global_mode = top_k(
        train_df.groupBy("product_category").agg(votes), vote_order, 1
    ).select("product_category")
    prediction = coalesce("product_category", global_mode.scalar()).alias(
        "predicted_category"
    )
    return products.join(top_categories, "product_name", "left").select(
        "product_name", "uncategorized", prediction
    )


def predict_missing_price(purchases: DataFrame, train_until: date) -> DataFrame:
    """Return each product-category pair with its ``unpriced`` row count and its ``predicted_price``.

    The model uses the median log price, which is robust to outliers. The prior is the product name's median,
    falling back to the family, category and global medians in turn. The pair's own median gets more weight
    as its sales count grows.
    """
    pair_cols = ["product_name", "product_category"]
    price = positive_price()
    price_bucket = when(
        col("purchase_date") < train_until, rint(log(price) * _BUCKETS_PER_LOG_UNIT)
    )
    histogram = materialize(
        with_purchase_date(purchases)
        .withColumn("step", price_bucket)
        .groupBy(*pair_cols, "step")
        .agg(count("step").alias("sales"), count_if(price.isNull()).alias("unpriced"))
    )

    def weighted_median(value_col: str, alias: str) -> Column:
        return percentile(value_col, 0.5, col("sales")).alias(alias)

    pair_stats = histogram.groupBy(*pair_cols).agg(
        weighted_median("step", "of_pair"),
        F.sum("sales").alias("sales"),
        F.sum("unpriced").alias("unpriced"),
    )
    pair_stats = materialize(
        pair_stats.withColumn("family", product_family("product_name"))
    )
    medians_by_level = {
        "product_name": histogram.groupBy("product_name").agg(
            weighted_median("step", "of_name")
        ),
        "family": pair_stats.groupBy("family").agg(
            weighted_median("of_pair", "of_family")
        ),
        "product_category": histogram.groupBy("product_category").agg(
            weighted_median("step", "of_category")
        ),
    }
    joined_df = pair_stats
    for join_key, medians in medians_by_level.items():
        joined_df = Lookup(medians, [join_key]).join(joined_df)

    prior = coalesce(
        "of_name",
        "of_family",
        "of_category",
        histogram.agg(weighted_median("step", "of_all")).scalar(),
    )
    pair_weight = col("sales") / (col("sales") + _CATEGORY_PRICE_SALES)
    log_price = (
        prior * (1 - pair_weight) + coalesce("of_pair", lit(0.0)) * pair_weight
    ) / _BUCKETS_PER_LOG_UNIT
    return joined_df.select(
        *pair_cols, "unpriced", exp(log_price).alias("predicted_price")
    )


def run_predict_missing_category(
    spark: SparkSession, data_dir: str, train_until: date = TRAIN_UNTIL
) -> DataFrame:
    """Predict the category of each product."""
    return predict_missing_category(Tables(spark, data_dir).purchases, train_until)


def run_predict_missing_price(
    spark: SparkSession, data_dir: str, train_until: date = TRAIN_UNTIL
) -> DataFrame:
    """Predict the price of each product in each category."""
    return predict_missing_price(Tables(spark, data_dir).purchases, train_until)
