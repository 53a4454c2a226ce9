"""Sales by category, product and day: rankings, trends, price statistics and the dashboard cube."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_if,
    desc,
    expr,
    grouping,
    least,
    lit,
    row_number,
    sqrt,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from tillflow.functions.aggregates import grouping_level_name
from tillflow.functions.money import (
    decimal_price,
    finite_price,
    is_finite,
    merge_totals,
    overflow_price,
)
from tillflow.functions.text import is_non_empty
from tillflow.operators.joins import null_safe_join
from tillflow.operators.quantiles import Distribution
from tillflow.operators.ranking import top_k_per_group
from tillflow.operators.sequences import with_running_sums
from tillflow.plans.purchase_views import (
    filter_valid_date,
    filter_has_product,
    with_purchase_date,
)
from tillflow.plans.reports import products_sold_order
from tillflow.sources.tables import Tables

CATEGORY_DAY_LEVELS = {
    "category_day": ("product_category", "purchase_date"),
    "category": ("product_category",),
    "day": ("purchase_date",),
    "total": (),
}

_QUARTILES = {"p25_price": 0.25, "median_price": 0.5, "p75_price": 0.75}
_MIN_REVENUE_PRICE = 0.01


def daily_top_categories(purchases: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's ``k`` most purchased categories, with their previous-day rank among all categories."""
    counts = (
        filter_valid_date(purchases)
        .groupBy("purchase_date", "product_category")
        .agg(count("*").alias("products_sold"))
    )
    within_day = Window.partitionBy("purchase_date").orderBy(
        *products_sold_order("product_category")
    )
    previous_day = (
        Window.partitionBy("product_category")
        .orderBy(unix_date("purchase_date"))
        .rangeBetween(-1, -1)
    )
    return (
        counts.withColumn("category_rank", row_number().over(within_day))
        .withColumn("previous_rank", F.max("category_rank").over(previous_day))
        .filter(F.col("category_rank") <= k)
    )


def trending_products(
    purchases: DataFrame, k: int = 10, days_before: int = 3
) -> DataFrame:
    """Return each day's top ``k`` products by sales growth over their mean for the previous ``days_before`` days.

    The ``growth`` ratio uses add-one smoothing, which avoids division by zero for new products and dampens
    small counts. Only products with ``growth`` above 1 are ranked.
    """
    grouped = filter_valid_date(filter_has_product(purchases)).groupBy(
        "purchase_date", "product_name"
    )
    lookback = (
        Window.partitionBy("product_name")
        .orderBy(unix_date("purchase_date"))
        .rangeBetween(-days_before, -1)
    )
    trending = (
        grouped.agg(count("*").alias("products_sold"))
        .withColumn(
            "sold_before", coalesce(F.sum("products_sold").over(lookback), lit(0))
        )
        .withColumn(
            "growth",
            (F.col("products_sold") + 1)
            * days_before
            / (F.col("sold_before") + days_before),
        )
        .filter(F.col("growth") > 1)
    )
    order_by = [desc("growth"), *products_sold_order("product_name")]
    ranked = top_k_per_group(trending, ["purchase_date"], order_by, k, "trend_rank")
    return ranked.select(
        "purchase_date",
        "trend_rank",
        "product_name",
        "products_sold",
        "sold_before",
        "growth",
    )


def category_day_cube(purchases: DataFrame) -> DataFrame:
    """Compute exact sales totals and distinct product and client counts by category, day, both and overall.

    A cube with two distinct counts would expand each purchase into twelve rows. Instead, purchases are
    pre-aggregated by product and by client within each category and day, and only those rows are expanded
    to the three rollup levels.
    """
    keys, *rollup_levels = CATEGORY_DAY_LEVELS.values()
    id_cols = ("product_name", "client_ip")
    is_product = grouping("product_name") == 0
    pre_agg = (
        with_purchase_date(purchases)
        .groupingSets([[*keys, name] for name in id_cols], *keys, *id_cols)
        .agg(
            when(is_product, count("*")).alias("purchases"),
            when(is_product, F.sum(finite_price())).alias("money_spent"),
        )
        .withColumns(
            {
                "products": is_non_empty("product_name"),
                "clients": is_non_empty("client_ip"),
            }
        )
    )
    count_cols = ("products", "clients")
    by_level = pre_agg.groupingSets(
        [keys, *[[*level, *id_cols] for level in rollup_levels]], *keys, *id_cols
    ).agg(
        grouping_level_name(CATEGORY_DAY_LEVELS),
        *merge_totals(),
        *[count_if(name).alias(name) for name in count_cols],
    )
    # The finest grain already has distinct counts; at the rollup levels, each row is one product or client.
    distinct_counts = [
        F.sum(
            when(F.col("level") == "category_day", F.col(name)).otherwise(
                least(name, lit(1))
            )
        ).alias(name)
        for name in count_cols
    ]
    purchase_count, money_spent = merge_totals()
    return by_level.groupBy("level", *keys).agg(
        purchase_count, *distinct_counts, money_spent
    )


def category_price_stats(purchases: DataFrame) -> DataFrame:
    """Compute the mean, sample stddev, min, max and exact interpolated quartiles of finite prices per category."""
    keys = ["product_category"]
    price_col = "product_price"
    bucket_aggs = [avg(price_col).alias("mean"), var_pop(price_col).alias("variance")]
    distribution = Distribution(
        purchases.filter(is_finite()), keys, price_col, bucket_aggs
    )

    category_window = Window.partitionBy(*keys)
    bucket_size = F.col("size")
    mean_price = F.sum(bucket_size * F.col("mean")).over(category_window) / F.sum(
        bucket_size
    ).over(category_window)
    sum_of_squares = F.sum(
        bucket_size * (F.col("variance") + (F.col("mean") - F.col("mean_price")) ** 2)
    )
    moments = (
        distribution.buckets.withColumn("mean_price", mean_price)
        .groupBy(*keys)
        .agg(
            F.sum(bucket_size).alias("priced"),
            F.max("mean_price").alias("mean_price"),
            sqrt(try_divide(sum_of_squares, F.sum(bucket_size) - 1)).alias(
                "stddev_price"
            ),
            F.min("low").alias("min_price"),
            F.max("high").alias("max_price"),
        )
    )
    stats = null_safe_join(moments, distribution.quantiles(_QUARTILES), keys)
    return stats.select(
        *keys,
        "priced",
        "mean_price",
        "stddev_price",
        "min_price",
        *_QUARTILES,
        "max_price",
    )


def product_revenue_classes(
    purchases: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by revenue and assign ABC classes by the cumulative share of higher-ranked products.

    Prices below one cent are excluded. Sums are exact, so ranks and classes don't depend on row order.
    """
    sales = filter_has_product(purchases).filter(
        is_finite() & (F.col("product_price") >= _MIN_REVENUE_PRICE)
    )
    revenue_aggs = F.sum(decimal_price()).alias("exact"), F.sum(overflow_price()).alias(
        "huge"
    )
    revenues = sales.groupBy("product_name").agg(*revenue_aggs)
    revenues = revenues.withColumn(
        "revenue", F.col("exact").cast("double") + F.col("huge")
    )
    running_sums = {
        "revenue_rank": lit(1),
        "exact_so_far": F.col("exact"),
        "huge_so_far": F.col("huge"),
    }
    ranked = with_running_sums(
        revenues, [], [desc("revenue"), desc("exact"), "product_name"], running_sums
    )
    totals = ranked.agg(
        struct(F.sum("exact").alias("exact"), F.sum("huge").alias("huge"))
    ).scalar()

    def is_prior_share_below(percent: int) -> Column:
        decimal_diff, overflow_diff = (
            (F.col(f"{col}_so_far") - F.col(col)) * 100
            - F.col(f"total.{col}") * percent
            for col in ("exact", "huge")
        )
        return decimal_diff.cast("double") + overflow_diff < 0

    abc_class = (
        when(is_prior_share_below(a_percent), "A")
        .when(is_prior_share_below(b_percent), "B")
        .otherwise("C")
    )
    return ranked.withColumn("total", totals).select(
        "product_name",
        "revenue",
        "revenue_rank",
        expr(
            "(double(exact_so_far) + huge_so_far) / (double(total.exact) + total.huge) AS cumulative_share"
        ),
        abc_class.alias("revenue_class"),
    )


def run_daily_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's top 10 categories by purchase count, with their previous-day rank."""
    return daily_top_categories(Tables(spark, data_dir).purchases)


def run_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's top 10 products by sales growth."""
    return trending_products(Tables(spark, data_dir).purchases)


def run_category_day_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard summary by category, by day, by both and overall."""
    return category_day_cube(Tables(spark, data_dir).purchases)


def run_category_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, min, max and exact quartiles of prices per category."""
    return category_price_stats(Tables(spark, data_dir).purchases)


def run_product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and assign ABC classes."""
    return product_revenue_classes(Tables(spark, data_dir).purchases)
