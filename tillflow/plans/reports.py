"""The three top-10 reports and their underlying aggregations.

Strings are compared exactly, and null and the empty string are distinct values. Ties are broken by name
in ascending order, nulls first, so the reports are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    desc_nulls_last,
    grouping,
    lit,
    when,
)

from tillflow.functions.aggregates import sum_or_zero
from tillflow.functions.money import merge_totals, sales_totals
from tillflow.operators.cidr_join import BlockIndex
from tillflow.operators.evaluation import materialize
from tillflow.operators.joins import Lookup
from tillflow.operators.ranking import top_k, top_k_per_group
from tillflow.operators.sequences import with_position
from tillflow.plans.geo_views import (
    block_entries,
    build_country_index,
    enrich_blocks_with_places,
)
from tillflow.plans.purchase_views import filter_valid_address, client_totals
from tillflow.sources.tables import Tables
from tillflow.workspace import Workspace

# Report names, also used for the output tables and directories.
TOP_CATEGORIES = "top_purchased_categories"
TOP_PRODUCTS = "top_purchased_products_per_category"
TOP_COUNTRIES = "top_spending_countries"


def products_sold_order(name_col: str) -> list[Column]:
    """Return a sort order of ``products_sold`` descending, with ties broken by ``name_col`` ascending."""
    return [desc("products_sold"), asc(name_col)]


def money_spent_order() -> list[Column]:
    """Return the sort order for the country report. Countries with no finite prices sort last."""
    return [desc_nulls_last("money_spent"), asc("country_name")]


def count_by_category(purchases: DataFrame, count_unnamed: bool = True) -> DataFrame:
    """Count ``products_sold`` per category; ``count_unnamed=False`` excludes rows with a null product name."""
    return purchases.groupBy("product_category").agg(_products_sold(count_unnamed))


def count_by_product(purchases: DataFrame, count_unnamed: bool = True) -> DataFrame:
    """Count ``products_sold`` per category and product; ``count_unnamed=False`` reports 0 for null product names."""
    return purchases.groupBy("product_category", "product_name").agg(
        _products_sold(count_unnamed)
    )


def spend_by_country(purchases: DataFrame, country_index: BlockIndex) -> DataFrame:
    """Aggregate ``purchases`` and ``money_spent`` per country, using an index from ``build_country_index``.

    A purchase is counted once per CIDR block that contains its IP address. Unmatched purchases are excluded.
    """
    return _sum_by_country(client_totals(purchases), country_index)


def top_categories(
    purchases: DataFrame, k: int = 10, count_unnamed: bool = True
) -> DataFrame:
    """Return the top ``k`` categories by purchase count, in descending order."""
    return top_k(
        count_by_category(purchases, count_unnamed),
        products_sold_order("product_category"),
        k,
    )


def top_products_per_category(
    purchases: DataFrame, k: int = 10, count_unnamed: bool = True
) -> DataFrame:
    """Return the top ``k`` products by purchase count in each category."""
    return _top_products(count_by_product(purchases, count_unnamed), k)


def top_spending_countries(
    purchases: DataFrame,
    blocks: DataFrame,
    locations: DataFrame,
    k: int = 10,
    keep_unnamed: bool = False,
) -> DataFrame:
    """Return the top ``k`` countries by total spend, in descending order.

    With ``keep_unnamed``, null and empty country names are each ranked as a separate country.
    """
    countries = BlockIndex(
        block_entries(
            enrich_blocks_with_places(blocks, locations, keep_unnamed), "country_name"
        )
    )
    return top_k(
        spend_by_country(purchases, countries).drop("purchases"), money_spent_order(), k
    )


def build_all_reports(
    purchases: DataFrame,
    blocks: DataFrame,
    locations: DataFrame,
    k: int = 10,
    count_unnamed: bool = True,
) -> dict[str, DataFrame]:
    """Build all three reports, keyed by name, in a single pass over the purchases.

    ``count_unnamed`` affects only the category report; the product report always counts null product names.
    """
    product_keys = ["product_category", "product_name"]
    summary = materialize(
        purchases.groupingSets(
            [product_keys, ["client_ip"]], *product_keys, "client_ip"
        ).agg((grouping("client_ip") == 0).alias("is_client"), *sales_totals())
    )
    products = summary.filter(~col("is_client")).select(
        *product_keys, col("purchases").alias("products_sold")
    )
    included_count = when(
        lit(count_unnamed) | col("product_name").isNotNull(), col("products_sold")
    )
    categories = products.groupBy("product_category").agg(
        sum_or_zero(included_count).alias("products_sold")
    )
    countries = _sum_by_country(
        filter_valid_address(summary.filter("is_client")),
        build_country_index(blocks, locations),
    )
    return {
        TOP_CATEGORIES: top_k(categories, products_sold_order("product_category"), k),
        TOP_PRODUCTS: _top_products(products, k),
        TOP_COUNTRIES: top_k(countries.drop("purchases"), money_spent_order(), k),
    }


def rank_products_in_category(purchases: DataFrame) -> DataFrame:
    """Return every product with its ``product_rank`` within its category, including those outside the top 10."""
    order_by = products_sold_order("product_name")
    return with_position(
        count_by_product(purchases), ["product_category"], order_by, "product_rank"
    )


def purchases_with_product_count(purchases: DataFrame) -> DataFrame:
    """Add ``purchase_count``, the number of purchases with the same category and product, to each purchase.

    Uses a join because a window would cause skew by sending all rows of a popular product to one task.
    """
    counts = count_by_product(purchases).withColumnRenamed(
        "products_sold", "purchase_count"
    )
    return Lookup(counts, ["product_category", "product_name"]).join(purchases)


def _products_sold(count_unnamed: bool) -> Column:
    return count("*" if count_unnamed else "product_name").alias("products_sold")


def _top_products(product_counts: DataFrame, k: int) -> DataFrame:
    order_by = products_sold_order("product_name")
    return top_k_per_group(product_counts, ["product_category"], order_by, k).drop(
        "rank"
    )


def _sum_by_country(clients: DataFrame, country_index: BlockIndex) -> DataFrame:
    return (
        country_index.match_addresses(clients)
        .groupBy("country_name")
        .agg(*merge_totals(times="block_rows"))
    )


def run_top_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Overwrite the report table with the top ``k`` categories by purchase count."""
    report = top_categories(Tables(spark, data_dir).purchases, k)
    saved_report = Workspace(spark, output_dir).replace_table(TOP_CATEGORIES, report)
    return top_k(saved_report, products_sold_order("product_category"), k)


def run_top_products_per_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Overwrite the report table with the top ``k`` products by purchase count in each category."""
    report = top_products_per_category(Tables(spark, data_dir).purchases, k)
    saved_report = Workspace(spark, output_dir).replace_table(TOP_PRODUCTS, report)
    return saved_report.orderBy(
        "product_category", *products_sold_order("product_name")
    )


def run_top_spending_countries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Overwrite the report table with the top ``k`` countries by total spend."""
    tables = Tables(spark, data_dir)
    report = top_spending_countries(
        tables.purchases, tables.blocks, tables.locations, k
    )
    saved_report = Workspace(spark, output_dir).replace_table(TOP_COUNTRIES, report)
    return top_k(saved_report, money_spent_order(), k)


def run_count_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per category."""
    return count_by_category(Tables(spark, data_dir).purchases)


def run_count_by_category_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per category and product."""
    return count_by_product(Tables(spark, data_dir).purchases)


def run_sum_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purchase count and total spend per country."""
    tables = Tables(spark, data_dir)
    return spend_by_country(
        tables.purchases, build_country_index(tables.blocks, tables.locations)
    )


def run_rank_products_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products within their categories."""
    return rank_products_in_category(Tables(spark, data_dir).purchases)


def run_purchases_with_product_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each purchase with the purchase count of its product within its category."""
    return purchases_with_product_count(Tables(spark, data_dir).purchases)
