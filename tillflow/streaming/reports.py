"""Sales reports, updated incrementally from a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, lit, window

from tillflow.functions.money import finite_price, merge_totals
from tillflow.operators.ranking import top_k, top_k_per_group
from tillflow.plans.geo_views import build_country_index
from tillflow.plans.purchase_views import filter_valid_time
from tillflow.plans.reports import (
    products_sold_order,
    count_by_category,
    count_by_product,
    spend_by_country,
)
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.sources.files import parse_purchase_lines
from tillflow.sources.tables import Tables
from tillflow.streaming.serving import LiveTable, start_keyed_sink
from tillflow.workspace import Workspace


def stream_top_categories(
    lines: DataFrame, workspace: Workspace, every: str | None = None, k: int = 10
) -> LiveTable:
    """Overwrite the report of the ``k`` most purchased categories as raw lines arrive, tolerating malformed lines."""
    report = top_k(
        count_by_category(parse_purchase_lines(lines)),
        products_sold_order("product_category"),
        k,
    )
    keys = ["product_category"]
    return start_keyed_sink(
        report,
        workspace,
        "live_top_categories",
        keys,
        every,
        KeyedTable.replace,
        output_mode="complete",
    )


def stream_top_products_per_category(
    purchases: DataFrame, workspace: Workspace, every: str | None = None, k: int = 10
) -> LiveTable:
    """Maintain the ``k`` best-selling products per category, with exact counts.

    Counts only increase, so a product can enter the top ``k`` only in a batch that changes its count. It is
    therefore enough to rerank the previous top ``k`` together with the updated counts.
    """

    def rerank_products(
        table: KeyedTable, batch_id: int, updated_counts: DataFrame
    ) -> None:
        candidates = (
            updated_counts.unionByName(table.read().drop("product_rank"))
            .groupBy("product_category", "product_name")
            .agg(F.max("products_sold").alias("products_sold"))
        )
        sort_order = products_sold_order("product_name")
        table.replace(
            batch_id,
            top_k_per_group(
                candidates, ["product_category"], sort_order, k, "product_rank"
            ),
        )

    schema = "product_category string, product_rank int, product_name string, products_sold bigint"
    keys = ["product_category", "product_rank"]
    return start_keyed_sink(
        count_by_product(purchases),
        workspace,
        "live_top_products",
        keys,
        every,
        rerank_products,
        schema,
    )


def stream_country_spend(
    purchases: DataFrame,
    blocks: DataFrame,
    locations: DataFrame,
    workspace: Workspace,
    every: str | None = None,
) -> LiveTable:
    """Maintain the purchase count and spend per country. The geo tables are indexed once, at startup."""
    country_index = build_country_index(blocks, locations)

    def upsert_totals(table: KeyedTable, batch_id: int, batch_df: DataFrame) -> None:
        merged = (
            spend_by_country(batch_df, country_index)
            .withColumn("changed", lit(True))
            .unionByName(table.read(), allowMissingColumns=True)
            .groupBy("country_name")
            .agg(*merge_totals(), bool_or("changed").alias("changed"))
        )
        table.upsert(batch_id, merged.filter("changed"))

    schema = "country_name string, purchases bigint, money_spent double"
    return start_keyed_sink(
        purchases,
        workspace,
        "live_country_spend",
        ["country_name"],
        every,
        upsert_totals,
        schema,
    )


def stream_hourly_category_sales(
    purchases: DataFrame, workspace: Workspace, every: str | None = None
) -> LiveTable:
    """Maintain sales per category in hourly tumbling event-time windows; late purchases update their window."""
    hourly_sales = (
        filter_valid_time(purchases)
        .groupBy(
            window("event_time", "1 hour").start.alias("window_start"),
            "product_category",
        )
        .agg(
            count("*").alias("products_sold"),
            F.sum(finite_price()).alias("money_spent"),
        )
    )
    return start_keyed_sink(
        hourly_sales,
        workspace,
        "hourly_category_sales",
        ["window_start", "product_category"],
        every,
    )


def run_stream_top_categories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the top 10 categories directly from the stream of raw lines."""
    lines = Tables(spark, data_dir).stream("purchase_lines")
    return stream_top_categories(lines, Workspace(spark, output_dir), every).drain()


def run_stream_top_products_per_category(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the 10 best-selling products per category."""
    purchases = Tables(spark, data_dir).stream("purchases")
    return stream_top_products_per_category(
        purchases, Workspace(spark, output_dir), every
    ).drain()


def run_stream_country_spend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain running totals per country in a serving table."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    return stream_country_spend(
        tables.stream("purchases"), tables.blocks, tables.locations, workspace, every
    ).drain()


def run_stream_hourly_category_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain sales per category and event hour."""
    purchases = Tables(spark, data_dir).stream("purchases")
    return stream_hourly_category_sales(
        purchases, Workspace(spark, output_dir), every
    ).drain()
