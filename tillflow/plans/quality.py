"""Data quality checks that catch issues in purchases and GeoIP data before they affect reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from tillflow import schemas
from tillflow.functions import ipv4
from tillflow.functions.money import finite_price, is_finite
from tillflow.functions.names import normalize_name
from tillflow.functions.text import is_non_empty
from tillflow.operators.evaluation import with_pushdown_barrier
from tillflow.operators.joins import Lookup
from tillflow.operators.quantiles import Distribution
from tillflow.plans.purchase_views import filter_has_product, with_purchase_date
from tillflow.sources.tables import Tables

_PLACE_ID_COLUMNS = (
    "geoname_id",
    "registered_country_geoname_id",
    "represented_country_geoname_id",
)


def purchase_quality_by_day(purchases: DataFrame) -> DataFrame:
    """Count missing and malformed fields per event date, grouping purchases without a valid date under null."""
    failure_conditions = {
        "missing_name": ~is_non_empty("product_name"),
        "missing_category": ~is_non_empty("product_category"),
        "missing_price": finite_price().isNull(),
        "nonpositive_price": finite_price() <= 0,
        "missing_address": ~is_non_empty("client_ip"),
        "malformed_address": is_non_empty("client_ip") & ~ipv4.is_valid_ip("client_ip"),
    }
    failure_counts = [
        count_if(condition).alias(name)
        for name, condition in failure_conditions.items()
    ]
    return (
        with_purchase_date(purchases)
        .groupBy("purchase_date")
        .agg(count("*").alias("purchases"), *failure_counts)
    )


def repeated_purchases(purchases: DataFrame) -> DataFrame:
    """Find purchases duplicated across all five columns, with the row count in ``copies``.

    Duplicates suggest producer retries. They are reported but not dropped, as they may be separate sales.
    """
    row_counts = purchases.groupBy(*schemas.PURCHASE.names).agg(
        count("*").alias("copies")
    )
    return row_counts.filter(col("copies") > 1)


def product_spelling_groups(purchases: DataFrame) -> DataFrame:
    """Group names that differ only in case, whitespace or Unicode form and so split a product's sales count.

    ``main_spelling`` is the variant with the most sales. Ties are broken by name in ascending order.
    """
    spelling_counts = (
        filter_has_product(purchases)
        .groupBy("product_name")
        .agg(count("*").alias("sold"))
    )
    groups = (
        with_pushdown_barrier(
            spelling_counts, normal_name=normalize_name("product_name")
        )
        .filter(is_non_empty("normal_name"))
        .groupBy("normal_name")
        .agg(
            count("*").alias("spellings"),
            F.sum("sold").alias("products_sold"),
            F.min(struct(-col("sold"), "product_name"))["product_name"].alias(
                "main_spelling"
            ),
            F.max("sold").alias("main_products_sold"),
        )
    )
    return groups.filter(col("spellings") > 1)


def price_outliers(
    purchases: DataFrame, factor: float = 5, min_sales: int = 5
) -> DataFrame:
    """Find purchases priced more than ``factor`` times above or below their product's exact median.

    Products with fewer than ``min_sales`` finite prices or a non-positive median are skipped.
    """
    valid_purchases = filter_has_product(purchases).filter(is_finite())
    price = col("product_price")
    median = col("median_price")
    distribution = Distribution(valid_purchases, ["product_name"], "product_price")
    medians = distribution.quantiles({"median_price": 0.5})
    eligible_medians = medians.filter(
        (col("group_size") >= min_sales) & (median > 0)
    ).drop("group_size")
    direction = when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    outliers = Lookup(eligible_medians, ["product_name"]).join(
        valid_purchases, condition=direction.isNotNull(), sizes=distribution.buckets
    )
    return outliers.withColumn("direction", direction)


def audit_geo_references(blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Report location IDs in the blocks that are ``missing``, ``unknown`` or lack a country (``no_country``).

    Only ``geoname_id`` is required; the other two ID columns are nullable. A valid release returns no rows.
    """
    references = blocks.unpivot([], list(_PLACE_ID_COLUMNS), "id_column", "geoname_id")
    reference_counts = (
        references.filter(
            col("geoname_id").isNotNull() | (col("id_column") == "geoname_id")
        )
        .groupBy("id_column", "geoname_id")
        .agg(count("*").alias("block_rows"))
    )
    location_lookup = locations.select(
        "geoname_id", is_non_empty("country_name").alias("has_country")
    )
    violation_type = (
        when(col("geoname_id").isNull(), "missing")
        .when(col("has_country").isNull(), "unknown")
        .when(~col("has_country"), "no_country")
    )
    invalid_references = reference_counts.join(
        location_lookup, "geoname_id", "left"
    ).filter(violation_type.isNotNull())
    return invalid_references.select(
        "id_column", "geoname_id", violation_type.alias("problem"), "block_rows"
    )


def run_purchase_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and malformed purchase fields per day."""
    return purchase_quality_by_day(Tables(spark, data_dir).purchases)


def run_repeated_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate purchase records."""
    return repeated_purchases(Tables(spark, data_dir).purchases)


def run_product_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product names that differ only in case, whitespace or Unicode form."""
    return product_spelling_groups(Tables(spark, data_dir).purchases)


def run_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag purchases whose price is far from their product's median."""
    return price_outliers(Tables(spark, data_dir).purchases)


def run_geo_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity between the GeoIP block and location tables."""
    tables = Tables(spark, data_dir)
    return audit_geo_references(tables.blocks, tables.locations)
