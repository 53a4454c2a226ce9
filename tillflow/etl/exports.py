"""Purchase exports for downstream consumers: anonymized, CSV, or clustered for scans by category."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillflow import schemas
from tillflow.functions import ipv4
from tillflow.operators.sequences import with_running_sums
from tillflow.operators.skew import row_salt_hash
from tillflow.plans.purchase_views import with_address
from tillflow.sinks.delimited import export_delimited, read_delimited, to_lines
from tillflow.sources.files import read_lines
from tillflow.sources.generator import PurchaseGenerator, TrafficProfile
from tillflow.sources.tables import Tables
from tillflow.workspace import Workspace

_CLUSTER_ORDER = ("product_category", "product_name")


def anonymize_client_addresses(
    purchases: DataFrame, prefix_length: int = 24
) -> DataFrame:
    """Replace ``client_ip`` with ``client_network``, the IP address masked to its first ``prefix_length`` bits.

    Invalid addresses become null, so identifying text cannot leak into the output.
    """
    network = ipv4.number_to_ip(ipv4.mask_ip("address", prefix_length))
    return (
        with_address(purchases)
        .withColumn("client_network", network)
        .drop("client_ip", "address")
    )


def cluster_by_category(purchases: DataFrame) -> DataFrame:
    """Range-partition purchases by category and product, and sort each partition by the same columns.

    Salted range partitioning spreads a skewed category or product across adjacent files, whereas
    hash partitioning by category would produce one oversized file.
    """
    salted = purchases.withColumn("_spread", row_salt_hash(purchases))
    return (
        salted.repartitionByRange(*_CLUSTER_ORDER, "_spread")
        .drop("_spread")
        .sortWithinPartitions(*_CLUSTER_ORDER)
    )


def get_product_row_ranges(clustered: DataFrame) -> DataFrame:
    """Return each product's first and last row position (1-based) within its category in a clustered table."""
    counts = clustered.groupBy(*_CLUSTER_ORDER).agg(count("*").alias("purchases"))
    sum_columns = {"last_position": col("purchases")}
    cumulative_counts = with_running_sums(
        counts, ["product_category"], ["product_name"], sum_columns
    )
    first_position = (col("last_position") - col("purchases") + 1).alias(
        "first_position"
    )
    return cumulative_counts.select(
        *_CLUSTER_ORDER, "purchases", first_position, "last_position"
    )


def export_synthetic_purchases(
    spark: SparkSession,
    products_path: str,
    categories_path: str,
    folder: str,
    start: datetime,
    amount: int = 100_000,
    seed: int = 0,
) -> None:
    """Overwrite a directory with CSV files of synthetic purchases.

    Products and categories are sampled from two files with one value per line.
    """
    word_lists = read_lines(spark, products_path), read_lines(spark, categories_path)
    export_delimited(
        PurchaseGenerator(*word_lists, TrafficProfile(start, seed)).table(amount),
        folder,
    )


def run_anonymize_client_addresses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix_length: int = 24,
) -> DataFrame:
    """Overwrite the anonymized purchases table, masking client IP addresses to their network prefix."""
    masked = anonymize_client_addresses(
        Tables(spark, data_dir).purchases, prefix_length
    )
    return Workspace(spark, output_dir).replace_table("anonymized_purchases", masked)


def run_purchase_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each purchase as a CSV line in the source feed's format."""
    return to_lines(Tables(spark, data_dir).purchases)


def run_purchases_to_csv_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the purchases as headerless CSV files, overwriting any previous export, and read them back."""
    export_dir = Workspace(spark, output_dir).path("purchases_csv")
    export_delimited(Tables(spark, data_dir).purchases, export_dir)
    return read_delimited(spark, export_dir, schemas.PURCHASE)


def run_cluster_purchases_by_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the category-clustered purchases table and return each product's row range."""
    clustered = cluster_by_category(Tables(spark, data_dir).purchases)
    return get_product_row_ranges(
        Workspace(spark, output_dir).replace_table("clustered_purchases", clustered)
    )
