"""Client segmentation by purchase volume, category diversity and price level."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    count_distinct,
    lit,
    log1p,
)

from tillflow.functions.money import positive_price
from tillflow.functions.text import empty_to_null
from tillflow.operators.evaluation import materialize_with_metrics
from tillflow.plans.purchase_views import filter_has_client
from tillflow.sources.tables import Tables

FEATURES = ("activity", "breadth", "price_level")


def client_features(purchases: DataFrame) -> DataFrame:
    """Compute each client's purchase count, distinct category count and mean positive price, as ``ln(1 + x)``.

    The log transform puts the features on a similar scale and keeps gateway IPs from distorting the centroids.
    """
    return (
        filter_has_client(purchases)
        .groupBy("client_ip")
        .agg(
            log1p(count("*")).alias("activity"),
            log1p(count_distinct(empty_to_null("product_category"))).alias("breadth"),
            coalesce(log1p(avg(positive_price())), lit(0.0)).alias("price_level"),
        )
    )


def segment_clients(
    purchases: DataFrame, num_segments: int = 8, seed: int = 0
) -> DataFrame:
    """Return each client with its features and its zero-based k-means ``segment``."""
    total_range = sum(F.max(name) - F.min(name) for name in FEATURES)
    clients, metrics = materialize_with_metrics(
        client_features(purchases), extent=total_range
    )
    if not metrics["extent"]:
        # K-means requires at least two distinct points.
        return clients.withColumn("segment", lit(0))
    model_input = clients.withColumn("features", array_to_vector(array(*FEATURES)))
    k_means = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    )
    return k_means.fit(model_input).transform(model_input).drop("features")


def run_segment_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients into eight segments."""
    return segment_clients(Tables(spark, data_dir).purchases)
