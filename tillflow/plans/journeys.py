"""Product transition graph built from each client's consecutive purchases."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillflow.functions.times import interval, time_bucket
from tillflow.operators.evaluation import materialize
from tillflow.operators.graph import (
    connected_components,
    pagerank,
    with_outgoing_weight,
)
from tillflow.operators.joins import Lookup
from tillflow.operators.sequences import with_previous
from tillflow.operators.skew import split_hot_keys
from tillflow.plans.clients import HISTORY_SLICE_WIDTH, SESSION_GAP
from tillflow.plans.purchase_views import (
    filter_has_client,
    filter_has_product,
    filter_valid_time,
)
from tillflow.sources.tables import Tables


def product_transitions(
    purchases: DataFrame,
    cutoff_date: date | None = None,
    gap: timedelta = SESSION_GAP,
    slice_width: timedelta = HISTORY_SLICE_WIDTH,
) -> DataFrame:
    """Build edges from ``source`` to ``target`` product, with the transition count as ``weight``.

    A transition is two consecutive purchases of different products by one client, at most ``gap`` apart.
    Timestamp ties are ordered by product name. Purchases on or after ``cutoff_date`` are excluded.
    """
    order_by = ["event_time", "product_name"]
    is_before_cutoff = (
        lit(True)
        if cutoff_date is None
        else col("event_time").cast("date") < cutoff_date
    )
    regular_purchases, hot_purchases = (
        filter_valid_time(filter_has_product(df))
        .filter(is_before_cutoff)
        .select("client_ip", *order_by)
        for df in split_hot_keys(filter_has_client(purchases), ["client_ip"])
    )
    source = col("previous.product_name")
    target = col("product_name")
    return (
        with_previous(regular_purchases, ["client_ip"], order_by, None)
        .union(
            with_previous(
                hot_purchases.distinct(),
                ["client_ip"],
                order_by,
                time_bucket("event_time", slice_width),
            )
        )
        .filter(
            (source != target)
            & (col("event_time") <= col("previous.event_time") + interval(gap))
        )
        .groupBy(source.alias("source"), target.alias("target"))
        .agg(count("*").alias("weight"))
    )


def filter_frequent_transitions(
    transitions: DataFrame, min_count: int, min_percent: int
) -> DataFrame:
    """Keep edges with at least ``min_count`` transitions and ``min_percent`` of their source's outgoing weight."""
    weight = col("weight")
    is_frequent = (weight >= min_count) & (weight * 100 >= col("leaving") * min_percent)
    return with_outgoing_weight(materialize(transitions)).filter(is_frequent)


def product_pagerank(
    purchases: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank ``score`` in the transition graph."""
    return pagerank(
        product_transitions(purchases), iterations, damping
    ).withColumnRenamed("node", "product_name")


def product_link_groups(
    purchases: DataFrame, min_count: int = 2, min_percent: int = 10
) -> DataFrame:
    """Find weakly connected components of frequent transitions, each labeled with its minimum product name."""
    components = connected_components(
        filter_frequent_transitions(
            product_transitions(purchases), min_count, min_percent
        )
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_name"), count("*").alias("group_size")
    )
    labeled_nodes = Lookup(groups, ["component"]).join(components)
    return labeled_nodes.select(
        col("node").alias("product_name"), "group_name", "group_size"
    )


def run_product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank in the transition graph."""
    return product_pagerank(Tables(spark, data_dir).purchases)


def run_product_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that are frequently purchased consecutively."""
    return product_link_groups(Tables(spark, data_dir).purchases)
