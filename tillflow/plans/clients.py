"""Client behavior over time: sessions, consecutive category runs, and cohort retention.

A single gateway IP can account for a third of all purchases. To handle this skew, its history is
pre-aggregated by time bucket or partitioned into time slices before sorting.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, lit

from tillflow.functions.money import finite_price, merge_totals, sales_totals
from tillflow.functions.text import empty_to_null
from tillflow.functions.times import time_bucket
from tillflow.operators.sequences import with_run_number, with_session
from tillflow.operators.skew import split_hot_keys
from tillflow.plans.purchase_views import (
    filter_valid_date,
    filter_has_client,
    filter_valid_time,
)
from tillflow.sources.tables import Tables

# Maximum inactivity gap within a session.
SESSION_GAP = timedelta(minutes=30)

# Time range of a hot client's history that a task sorts at once. Affects performance only.
HISTORY_SLICE_WIDTH = timedelta(minutes=10)


def aggregate_partial_sessions(
    purchases: DataFrame, gap: timedelta, *group_cols: str
) -> DataFrame:
    """Aggregate purchases by client, time bucket and ``group_cols``. Buckets are too short to span a session gap."""
    grouped = filter_valid_time(filter_has_client(purchases)).groupBy(
        "client_ip", time_bucket("event_time", gap).alias("slot"), *group_cols
    )
    return grouped.agg(
        *time_span_aggregates("event_time", "event_time"), *sales_totals()
    ).drop("slot")


def time_span_aggregates(
    start_col: str = "first_time", end_col: str = "last_time"
) -> list[Column]:
    """Return aggregate expressions for a group's ``first_time`` and ``last_time``."""
    return [F.min(start_col).alias("first_time"), F.max(end_col).alias("last_time")]


def client_sessions(purchases: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per client session. A session ends only after inactivity longer than ``gap``.

    Pre-aggregation limits the sessionization input to one row per client, time bucket and category.
    """
    partial_sessions = with_session(
        aggregate_partial_sessions(purchases, gap, "product_category"),
        ["client_ip"],
        gap,
    )
    purchase_count, total_spend = merge_totals()
    category_count = count_distinct(empty_to_null("product_category")).alias(
        "categories"
    )
    return partial_sessions.groupBy("client_ip", "session_number").agg(
        *time_span_aggregates(), purchase_count, category_count, total_spend
    )


def sum_consecutive_runs(
    purchases: DataFrame, slice_width: timedelta = HISTORY_SLICE_WIDTH
) -> DataFrame:
    """Aggregate each client's consecutive purchases in the same category into one row per run.

    Timestamp ties are ordered by category. Inactivity does not end a run.
    """

    def aggregate_runs(sales: DataFrame, time_slice: Column | None) -> DataFrame:
        numbered = with_run_number(
            sales, ["client_ip"], ["event_time"], "product_category", time_slice
        )
        purchase_count, total_spend = merge_totals()
        time_span = time_span_aggregates("event_time", "event_time")
        return numbered.groupBy("client_ip", "run_number", "product_category").agg(
            purchase_count, *time_span, total_spend
        )

    regular_purchases, hot_purchases = split_hot_keys(
        filter_has_client(purchases), ["client_ip"]
    )
    regular_sales = filter_valid_time(regular_purchases).withColumns(
        {"purchases": lit(1), "money_spent": finite_price()}
    )
    hot_totals = (
        filter_valid_time(hot_purchases)
        .groupBy("client_ip", "event_time", "product_category")
        .agg(*sales_totals())
    )
    return aggregate_runs(regular_sales, None).union(
        aggregate_runs(hot_totals, time_bucket("event_time", slice_width))
    )


def client_retention(purchases: DataFrame) -> DataFrame:
    """Compute daily retention for client cohorts defined by first purchase date."""
    active_days = (
        filter_valid_date(filter_has_client(purchases))
        .select("client_ip", "purchase_date")
        .distinct()
    )
    cohorts = (
        active_days.withColumn(
            "cohort_date", F.min("purchase_date").over(Window.partitionBy("client_ip"))
        )
        .groupBy(
            "cohort_date", datediff("purchase_date", "cohort_date").alias("days_since")
        )
        .agg(count("*").alias("active_clients"))
    )
    # Every client in a cohort is active on day 0, so the maximum daily count is the cohort size.
    with_cohort_size = cohorts.withColumn(
        "cohort_clients",
        F.max("active_clients").over(Window.partitionBy("cohort_date")),
    )
    return with_cohort_size.withColumn(
        "retention", col("active_clients") / col("cohort_clients")
    )


def run_client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each client's purchases into sessions."""
    return client_sessions(Tables(spark, data_dir).purchases)


def run_sum_consecutive_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each client's runs of consecutive purchases in the same category."""
    return sum_consecutive_runs(Tables(spark, data_dir).purchases)


def run_client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for each daily cohort of new clients."""
    return client_retention(Tables(spark, data_dir).purchases)
