"""Streaming monitoring jobs: hourly ingestion health metrics and per-subnet purchase burst alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    datediff,
    octet_length,
    size,
    window,
)

from tillflow.functions import ipv4
from tillflow.functions.money import sales_totals
from tillflow.functions.times import event_date
from tillflow.operators.evaluation import with_pushdown_barrier
from tillflow.plans.purchase_views import filter_valid_address, filter_valid_time
from tillflow.sources.tables import Tables
from tillflow.streaming.serving import LiveTable, start_keyed_sink
from tillflow.workspace import Workspace

# A line from the previous day is normal around midnight and across time zones; anything older is overdue.
_OVERDUE_DAYS = 2


def stream_ingest_health(
    lines: DataFrame, workspace: Workspace, every: str | None = None
) -> LiveTable:
    """Maintain metrics per arrival hour: line volume, undated and overdue lines, and distinct date partitions."""
    hourly_metrics = (
        with_pushdown_barrier(lines, purchase_date=event_date("raw_line"))
        .groupBy(window("received_at", "1 hour").start.alias("arrival_hour"))
        .agg(
            count("*").alias("lines"),
            F.sum(octet_length("raw_line")).alias("line_bytes"),
            count_if(col("purchase_date").isNull()).alias("undated"),
            count_if(datediff("received_at", "purchase_date") >= _OVERDUE_DAYS).alias(
                "overdue"
            ),
            size(collect_set("purchase_date")).cast("long").alias("day_folders"),
        )
    )
    return start_keyed_sink(
        hourly_metrics, workspace, "ingest_health", ["arrival_hour"], every
    )


def stream_subnet_bursts(
    purchases: DataFrame,
    workspace: Workspace,
    every: str | None = None,
    min_purchases: int = 5,
    prefix_length: int = 24,
) -> LiveTable:
    """Maintain one alert per subnet and ten-minute window with at least ``min_purchases`` purchases.

    Windows slide every five minutes, so a burst that crosses one window's boundary falls inside another. Counts
    only increase, so late purchases can update an alert but never retract it.
    """
    window_start = window("event_time", "10 minutes", "5 minutes").start.alias(
        "window_start"
    )
    alerts = (
        filter_valid_address(filter_valid_time(purchases))
        .groupBy(ipv4.mask_ip("address", prefix_length).alias("subnet"), window_start)
        .agg(*sales_totals())
        .filter(col("purchases") >= min_purchases)
        .withColumn("subnet", ipv4.format_cidr("subnet", prefix_length))
    )
    return start_keyed_sink(
        alerts, workspace, "subnet_bursts", ["subnet", "window_start"], every
    )


def run_stream_ingest_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor raw line ingestion per arrival hour."""
    lines = Tables(spark, data_dir).stream("purchase_lines")
    return stream_ingest_health(lines, Workspace(spark, output_dir), every).drain()


def run_stream_subnet_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Raise an alert whenever a /24 subnet makes at least five purchases within a ten-minute window."""
    purchases = Tables(spark, data_dir).stream("purchases")
    return stream_subnet_bursts(purchases, Workspace(spark, output_dir), every).drain()
