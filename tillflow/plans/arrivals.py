"""Event time extraction and arrival lag for raw purchase lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, unix_millis

from tillflow.functions import times
from tillflow.operators.evaluation import with_pushdown_barrier
from tillflow.operators.quantiles import Distribution
from tillflow.sources.tables import Tables

_HOUR_MS = 3_600_000


def extract_event_time(lines: DataFrame) -> DataFrame:
    """Add event time columns parsed from the ``raw_line`` payload of a batch or streaming DataFrame.

    For an invalid timestamp, ``time_text`` is preserved while ``event_time``, ``event_millis`` and
    ``day_path`` are null.
    """
    extracted = with_pushdown_barrier(
        lines, time_text=times.extract_time_text("raw_line")
    )
    return extracted.withColumn(
        "event_time", times.event_time("time_text")
    ).withColumns(
        {
            "event_millis": times.epoch_millis("event_time"),
            "day_path": times.day_path("event_time"),
        }
    )


def arrival_lag_by_day(lines: DataFrame) -> DataFrame:
    """Compute arrival lag statistics per event date, which indicate when a daily partition is complete.

    Timestamps without a zone offset are ambiguous, so those lines are excluded. The percentiles are exact.
    """
    parsed = with_pushdown_barrier(
        lines,
        purchase_date=times.event_date("raw_line"),
        sent=times.event_instant("raw_line"),
    )
    lag_ms = times.epoch_millis("received_at") - unix_millis("sent")
    lags = parsed.filter(col("sent").isNotNull()).select(
        "purchase_date", "received_at", lag_ms.alias("lag_ms")
    )
    is_late = col("lag_ms") > _HOUR_MS
    extra_aggs = [
        count_if(is_late).alias("slow"),
        F.max("received_at").alias("received_at"),
    ]
    distribution = Distribution(lags, ["purchase_date"], "lag_ms", extra_aggs)
    daily_stats = distribution.buckets.groupBy("purchase_date").agg(
        F.sum("size").alias("lines"),
        F.sum("slow").alias("over_one_hour"),
        F.max("received_at").alias("last_received_at"),
    )
    percentiles = distribution.values_at(
        {
            "median_lag_ms": lambda size: ceil(size / 2),
            "p99_lag_ms": lambda size: ceil(size * 99 / 100),
        }
    )
    return daily_stats.join(percentiles, "purchase_date").select(
        "purchase_date",
        "lines",
        "over_one_hour",
        "median_lag_ms",
        "p99_lag_ms",
        "last_received_at",
    )


def run_extract_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the event time from each raw line's payload."""
    return extract_event_time(Tables(spark, data_dir).purchase_lines).drop(
        "received_at", "raw_line"
    )


def run_arrival_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival lag of raw lines for each event date."""
    return arrival_lag_by_day(Tables(spark, data_dir).purchase_lines)
