"""Maintenance jobs for tables partitioned by event date. Each job updates only the affected partitions."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, count, date_add, lit, when
from pyspark.sql.types import StructType

from tillflow import filesystem, schemas
from tillflow.functions.money import finite_price, sales_totals
from tillflow.functions.times import event_date
from tillflow.operators.days import (
    Day,
    days_between,
    collect_distinct_days,
    day_partition_filter,
)
from tillflow.operators.evaluation import materialize, with_pushdown_barrier
from tillflow.operators.joins import null_safe_join
from tillflow.sources.day_folders import register_day_table
from tillflow.sources.files import parse_purchase_lines
from tillflow.sources.tables import Tables
from tillflow.streaming.landing import land_lines, read_landed
from tillflow.workspace import Workspace


def register_day_partitions(
    spark: SparkSession,
    table: str,
    purchases_root: str,
    first_day: date,
    last_day: date,
    multiline: bool = False,
) -> DataFrame:
    """Create an external table over ``yyyy/MM/dd`` or landing directories and register a range of day partitions.

    Returns the sales totals for each day in the range, including days without files.
    """
    days = days_between(first_day, last_day)
    day_table = register_day_table(spark, table, purchases_root, multiline)
    day_table.register(days)
    date_spine = spark.range(len(days), numPartitions=1).select(
        date_add(lit(first_day), col("id").cast("int")).alias("purchase_date")
    )
    daily_totals = day_table.read().groupBy("purchase_date").agg(*sales_totals())
    return date_spine.join(daily_totals, "purchase_date", "left").fillna(
        {"purchases": 0}
    )


def compact_landed_days(
    spark: SparkSession,
    landed_root: str,
    table_path: str,
    days: Collection[Day] | None = None,
) -> DataFrame:
    """Compact landed text files into a typed Parquet table partitioned by day, and return its daily totals.

    Only the given ``days`` (default: all landed days) are read and overwritten. The landed files are not
    modified. Rebalancing writes one file for a small partition and evenly sized files for a large one.
    """
    landed = read_landed(spark, landed_root)
    purchases = parse_purchase_lines(
        landed if days is None else landed.filter(day_partition_filter(days))
    )
    _make_day_partitioned_writer(purchases).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(table_path)
    purchase_count, money_spent = sales_totals()
    compacted = _read_day_partitioned(spark, table_path, schemas.PURCHASE)
    return compacted.groupBy("purchase_date").agg(
        purchase_count, count(finite_price()).alias("priced"), money_spent
    )


def merge_lines(incoming_lines: DataFrame, table_path: str) -> None:
    """Append raw lines to a day-partitioned table, deduplicating on ``line_id``.

    Only the IDs in the affected partitions are read, and new lines go into new files. Existing files are
    never overwritten, so an interrupted run loses no data and a rerun appends only the missing lines.
    """
    dated_lines = with_pushdown_barrier(
        incoming_lines.select(*schemas.PURCHASE_LINE.names),
        purchase_date=event_date("raw_line"),
    )
    existing_lines = _read_day_partitioned(
        incoming_lines.sparkSession, table_path, schemas.PURCHASE_LINE
    )
    new_lines = dated_lines.dropDuplicates(["line_id"])
    if not existing_lines.isEmpty():
        new_lines = new_lines.join(
            existing_lines.filter(
                day_partition_filter(collect_distinct_days(dated_lines))
            ),
            "line_id",
            "left_anti",
        )
    _make_day_partitioned_writer(new_lines).mode("append").parquet(table_path)


def backfill_late_days(late_lines: DataFrame, table_path: str) -> DataFrame:
    """Merge ``late_lines`` into the table and report whether each day partition was created, changed or untouched."""

    def count_lines_per_day(alias: str) -> DataFrame:
        existing_lines = _read_day_partitioned(
            late_lines.sparkSession, table_path, schemas.PURCHASE_LINE
        )
        return existing_lines.groupBy("purchase_date").agg(count("*").alias(alias))

    counts_before = materialize(count_lines_per_day("lines_before"))
    merge_lines(late_lines, table_path)
    daily_counts = null_safe_join(
        count_lines_per_day("lines_after"), counts_before, ["purchase_date"], "left"
    ).fillna({"lines_before": 0})
    lines_added = col("lines_after") - col("lines_before")
    action = (
        when(col("lines_before") == 0, "created")
        .when(lines_added == 0, "untouched")
        .otherwise("rewritten")
    )
    return daily_counts.select(
        "purchase_date",
        "lines_before",
        lines_added.alias("lines_added"),
        "lines_after",
        action.alias("action"),
    )


def _make_day_partitioned_writer(df: DataFrame) -> DataFrameWriter:
    return df.hint("rebalance", "purchase_date").write.partitionBy("purchase_date")


def _read_day_partitioned(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    partitioned_schema = schemas.with_partition_column(schema)
    if not filesystem.glob(spark, path):
        return schemas.create_empty_df(spark, partitioned_schema)
    return spark.read.schema(partitioned_schema).parquet(path)


def run_compact_landed_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the purchase lines, compact them into a typed table and return its daily totals."""
    workspace = Workspace(spark, output_dir)
    landed_root = land_lines(
        Tables(spark, data_dir).stream("purchase_lines"), workspace
    ).drain()
    return compact_landed_days(spark, landed_root, workspace.path("purchases_by_day"))


def run_backfill_late_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_until: datetime = datetime(2020, 3, 12),
) -> DataFrame:
    """Load the lines received before a UTC cutoff into event-date partitions, then backfill the later arrivals."""
    lines = Tables(spark, data_dir).purchase_lines
    table_path = Workspace(spark, output_dir).path("lines_by_day")
    in_first_load = col("received_at") < lit(first_load_until.isoformat()).cast(
        "timestamp_ntz"
    )
    merge_lines(lines.filter(in_first_load), table_path)
    return backfill_late_days(lines.filter(~in_first_load), table_path)
