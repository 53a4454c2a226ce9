"""Validate raw purchase lines, accepting each as a typed purchase or quarantining it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_append, col, regexp_replace, when

from tillflow import schemas
from tillflow.functions import ipv4
from tillflow.functions.csv_records import (
    FIELD_PATTERN,
    is_valid_record,
    split_record,
    parse_fields,
)
from tillflow.functions.money import finite_price
from tillflow.functions.text import is_blank
from tillflow.functions.times import event_time
from tillflow.operators.evaluation import with_pushdown_barrier
from tillflow.sources.tables import Tables
from tillflow.workspace import Workspace

_TWO_FIELDS_PATTERN = f"{FIELD_PATTERN},{FIELD_PATTERN},"

# (pattern, replacement) pairs for formatting errors that have an unambiguous fix, applied in order.
# Extra fields are dropped only if they are plain words; anything else may be a second, concatenated record.
REPAIR_RULES = {
    "semicolons": (
        r'\A([^;,"]*);([^;,"]*);([^;,"]*);([^;,"]*);([^;,"]*)\z',
        "$1,$2,$3,$4,$5",
    ),
    "currency_sign": (rf"\A({_TWO_FIELDS_PATTERN})\$", "$1"),
    "decimal_comma": (
        rf'\A({_TWO_FIELDS_PATTERN})"(-?[0-9]+),([0-9]{{1,2}}|[0-9]{{4,}})"',
        "$1$2.$3",
    ),
    "extra_fields": (
        rf"\A({_TWO_FIELDS_PATTERN}{_TWO_FIELDS_PATTERN}{FIELD_PATTERN})(?:,\w*+)++\z",
        "$1",
    ),
    "padded_address": (r", *([0-9.]+)(?::[0-9]+)? *\z", ",$1"),
}


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add the five purchase columns and a ``reason`` column with the first failed check, or null if valid.

    The reasons are ``blank``, ``fields`` (not five well-formed fields), ``price`` (not a finite number),
    ``time`` (invalid event time) and ``address`` (invalid IP address). An empty name or category is allowed.
    """
    records = with_pushdown_barrier(
        lines, record=split_record("raw_line", schemas.PURCHASE)
    )
    parsed = records.select(*lines.columns, "record.*").select(
        *lines.columns, *parse_fields(schemas.PURCHASE)
    )
    reason = (
        when(is_blank("raw_line"), "blank")
        .when(~is_valid_record("raw_line", len(schemas.PURCHASE)), "fields")
        .when(finite_price().isNull(), "price")
        .when(event_time("tstmp").isNull(), "time")
        .when(~ipv4.is_valid_ip("client_ip").eqNullSafe(True), "address")
    )
    return with_pushdown_barrier(parsed, reason=reason)


def quarantine_bad_lines(lines: DataFrame, workspace: Workspace) -> DataFrame:
    """Overwrite the ``accepted_purchases`` and ``quarantined_lines`` tables, and return the latter.

    Both tables are partitions of a single write, so each line is read and validated only once.
    """
    validated = validate_lines(lines)
    is_valid = col("reason").isNull()
    output_path = workspace.next_version("judged_lines")
    validated.select(
        "line_id",
        *[when(is_valid, col(name)).alias(name) for name in schemas.PURCHASE.names],
        when(~is_valid, col("raw_line")).alias("raw_line"),
        "reason",
        is_valid.alias("accepted"),
    ).write.parquet(output_path, partitionBy="accepted")
    accepted_schema = validated.select("line_id", *schemas.PURCHASE.names).schema
    workspace.declare_table(
        "accepted_purchases", f"{output_path}/accepted=true", accepted_schema
    )
    rejected_schema = validated.select("line_id", "raw_line", "reason").schema
    return workspace.declare_table(
        "quarantined_lines", f"{output_path}/accepted=false", rejected_schema
    )


def repair_lines(rejected: DataFrame) -> DataFrame:
    """Apply ``REPAIR_RULES`` to rejected lines and return those that now pass validation as purchases.

    The ``repairs`` column lists the rules that changed each line. A price like ``"1,250"`` is not repaired,
    since the comma could be either a decimal or a thousands separator.
    """
    repaired = rejected.select(
        "line_id", "raw_line", array().cast("array<string>").alias("repairs")
    )
    for rule_name, (pattern, replacement) in REPAIR_RULES.items():
        is_changed = col("mended") != col("raw_line")
        repaired = with_pushdown_barrier(
            repaired, mended=regexp_replace("raw_line", pattern, replacement)
        ).select(
            "line_id",
            col("mended").alias("raw_line"),
            when(is_changed, array_append("repairs", rule_name))
            .otherwise(col("repairs"))
            .alias("repairs"),
        )
    accepted = validate_lines(repaired).filter(col("reason").isNull())
    return accepted.select("line_id", *schemas.PURCHASE.names, "repairs")


def run_quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store valid purchase lines as typed rows and quarantine the rest with a rejection reason."""
    return quarantine_bad_lines(
        Tables(spark, data_dir).purchase_lines, Workspace(spark, output_dir)
    )


def run_repair_quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover purchases from rejected lines with known formatting errors."""
    return repair_lines(
        validate_lines(Tables(spark, data_dir).purchase_lines).filter(
            col("reason").isNotNull()
        )
    )
