"""Incremental aggregation of purchase totals by category and product."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit

from tillflow.functions.aggregates import fingerprint
from tillflow.functions.money import finite_price
from tillflow.operators.evaluation import materialize
from tillflow.operators.joins import null_safe_join
from tillflow.plans.purchase_views import with_purchase_date
from tillflow.sinks.keyed_table import BatchId, KeyedTable
from tillflow.sources.tables import Tables
from tillflow.workspace import Workspace

_KEY_COLUMNS = ("product_category", "product_name")
_TOTALS_SCHEMA = (
    "product_category string, product_name string, products_sold bigint, money_spent double, "
    "first_date date, last_date date"
)
_DAY_PREFIX = "day."


class _DayBatch(NamedTuple):
    """One ``revision`` of a day's purchases, with its ``content`` fingerprint and the ``run`` that aggregated it."""

    day: str
    revision: str
    content: str
    run: str

    @property
    def id(self) -> str:
        return _DAY_PREFIX + ".".join(self)


class CategoryTotals:
    """Incrementally maintained totals table.

    Each batch is applied idempotently, never rescans earlier purchases, and upserts only the affected keys.
    """

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        self.table = KeyedTable(
            workspace.spark,
            workspace.path("category_totals"),
            _TOTALS_SCHEMA,
            _KEY_COLUMNS,
        )

    def add_batch(self, batch_id: BatchId, purchases: DataFrame) -> None:
        """Add a batch of purchases to the totals, unless ``batch_id`` has already been applied."""
        if not self.table.has_applied(batch_id):
            batch_totals = (
                with_purchase_date(purchases)
                .groupBy(*_KEY_COLUMNS)
                .agg(*_build_batch_aggregates())
            )
            batch_totals.write.parquet(
                self._workspace.next_version(_get_batch_sums_name(str(batch_id)))
            )
            self._add(str(batch_id))

    def add_by_day(self, purchases: DataFrame) -> None:
        """Apply purchases as one batch per event date.

        The input must contain all purchases received so far for each date it covers. An already applied day is
        skipped if unchanged. If late rows or corrections have changed it, its new aggregates replace the previous
        ones. All days are aggregated in one pass and partitioned by day, so each batch reads only its own partition.
        """
        day_col = coalesce(col("purchase_date").cast("string"), lit("undated")).alias(
            "day"
        )
        fingerprint_col = fingerprint(*_KEY_COLUMNS, "product_price").alias("content")
        daily_totals = materialize(
            with_purchase_date(purchases)
            .groupBy(*_KEY_COLUMNS, day_col)
            .agg(*_build_batch_aggregates(), fingerprint_col)
        )
        applied = self._latest_days()
        run_id = uuid.uuid4().hex
        pending = [
            _DayBatch(
                day,
                f"{int(applied[day].revision) + 1 if day in applied else 0:06}",
                str(content_hash),
                run_id,
            )
            for day, content_hash in sorted(
                daily_totals.groupBy("day").sum("content").collect()
            )
            if day not in applied or applied[day].content != str(content_hash)
        ]
        if pending:
            changed = daily_totals.filter(
                col("day").isin([batch.day for batch in pending])
            ).hint("rebalance", "day")
            changed.write.parquet(
                self._workspace.path(f"batch_sums/{run_id}"), partitionBy="day"
            )
        for batch in pending:
            if batch.day in applied:
                self._revise(batch, applied[batch.day])
            else:
                self._add(batch.id)

    def _add(self, batch_id: str) -> None:
        batch_totals = self._read(batch_id).withColumn("changed", lit(True))
        combined = batch_totals.unionByName(self.table.read(), allowMissingColumns=True)
        merged = combined.groupBy(*_KEY_COLUMNS).agg(
            *_build_merge_aggregates(), bool_or("changed").alias("changed")
        )
        self.table.upsert(batch_id, merged.filter("changed"))

    def _revise(self, batch: _DayBatch, previous_batch: _DayBatch) -> None:
        """Recompute the changed keys from the per-batch aggregates, since min/max dates can't be subtracted."""
        new = self._read(batch.id)
        old = self._read(previous_batch.id)
        changed_keys = materialize(
            new.subtract(old).union(old.subtract(new)).select(*_KEY_COLUMNS).distinct()
        )
        day_batch_ids = [
            day_batch.id
            for day_batch in (self._latest_days() | {batch.day: batch}).values()
        ]
        other_batch_ids = [
            batch_id
            for batch_id in self.table.applied_batches()
            if not batch_id.startswith(_DAY_PREFIX)
        ]
        totals = (
            null_safe_join(
                self._read(*day_batch_ids, *other_batch_ids),
                changed_keys,
                _KEY_COLUMNS,
                "left_semi",
            )
            .groupBy(*_KEY_COLUMNS)
            .agg(*_build_merge_aggregates())
        )
        totals = materialize(totals)
        self.table.upsert(
            batch.id,
            totals,
            removed=null_safe_join(
                changed_keys, totals.select(*_KEY_COLUMNS), _KEY_COLUMNS, "left_anti"
            ),
        )

    def _latest_days(self) -> dict[str, _DayBatch]:
        batches = [
            _parse_day_batch(batch_id)
            for batch_id in sorted(self.table.applied_batches())
            if batch_id.startswith(_DAY_PREFIX)
        ]
        return {batch.day: batch for batch in batches}

    def _read(self, *batch_ids: str) -> DataFrame:
        return self._workspace.spark.read.schema(_TOTALS_SCHEMA).parquet(
            *map(self._folder, batch_ids)
        )

    def _folder(self, batch_id: str) -> str:
        if not batch_id.startswith(_DAY_PREFIX):
            return self._workspace.last_version(_get_batch_sums_name(batch_id))
        return self._workspace.path(
            "batch_sums/{0.run}/day={0.day}".format(_parse_day_batch(batch_id))
        )


def _get_batch_sums_name(batch_id: str) -> str:
    return f"batch_sums/batch-{batch_id.encode().hex()}"


def _parse_day_batch(batch_id: str) -> _DayBatch:
    return _DayBatch(*batch_id.removeprefix(_DAY_PREFIX).split("."))


def _build_batch_aggregates() -> list[Column]:
    return [
        count("*").alias("products_sold"),
        F.sum(finite_price()).alias("money_spent"),
        F.min("purchase_date").alias("first_date"),
        F.max("purchase_date").alias("last_date"),
    ]


def _build_merge_aggregates() -> list[Column]:
    agg_funcs = {
        "products_sold": F.sum,
        "money_spent": F.sum,
        "first_date": F.min,
        "last_date": F.max,
    }
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def run_upsert_category_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the purchases into the stored totals per category and product, one day at a time."""
    totals = CategoryTotals(Workspace(spark, output_dir))
    totals.add_by_day(Tables(spark, data_dir).purchases)
    return totals.table.read()
