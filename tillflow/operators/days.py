"""Date helpers for jobs that process a subset of a table's partitions. None represents rows with a null date."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

Day = date | None


def days_between(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def collect_distinct_days(df: DataFrame) -> list[Day]:
    """Collect the distinct ``purchase_date`` values in ascending order. Dates are few enough to fit on the driver."""
    days = [
        row.purchase_date for row in df.select("purchase_date").distinct().collect()
    ]
    return sorted(days, key=lambda day: day or date.min)


def day_partition_filter(days: Collection[Day]) -> Column:
    """Build a predicate for ``purchase_date`` in ``days`` that supports partition pruning."""
    in_days = col("purchase_date").isin(
        [expr(f"DATE '{day}'") for day in days if day is not None]
    )
    return in_days | col("purchase_date").isNull() if None in days else in_days
