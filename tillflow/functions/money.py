"""Price expressions and aggregates. A null, NaN or infinite price counts as a sale but is excluded from sums."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillflow.functions.columns import ColumnOrName, to_column

# The sum of 10^12 prices below this limit, multiplied by 100, still fits in decimal(38,6).
_DECIMAL_PRICE_LIMIT = 1e18


def is_finite(price: ColumnOrName = "product_price") -> Column:
    """Return whether the price is finite, or null for null input. Spark sorts NaN above every number."""
    return to_column(price).between(-sys.float_info.max, sys.float_info.max)


def finite_price(price: ColumnOrName = "product_price") -> Column:
    """Return the price if it is finite, otherwise null."""
    return when(is_finite(price), to_column(price))


def positive_price(price: ColumnOrName = "product_price") -> Column:
    """Return the price if it is finite and positive, otherwise null."""
    return when(is_finite(price) & (to_column(price) > 0), to_column(price))


def decimal_price(price: ColumnOrName = "product_price") -> Column:
    """Cast a finite price to ``decimal(38,6)``, so that sums don't depend on row order.

    A price too large to sum safely in that type becomes 0 and is summed through ``overflow_price`` instead.
    """
    return (finite_price(price) - overflow_price(price)).cast("decimal(38,6)")


def overflow_price(price: ColumnOrName = "product_price") -> Column:
    """Return the price if it is too large for ``decimal_price``, otherwise 0. Non-finite prices return null."""
    return when(F.abs(price) < _DECIMAL_PRICE_LIMIT, 0.0).otherwise(finite_price(price))


def sales_totals() -> list[Column]:
    """Return aggregates for the row count (``purchases``) and the sum of finite prices (``money_spent``)."""
    return [count("*").alias("purchases"), F.sum(finite_price()).alias("money_spent")]


def merge_totals(times: ColumnOrName | None = None) -> list[Column]:
    """Return aggregates that sum partial ``sales_totals`` rows, optionally weighted by ``times``."""
    weight = 1 if times is None else to_column(times)
    return [
        F.sum(col(name) * weight).alias(name) for name in ("purchases", "money_spent")
    ]
