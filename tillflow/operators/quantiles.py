"""Exact order statistics per group, without shuffling a whole group to a single task.

Spark's exact ``percentile`` holds all distinct values of a group in memory. Here the first pass builds a
histogram to locate the bucket containing each target position, and a second pass reads only those
buckets. Buckets that are still too large to sort are split again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    inline,
    lit,
    log1p,
    struct,
    try_divide,
    when,
)

from tillflow.operators.evaluation import materialize
from tillflow.operators.joins import Lookup

SORT_LIMIT = 1_000_000

_BUCKETS_PER_LOG_UNIT = 64
_SPLIT_FACTOR = 4096
_SEARCH_COLUMNS = ("group_size", "_bucket", "_target", "_position")


class Distribution:
    """The distribution of the finite, non-null numeric column ``value_col``, grouped by ``keys``.

    ``buckets`` has one row per group and histogram bucket, with its ``size``, its ``low`` and ``high`` values
    and any ``extra_aggs``, so callers can derive further statistics without another scan.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        value_col: str,
        extra_aggs: Sequence[Column] = (),
    ):
        self._keys = list(keys)
        magnitude = floor(log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT)
        bucket = when(col(value_col) < 0, -magnitude).otherwise(magnitude)
        rows = rows.withColumns({"_value": col(value_col), "_bucket": bucket})
        self._values = rows.select(*keys, "_bucket", "_value")
        self.buckets = materialize(
            rows.groupBy(*keys, "_bucket").agg(*_bucket_summary(), *extra_aggs)
        )

    def values_at(
        self,
        positions: dict[str, Callable[[Column], Column]],
        sort_limit: int = SORT_LIMIT,
    ) -> DataFrame:
        """Return one row per group with its ``group_size`` and the value at each of ``positions``.

        Each position is a function that maps the group size to a 1-based index into the ascending values.
        """
        group_size = col("group_size")
        targets = [
            struct(
                lit(name).alias("_target"),
                position_fn(group_size).cast("long").alias("_position"),
            )
            for name, position_fn in positions.items()
        ]
        histogram = self.buckets.withColumn(
            "group_size", F.sum("size").over(Window.partitionBy(*self._keys))
        )
        ranges = self._holding_position(histogram.select("*", inline(array(*targets))))

        needs_split = (col("size") > sort_limit) & (col("low") < col("high"))
        # Halve before subtracting so that the width of a range of doubles cannot overflow.
        fraction = try_divide(
            col("_value") / 2 - col("low") / 2, col("high") / 2 - col("low") / 2
        )
        sub_bucket = coalesce(
            when(needs_split, floor(fraction * _SPLIT_FACTOR)), col("_value")
        )
        while True:
            lookup = Lookup(
                ranges, [*self._keys, "_bucket"], to_split=count_if(needs_split)
            )
            matched = lookup.join(
                self._values,
                condition=expr("_value BETWEEN low AND high"),
                sizes=self.buckets,
            )
            grouped = matched.groupBy(
                *self._keys, *_SEARCH_COLUMNS, sub_bucket.alias("_part")
            )
            ranges = self._holding_position(grouped.agg(*_bucket_summary()))
            if not lookup.summary["to_split"]:
                break
        pivot_exprs = [
            F.max(when(col("_target") == name, col("low"))).alias(name)
            for name in positions
        ]
        return ranges.groupBy(*self._keys, "group_size").agg(*pivot_exprs)

    def quantiles(
        self, probabilities: dict[str, float], sort_limit: int = SORT_LIMIT
    ) -> DataFrame:
        """Return one row per group with its ``group_size`` and each linearly interpolated quantile."""
        positions, quantile_exprs = {}, []
        for name, probability in probabilities.items():
            positions[f"{name}_below"] = (
                lambda size, p=probability: floor((size - 1) * p) + 1
            )
            positions[f"{name}_above"] = (
                lambda size, p=probability: ceil((size - 1) * p) + 1
            )
            lower = col(f"{name}_below")
            upper = col(f"{name}_above")
            weight = ((col("group_size") - 1) * probability) % 1
            interpolated = lower * (1 - weight) + upper * weight
            quantile_exprs.append(
                when(lower == upper, lower).otherwise(interpolated).alias(name)
            )
        return self.values_at(positions, sort_limit).select(
            *self._keys, "group_size", *quantile_exprs
        )

    def _holding_position(self, ranges: DataFrame) -> DataFrame:
        """Select the disjoint range containing each target position and make the position relative to it."""
        window = Window.partitionBy(*self._keys, "_target").orderBy("low")
        preceding_count = F.sum("size").over(window) - col("size")
        return (
            ranges.withColumn("_position", col("_position") - preceding_count)
            .filter(col("_position").between(1, col("size")))
            .select(*self._keys, *_SEARCH_COLUMNS, "size", "low", "high")
        )


def _bucket_summary() -> list[Column]:
    return [
        count("*").alias("size"),
        F.min("_value").alias("low"),
        F.max("_value").alias("high"),
    ]
