"""Null-safe equi-joins between a large DataFrame and a lookup table of unknown size."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, explode, lit, pmod, sequence
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tillflow.operators.evaluation import materialize_with_metrics
from tillflow.operators.skew import salt_buckets_per_key, row_salt_hash

# Spark's 10 MB default applies to estimates from compressed file sizes; this limit applies to measured memory.
DEFAULT_BROADCAST_LIMIT = 128 * 1024**2

_ROW_OVERHEAD_BYTES = 24
_SALT = "_salt"


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Run a null-safe inner, left, semi or anti join on ``keys``, keeping the left key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    predicates = [] if condition is None else [condition]
    for key, right_alias in right_aliases.items():
        # Plain equality hashes faster and is equivalent when either side is non-nullable.
        both_nullable = left.schema[key].nullable and right.schema[key].nullable
        predicates.append(
            F.expr(f"`{key}` {'<=>' if both_nullable else '='} `{right_alias}`")
        )
    return left.join(right.withColumnsRenamed(right_aliases), predicates, how).drop(
        *right_aliases.values()
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    """The most bytes to broadcast: ``spark.sql.autoBroadcastJoinThreshold``, if the session sets it."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
    if threshold is None:
        return DEFAULT_BROADCAST_LIMIT
    amount, unit = re.fullmatch(
        r"(-?[0-9]+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


class Lookup:
    """A lookup table that is joined on ``keys`` with a strategy chosen from its measured size.

    The table is materialized once. If it is within the session's broadcast limit, joins broadcast it to
    avoid a shuffle. Otherwise both sides are shuffled, and hot keys are salted in proportion to their
    share of the rows.

    ``summary`` holds the table's row count (``rows``), size (``bytes``) and any additional ``aggregates``.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], **aggregates: Column):
        self.keys = list(keys)
        field_sizes = [
            _byte_size_sql(f"`{field.name}`", field.dataType) for field in table.schema
        ]
        total_bytes = F.expr(
            f"coalesce(sum({_ROW_OVERHEAD_BYTES} + {' + '.join(field_sizes)}), 0)"
        )
        self.table, self.summary = materialize_with_metrics(
            table, rows=count("*"), bytes=total_bytes, **aggregates
        )
        self.is_broadcast: bool = self.summary["bytes"] <= get_broadcast_limit(
            table.sparkSession
        )

    def join(
        self,
        df: DataFrame,
        how: str = "inner",
        condition: Column | None = None,
        skewed: bool = True,
        sizes: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``df`` to the lookup table; ``how`` is inner, left, left_semi or left_anti.

        Pass ``skewed=False`` to skip skew detection if the row count per key is bounded. If counts are already
        available, pass the keys and a ``size`` column as ``sizes``; skew detection then scans that instead of ``df``.
        """
        for key in self.keys:
            # Equal values of different types hash differently, so their salts would not match.
            if (
                df.schema[key].dataType.simpleString()
                != self.table.schema[key].dataType.simpleString()
            ):
                raise TypeError(
                    f"the key {key} must have the same type in the rows and in the lookup table"
                )
        if self.is_broadcast:
            return null_safe_join(df, broadcast(self.table), self.keys, how, condition)
        skew_input, count_col = (df, None) if sizes is None else (sizes, "size")
        num_salts = (
            salt_buckets_per_key(skew_input, self.keys, count_col) if skewed else None
        )
        if num_salts is None:
            return null_safe_join(
                df, self.table.hint("merge"), self.keys, how, condition
            )
        salted = df.withColumn(_SALT, pmod(row_salt_hash(df), num_salts).cast("int"))
        replicated = self.table.withColumn(
            _SALT, explode(sequence(lit(0), num_salts - 1))
        )
        return null_safe_join(
            salted, replicated.hint("merge"), [*self.keys, _SALT], how, condition
        ).drop(_SALT)


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the in-memory size of ``expr`` in bytes."""
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *[
                    _byte_size_sql(f"{expr}.`{field.name}`", field.dataType)
                    for field in data_type
                ],
            ]
        )
    if isinstance(data_type, ArrayType):
        element_size = _byte_size_sql("element", data_type.elementType)
        return f"coalesce(aggregate({expr}, 24L, (total, element) -> total + {element_size}), 8)"
    if isinstance(data_type, (StringType, BinaryType, MapType)):
        return f"12 + coalesce(octet_length(string({expr})), 0)"
    return "8"
