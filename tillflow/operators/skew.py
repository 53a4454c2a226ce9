"""Skew detection and salting for hot keys.

Rows are counted in a fixed number of hash slots rather than per key. This pass reads only the key
columns, shuffles very little and returns a fixed-size result. Non-skewed keys fill the slots evenly, so
any excess over the median slot count is attributed to a hot key.
"""

from __future__ import annotations

import math
import statistics
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, pmod, spark_partition_id, split, xxhash64

_HASH_SLOTS = 4096

# A key is considered hot and is salted once it exceeds this fraction of the average rows per task.
_TASK_SIZE_FRACTION = 0.25


def salt_buckets_per_key(
    df: DataFrame, keys: Sequence[str], count_col: str | None = None
) -> Column | None:
    """Return an expression over ``keys`` for each key's number of salt buckets, or None if no key is hot.

    If ``df`` is pre-aggregated, ``count_col`` names the column that holds the row counts.
    """
    slot = pmod(xxhash64(*keys), lit(_HASH_SLOTS)).cast("int")
    counts_by_slot = dict(df.groupBy(slot).agg(F.sum(count_col or lit(1))).collect())
    counts = [counts_by_slot.get(slot_id, 0) for slot_id in range(_HASH_SLOTS)]
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    median_count = statistics.median(counts)
    bucket_size = max(sum(counts) / num_partitions * _TASK_SIZE_FRACTION, 1)
    salts_per_slot = [
        max(math.ceil((count - median_count) / bucket_size), 1) for count in counts
    ]
    if max(salts_per_slot) == 1:
        return None
    return get(
        split(lit(" ".join(map(str, salts_per_slot))), " ").cast("array<int>"), slot
    )


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key fits in one task and hot-key rows, which need more expensive handling."""
    num_salts = salt_buckets_per_key(df, keys)
    return (
        (df, df.limit(0))
        if num_salts is None
        else (df.filter(num_salts == 1), df.filter(num_salts > 1))
    )


def row_salt_hash(df: DataFrame) -> Column:
    """Return a row hash that is stable across task retries and includes the partition ID to spread duplicates."""
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return xxhash64(spark_partition_id(), *hashable_cols)
