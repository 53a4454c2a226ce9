"""Tests for hot key detection at different shuffle partition counts."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, when

from tillflow.operators.skew import salt_buckets_per_key, split_hot_keys


@pytest.mark.parametrize("tasks", ["8", "2000"])
def test_unique_keys_are_not_salted(spark, configure, tasks):
    configure("spark.sql.shuffle.partitions", tasks)
    assert salt_buckets_per_key(spark.range(1_000_000), ["id"]) is None


def test_split_isolates_all_hot_key_rows_including_null_keys(spark):
    id_col = col("id")
    df = spark.range(30_000).select(
        when(id_col % 3 == 0, -1).when(id_col % 3 == 1, id_col).alias("key")
    )
    non_hot_df, hot_df = split_hot_keys(df, ["key"])
    assert hot_df.filter("key = -1 OR key IS NULL").count() == 20_000
    assert 9_900 < non_hot_df.count() == 30_000 - hot_df.count()
