"""Test that pushdown barriers and materialization prevent recomputation."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, regexp_extract

from tests.support import get_physical_plan
from tillflow.operators.evaluation import (
    materialize_with_metrics,
    with_pushdown_barrier,
)


def test_pushdown_barrier_prevents_duplicate_expression_evaluation(spark):
    digits = regexp_extract(col("id").cast("string"), "1+", 0)
    filtered_df = with_pushdown_barrier(spark.range(20), digits=digits).filter(
        col("digits") == "11"
    )
    assert get_physical_plan(filtered_df).count("regexp_extract") == 1
    assert filtered_df.collect() == [(11, "11")]


def test_materialized_rows_match_metrics_without_recomputation(spark):
    materialized_df, metrics = materialize_with_metrics(
        spark.range(50).select(expr("uuid()").alias("id")),
        last=F.max("id"),
        rows=count("*"),
    )
    assert metrics == {
        "last": max(row.id for row in materialized_df.collect()),
        "rows": 50,
    }
    assert "Range" not in get_physical_plan(materialized_df)
