"""Checkpointing and optimizer barriers that prevent Spark from recomputing results."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, inline, struct

from tillflow.workspace import get_shared_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate ``aggregates`` over them in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *[value.alias(name) for name, value in aggregates.items()]
    )
    return materialize(observed), observation.get


def with_pushdown_barrier(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier, for use in later filters or joins.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would parse every
    row twice. It can't push filters through a generator's output, so a single-row generator emits the columns.
    """
    columns_struct = struct(*[value.alias(name) for name, value in columns.items()])
    return rows.drop(*columns).select("*", inline(array(columns_struct)))
