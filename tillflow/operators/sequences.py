"""Window calculations over partitions that are too large for a single task.

A plain window sorts all rows of a key in one task. These operators split each key's rows into slices,
process the slices in parallel, and exchange only per-slice summaries.

``slice_expr`` is any expression that is non-decreasing in the sort order, such as a timestamp's time bucket.
It only controls how the work is partitioned and does not affect the results.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tillflow.functions.columns import ColumnOrName
from tillflow.functions.times import interval, time_bucket
from tillflow.operators.evaluation import materialize
from tillflow.operators.joins import Lookup

_SLICE_COLUMN = "_slice"
_CARRIED_COLUMN = "_carried"
_IS_FIRST_COLUMN = "_is_first"
_IS_LAST_COLUMN = "_is_last"
_LOOKBACKS_PER_SLICE = 12


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_expr: Column | None,
) -> DataFrame:
    """Add a ``previous`` struct with the preceding row's ``order_by`` columns; null for a key's first row.

    Pass ``None`` for ``slice_expr`` if each key is known to fit in one task. Otherwise, ``keys`` and
    ``order_by`` together must uniquely identify a row.
    """

    def lag_struct(window: WindowSpec) -> Column:
        # Lagging a whole struct would build it before the shuffle, so its columns would be shuffled twice.
        return when(
            ~_is_first(window),
            struct(*[lag(name).over(window).alias(name) for name in order_by]),
        )

    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    if slice_expr is None:
        return df.withColumn("previous", lag_struct(key_window))

    slice_window = Window.partitionBy(_SLICE_COLUMN, *keys).orderBy(*order_by)
    sliced = df.withColumn(_SLICE_COLUMN, slice_expr).withColumns(
        {
            "previous": lag_struct(slice_window),
            _IS_FIRST_COLUMN: _is_first(slice_window),
            _IS_LAST_COLUMN: lead(lit(False), default=True).over(slice_window),
        }
    )
    boundary_rows = sliced.filter(col(_IS_FIRST_COLUMN) | col(_IS_LAST_COLUMN))
    first_rows = boundary_rows.withColumn("previous", lag_struct(key_window)).filter(
        _IS_FIRST_COLUMN
    )
    return (
        sliced.filter(~col(_IS_FIRST_COLUMN))
        .unionByName(first_rows)
        .drop(_SLICE_COLUMN, _IS_FIRST_COLUMN, _IS_LAST_COLUMN)
    )


def with_previous_time(
    df: DataFrame, keys: Sequence[str], ts_col: str, lookback: timedelta
) -> DataFrame:
    """Add ``time_before``, the key's previous timestamp if it is at most ``lookback`` earlier.

    ``keys`` and ``ts_col`` together must uniquely identify a row. Because the lookback is bounded, one window
    is enough: the few rows near the end of a slice are replicated into the next.
    """
    width = lookback * _LOOKBACKS_PER_SLICE
    max_gap = interval(lookback)
    row_slice = time_bucket(ts_col, width)
    exploded = df.withColumn(
        _SLICE_COLUMN,
        explode(sequence(row_slice, time_bucket(col(ts_col) + max_gap, width))),
    )
    previous_ts = col("time_before")
    return (
        exploded.withColumn(
            "time_before",
            lag(ts_col).over(Window.partitionBy(_SLICE_COLUMN, *keys).orderBy(ts_col)),
        )
        .filter(col(_SLICE_COLUMN) == row_slice)
        .withColumn(
            "time_before", when(col(ts_col) <= previous_ts + max_gap, previous_ts)
        )
        .drop(_SLICE_COLUMN)
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: dict[str, Column],
    slice_expr: Column | None = None,
) -> DataFrame:
    """Add per-key running sums, including the current row; ``measures`` maps output names to the values to sum.

    By default, slices are range partitions of roughly equal size. If ``slice_expr`` is given, ``df`` is read twice.
    """
    if slice_expr is None:
        df = materialize(
            df.repartitionByRange(*keys, *order_by).withColumn(
                _SLICE_COLUMN, spark_partition_id()
            )
        )
    else:
        df = df.withColumn(_SLICE_COLUMN, slice_expr)
    df = df.withColumns({**measures, _CARRIED_COLUMN: lit(False)})

    # Prepend an offset row to each slice with the totals of all preceding slices.
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(*keys, _SLICE_COLUMN)
        .agg(*[F.sum(name).alias(name) for name in measures])
        .withColumns(
            {
                _CARRIED_COLUMN: lit(True),
                **{name: F.sum(name).over(offset_window) for name in measures},
            }
        )
    )
    running_window = (
        Window.partitionBy(*keys, _SLICE_COLUMN)
        .orderBy(desc(_CARRIED_COLUMN), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(offsets, allowMissingColumns=True)
        .withColumns({name: F.sum(name).over(running_window) for name in measures})
        .filter(~col(_CARRIED_COLUMN))
        .drop(_SLICE_COLUMN, _CARRIED_COLUMN)
    )


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per key as ``output_col``."""
    return with_running_sums(df, keys, order_by, {output_col: lit(1)})


def with_run_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    label_col: str,
    slice_expr: Column | None,
) -> DataFrame:
    """Add ``run_number``, a 1-based index of each key's runs of consecutive rows with the same label.

    Rows are sorted by ``order_by`` and then ``label_col``. Labels are compared null-safely, and a label that
    reappears later starts a new run. Pass ``None`` for ``slice_expr`` if each key is known to fit in one task.
    """
    run_number = col("run_number")
    if slice_expr is None:
        key_window = Window.partitionBy(*keys).orderBy(*order_by, label_col)
        flagged = df.withColumn(
            "run_number", ~_matches_previous_row(label_col, label_col, key_window)
        )
        return flagged.withColumn("run_number", count_if(run_number).over(key_window))

    slice_keys = [_SLICE_COLUMN, *keys]
    numbered = materialize(
        with_run_number(
            df.withColumn(_SLICE_COLUMN, slice_expr),
            slice_keys,
            order_by,
            label_col,
            None,
        )
    )
    summaries = numbered.groupBy(*slice_keys).agg(
        F.max(run_number).alias("runs"),
        min_by(label_col, run_number).alias("first_label"),
        max_by(label_col, run_number).alias("last_label"),
    )
    offset_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    continues_run = _matches_previous_row(
        "first_label", "last_label", offset_window
    ).cast("int")
    offsets = summaries.withColumn("new_runs", col("runs") - continues_run).select(
        *slice_keys,
        (F.sum("new_runs").over(offset_window) - col("runs")).alias("_offset"),
    )
    joined = Lookup(offsets, slice_keys).join(numbered, skewed=False)
    return joined.withColumn("run_number", run_number + col("_offset")).drop(
        _SLICE_COLUMN, "_offset"
    )


def with_session(
    spans: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Sessionize spans from ``first_time`` to ``last_time``; inactivity longer than ``max_gap`` ends a session.

    Adds ``session_number`` (1-based per key) and ``session_start``. Spans may overlap. One task processes all
    spans of a key, so pre-aggregate them by time bucket to keep their number bounded.
    """
    window = Window.partitionBy(*keys).orderBy("first_time")
    latest_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(
        col("first_time") > latest_end + interval(max_gap), lit(True)
    )
    return spans.withColumn(
        "session_start", when(is_new_session, col("first_time"))
    ).withColumns(
        {
            "session_number": count("session_start").over(window),
            "session_start": F.max("session_start").over(window),
        }
    )


def _is_first(window: WindowSpec) -> Column:
    return lag(lit(False), default=True).over(window)


def _matches_previous_row(
    current_col: str, previous_col: str, window: WindowSpec
) -> Column:
    """Check that a previous row exists and its ``previous_col`` equals this row's ``current_col`` (null-safe)."""
    return ~_is_first(window) & col(current_col).eqNullSafe(
        lag(previous_col).over(window)
    )
