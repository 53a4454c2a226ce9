"""Helpers for applying Python functions to Arrow batches bounded by byte size rather than row count."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NullType, StringType, StructType

from tillflow.llm.arrays import split_by_weight, lengths_to_offsets, find_run_starts
from tillflow.llm.frames import AliasedInput

BATCH_BYTES = 1 << 20


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the library's root directory to the workers' ``PYTHONPATH``, so that local workers can import it.

    Remote workers get it from ``--py-files`` or from their own environment.
    """
    worker_env = spark.sparkContext.environment
    library_root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if library_root not in paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*paths, library_root])


def with_computed_columns(
    df: DataFrame,
    input_col: str,
    func: Callable[[pa.Array], Sequence],
    result_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append the columns declared in ``result_ddl``, without a shuffle.

    ``func`` receives about ``batch_bytes`` of ``input_col`` at a time, and returns one array or list per result
    column. Malformed UTF-8 in a string input column is replaced with U+FFFD.
    """
    add_library_to_worker_path(df.sparkSession)
    aliased = AliasedInput(df)
    input_alias = aliased.alias_of(input_col)
    input_df = aliased.rows
    if isinstance(input_df.schema[input_alias].dataType, (StringType, NullType)):
        input_df = input_df.withColumn(
            input_alias, make_valid_utf8(col(input_alias).cast("string"))
        )
    new_fields = StructType.fromDDL(result_ddl)
    arrow_fields = to_arrow_schema(new_fields)

    def add_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in split_by_weight(_lengths(batch[input_alias]), batch_bytes):
                chunk = batch[row_slice]
                for field, values in zip(
                    arrow_fields, func(chunk[input_alias]), strict=True
                ):
                    chunk = chunk.append_column(field, pa.array(values, field.type))
                yield chunk
        # Python workers are reused across tasks, and Arrow's pool would retain freed memory while they are idle.
        pa.default_memory_pool().release_unused()

    return aliased.restore(
        input_df.mapInArrow(add_columns, StructType([*input_df.schema, *new_fields])),
        *new_fields.names,
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str, weight_col: str, limit: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by the numeric ``key_col`` into tables, keeping all rows for a key in the same table.

    In each table, ``weight_col`` sums to less than ``limit`` when the last key's rows are excluded.
    """
    buffered: list[pa.RecordBatch] = []
    total_weight, last_key, last_bucket = 0, None, 0
    for batch in filter(len, batches):
        keys = batch[key_col].to_numpy()
        offsets = total_weight + lengths_to_offsets(batch[weight_col].to_numpy())
        key_starts = find_run_starts(keys)[int(keys[0] == last_key) :]
        buckets = np.concatenate(([last_bucket], offsets[key_starts] // limit))
        start = 0
        for split_point in key_starts[np.diff(buckets) > 0].tolist():
            yield pa.Table.from_batches(
                [*buffered, batch[start:split_point]]
            ).combine_chunks()
            buffered, start = [], split_point
        buffered.append(batch[start:])
        total_weight = offsets[-1]
        last_key = keys[-1]
        last_bucket = buckets[-1]
    if buffered:
        yield pa.Table.from_batches(buffered).combine_chunks()


def _lengths(values: pa.Array) -> np.ndarray:
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy()
