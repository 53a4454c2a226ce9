"""Write a stream to a serving table that is always readable and applies each micro-batch exactly once.

A job stops after processing all available input, or runs indefinitely given a trigger interval like
``every="1 minute"``. Spark's checkpoint in the workspace tracks source offsets, and the table tracks applied
batches, so a restarted job resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillflow import filesystem
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.sinks.span_table import IntervalTable
from tillflow.workspace import Workspace

Table = TypeVar("Table", KeyedTable, IntervalTable)
BatchHandler = Callable[[KeyedTable, int, DataFrame], None]


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and the table that it maintains."""

    query: StreamingQuery
    table: KeyedTable | IntervalTable

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        return self.table.read()

    def drain(self) -> DataFrame:
        """Wait for the query to terminate and return the table's contents."""
        self.query.awaitTermination()
        return self.read()


def start(
    writer: DataStreamWriter, workspace: Workspace, name: str, every: str | None
) -> StreamingQuery:
    """Start the job ``name`` with the trigger interval ``every``, or with an ``availableNow`` trigger if unset."""
    configured_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option(
        "checkpointLocation", _checkpoint_path(workspace, name)
    ).start()


def start_keyed_sink(
    updates: DataFrame,
    workspace: Workspace,
    name: str,
    keys: Sequence[str],
    every: str | None,
    batch_handler: BatchHandler = KeyedTable.upsert,
    schema: StructType | str | None = None,
    output_mode: str = "update",
) -> LiveTable:
    """Pass each micro-batch of ``updates`` to ``batch_handler``, which by default upserts into the table ``name``."""
    table = KeyedTable(
        workspace.spark, workspace.path(name), schema or updates.schema, keys
    )
    return start_table_sink(
        updates, workspace, name, table, every, batch_handler, output_mode
    )


def start_table_sink(
    updates: DataFrame,
    workspace: Workspace,
    name: str,
    table: Table,
    every: str | None,
    batch_handler: Callable[[Table, int, DataFrame], None],
    output_mode: str = "update",
) -> LiveTable:
    """Start the job ``name``, calling ``batch_handler`` for each micro-batch not yet applied to ``table``."""
    if not table.is_new() and not filesystem.exists(
        workspace.spark, _checkpoint_path(workspace, name)
    ):
        raise FileNotFoundError(
            f"{table.path} has lost its checkpoint, so new batches would pass for replays"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            # The batch is already applied, but the query's state store only advances if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            batch_handler(table, batch_id, batch_df)

    writer = updates.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return LiveTable(start(writer, workspace, name, every), table)


def _checkpoint_path(workspace: Workspace, name: str) -> str:
    return workspace.path(f"checkpoints/{name}")
