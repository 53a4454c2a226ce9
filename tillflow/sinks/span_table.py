"""A streaming sink for time intervals, where each batch reads and rewrites only the date partitions it can affect."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws
from pyspark.sql.types import StructType

from tillflow import filesystem
from tillflow.schemas import create_empty_df


class IntervalTable:
    """A table of intervals from ``first_time`` to ``last_time``, partitioned by start and end date.

    Batch IDs start at 0. Each batch writes its partitions to a new directory, followed by a manifest of all
    current partition paths, so a batch is atomic even if the job is interrupted.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)

    def is_new(self) -> bool:
        """Return True if no batch has been applied yet."""
        return not self.has_applied(0)

    def has_applied(self, batch_id: int) -> bool:
        """Return True if the batch has been applied."""
        return filesystem.exists(self.spark, f"{self.path}/_parts/{batch_id}")

    def parts(self) -> dict[str, str]:
        """Map each partition name, such as ``2020-03-06_2020-03-07``, to its path relative to the table root."""
        count = filesystem.count_numbered_entries(self.spark, f"{self.path}/_parts")
        return (
            json.loads(
                filesystem.read_text(self.spark, f"{self.path}/_parts/{count - 1}")
            )
            if count
            else {}
        )

    def parts_on(self, days: Collection[date]) -> list[str]:
        """Return the partitions whose date range includes any of ``days``."""
        date_ranges = {
            name: tuple(map(date.fromisoformat, name.split("_")))
            for name in self.parts()
        }
        return [
            name
            for name, (start, end) in date_ranges.items()
            if any(start <= day <= end for day in days)
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Later batches don't affect the returned DataFrame."""
        paths = [
            f"{self.path}/{path}"
            for name, path in self.parts().items()
            if partitions is None or name in partitions
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace_parts(
        self, batch_id: int, partitions: Collection[str], df: DataFrame
    ) -> None:
        """Overwrite ``partitions`` with ``df``, which may add new partitions but must not touch other existing ones."""
        if batch_id and not self.has_applied(batch_id - 1):
            raise ValueError(f"{self.path} lacks the batches before {batch_id}")
        unchanged = {
            name: path for name, path in self.parts().items() if name not in partitions
        }
        partition_key = concat_ws(
            "_", *[col(name).cast("date") for name in ("first_time", "last_time")]
        )
        partitioned = (
            df.to(self.schema)
            .withColumn("part", partition_key)
            .hint("rebalance", "part")
        )
        attempt_id = f"{batch_id}-{uuid.uuid4().hex}"
        partitioned.write.parquet(f"{self.path}/{attempt_id}", partitionBy="part")
        names = [
            path.rpartition("=")[2]
            for path in filesystem.glob(self.spark, f"{self.path}/{attempt_id}/part=*")
        ]
        if not unchanged.keys().isdisjoint(names):
            raise ValueError(
                f"batch {batch_id} has rows for parts that it doesn't replace"
            )
        manifest = unchanged | {name: f"{attempt_id}/part={name}" for name in names}
        filesystem.write_text_atomically(
            self.spark, f"{self.path}/_parts/{batch_id}", json.dumps(manifest)
        )
