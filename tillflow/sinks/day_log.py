"""Date-partitioned stream history for jobs that need to read arbitrary dates without a full scan."""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillflow import filesystem
from tillflow.schemas import create_empty_df


@dataclass(frozen=True)
class DailyBatchLog:
    """A Parquet dataset with the given ``columns``, partitioned by ``purchase_date`` and ``batch``."""

    spark: SparkSession
    path: str
    columns: str

    @property
    def schema(self) -> StructType:
        """The data columns followed by the two partition columns."""
        return StructType.fromDDL(f"{self.columns}, purchase_date date, batch bigint")

    def write(self, batch_id: int, df: DataFrame) -> list[date]:
        """Write a batch partitioned by date, overwriting any previous attempt, and return the dates it contains."""
        writer = (
            df.withColumn("batch", lit(batch_id))
            .to(self.schema)
            .write.partitionBy("purchase_date", "batch")
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )
        batch_paths = filesystem.glob(
            self.spark, f"{self.path}/purchase_date=*/batch={batch_id}"
        )
        return [_parse_folder_date(path.rpartition("/")[0]) for path in batch_paths]

    def read_around(self, days: Collection[date], margin: timedelta) -> DataFrame:
        """Read the date partitions within ``margin`` of ``days``, without listing files in other partitions."""
        margin_days = math.ceil(margin / timedelta(days=1))
        target_ordinals = {
            day.toordinal() + offset
            for day in days
            for offset in range(-margin_days, margin_days + 1)
        }
        partition_paths = filesystem.glob(self.spark, f"{self.path}/purchase_date=*")
        selected_paths = [
            path
            for path in partition_paths
            if _parse_folder_date(path).toordinal() in target_ordinals
        ]
        if not selected_paths:
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*selected_paths)
        )


def _parse_folder_date(path: str) -> date:
    return date.fromisoformat(path.rpartition("=")[2])
