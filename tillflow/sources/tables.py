"""The six input tables, stored as ``<name>.parquet`` files or directories under one data directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillflow import schemas

FILES_PER_BATCH = 1000

TABLE_SCHEMAS = {
    "purchases": schemas.PURCHASE,
    "purchase_lines": schemas.PURCHASE_LINE,
    "geo_blocks": schemas.GEO_BLOCK,
    "geo_block_lines": schemas.DELIVERED_LINE,
    "geo_locations": schemas.GEO_LOCATION,
    "geo_location_lines": schemas.DELIVERED_LINE,
}


@dataclass(frozen=True)
class Tables:
    """Lazy readers for the tables under ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read a table's existing and new files as a stream."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        # A streaming source accepts a single file only through a glob pattern.
        pattern = f"{self.data_dir}/{{{name}.parquet}}"
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)

    @property
    def purchases(self) -> DataFrame:
        """One row per unit sold."""
        return self.read("purchases")

    @property
    def purchase_lines(self) -> DataFrame:
        """Raw purchase lines from the receivers, before parsing."""
        return self.read("purchase_lines")

    @property
    def blocks(self) -> DataFrame:
        """The current geo blocks table, which maps CIDR blocks to locations."""
        return self.read("geo_blocks")

    @property
    def block_lines(self) -> DataFrame:
        """Raw lines of the next geo blocks release."""
        return self.read("geo_block_lines")

    @property
    def locations(self) -> DataFrame:
        """The current geo locations table: continents, countries and cities."""
        return self.read("geo_locations")

    @property
    def location_lines(self) -> DataFrame:
        """Raw lines of the next geo locations release."""
        return self.read("geo_location_lines")
