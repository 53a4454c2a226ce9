"""Job output locations: directories on shared storage and the catalog tables over them."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillflow import filesystem

SHARED_DIR_SETTING = "spark.checkpoint.dir"
DATABASE_SETTING = "spark.tillflow.database"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured shared directory that every executor can access.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def drop_external_table(spark: SparkSession, table_name: str) -> None:
    """Drop an external table if it exists. Raise for any other table type, to avoid deleting managed data files."""
    if not spark.catalog.tableExists(table_name):
        return
    if spark.catalog.getTable(table_name).tableType != "EXTERNAL":
        raise ValueError(f"{table_name} exists and is not an external table")
    spark.sql(f"DROP TABLE {table_name}")


class Workspace:
    """A job's output directory and the catalog database for its tables.

    Reusing a ``root`` makes a job replace or resume its earlier output. Without a root, the job gets a
    new directory on the cluster's shared storage. Unless the caller or the session config specifies a
    database, each root has its own, so that jobs with different outputs never replace each other's tables.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ):
        self.spark = spark
        self.root = filesystem.qualify_path(
            spark, root or f"{get_shared_dir(spark)}/tillflow-{uuid.uuid4().hex}"
        )
        default_database = (
            f"tillflow_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        self.database = database or spark.conf.get(DATABASE_SETTING, default_database)

    def path(self, name: str) -> str:
        """Return the directory of the output ``name``."""
        return f"{self.root}/{name}"

    def next_version(self, name: str) -> str:
        """Return the next version directory for the output ``name``, so that a rewrite keeps earlier versions."""
        return f"{self.path(name)}/{filesystem.count_numbered_entries(self.spark, self.path(name))}"

    def last_version(self, name: str) -> str:
        """Return the latest version directory of the output ``name``."""
        return f"{self.path(name)}/{filesystem.count_numbered_entries(self.spark, self.path(name)) - 1}"

    def table_name(self, name: str) -> str:
        """Return the qualified name of the table ``name``, creating the database on first use."""
        # The database has its own directory, so that dropping it can't delete the outputs.
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {{path}}",
            path=self.path("_database"),
        )
        return f"{self.database}.{name}"

    def replace_table(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Recreate the table ``name`` from ``df`` and return a DataFrame that reads it.

        The data is written to the next version directory under ``path(name)`` before the table is repointed, so a
        failed rebuild leaves the table unchanged. Earlier versions are retained for active readers and rollback.
        """
        version_dir = self.next_version(name)
        df.write.format(file_format).save(version_dir)
        return self.declare_table(name, version_dir, df.schema, file_format)

    def declare_table(
        self, name: str, path: str, schema: StructType, file_format: str = "parquet"
    ) -> DataFrame:
        """Register the files currently at ``path`` as the table ``name`` and return a DataFrame that reads it."""
        qualified_name = self.table_name(name)
        columns_ddl = schema.toNullable().toDDL()
        drop_external_table(self.spark, qualified_name)
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({columns_ddl}) USING {file_format} LOCATION {{path}}",
            path=path,
        )
        return self.spark.table(qualified_name)
