"""JDBC sink for serving tables in a relational database."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillflow.schemas import create_empty_df

URL_SETTING = "spark.tillflow.jdbc.url"
USER_SETTING = "spark.tillflow.jdbc.user"
PASSWORD_SETTING = "spark.tillflow.jdbc.password"


@dataclass(frozen=True)
class Database:
    """A JDBC connection. ``properties`` accepts credentials and any of Spark's JDBC options."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Return the database configured by ``spark.tillflow.jdbc.*``, or an embedded one if no URL is set."""
        url = spark.conf.get(URL_SETTING, None)
        if not url:
            return cls.embedded(spark)
        credentials = {
            "user": spark.conf.get(USER_SETTING, None),
            "password": spark.conf.get(PASSWORD_SETTING, None),
        }
        return cls(
            url, {key: value for key, value in credentials.items() if value is not None}
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an in-memory Derby database for local testing. It is visible only to the driver process."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"executors can't reach an embedded database; set {URL_SETTING}"
            )
        system = spark._jvm.java.lang.System
        if system.getProperty("derby.stream.error.file") is None:
            system.setProperty(
                "derby.stream.error.file",
                f"{tempfile.mkdtemp(prefix='tillflow-')}/derby.log",
            )
        # Disable predicate pushdown because Derby can't compare the CLOB columns used for strings.
        return cls(
            f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
            {"pushDownPredicate": "false"},
        )

    def replace(self, table: str, df: DataFrame) -> None:
        """Drop the table if it exists and create it from ``df``."""
        self._write(table, df, "overwrite")

    def recreate_empty(
        self, spark: SparkSession, table: str, schema: StructType
    ) -> None:
        """Drop the table if it exists and create an empty one with ``schema``."""
        self.replace(table, create_empty_df(spark, schema))

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to the table, matching columns by name. Each task writes in one transaction."""
        self._write(table, df, "append")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the table over a single connection, which is sufficient for small report tables."""
        return spark.read.jdbc(self.url, table, properties=dict(self.properties))

    def _write(self, table: str, df: DataFrame, mode: str) -> None:
        writer = df.write.option("numPartitions", self.max_connections)
        writer.jdbc(self.url, table, mode, dict(self.properties))
