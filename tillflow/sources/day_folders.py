"""Day-partitioned external tables over purchase files, in ``yyyy/MM/dd`` or streaming file sink layout."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillflow import filesystem, schemas
from tillflow.functions.csv_records import csv_options, parse_fields
from tillflow.functions.times import event_date
from tillflow.operators.days import Day, collect_distinct_days, day_partition_filter
from tillflow.sources.files import explode_lines, parse_purchase_lines
from tillflow.workspace import drop_external_table, get_shared_dir

UNDATED_FOLDER = "undated"

_DAY_FOLDER_GLOB = "[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9]"
_DAYS_PER_STATEMENT = 500
# Spark's names for the null partition and for the metadata log that lists a file sink's committed files.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STREAM_METADATA_DIR = "_spark_metadata"


@dataclass(frozen=True)
class DayPartitionedTable:
    """External table ``name`` over the ``yyyy/MM/dd`` directories under ``root``.

    Only registered partitions are visible, and filters on ``purchase_date`` prune partitions. Dropping the
    table leaves its files in place. Fields are stored as strings, and ``read`` casts them with the same
    rules as every other reader. Set ``multiline`` if quoted fields may contain line breaks.
    """

    spark: SparkSession
    name: str
    root: str
    multiline: bool = False

    def declare(self) -> DayPartitionedTable:
        """Create or replace the table, with no partitions registered."""
        options = {
            **csv_options(self.multiline),
            "emptyValue": "",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }
        columns_ddl = schemas.with_partition_column(
            schemas.to_string_schema(schemas.PURCHASE)
        ).toDDL()
        _recreate_table(
            self.spark, self.name, f"({columns_ddl}) USING csv", options, self.root
        )
        return self

    def drop(self) -> None:
        """Remove the table from the catalog, leaving its files."""
        drop_external_table(self.spark, self.name)

    def register(self, days: Sequence[Day]) -> None:
        """Register a partition for each day. Existing partitions are left unchanged."""
        partition_dirs = {
            day: UNDATED_FOLDER if day is None else day.isoformat().replace("-", "/")
            for day in days
        }
        _add_partitions(self.spark, self.name, self.root, partition_dirs)

    def days_on_disk(self) -> list[Day]:
        """List the days that have a partition directory, registered or not."""
        partition_dirs = filesystem.glob(self.spark, f"{self.root}/{_DAY_FOLDER_GLOB}")
        days = [date(*map(int, path.split("/")[-3:])) for path in partition_dirs]
        return (
            [None, *days]
            if filesystem.exists(self.spark, f"{self.root}/{UNDATED_FOLDER}")
            else days
        )

    def append(self, purchases: DataFrame) -> None:
        """Append purchases as new files in their event date partitions, and register those partitions."""
        fields = [col(name).cast("string") for name in schemas.PURCHASE.names]
        dated_df = purchases.select(*fields, event_date("tstmp").alias("purchase_date"))
        self.register(collect_distinct_days(dated_df))
        dated_df.hint("rebalance", "purchase_date").write.insertInto(self.name)

    def read(self) -> DataFrame:
        """Read the purchases in the registered partitions, including ``purchase_date``."""
        return self.spark.table(self.name).select(
            *parse_fields(schemas.PURCHASE), "purchase_date"
        )


@dataclass(frozen=True)
class FileSinkTable:
    """External table ``name`` over the streaming file sink output under ``root``, with one row per file.

    Spark lists the files from the sink's metadata log, so files from uncommitted batches are not visible.
    Otherwise it is used like a ``DayPartitionedTable``.
    """

    spark: SparkSession
    name: str
    root: str

    def declare(self) -> FileSinkTable:
        """Create or replace the table, with no partitions registered."""
        # A table created directly over a file sink directory would lose its declared partition column.
        placeholder_path = f"{get_shared_dir(self.spark)}/tillflow-{uuid.uuid4().hex}"
        definition = "(value string, purchase_date string) USING text"
        _recreate_table(
            self.spark, self.name, definition, {"wholetext": "true"}, placeholder_path
        )
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {_to_sql_literal(filesystem.qualify_path(self.spark, self.root))}"
        )
        return self

    def register(self, days: Sequence[Day]) -> None:
        """Register a partition for each day. Existing partitions are left unchanged."""
        partition_dirs = {
            day: f"purchase_date={day or _NULL_PARTITION}" for day in days
        }
        _add_partitions(self.spark, self.name, self.root, partition_dirs)

    def days_on_disk(self) -> list[Day]:
        """List the days that have a partition directory, registered or not."""
        return list(
            map(
                _parse_partition_date,
                filesystem.glob(self.spark, f"{self.root}/purchase_date=*"),
            )
        )

    def read(self) -> DataFrame:
        """Read the purchases in the registered partitions, including ``purchase_date``."""
        registered = [
            _parse_partition_date(spec)
            for (spec,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        ]
        files = self.spark.table(self.name).withColumn(
            "purchase_date", col("purchase_date").cast("date")
        )
        if not files.inputFiles():
            return schemas.create_empty_df(
                self.spark, schemas.with_partition_column(schemas.PURCHASE)
            )
        lines = files.filter(day_partition_filter(registered)).select(
            "purchase_date", explode_lines("value", "\n").alias("raw_line")
        )
        return parse_purchase_lines(lines).select(
            *schemas.PURCHASE.names, "purchase_date"
        )


def register_day_table(
    spark: SparkSession, name: str, root: str, multiline: bool = False
) -> DayPartitionedTable | FileSinkTable:
    """Create the table type that matches the directory layout under ``root``."""
    is_file_sink = filesystem.exists(spark, f"{root}/{_STREAM_METADATA_DIR}")
    return (
        FileSinkTable(spark, name, root)
        if is_file_sink
        else DayPartitionedTable(spark, name, root, multiline)
    ).declare()


def _recreate_table(
    spark: SparkSession,
    name: str,
    definition: str,
    options: Mapping[str, str],
    root: str,
) -> None:
    drop_external_table(spark, name)
    spark.sql(
        f"CREATE TABLE {name} {definition} "
        f"OPTIONS ({', '.join(f'{key} {_to_sql_literal(value)}' for key, value in options.items())}) "
        f"PARTITIONED BY (purchase_date) LOCATION {_to_sql_literal(filesystem.qualify_path(spark, root))}"
    )


def _add_partitions(
    spark: SparkSession, name: str, root: str, partition_dirs: Mapping[Day, str]
) -> None:
    root = filesystem.qualify_path(spark, root)
    clauses = [
        f"PARTITION (purchase_date = {_to_sql_literal(str(day)) if day else 'NULL'}) LOCATION {_to_sql_literal(f'{root}/{subdir}')}"
        for day, subdir in partition_dirs.items()
    ]
    for start in range(0, len(clauses), _DAYS_PER_STATEMENT):
        spark.sql(
            f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(clauses[start : start + _DAYS_PER_STATEMENT])}"
        )
    spark.catalog.refreshTable(name)


def _parse_partition_date(name: str) -> Day:
    value = name.rpartition("=")[2]
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
