"""Land raw purchase lines, unchanged, as text files partitioned by event date."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.times import event_date
from tillflow.sinks.delimited import to_lines
from tillflow.sources.files import explode_lines, parse_purchase_lines, stream_lines
from tillflow.sources.generator import DEMO_TRAFFIC, build_generator_from_purchases
from tillflow.sources.tables import Tables
from tillflow.streaming.serving import start
from tillflow.workspace import Workspace

# Roll over to a new output file after this many lines.
LINES_PER_FILE = 10_000


@dataclass(frozen=True)
class LandingStream:
    """A running streaming query and the ``root`` directory of its partitioned output."""

    query: StreamingQuery
    root: str

    def drain(self) -> str:
        """Wait for the query to terminate and return the output root."""
        self.query.awaitTermination()
        return self.root


def land_lines(
    lines: DataFrame,
    workspace: Workspace,
    every: str | None = None,
    lines_per_file: int = LINES_PER_FILE,
) -> LandingStream:
    """Append each ``raw_line`` of a stream, exactly once, to the partition for the event date in its payload.

    Late lines still go to their event date, and lines without a valid timestamp go to the null partition. There is
    no shuffle: each task writes the few dates in its input, so today's hot partition stays spread across tasks.
    """
    root = workspace.path("landed")
    dated_df = lines.select("raw_line", event_date("raw_line").alias("purchase_date"))
    writer = dated_df.writeStream.format("text").partitionBy("purchase_date")
    return LandingStream(
        start(
            writer.options(path=root, maxRecordsPerFile=lines_per_file),
            workspace,
            "landed",
            every,
        ),
        root,
    )


def land_inbox(
    spark: SparkSession, inbox: str, output_dir: str, every: str | None = None
) -> None:
    """Land the lines of the text files that receivers move into an inbox directory."""
    land_lines(stream_lines(spark, inbox), Workspace(spark, output_dir), every).drain()


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Read the ``purchase_date`` and ``raw_line`` of every landed line, excluding uncommitted batches.

    Landed files are small, so each is read whole. Unlike reading line by line, this preserves a leading U+FEFF.
    """
    files = spark.read.text(root, wholetext=True)
    # Until the first line lands, there is no partition directory to infer the column from.
    purchase_date = (
        col("purchase_date") if "purchase_date" in files.columns else lit(None)
    )
    return files.select(
        purchase_date.cast("date").alias("purchase_date"),
        explode_lines("value", "\n").alias("raw_line"),
    )


def run_land_purchase_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Land the stream of raw purchase lines, partitioned by event date."""
    lines = Tables(spark, data_dir).stream("purchase_lines")
    return read_landed(
        spark, land_lines(lines, Workspace(spark, output_dir), every).drain()
    )


def run_generate_purchase_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Land one synthetic purchase per line of the real feed, for load testing at the real input rate."""
    tables = Tables(spark, data_dir)
    purchases = build_generator_from_purchases(tables.purchases, DEMO_TRAFFIC).for_ids(
        tables.stream("purchase_lines"), "line_id"
    )
    root = land_lines(to_lines(purchases), Workspace(spark, output_dir), every).drain()
    return parse_purchase_lines(read_landed(spark, root))
