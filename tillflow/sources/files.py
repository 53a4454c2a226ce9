"""Parse CSV lines and files into typed rows. A malformed line yields a row with nulls and never fails the job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    lit,
    regexp_count,
    right,
    split,
)
from pyspark.sql.types import StructType

from tillflow import schemas
from tillflow.functions.csv_records import csv_options, split_record, parse_fields
from tillflow.functions.text import is_blank
from tillflow.operators.evaluation import with_pushdown_barrier
from tillflow.sources.tables import FILES_PER_BATCH


def read_lines(
    spark: SparkSession,
    root: str,
    file_pattern: str | None = None,
    whole_files: bool = False,
) -> DataFrame:
    """Recursively read the files under ``root`` as ``raw_line`` rows, optionally filtering files by a glob.

    Spark splits large files across tasks, and treats a U+FEFF at the start of a file as a byte order mark.
    With ``whole_files``, files are not split and that character is preserved.
    """
    text_df = _recursive_reader(spark, file_pattern).text(root, wholetext=whole_files)
    return text_df.select(
        (explode_lines("value", r"\r\n?|\n") if whole_files else col("value")).alias(
            "raw_line"
        )
    )


def explode_lines(content_column: str, line_sep: str) -> Column:
    """Explode the file contents in ``content_column`` into one row per line, terminated by the regex ``line_sep``."""
    lines = split(content_column, line_sep)
    is_terminated = right(content_column, lit(1)).rlike(rf"\A(?:{line_sep})?\z")
    return explode(
        F.slice(
            lines,
            1,
            regexp_count(content_column, lit(line_sep)) + (~is_terminated).cast("int"),
        )
    )


def stream_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream ``raw_line`` rows from the files already in ``input_dir`` and any that are moved there later."""
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        .text(input_dir)
        .toDF("raw_line")
    )


def parse_purchase_lines(lines: DataFrame) -> DataFrame:
    """Replace ``raw_line`` with the five purchase columns, mapped by position. Blank lines are dropped."""
    return _cast_fields(_parse_csv_lines(lines, schemas.PURCHASE), schemas.PURCHASE)


def parse_geo_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Replace ``raw_line`` with the columns of a geo dataset, mapped by position.

    Blank lines and headers are dropped. Headers are detected by their first field rather than by line number,
    since deliveries are often several files concatenated.
    """
    return _cast_fields(_drop_headers(_parse_csv_lines(lines, schema), schema), schema)


def read_purchase_files(
    spark: SparkSession,
    root: str,
    file_pattern: str | None = None,
    multiline: bool = False,
    whole_files: bool = False,
) -> DataFrame:
    """Recursively read purchases from the headerless CSV files under ``root``.

    Set ``multiline`` if quoted fields may contain line breaks, or ``whole_files`` for rolled files whose lines may
    begin with U+FEFF. With either option, each file is read by a single task.
    """
    return _cast_fields(
        _read_fields(
            spark, root, schemas.PURCHASE, file_pattern, multiline, whole_files
        ),
        schemas.PURCHASE,
    )


def read_geo_files(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = False
) -> DataFrame:
    """Read a geo dataset's CSV files, mapping fields to ``schema`` by position and dropping headers."""
    return _cast_fields(
        _drop_headers(_read_fields(spark, path, schema, None, multiline), schema),
        schema,
    )


def read_by_header(
    spark: SparkSession,
    path: str,
    schema: StructType,
    columns: Sequence[str],
    multiline: bool = False,
) -> DataFrame:
    """Read the given ``columns`` of ``schema`` from CSV files by header name, regardless of position.

    All files must have the same header; the job fails rather than map a field to the wrong column.
    """
    raw_df = spark.read.csv(
        path, header=True, enforceSchema=False, **csv_options(multiline)
    )
    return raw_df.select(*parse_fields(StructType([schema[name] for name in columns])))


def _recursive_reader(spark: SparkSession, file_pattern: str | None) -> DataFrameReader:
    return spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=file_pattern or "*"
    )


def _read_fields(
    spark: SparkSession,
    root: str,
    schema: StructType,
    file_pattern: str | None,
    multiline: bool,
    whole_files: bool = False,
) -> DataFrame:
    if not multiline:
        return _parse_csv_lines(
            read_lines(spark, root, file_pattern, whole_files), schema
        )
    # The corrupt record column keeps the text of records with too few fields, which distinguishes a blank line
    # from a blank name. The reader only checks the field count if all columns are referenced.
    reader = _recursive_reader(spark, file_pattern).schema(
        schemas.to_string_schema(schema).add("_text", "string")
    )
    raw_df = reader.csv(
        root, columnNameOfCorruptRecord="_text", **csv_options(multiline)
    )
    is_blank_line = is_blank("_text") & is_blank(concat_ws("", *schema.names))
    return raw_df.filter(~is_blank_line.eqNullSafe(True)).drop("_text")


def _parse_csv_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    records = with_pushdown_barrier(
        lines.filter(~is_blank("raw_line")), record=split_record("raw_line", schema)
    )
    return records.select(*lines.drop("raw_line").columns, "record.*")


def _drop_headers(df: DataFrame, schema: StructType) -> DataFrame:
    first_column = schema.names[0]
    return df.filter(~col(first_column).eqNullSafe(first_column))


def _cast_fields(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*df.drop(*schema.names).columns, *parse_fields(schema))
