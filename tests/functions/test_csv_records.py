"""Tests comparing the CSV expressions with Python's ``csv`` module on synthetic values with special characters."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql.types import BooleanType, DateType, DoubleType, LongType, StructType

from tests.support import collect_rows
from tillflow.functions.csv_records import (
    is_valid_record,
    format_record,
    parse_field,
    split_record,
)

SCHEMA = "a string, b string, c string"


def generate_random_records(alphabet):
    rng = random.Random(0)
    return [
        tuple("".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(3))
        for _ in range(3000)
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_record_parses_csv_writer_output(spark, quoting):
    records, buffer = generate_random_records('a ,"\\#\t'), io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines_df = spark.createDataFrame(
        [(line,) for line in buffer.getvalue().splitlines()], "line string"
    )
    parsed_df = lines_df.filter(is_valid_record("line", 3)).select(
        split_record("line", StructType.fromDDL(SCHEMA)).alias("it")
    )
    assert collect_rows(parsed_df.select("it.*")) == [
        tuple(field or None for field in record) for record in records
    ]


def test_split_record_ignores_extra_fields(spark):
    for prefix in ('"unclosed,b,c', '"a"a,b,c', 'a,"b,b",c'):
        lines_df = spark.createDataFrame(
            [(prefix + ",x" * num_extra,) for num_extra in (0, 3, 30_000)],
            "line string",
        )
        assert (
            lines_df.select(split_record("line", StructType.fromDDL(SCHEMA)))
            .distinct()
            .count()
            == 1
        )


def test_format_record_round_trips_through_csv_reader(spark):
    records = generate_random_records('a ,"\\#\r\n')
    lines = collect_rows(
        spark.createDataFrame(records, SCHEMA).select(format_record("a", "b", "c"))
    )
    assert [
        tuple(next(csv.reader(io.StringIO(line, newline="")))) for (line,) in lines
    ] == records


def test_format_record_leaves_plain_values_unquoted_and_nulls_empty(spark):
    df = spark.createDataFrame([(" a b ", None, "")], SCHEMA)
    assert collect_rows(df.select(format_record("a", "b", "c"))) == [(" a b ,,",)]


def test_is_valid_record_checks_field_count_and_quoting(spark):
    long_field = '"' + 'a""' * 50_000 + '"'
    expected = {",,": True, f"a,b,{long_field}": True, "a,b": False, "a,b,c,": False}
    expected |= dict.fromkeys(['a,b,"c', 'a,b"b,c', 'a,"b"b,c', 'a, "b",c'], False)
    lines_df = spark.createDataFrame([(line,) for line in expected], "line string")
    assert (
        dict(collect_rows(lines_df.select("line", is_valid_record("line", 3))))
        == expected
    )


@pytest.mark.parametrize(
    ("data_type", "fitting", "unfitting"),
    [
        (
            LongType(),
            {"7": 7, "-007": -7, str(2**63 - 1): 2**63 - 1},
            [str(2**63), "7.0", " 7", "7L", "1e3"],
        ),
        (
            DoubleType(),
            {"5": 5.0, "5.": 5.0, ".5": 0.5, "-5.1E2": -510.0},
            ["n/a", "$5", "5,1", "5d", "5 ", "."],
        ),
        (
            BooleanType(),
            {"1": True, "TRUE": True, "0": False, "False": False},
            ["yes", "t", "01", " 1"],
        ),
    ],
)
def test_parse_field_returns_null_for_invalid_values(
    spark, data_type, fitting, unfitting
):
    expected = fitting | dict.fromkeys([None, *unfitting])
    fields_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(
            collect_rows(
                fields_df.select("text", parse_field("text", data_type).alias("value"))
            )
        )
        == expected
    )


def test_parse_field_rejects_unsupported_type(spark):
    with pytest.raises(TypeError, match="date"):
        parse_field("text", DateType())
