"""Tests that sliced window operators match a sequential reference implementation at any slice width."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, floor

from tests.support import assert_same_rows, collect_rows
from tillflow.operators.sequences import (
    with_previous,
    with_run_number,
    with_running_sums,
    with_session,
    with_previous_time,
)

SCHEMA = "key string, place int, label string, amount long"
SLICE_WIDTHS = [1, 7, 1000, None]


@pytest.fixture(scope="module")
def sequences():
    rng = random.Random(0)
    return [
        [
            (key, position, rng.choice(["a", "a", None]), rng.randrange(-5, 9))
            for position in sorted(positions)
        ]
        for key, length in (("long", 150), ("short", 1), (None, 20))
        for positions in [rng.sample(range(-100, 200), length)]
    ]


def frame(spark, sequences):
    rows = [row for sequence in sequences for row in sequence]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def timestamp_at(minute):
    return datetime(2020, 3, 6) + timedelta(minutes=minute)


def make_slice_column(width):
    return floor(col("place") / width) if width else None


@pytest.mark.parametrize("width", SLICE_WIDTHS)
def test_previous_rows(spark, sequences, width):
    result_df = with_previous(
        frame(spark, sequences), ["key"], ["place"], make_slice_column(width)
    )
    expected = [
        (key, position, sequence[index - 1][1] if index else None)
        for sequence in sequences
        for index, (key, position, _, _) in enumerate(sequence)
    ]
    assert_same_rows(
        result_df.select("key", "place", col("previous.place").alias("before")),
        expected,
    )


@pytest.mark.parametrize("width", SLICE_WIDTHS)
def test_running_sums(spark, sequences, width):
    amounts = {"so_far": col("amount")}
    result_df = with_running_sums(
        frame(spark, sequences), ["key"], ["place"], amounts, make_slice_column(width)
    )
    expected = [
        (*row, running_sum)
        for sequence in sequences
        for row, running_sum in zip(
            sequence, accumulate(row[3] for row in sequence), strict=True
        )
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("width", SLICE_WIDTHS)
def test_run_numbers(spark, sequences, width):
    result_df = with_run_number(
        frame(spark, sequences), ["key"], ["place"], "label", make_slice_column(width)
    )
    expected = [
        (*row, run_number)
        for sequence in sequences
        for run_number, (_, run) in enumerate(
            groupby(sequence, key=lambda row: row[2]), start=1
        )
        for row in run
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    ("labels", "amounts", "expected"),
    [
        ("aaabbc", [1, 2, 3, 2, 3, 10], [("a", 6), ("b", 5), ("c", 10)]),
        (
            "aaabbcaa",
            [1, 2, 3, 2, 3, 10, 1, 2],
            [("a", 6), ("b", 5), ("c", 10), ("a", 3)],
        ),
        ("aaa", [1, 2, 3], [("a", 6)]),
        ("", [], []),
    ],
)
def test_sums_per_run_without_partition_keys(spark, labels, amounts, expected):
    rows = [
        (None, position, *pair)
        for position, pair in enumerate(zip(labels, amounts, strict=True))
    ]
    runs_df = with_run_number(
        spark.createDataFrame(rows, SCHEMA),
        [],
        ["place"],
        "label",
        make_slice_column(2),
    )
    sums_df = (
        runs_df.groupBy("run_number", "label")
        .sum("amount")
        .orderBy("run_number")
        .drop("run_number")
    )
    assert collect_rows(sums_df) == expected


def test_previous_time_crosses_slices_only_within_lookback(spark, sequences):
    expected = [
        (
            key,
            timestamp_at(minute),
            max(
                (timestamp_at(row[1]) for row in sequence if 0 < minute - row[1] <= 2),
                default=None,
            ),
        )
        for sequence in sequences
        for key, minute, _, _ in sequence
    ]
    events_df = spark.createDataFrame(
        [row[:2] for row in expected], "key string, time timestamp_ntz"
    )
    assert_same_rows(
        with_previous_time(events_df, ["key"], "time", timedelta(minutes=2)), expected
    )


def test_nested_intervals_do_not_split_session(spark):
    expected = [
        (0, 100, 1, 0),
        (5, 6, 1, 0),
        (90, 95, 1, 0),
        (130, 130, 1, 0),
        (161, 170, 2, 161),
    ]
    intervals_df = spark.createDataFrame(
        [
            ("client", timestamp_at(start), timestamp_at(end))
            for start, end, _, _ in expected
        ],
        "key string, first_time timestamp_ntz, last_time timestamp_ntz",
    )
    result_df = with_session(intervals_df, ["key"], timedelta(minutes=30))
    assert_same_rows(
        result_df.select("first_time", "session_number", "session_start"),
        [
            (timestamp_at(start), number, timestamp_at(session_start))
            for start, _, number, session_start in expected
        ],
    )
