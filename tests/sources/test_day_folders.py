"""Tests for the external table partitioned into ``yyyy/MM/dd`` directories."""

from __future__ import annotations

import math
from datetime import date
from pathlib import Path

import pytest

from tests import awkward_tables
from tests.support import assert_same_rows, make_purchase, table
from tillflow.etl.day_tables import register_day_partitions
from tillflow.sources.day_folders import DayPartitionedTable

SIXTH, SEVENTH, EIGHTH = (date(2020, 3, day) for day in (6, 7, 8))


@pytest.fixture
def days(spark, workspace, tmp_path):
    day_table = DayPartitionedTable(
        spark, workspace.table_name("purchases"), str(tmp_path / "shop's days")
    ).declare()
    timestamps = [
        "2020-03-06T01:00:00.000+03:00",
        *["2020-03-07T23:00:00.000-05:00"] * 2,
        "some day",
    ]
    day_table.append(
        table(
            spark,
            "purchases",
            [make_purchase(time=timestamp) for timestamp in timestamps],
        )
    )
    return day_table


def test_purchases_are_partitioned_by_local_date(days):
    (file,) = Path(days.root, "2020/03/06").glob("part-*")
    assert file.read_text() == "lamp,home,10.0,2020-03-06T01:00:00.000+03:00,10.0.0.1\n"
    assert days.days_on_disk() == [None, SIXTH, SEVENTH]


def test_only_registered_partitions_are_visible_and_dropping_keeps_files(spark, days):
    for _ in range(2):
        summary_df = register_day_partitions(
            spark, days.name, days.root, SEVENTH, EIGHTH
        )
        assert_same_rows(summary_df, [(SEVENTH, 2, 20.0), (EIGHTH, 0, None)])
    days.register([SIXTH, SEVENTH, SIXTH, None])
    assert_same_rows(
        days.read().groupBy("purchase_date").count(),
        [(None, 1), (SIXTH, 1), (SEVENTH, 2)],
    )


def test_date_filter_prunes_partitions(days):
    Path(days.root, "2020/03/07/unreadable.csv.gz").write_text(
        "made up: not a gzip file"
    )
    assert days.read().filter("purchase_date = '2020-03-06'").count() == 1


def test_declare_does_not_drop_managed_table(spark, workspace, tmp_path):
    table_name = workspace.table_name("managed")
    spark.range(3).write.saveAsTable(table_name)
    with pytest.raises(ValueError, match="not an external table"):
        DayPartitionedTable(spark, table_name, str(tmp_path)).declare()
    assert spark.table(table_name).count() == 3


def test_edge_case_values_round_trip(spark, workspace):
    day_table = DayPartitionedTable(
        spark, workspace.table_name("odd"), workspace.path("odd"), multiline=True
    ).declare()
    rows = awkward_tables.purchases()
    day_table.append(table(spark, "purchases", rows))
    # Infinity is not a valid decimal, so all readers parse it as a null price.
    expected = [
        tuple(None if value in ("", math.inf, -math.inf) else value for value in row)
        for row in rows
    ]
    assert_same_rows(day_table.read().drop("purchase_date"), expected)
