"""Tests for loading the warehouse directly from the streaming landing zone."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support import (
    add_parquet_file,
    assert_same_rows,
    block,
    make_location,
    collect_rows,
)
from tillflow.etl.day_tables import register_day_partitions
from tillflow.etl.warehouse import build_warehouse, run_landed_lines_to_warehouse
from tillflow.plans.reports import TOP_COUNTRIES
from tillflow.sources.day_folders import register_day_table
from tillflow.sources.files import read_purchase_files
from tillflow.streaming.landing import land_inbox, run_land_purchase_stream

SIXTH, SEVENTH, EIGHTH = (date(2020, 3, day) for day in (6, 7, 8))


def make_purchase_line(price, day=SIXTH, ip="10.0.0.1"):
    return f"cup,home,{price},{day}T09:00:00.000Z,{ip}"


def append_purchase_lines(data_dir, *lines):
    add_parquet_file(
        data_dir,
        "purchase_lines",
        [(line_id, datetime(2020, 3, 9), line) for line_id, line in enumerate(lines)],
    )


def select_country_report(reports_df):
    return reports_df.filter(reports_df.report == TOP_COUNTRIES).select(
        "country_name", "money_spent"
    )


def write_uncommitted_file(root):
    Path(root, f"purchase_date={SIXTH}", "part-unfinished.txt").write_text(
        make_purchase_line(1000) + "\n"
    )


@pytest.fixture
def landed(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    lines = [
        make_purchase_line(1),
        make_purchase_line(2, ip="200.1.0.1"),
        make_purchase_line(4, SEVENTH),
        make_purchase_line(8, "never"),
        " ",
    ]
    (tmp_path / "inbox" / "first").write_text("\n".join(lines))
    land_inbox(spark, str(tmp_path / "inbox"), str(tmp_path))
    write_uncommitted_file(tmp_path / "landed")
    return str(tmp_path / "landed")


def test_warehouse_scans_landed_files_once(
    spark, landed, tmp_path, plans, without_broadcasts
):
    (tmp_path / "blocks.csv").write_text("10.0.0.0/8,1\n200.1.0.0/16,2\n")
    (tmp_path / "locations.csv").write_text("1,en,,,,Arden\n2,en,,,,Brill\n")
    reports_df = build_warehouse(
        spark, landed, str(tmp_path / "blocks.csv"), str(tmp_path / "locations.csv")
    )
    assert_same_rows(
        select_country_report(reports_df), [("Arden", 13.0), ("Brill", 2.0)]
    )
    assert "".join(plans).count(".purchase_files[") == 1


def test_only_registered_partitions_are_visible_or_scanned(spark, landed, workspace):
    for file in Path(landed, f"purchase_date={SIXTH}").glob("part-*"):
        file.write_text("made up: damage that fails the file's checksum")
    summary_df = register_day_partitions(
        spark, workspace.table_name("purchases"), landed, SEVENTH, EIGHTH
    )
    assert_same_rows(summary_df, [(SEVENTH, 1, 4.0), (EIGHTH, 0, None)])


def test_all_readers_parse_malformed_prices_consistently(spark, tmp_path, workspace):
    partition_dir = tmp_path / "days/2020/03/06"
    partition_dir.mkdir(parents=True)
    (partition_dir / "events").write_text(
        "".join(
            f"{make_purchase_line(price)}\n"
            for price in ("5d", " 5", "5f", "Infinity", "1")
        )
    )
    land_inbox(spark, str(partition_dir), str(tmp_path))
    expected = collect_rows(read_purchase_files(spark, str(partition_dir)))
    assert [row[2] for row in expected] == [None, None, None, None, 1.0]
    for root in ("days", "landed"):
        day_table = register_day_table(
            spark, workspace.table_name(root), str(tmp_path / root)
        )
        day_table.register(day_table.days_on_disk())
        assert_same_rows(day_table.read().drop("purchase_date"), expected)


def test_rerun_ingests_new_partitions_and_late_lines(spark, tmp_path):
    data_dir = tmp_path / "input"
    output_dir = tmp_path / "output"
    add_parquet_file(data_dir, "geo_blocks", [block("10.0.0.0/8", 1)])
    add_parquet_file(data_dir, "geo_locations", [make_location(1, "Arden")])
    for lines, expected_total in (
        ([make_purchase_line(1)], 1.0),
        ([make_purchase_line(2), make_purchase_line(4, EIGHTH)], 7.0),
        ([], 7.0),
    ):
        append_purchase_lines(data_dir, *lines)
        reports_df = run_landed_lines_to_warehouse(
            spark, str(data_dir), str(output_dir)
        )
        assert_same_rows(select_country_report(reports_df), [("Arden", expected_total)])
        write_uncommitted_file(output_dir / "landed")


def test_bom_prefixed_and_empty_lines_round_trip_at_any_file_position(spark, tmp_path):
    bom_line = "\N{ZERO WIDTH NO-BREAK SPACE}" + make_purchase_line(1)
    append_purchase_lines(tmp_path, bom_line, bom_line, "", "")
    assert_same_rows(
        run_land_purchase_stream(spark, str(tmp_path)),
        [(SIXTH, bom_line), (None, "")] * 2,
    )
