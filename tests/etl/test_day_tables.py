"""Tests that compaction, backfill and daily totals are incremental and idempotent."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests import awkward_tables
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    make_purchase,
    table,
)
from tillflow.etl.category_totals import CategoryTotals, run_upsert_category_totals
from tillflow.etl.day_tables import backfill_late_days, compact_landed_days, merge_lines
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.specs import load_spec_sql
from tillflow.streaming.landing import land_inbox

SIXTH, SEVENTH, EIGHTH = (date(2020, 3, day) for day in (6, 7, 8))


def make_purchase_line(day):
    return f"cup,home,2.5,{day}T09:00:00.000Z,10.0.0.1" if day else "heartbeat"


def get_part_file_mtimes(directory):
    return {file: file.stat().st_mtime_ns for file in directory.rglob("part-*")}


def test_recompaction_overwrites_only_selected_partitions(spark, tmp_path):
    inbox_dir = tmp_path / "inbox"
    landed_dir = tmp_path / "landed"
    compacted_dir = tmp_path / "compacted"
    inbox_dir.mkdir()

    def ingest_files(*names):
        for name in names:
            (inbox_dir / name).write_text(
                "".join(
                    f"{make_purchase_line(day)}\n" for day in (SIXTH, SEVENTH, None)
                )
            )
        land_inbox(spark, str(inbox_dir), str(tmp_path))

    ingest_files("a", "b", "c")
    compact_landed_days(spark, str(landed_dir), str(compacted_dir))
    assert len(get_part_file_mtimes(compacted_dir)) == 3

    ingest_files("d")
    mtimes_before = get_part_file_mtimes(landed_dir), get_part_file_mtimes(
        compacted_dir / f"purchase_date={SIXTH}"
    )
    manifest_df = compact_landed_days(
        spark, str(landed_dir), str(compacted_dir), [SEVENTH, None]
    )
    assert_same_rows(
        manifest_df, [(SIXTH, 3, 3, 7.5), (SEVENTH, 4, 4, 10.0), (None, 4, 0, None)]
    )
    assert (
        get_part_file_mtimes(landed_dir),
        get_part_file_mtimes(compacted_dir / f"purchase_date={SIXTH}"),
    ) == mtimes_before


def test_backfill_deduplicates_by_line_id_and_skips_unaffected_partitions(
    spark, tmp_path
):
    def create_lines_df(rows):
        return table(
            spark,
            "purchase_lines",
            [
                (line_id, datetime(2020, 3, 9), make_purchase_line(day))
                for line_id, day in rows
            ],
        )

    path = tmp_path / "lines"
    merge_lines(create_lines_df([(1, SIXTH), (2, SEVENTH), (3, None)]), str(path))
    initial_mtimes = get_part_file_mtimes(path)
    incoming_df = create_lines_df(
        [(2, SEVENTH), (3, None), (4, SEVENTH), (5, EIGHTH), (5, EIGHTH), (6, None)]
    )
    assert_same_rows(
        backfill_late_days(incoming_df, str(path)),
        [
            (SIXTH, 1, 0, 1, "untouched"),
            (SEVENTH, 1, 1, 2, "rewritten"),
            (EIGHTH, 0, 1, 1, "created"),
            (None, 1, 1, 2, "rewritten"),
        ],
    )
    merged_mtimes = get_part_file_mtimes(path)
    assert (
        initial_mtimes.items() <= merged_mtimes.items()
        and len(get_part_file_mtimes(path / f"purchase_date={SIXTH}")) == 1
    )

    assert_same_rows(
        backfill_late_days(incoming_df, str(path)).select("action"),
        [("untouched",)] * 4,
    )
    assert get_part_file_mtimes(path) == merged_mtimes


def test_daily_totals_resume_after_interruption(
    spark, workspace, awkward_dir, monkeypatch
):
    purchases_df = table(spark, "purchases", awkward_tables.purchases())
    original_upsert = KeyedTable.upsert

    def fail_on_fourth_batch(keyed_table, batch, rows):
        if len(keyed_table.applied_batches()) == 3:
            raise InterruptedError
        original_upsert(keyed_table, batch, rows)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_on_fourth_batch)
        CategoryTotals(workspace).add_by_day(purchases_df)
    totals = CategoryTotals(workspace)
    totals.add_by_day(purchases_df)
    assert_matches_sql(
        totals.table.read(),
        awkward_dir,
        load_spec_sql("tillflow.etl", "upsert_category_totals"),
    )


def test_duplicate_batch_is_applied_once(spark, workspace):
    totals = CategoryTotals(workspace)
    batch_df = table(spark, "purchases", [make_purchase(name=None)])
    for batch_id in ("morning", "evening", "morning"):
        totals.add_batch(batch_id, batch_df)
    assert_same_rows(totals.table.read(), [("home", None, 2, 20.0, SIXTH, SIXTH)])


def test_late_purchase_updates_only_its_total_and_replay_is_noop(spark, tmp_path):
    data_dir = tmp_path / "input"
    output_dir = tmp_path / "output"
    add_parquet_file(
        data_dir,
        "purchases",
        [
            make_purchase("cup"),
            make_purchase("rug"),
            make_purchase("cup", time=f"{EIGHTH}T09:00:00.000Z"),
        ],
    )
    run_upsert_category_totals(spark, str(data_dir), str(output_dir))
    add_parquet_file(data_dir, "purchases", [make_purchase("cup")])
    expected = [
        ("home", "cup", 3, 30.0, SIXTH, EIGHTH),
        ("home", "rug", 1, 10.0, SIXTH, SIXTH),
    ]
    assert_same_rows(
        run_upsert_category_totals(spark, str(data_dir), str(output_dir)), expected
    )
    changes_df = spark.read.parquet(
        *map(str, output_dir.glob("category_totals/*.changes.*"))
    )
    assert_same_rows(
        changes_df.select("product_name", "products_sold"), [("cup", 2), ("cup", 3)]
    )

    mtimes_before = get_part_file_mtimes(output_dir)
    assert_same_rows(
        run_upsert_category_totals(spark, str(data_dir), str(output_dir)), expected
    )
    assert get_part_file_mtimes(output_dir) == mtimes_before


def test_corrected_day_retracts_its_previous_totals(spark, workspace):
    totals = CategoryTotals(workspace)
    totals.add_batch(
        "extra",
        table(
            spark, "purchases", [make_purchase(None, time=f"{EIGHTH}T09:00:00.000Z")]
        ),
    )
    for names in ([None, "rug"], ["pen"]):
        totals.add_by_day(table(spark, "purchases", map(make_purchase, names)))
    expected = [
        ("home", None, 1, 10.0, EIGHTH, EIGHTH),
        ("home", "pen", 1, 10.0, SIXTH, SIXTH),
    ]
    assert_same_rows(totals.table.read(), expected)
