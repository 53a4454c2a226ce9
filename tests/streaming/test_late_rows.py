"""Tests for how late-arriving rows update stored results, using manually built micro-batches."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from tests.support import add_parquet_file, assert_same_rows, make_purchase
from tillflow.sources.files import stream_lines
from tillflow.sources.tables import Tables
from tillflow.streaming.clients import (
    stream_client_profiles,
    stream_client_sessions,
    stream_repeat_purchases,
)
from tillflow.streaming.landing import land_lines
from tillflow.streaming.reports import stream_top_products_per_category

CLIENT_IP = "10.0.0.1"


def timestamp_at(minute):
    """Return the timestamp at the given minute offset, where minute 15 is midnight."""
    return datetime(2020, 3, 6, 23, 45) + timedelta(minutes=minute)


def make_purchases_at(*minutes):
    return [make_purchase(time=timestamp_at(minute)) for minute in minutes]


def create_stream(spark, data_dir, *batches):
    """Create a stream that emits one micro-batch per item in ``batches``, in order."""
    for index, rows in enumerate(batches):
        add_parquet_file(data_dir, "purchases", rows)
        os.utime(
            data_dir / "purchases.parquet" / f"part-{index}.parquet",
            (index + 1, index + 1),
        )
    return Tables(spark, str(data_dir)).stream("purchases", files_per_batch=1)


def test_late_purchase_merges_two_sessions(
    spark, tmp_path, workspace, either_join_path
):
    purchases_df = create_stream(
        spark,
        tmp_path,
        make_purchases_at(0, 60, 200),
        [],
        make_purchases_at(30),
        make_purchases_at(-30, 169),
    )
    assert_same_rows(
        stream_client_sessions(purchases_df, workspace).drain(),
        [
            (CLIENT_IP, timestamp_at(-30), timestamp_at(60), 4, 40.0),
            (CLIENT_IP, timestamp_at(169), timestamp_at(169), 1, 10.0),
            (CLIENT_IP, timestamp_at(200), timestamp_at(200), 1, 10.0),
        ],
    )


def test_out_of_order_purchase_flags_next_purchase_as_repeat(
    spark, tmp_path, workspace, either_join_path
):
    purchases_df = create_stream(
        spark,
        tmp_path,
        make_purchases_at(10, 29, 60),
        make_purchases_at(0, 10, 60),
        make_purchases_at(19, 49),
        make_purchases_at(5),
    )
    assert_same_rows(
        stream_repeat_purchases(purchases_df, workspace)
        .drain()
        .drop("client_ip", "product_name"),
        [
            (timestamp_at(5), timestamp_at(0), 1),
            (timestamp_at(10), timestamp_at(5), 2),
            (timestamp_at(19), timestamp_at(10), 1),
            (timestamp_at(29), timestamp_at(19), 1),
        ],
    )


def test_product_reenters_top_k_with_cumulative_count(spark, tmp_path, workspace):
    purchases_df = create_stream(
        spark,
        tmp_path,
        [make_purchase("cup")] * 2,
        [make_purchase("pen")] * 3,
        [make_purchase("cup")] * 2,
    )
    assert_same_rows(
        stream_top_products_per_category(purchases_df, workspace, k=1).drain(),
        [("home", 1, "cup", 4)],
    )


def test_running_job_is_readable_and_late_row_preserves_latest_category(
    spark, tmp_path, workspace
):
    purchases_df = create_stream(
        spark, tmp_path, [make_purchase(category="newer", time=timestamp_at(5))]
    )
    job = stream_client_profiles(purchases_df, workspace, every="100 milliseconds")
    try:
        job.query.processAllAvailable()
        assert_same_rows(
            job.read(),
            [(CLIENT_IP, 1, 10.0, timestamp_at(5), timestamp_at(5), "newer")],
        )
        add_parquet_file(
            tmp_path,
            "purchases",
            [make_purchase(category="late", time=timestamp_at(0))],
        )
        job.query.processAllAvailable()
        assert_same_rows(
            job.read(),
            [(CLIENT_IP, 2, 20.0, timestamp_at(0), timestamp_at(5), "newer")],
        )
    finally:
        job.query.stop()


def test_landed_files_are_plain_text_and_roll_at_record_limit(
    spark, tmp_path, workspace
):
    line = "cup,home,1,2020-03-06T01:00:00.123+03:00,10.0.0.1"
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "lines").write_text(f"{line}\n" * 10_001 + "heartbeat\n")
    land_lines(stream_lines(spark, str(tmp_path / "inbox")), workspace).drain()
    landed_files = sorted(
        (file.parent.name, file.read_text())
        for file in tmp_path.glob("output/landed/*/part-*")
    )
    assert landed_files == [
        ("purchase_date=2020-03-06", f"{line}\n"),
        ("purchase_date=2020-03-06", f"{line}\n" * 10_000),
        ("purchase_date=__HIVE_DEFAULT_PARTITION__", "heartbeat\n"),
    ]


def test_batch_does_not_read_or_rewrite_unaffected_session_partitions(
    spark, tmp_path, workspace
):
    noon, next_week = 735, 735 + 7 * 24 * 60
    stream_client_sessions(
        create_stream(spark, tmp_path, make_purchases_at(noon, next_week)), workspace
    ).drain()
    (old_file,) = tmp_path.glob("output/client_sessions/0-*/part=2020-03-07_*/part-*")
    original_bytes = old_file.read_bytes()
    old_file.write_text("made up: reading this file would fail the batch")

    add_parquet_file(tmp_path, "purchases", make_purchases_at(next_week + 5))
    job = stream_client_sessions(
        Tables(spark, str(tmp_path)).stream("purchases"), workspace
    )
    job.query.awaitTermination()
    assert [
        path.name for path in tmp_path.glob("output/client_sessions/1-*/part=*")
    ] == ["part=2020-03-14_2020-03-14"]
    old_file.write_bytes(original_bytes)
    expected = [
        (CLIENT_IP, timestamp_at(noon), timestamp_at(noon), 1, 10.0),
        (CLIENT_IP, timestamp_at(next_week), timestamp_at(next_week + 5), 2, 20.0),
    ]
    assert_same_rows(job.read(), expected)
