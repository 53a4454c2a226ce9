"""Tests for the purchase and geo file readers. The malformed lines are synthetic."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows
from tillflow import schemas
from tillflow.sources.files import (
    read_by_header,
    read_lines,
    read_purchase_files,
    read_geo_files,
)


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


@pytest.mark.parametrize("multiline", [False, True])
def test_reads_purchases_recursively_and_keeps_rows_with_malformed_fields(
    spark, tmp_path, multiline
):
    write(tmp_path / "top.csv", "#1,null,5.,t,ip\n\n   \n")
    write(
        tmp_path / "2020/03/06/events.1", ' a\\,"b, ""c""",n/a,,1.2.3.4,extra\nshort\n'
    )
    write(tmp_path / "kind=late/events.2", "short\n")
    expected = [
        ("#1", "null", 5.0, "t", "ip"),
        (" a\\", 'b, "c"', None, None, "1.2.3.4"),
    ]
    expected += [("short", None, None, None, None)] * 2
    assert_same_rows(
        read_purchase_files(spark, str(tmp_path), multiline=multiline), expected
    )


@pytest.mark.parametrize(
    "options", [{}, {"multiline": True}, {"whole_files": True}], ids=str
)
def test_reads_line_with_many_extra_columns(spark, tmp_path, options):
    write(tmp_path / "events", "a,b,1,t,ip" + ",x" * 50_000 + "\n")
    assert_same_rows(
        read_purchase_files(spark, str(tmp_path), **options),
        [("a", "b", 1.0, "t", "ip")],
    )


def test_whole_file_mode_preserves_bom_and_handles_mixed_line_endings(spark, tmp_path):
    bom_name = "\N{ZERO WIDTH NO-BREAK SPACE}cup"
    for filename, text in {
        "a": f"{bom_name}\r\n\n{bom_name}\rlast",
        "b": "ended\r\n",
        "c": "",
    }.items():
        write(tmp_path / filename, text)
    lines_df = read_lines(spark, str(tmp_path), whole_files=True)
    assert_same_rows(lines_df, [(bom_name,), ("",), (bom_name,), ("last",), ("ended",)])
    assert (
        read_purchase_files(spark, str(tmp_path), whole_files=True)
        .filter(f"product_name = '{bom_name}'")
        .count()
        == 2
    )


def test_file_pattern_excludes_in_progress_files(spark, tmp_path):
    write(tmp_path / "day/done.csv", "done,,,,1.2.3.4\r\n")
    write(tmp_path / "day/open.csv.tmp", "open\n")
    purchases_df = read_purchase_files(spark, str(tmp_path), file_pattern="*.csv")
    assert_same_rows(
        purchases_df.select("product_name", "client_ip"), [("done", "1.2.3.4")]
    )


def test_unclosed_quote_does_not_consume_following_lines(spark, tmp_path):
    write(tmp_path / "events", '"cut off,home\nlamp,home\n' + '"a"b,' * 30_000 + "\n")
    assert (
        read_purchase_files(spark, str(tmp_path))
        .filter("product_name IS NOT NULL")
        .count()
        == 3
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_geo_header_rows_are_skipped_at_any_position(spark, tmp_path, multiline):
    write(
        tmp_path / "a.csv",
        "network,geoname_id\n1.0.0.0/8,1\n\nnetwork,geoname_id\n,2\n",
    )
    write(tmp_path / "b.csv", "3.0.0.0/8,three\n")
    blocks_df = read_geo_files(spark, str(tmp_path), schemas.GEO_BLOCK, multiline)
    assert blocks_df.schema == schemas.GEO_BLOCK
    assert_same_rows(
        blocks_df.select("network", "geoname_id"),
        [("1.0.0.0/8", 1), (None, 2), ("3.0.0.0/8", None)],
    )


def test_columns_are_resolved_by_header_name(spark, tmp_path):
    write(
        tmp_path / "a.csv",
        "note,geoname_id,is_anonymous_proxy,network\nx,7,1,1.0.0.0/8\n,,0,2.0.0.0/8\n",
    )
    blocks_df = read_by_header(
        spark,
        str(tmp_path),
        schemas.GEO_BLOCK,
        ["network", "geoname_id", "is_anonymous_proxy"],
    )
    assert_same_rows(blocks_df, [("1.0.0.0/8", 7, True), ("2.0.0.0/8", None, False)])


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    write(tmp_path / "a.csv", "network,geoname_id\n1.0.0.0/8,1\n")
    write(tmp_path / "b.csv", "geoname_id,network\n2,2.0.0.0/8\n")
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        read_by_header(
            spark, str(tmp_path), schemas.GEO_BLOCK, ["network", "geoname_id"]
        ).collect()
