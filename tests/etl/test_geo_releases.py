"""Tests for loading and merging geo dataset releases, including reruns."""

from __future__ import annotations

import pytest

from tests.support import (
    add_parquet_file,
    assert_same_rows,
    block,
    make_location,
    table,
)
from tillflow.etl.geo_releases import (
    BlockLocations,
    LocationHistory,
    load_geo_blocks,
    load_geo_locations,
    run_geo_location_history,
    run_upsert_geo_blocks,
)


def test_loading_blocks_overwrites_table(spark, tmp_path, workspace):
    release_path = tmp_path / "blocks.csv"
    for line in ("9.0.0.0/8,9", "1.0.0.0/8,1,n/a,,1,FALSE,00501,-0.5,12 N,20,extra"):
        release_path.write_text(f"network,geoname_id\n{line}\n")
        blocks_df = load_geo_blocks(spark, str(release_path), workspace.root)
    assert_same_rows(
        blocks_df,
        [("1.0.0.0/8", 1, None, None, True, False, "00501", -0.5, None, 20.0)],
    )


def test_loading_locations_preserves_string_values(spark, tmp_path):
    release_path = tmp_path / "locations.csv"
    release_path.write_text(
        'geoname_id,locale_code\n1,en,NA,North,NA,"Arden, ""Old"" ",01,,Ash,007,,0\n'
    )
    expected = (
        1,
        "en",
        "NA",
        "North",
        "NA",
        'Arden, "Old" ',
        "01",
        None,
        "Ash",
        "007",
        None,
        False,
    )
    assert_same_rows(load_geo_locations(spark, str(release_path)), [expected])


def test_block_merge_is_idempotent_and_returns_change_log(spark, workspace):
    def create_blocks_df(rows):
        return spark.createDataFrame(rows, "network string, geoname_id bigint")

    block_locations = BlockLocations(workspace)
    release_rows = [("same", None), ("moved", None), ("new", 4)]
    block_locations.merge(
        1, create_blocks_df([("same", None), ("moved", 2), ("gone", None)])
    )
    expected_changes = [
        ("same", None, None, "unchanged"),
        ("moved", 2, None, "updated"),
        ("gone", None, None, "deleted"),
        ("new", None, 4, "inserted"),
    ]
    for _ in range(2):
        assert_same_rows(
            block_locations.merge(2, create_blocks_df(release_rows)), expected_changes
        )
    assert_same_rows(
        block_locations.merge(3, create_blocks_df(release_rows)).select("change"),
        [("unchanged",)] * 3,
    )
    assert_same_rows(block_locations.table.read(), release_rows)


def test_location_history_tracks_names_across_releases(spark, workspace):
    history = LocationHistory(workspace)
    second_release = {1: "New Arden", 3: None}
    releases = {
        1: {1: "Arden", 2: "Brill", 3: ""},
        2: second_release,
        3: second_release,
        5: {**second_release, 2: "Brill"},
    }
    for release in (1, 2, 2, 3, 5):
        history.merge(
            release,
            table(
                spark,
                "geo_locations",
                [make_location(*item) for item in releases[release].items()],
            ),
        )

    assert_same_rows(
        history.table.read().drop("city_name"),
        [
            (1, 1, 1, "Arden"),
            (1, 2, None, "New Arden"),
            (2, 1, 1, "Brill"),
            (2, 5, None, "Brill"),
            (3, 1, None, None),
        ],
    )
    for release, names in releases.items():
        assert_same_rows(
            history.as_of(release),
            [(geoname_id, name or None, None) for geoname_id, name in names.items()],
        )
    with pytest.raises(ValueError, match="older"):
        history.merge(4, table(spark, "geo_locations", []))
    with pytest.raises(ValueError, match="other content"):
        history.merge(5, table(spark, "geo_locations", []))


def test_merges_new_releases_and_skips_replays(spark, tmp_path, workspace):
    changes = []
    for run_index, geoname_id in enumerate((2, 3, 3, 2)):
        data_dir = tmp_path / str(run_index)
        add_parquet_file(data_dir, "geo_blocks", [block("1.0.0.0/8", 1)])
        add_parquet_file(data_dir, "geo_block_lines", [(1, f"1.0.0.0/8,{geoname_id}")])
        add_parquet_file(data_dir, "geo_locations", [make_location(1, "Land 1")])
        add_parquet_file(
            data_dir, "geo_location_lines", [(1, f"1,en,,,,Land {geoname_id}")]
        )
        changes += [
            row[1:3]
            for row in run_upsert_geo_blocks(
                spark, str(data_dir), workspace.root
            ).collect()
        ]
        history_df = run_geo_location_history(spark, str(data_dir), workspace.root)
    assert changes == [(1, 2), (2, 3), (2, 3), (3, 2)]
    assert_same_rows(BlockLocations(workspace).table.read(), [("1.0.0.0/8", 2)])
    versions_df = history_df.select("from_release", "to_release", "country_name")
    assert_same_rows(
        versions_df,
        [(1, 1, "Land 1"), (2, 2, "Land 2"), (3, 3, "Land 3"), (4, None, "Land 2")],
    )
