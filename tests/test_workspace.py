"""Tests for workspace output directories, checkpoint directories and catalog tables."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support import assert_same_rows
from tillflow.workspace import (
    DATABASE_SETTING,
    SHARED_DIR_SETTING,
    Workspace,
    get_shared_dir,
)


def make_mock_session(master, settings):
    return Mock(
        conf=settings, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_shared_dir_uses_configured_path():
    assert (
        get_shared_dir(
            make_mock_session("yarn", {SHARED_DIR_SETTING: "hdfs:///scratch"})
        )
        == "hdfs:///scratch"
    )


def test_shared_dir_setting_is_required_on_cluster():
    with pytest.raises(ValueError, match=SHARED_DIR_SETTING):
        get_shared_dir(make_mock_session("yarn", {}))


def test_shared_dir_defaults_to_temp_dir_in_local_mode():
    session = make_mock_session("local[2]", {})
    shared_dir = get_shared_dir(session)
    assert Path(shared_dir).is_dir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_default_workspaces_are_isolated(spark):
    first, second = Workspace(spark), Workspace(spark)
    assert first.root != second.root and first.database != second.database


def test_replace_table_overwrites_data_and_schema(spark, workspace):
    workspace.replace_table("numbers", spark.range(5), "orc")
    reopened = Workspace(spark, workspace.root)
    stored = reopened.replace_table("numbers", spark.range(2).toDF("number"), "orc")
    assert all(file.endswith(".orc") for file in stored.inputFiles())
    assert_same_rows(
        spark.sql(f"SELECT number FROM {workspace.database}.numbers"), [(0,), (1,)]
    )


def test_failed_replace_leaves_table_readable_by_next_replace(spark, workspace):
    stored = workspace.replace_table("numbers", spark.range(2))
    with pytest.raises(Exception, match="broken input"):
        workspace.replace_table(
            "numbers",
            spark.range(1).selectExpr("bigint(raise_error('broken input')) AS id"),
        )
    assert_same_rows(spark.table(workspace.table_name("numbers")), [(0,), (1,)])
    assert_same_rows(
        workspace.replace_table("numbers", stored.filter("id = 1")), [(1,)]
    )


def test_shared_database_uses_latest_location_and_keeps_files_on_drop(
    spark, tmp_path, configure
):
    configure(DATABASE_SETTING, "shared_by_two")
    table_dirs = [tmp_path / "one" / "numbers", tmp_path / "two" / "numbers"]
    for row_count, table_dir in enumerate(table_dirs, start=1):
        spark.range(row_count).write.parquet(str(table_dir))
        schema = spark.read.parquet(str(table_dir)).schema
        Workspace(spark, str(table_dir.parent)).declare_table(
            "numbers", str(table_dir), schema
        )
        assert spark.table("shared_by_two.numbers").count() == row_count
    spark.sql("DROP DATABASE shared_by_two CASCADE")
    assert all(list(table_dir.glob("part-*")) for table_dir in table_dirs)
