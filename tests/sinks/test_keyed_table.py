"""Tests for ``KeyedTable`` upsert and delete semantics, including replayed and interrupted batches."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows
from tillflow import filesystem
from tillflow.sinks.keyed_table import KeyedTable

SCHEMA = "key string, value long"


@pytest.fixture
def table(spark, workspace):
    return KeyedTable(spark, workspace.path("table"), SCHEMA, ["key"], compact_every=3)


def test_upserts_and_deletes_across_compactions(spark, table):
    rng, expected = random.Random(0), {}
    assert table.read().collect() == []
    for batch_id in range(9):
        *upserted_keys, deleted_key = rng.sample([None, "", "a", "b", "c", "d"], 4)
        expected |= dict.fromkeys(upserted_keys, batch_id)
        expected.pop(deleted_key, None)
        table.upsert(
            batch_id,
            spark.createDataFrame([(key, batch_id) for key in upserted_keys], SCHEMA),
            removed=spark.createDataFrame([(deleted_key,)], "key string"),
        )
        assert_same_rows(table.read(), expected.items())
    active_dirs = {
        file.rpartition("/")[0].rpartition("/")[2] for file in table.read().inputFiles()
    }
    superseded_dirs = {path.rpartition("/")[2] for path in table.superseded_folders()}
    assert (len(active_dirs), len(superseded_dirs)) == (
        3,
        8,
    ) and not active_dirs & superseded_dirs


@pytest.mark.parametrize("write", [KeyedTable.upsert, KeyedTable.replace])
def test_batch_replay_is_idempotent(spark, table, write):
    for batch_id, value in (("2020-03-07", 1), ("2020-03-06", 2), ("2020-03-07", 3)):
        write(table, batch_id, spark.createDataFrame([("a", value)], SCHEMA))
    reopened = KeyedTable(spark, table.path, SCHEMA, ["key"])
    assert reopened.applied_batches() == {"2020-03-06", "2020-03-07"}
    assert_same_rows(reopened.read(), [("a", 2)])


def test_failure_before_commit_marker_leaves_table_unchanged(spark, table, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    table.upsert(0, spark.createDataFrame([("a", 1)], SCHEMA))
    snapshot_df = table.read()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "touch", raise_interrupted)
        table.upsert(1, snapshot_df.withColumn("value", col("value") + 1))
    assert_same_rows(table.read(), [("a", 1)])

    table.upsert(1, snapshot_df.withColumn("value", col("value") + 1))
    assert_same_rows(table.read(), [("a", 2)])
    assert_same_rows(snapshot_df, [("a", 1)])


def test_rejects_path_traversal_in_batch_id(table):
    with pytest.raises(ValueError, match="file name"):
        table.replace("../other", table.read())


def test_upsert_lists_only_recent_markers_and_still_skips_old_batches(
    spark, table, monkeypatch
):
    def glob_spy(*args):
        glob_results.append(original_glob(*args))
        return glob_results[-1]

    original_glob, glob_results = filesystem.glob, []
    monkeypatch.setattr(filesystem, "glob", glob_spy)
    for value, batch_id in enumerate([*range(8), 1]):
        table.upsert(
            batch_id,
            spark.range(1).select(lit("a").alias("key"), lit(value).alias("value")),
        )
    assert_same_rows(table.read(), [("a", 7)])
    assert max(map(len, glob_results)) == table.compact_every + 1
