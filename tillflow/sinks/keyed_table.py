"""Exactly-once batch upserts into plain Parquet directories.

Each batch writes a new directory containing either its changes or a full snapshot, followed by an empty
commit marker. Directories without a marker are ignored, so a batch is atomic even if the job is interrupted,
and the markers record which batches have been applied. Markers are grouped into numbered commit log pages,
one per snapshot, so a batch lists only the most recent markers regardless of the table's age.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tillflow import filesystem
from tillflow.operators.joins import null_safe_join
from tillflow.schemas import create_empty_df

BatchId = int | str

_SNAPSHOT, _CHANGES = "snapshot", "changes"
_VERSION, _REMOVED = "_version", "_removed"


class _Commit(NamedTuple):
    page: int
    version: int
    kind: str
    attempt: str
    batch: str

    @property
    def name(self) -> str:
        return f"{self.version:010d}.{self.kind}.{self.attempt}.{self.batch}"


class KeyedTable:
    """A merge-on-read table at ``path`` with one row per value of ``keys``, including null.

    Supports only one writer at a time. The cost of an upsert is proportional to its changes. After
    ``compact_every`` upserts, the changes are compacted into a new snapshot, which bounds the cost of a read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_every: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self.keys = list(keys)
        self.compact_every = compact_every

    def is_new(self) -> bool:
        """Return True if no batch has been applied yet."""
        return not self._current_commits()

    def applied_batches(self) -> set[str]:
        """Return the IDs of all applied batches as strings. This lists the entire commit log."""
        return {commit.batch for commit in self._commits("*")}

    def has_applied(self, batch_id: BatchId) -> bool:
        """Return True if the batch has been applied."""
        is_recent = any(
            commit.batch == str(batch_id) for commit in self._current_commits()
        )
        return is_recent or filesystem.exists(self.spark, self._receipt(batch_id))

    def read(self) -> DataFrame:
        """Read the current version of the table. Later batches don't affect the returned DataFrame."""
        commits = self._current_commits()
        if not commits:
            return create_empty_df(self.spark, self.schema)
        snapshot_path, *change_paths = [self._folder(commit) for commit in commits]
        snapshot = self.spark.read.schema(self.schema).parquet(snapshot_path)
        if not change_paths:
            return snapshot

        metadata_fields = [
            StructField(_REMOVED, BooleanType()),
            StructField(_VERSION, LongType()),
        ]
        changes = self.spark.read.schema(
            StructType([*self.schema, *metadata_fields])
        ).parquet(*change_paths)
        is_latest = col(_VERSION) == F.max(_VERSION).over(
            Window.partitionBy(*self.keys)
        )
        upserted = changes.withColumn("_keep", is_latest & ~col(_REMOVED)).filter(
            "_keep"
        )
        unchanged = null_safe_join(
            snapshot, changes.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged.unionByName(upserted.select(*self.schema.names))

    def replace(self, batch_id: BatchId, df: DataFrame) -> None:
        """Overwrite the table with ``df``, unless the batch has already been applied."""
        if not self.has_applied(batch_id):
            self._commit(_SNAPSHOT, batch_id, df.to(self.schema))

    def upsert(
        self, batch_id: BatchId, df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete the keys in ``removed``, unless the batch has already been applied.

        Each key must appear at most once across ``df`` and ``removed``.
        """
        if self.has_applied(batch_id):
            return
        num_commits = len(self._current_commits())
        if not num_commits:
            self._commit(_SNAPSHOT, batch_id, df.to(self.schema))
            return
        changes = df.to(self.schema).withColumn(_REMOVED, lit(False))
        if removed is not None:
            tombstones = removed.select(*self.keys, lit(True).alias(_REMOVED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit(_CHANGES, batch_id, changes)
        if num_commits >= self.compact_every:
            self._commit(_SNAPSHOT, batch_id, self.read())

    def superseded_folders(self) -> list[str]:
        """List directories that new reads no longer need. The table never deletes them; a retention policy may."""
        current_commits = self._current_commits()
        return [
            self._folder(commit)
            for commit in self._commits("*")
            if commit < current_commits[0]
        ]

    def _commit(self, kind: str, batch_id: BatchId, df: DataFrame) -> None:
        if not re.fullmatch(r"[\w.-]+", str(batch_id)):
            raise ValueError(
                f"a batch id must be usable in a file name, got {batch_id!r}"
            )
        commits = self._current_commits()
        page, version = (commits[-1].page, commits[-1].version) if commits else (-1, -1)
        new_commit = _Commit(
            page + (kind == _SNAPSHOT),
            version + 1,
            kind,
            uuid.uuid4().hex[:8],
            str(batch_id),
        )
        if kind == _CHANGES:
            df = df.withColumn(_VERSION, lit(new_commit.version).cast("long"))
        else:
            # The current page won't be listed after this snapshot, so write markers for lookup by batch ID.
            for marker_path in {self._receipt(commit.batch) for commit in commits}:
                if not filesystem.exists(self.spark, marker_path):
                    filesystem.touch(self.spark, marker_path)
        df.write.parquet(self._folder(new_commit))
        filesystem.touch(
            self.spark, f"{self.path}/_commits/{new_commit.page}/{new_commit.name}"
        )

    def _commits(self, page: int | str) -> list[_Commit]:
        markers = [
            path.split("/")[-2:]
            for path in filesystem.glob(
                self.spark, f"{self.path}/_commits/{page}/[0-9]*"
            )
        ]
        parsed_markers = [
            (page_number, *name.split(".", 3)) for page_number, name in markers
        ]
        return sorted(
            _Commit(int(page_number), int(version), *rest)
            for page_number, version, *rest in parsed_markers
        )

    def _current_commits(self) -> list[_Commit]:
        """Return the commits from the latest snapshot onward. An interrupted job may leave the last page empty."""
        pages = range(
            filesystem.count_numbered_entries(self.spark, f"{self.path}/_commits")
        )
        if not pages and filesystem.glob(self.spark, f"{self.path}/_commits/*"):
            raise ValueError(
                f"{self.path} has markers outside any page; rebuild it in a new folder"
            )
        return next(filter(None, map(self._commits, reversed(pages))), [])

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/{commit.name}"

    def _receipt(self, batch_id: BatchId) -> str:
        return f"{self.path}/_applied/{batch_id}"
