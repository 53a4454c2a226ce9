"""Load and merge releases of the IP block and location datasets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, max_by, struct, when
from pyspark.sql.types import StructType

from tillflow import schemas
from tillflow.functions.aggregates import fingerprint
from tillflow.functions.text import empty_to_null, is_blank, is_non_empty
from tillflow.operators.evaluation import materialize_with_metrics
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.sources.files import parse_geo_lines, read_geo_files
from tillflow.sources.tables import Tables
from tillflow.workspace import Workspace

_LOCATION_NAME_COLUMNS = ("country_name", "city_name")


def load_release(
    workspace: Workspace,
    table: str,
    path: str,
    schema: StructType,
    multiline: bool = False,
) -> DataFrame:
    """Overwrite a typed table with all records from a release's CSV files, and return it as a DataFrame."""
    return workspace.replace_table(
        table, read_geo_files(workspace.spark, path, schema, multiline)
    )


def load_geo_blocks(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the typed IP block table from a release's CSV files."""
    return load_release(
        Workspace(spark, output_dir), "geo_blocks", path, schemas.GEO_BLOCK
    )


def load_geo_locations(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the typed location table from a release's CSV files."""
    return load_release(
        Workspace(spark, output_dir), "geo_locations", path, schemas.GEO_LOCATION
    )


def get_block_locations(blocks: DataFrame) -> DataFrame:
    """Return the minimum ``geoname_id`` for each non-empty ``network``, excluding CSV header rows."""
    valid_blocks = blocks.filter(
        is_non_empty("network") & (col("network") != "network")
    )
    return valid_blocks.groupBy("network").agg(F.min("geoname_id").alias("geoname_id"))


def get_latest_block_locations(lines: DataFrame) -> DataFrame:
    """Parse raw block lines and return the latest ``geoname_id`` for each ``network``, by ``line_id``."""
    valid_blocks = parse_geo_lines(lines, schemas.GEO_BLOCK).filter(
        ~is_blank("network")
    )
    return valid_blocks.groupBy("network").agg(
        max_by("geoname_id", "line_id").alias("geoname_id")
    )


def get_latest_location_names(lines: DataFrame) -> DataFrame:
    """Parse raw location lines and return the latest names for each ``geoname_id``, by ``line_id``."""
    valid_locations = parse_geo_lines(lines, schemas.GEO_LOCATION).filter(
        col("geoname_id").isNotNull()
    )
    latest = valid_locations.groupBy("geoname_id").agg(
        max_by(struct(*_LOCATION_NAME_COLUMNS), "line_id").alias("names")
    )
    return latest.select("geoname_id", "names.*")


@dataclass(frozen=True)
class _Release:
    """The ``rows`` of a release, its ``number``, and a fingerprint of its ``content``."""

    rows: DataFrame
    number: int
    content: str

    @property
    def batch(self) -> str:
        return f"{self.number}.{self.content}"

    @classmethod
    def identify(
        cls, table: KeyedTable, df: DataFrame, number: int | None, may_be_past: bool
    ) -> _Release:
        """Fingerprint ``df``, then resolve and validate its release number.

        If ``number`` is None, content matching the latest release (or any applied release, if ``may_be_past``)
        is treated as a replay and reuses that number. Other content gets the next number.
        """
        df, metrics = materialize_with_metrics(
            df, content=fingerprint(*df.columns).cast("string")
        )
        content_hash = metrics["content"]
        applied = {
            int(n): stored_hash
            for n, stored_hash in (
                batch_id.split(".") for batch_id in table.applied_batches()
            )
        }
        latest = max(applied, default=0)
        if number is None:
            matches = [
                n
                for n, stored_hash in applied.items()
                if stored_hash == content_hash and (may_be_past or n == latest)
            ]
            number = max(matches, default=latest + 1)
        if applied.get(number, content_hash) != content_hash:
            raise ValueError(f"release {number} is stored already, with other content")
        if number not in applied and number < latest:
            raise ValueError(
                f"release {number} is older than the stored release {latest}"
            )
        return cls(df, number, content_hash)


class BlockLocations:
    """Table mapping each network to its location, with a change log per release."""

    _CHANGES = (
        "network string, old_geoname_id bigint, new_geoname_id bigint, change string"
    )

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        path = workspace.path("block_places")
        self.table = KeyedTable(
            workspace.spark, path, "network string, geoname_id bigint", ["network"]
        )

    def merge(
        self, release_number: int | None, snapshot: DataFrame, may_be_past: bool = False
    ) -> DataFrame:
        """Sync the table to ``snapshot``, writing only changed rows, and return the release's change log.

        Networks are compared as strings and logged as inserted, updated, deleted or unchanged. The log is
        written first and the table is then updated atomically, so an interrupted merge is safe to retry.

        Reusing a ``release_number`` with different content raises ``ValueError``. Without a number, content
        matching the latest release (or any applied release, if ``may_be_past``) is treated as a replay;
        other content becomes the next release.
        """
        release = _Release.identify(self.table, snapshot, release_number, may_be_past)
        log_name = f"block_changes/release-{release.number}"
        if not self.table.has_applied(release.batch):
            self._changes(release.rows).write.parquet(
                self._workspace.next_version(log_name)
            )
        change_log = self._workspace.spark.read.schema(self._CHANGES).parquet(
            self._workspace.last_version(log_name)
        )
        change_type = col("change")
        upserts = change_log.filter(
            change_type.isin("inserted", "updated")
        ).withColumnRenamed("new_geoname_id", "geoname_id")
        self.table.upsert(
            release.batch, upserts, removed=change_log.filter(change_type == "deleted")
        )
        return change_log

    def _changes(self, snapshot: DataFrame) -> DataFrame:
        old, new = (
            df.select(
                "network",
                col("geoname_id").alias(f"{side}_geoname_id"),
                lit(True).alias(side),
            )
            for side, df in (("old", self.table.read()), ("new", snapshot))
        )
        change_type = (
            when(col("old").isNull(), "inserted")
            .when(col("new").isNull(), "deleted")
            .when(col("old_geoname_id").eqNullSafe(col("new_geoname_id")), "unchanged")
            .otherwise("updated")
        )
        joined = old.join(new, "network", "full")
        return joined.select(
            "network", "old_geoname_id", "new_geoname_id", change_type.alias("change")
        )


class LocationHistory:
    """Type 2 slowly changing dimension (SCD) of location names, for point-in-time reporting.

    A version is valid from ``from_release`` through ``to_release``, which is null for the current version.
    """

    _VERSIONS = "geoname_id bigint, from_release int, to_release int, country_name string, city_name string"

    def __init__(self, workspace: Workspace):
        path = workspace.path("location_history")
        self.table = KeyedTable(
            workspace.spark, path, self._VERSIONS, ["geoname_id", "from_release"]
        )

    def merge(
        self, release_number: int | None, snapshot: DataFrame, may_be_past: bool = False
    ) -> None:
        """Close the versions of changed or deleted locations and open versions for changed or new ones.

        ``snapshot`` must have one row per ``geoname_id``. Empty names are treated as null. Each release is
        applied only once and is identified as in ``BlockLocations.merge``.
        """
        normalized = snapshot.select(
            "geoname_id",
            *[empty_to_null(name).alias(name) for name in _LOCATION_NAME_COLUMNS],
        )
        release = _Release.identify(self.table, normalized, release_number, may_be_past)
        current = self.table.read().filter(col("to_release").isNull())
        names = struct(*_LOCATION_NAME_COLUMNS)
        old = current.select("geoname_id", "from_release", names.alias("old"))
        changed = old.join(
            release.rows.select("geoname_id", names.alias("new")), "geoname_id", "full"
        ).filter(~col("old").eqNullSafe(col("new")))
        closed_version = struct(
            "from_release",
            lit(release.number - 1).alias("to_release"),
            col("old").alias("names"),
        )
        new_version = struct(
            lit(release.number).alias("from_release"),
            lit(None).alias("to_release"),
            col("new").alias("names"),
        )
        versions = changed.select(
            "geoname_id", inline(array(closed_version, new_version))
        ).filter(col("names").isNotNull())
        self.table.upsert(
            release.batch,
            versions.select("geoname_id", "from_release", "to_release", "names.*"),
        )

    def as_of(self, release_number: int) -> DataFrame:
        """Return the locations and their names as of the given release."""
        not_expired = col("to_release").isNull() | (col("to_release") >= release_number)
        versions = self.table.read().filter(
            (col("from_release") <= release_number) & not_expired
        )
        return versions.select("geoname_id", *_LOCATION_NAME_COLUMNS)


def run_upsert_geo_blocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the next IP block release into the stored table and return the per-network change log."""
    tables = Tables(spark, data_dir)
    block_locations = BlockLocations(Workspace(spark, output_dir))
    block_locations.merge(None, get_block_locations(tables.blocks), may_be_past=True)
    # The first update after the initial load gets its own release number, even if nothing changed.
    release_number = 2 if len(block_locations.table.applied_batches()) == 1 else None
    return block_locations.merge(
        release_number, get_latest_block_locations(tables.block_lines)
    )


def run_geo_location_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the current and next location releases into the SCD Type 2 location table."""
    tables = Tables(spark, data_dir)
    history = LocationHistory(Workspace(spark, output_dir))
    history.merge(None, tables.locations, may_be_past=True)
    history.merge(None, get_latest_location_names(tables.location_lines))
    return history.table.read()
