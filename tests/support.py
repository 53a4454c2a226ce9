"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillflow.sources.tables import TABLE_SCHEMAS


def get_scale_dir(scale_factor: str) -> str:
    """The folder of the generated tables at a scale such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the folder of the generated tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def format_timestamp(time: datetime) -> str:
    """Format a timestamp as producers send it: ISO 8601 with milliseconds and a +03:00 offset."""
    return time.isoformat(timespec="milliseconds") + "+03:00"


def make_purchase(
    name="lamp",
    category="home",
    price=10.0,
    time="2020-03-06T12:00:00.000Z",
    ip="10.0.0.1",
) -> tuple:
    """Build a ``purchases`` row."""
    return (
        name,
        category,
        price,
        format_timestamp(time) if isinstance(time, datetime) else time,
        ip,
    )


def block(
    network,
    geoname_id,
    registered=None,
    proxy=False,
    satellite=False,
    latitude=None,
    longitude=None,
) -> tuple:
    """Build a ``geo_blocks`` row."""
    return (
        network,
        geoname_id,
        registered,
        None,
        proxy,
        satellite,
        None,
        latitude,
        longitude,
        None,
    )


def make_location(
    geoname_id, country, city=None, continent="Mainland", zone=None
) -> tuple:
    """Build a ``geo_locations`` row."""
    return (
        geoname_id,
        "en",
        "MA",
        continent,
        None,
        country,
        None,
        None,
        city,
        None,
        zone,
        False,
    )


def make_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from ``rows`` with the schema of the input table ``name``."""
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``rows`` with the schema of the input table ``name``."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def add_parquet_file(data_dir: Path, name: str, rows: Iterable[tuple]) -> None:
    """Add one Parquet file to the input table ``name`` under ``data_dir``."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file, which Spark ignores, then rename it so a running stream never reads a partial file.
    final_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    temp_path = table_dir / "_incoming"
    pq.write_table(make_arrow_table(name, rows), temp_path)
    temp_path.rename(final_path)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def run_sql(data_dir: str | Path, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the input tables under ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        relation = connection.sql(query)
        return list(relation.columns), relation.fetchall()


def assert_same_rows(
    actual: DataFrame | Sequence[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that both inputs have the same rows, including duplicates, ignoring order and floating-point error."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual: DataFrame, data_dir: str | Path, query: str) -> None:
    """Assert that ``actual`` has the same columns and rows as the DuckDB query result."""
    columns, rows = run_sql(data_dir, query)
    assert (
        actual.columns == columns
    ), f"got columns {actual.columns}, expected {columns}"
    assert_same_rows(actual, rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> tuple:
    exact_key = tuple(
        "" if isinstance(value, float) and not math.isnan(value) else repr(value)
        for value in row
    )
    return exact_key, tuple(
        value for value in row if isinstance(value, float) and not math.isnan(value)
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
