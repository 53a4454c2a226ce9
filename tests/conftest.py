"""Shared fixtures for the local SparkSession and the test input directories."""

from __future__ import annotations

import pytest

from tests import awkward_tables
from tests.support import add_parquet_file, get_physical_plan
from tillflow.session import build_session
from tillflow.sources.tables import TABLE_SCHEMAS
from tillflow.workspace import Workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": warehouse_dir,
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def without_broadcasts(configure):
    """Disable automatic broadcast joins so that joins are planned as if their lookup tables were large."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join_path(request):
    """Run the test once with broadcast joins and once without."""
    if request.param == "shuffled":
        request.getfixturevalue("without_broadcasts")


@pytest.fixture
def in_new_york(configure):
    """Set a non-UTC session time zone that has a DST transition within the test data's date range."""
    configure("spark.sql.session.timeZone", "America/New_York")


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of every checkpoint, collect and write, since the final plan omits them."""
    captured_plans = []
    dataframe_cls = type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(df, *args, **kwargs):
            captured_plans.append(get_physical_plan(df))
            return action(df, *args, **kwargs)

        return wrapper

    for name in ("checkpoint", "collect", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls, name, with_plan_capture(getattr(dataframe_cls, name))
        )
    monkeypatch.setattr(
        dataframe_cls, "write", property(with_plan_capture(dataframe_cls.write.fget))
    )
    return captured_plans


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        add_parquet_file(data_dir, name, [])
    return str(data_dir)
