"""Tests for the JDBC sink, using a database embedded in the driver process."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows
from tillflow.sinks import database as settings
from tillflow.sinks.database import Database


def test_replace_append_and_recreate(spark):
    database = Database.embedded(spark)
    rows = [(None, 2**40, 2**31 + 0.25), ('"a", b ' * 1000, 0, None)]
    df = spark.createDataFrame(rows, "name string, amount long, money double")
    for _ in range(2):
        database.replace("totals", df)
    assert_same_rows(database.read(spark, "totals"), rows)

    database.append("totals", df)
    assert_same_rows(database.read(spark, "totals"), rows * 2)

    database.recreate_empty(spark, "totals", df.schema)
    assert database.read(spark, "totals").dtypes == df.dtypes
    assert database.read(spark, "totals").isEmpty()


def test_connection_uses_session_config_and_repr_hides_password(spark, configure):
    # The URL and credentials are dummy test values.
    configure(settings.URL_SETTING, "jdbc:mysql://db.invalid/shop")
    configure(settings.USER_SETTING, "reporter")
    configure(settings.PASSWORD_SETTING, "not-a-password")
    database = Database.from_session(spark)
    assert database == Database(
        "jdbc:mysql://db.invalid/shop",
        {"user": "reporter", "password": "not-a-password"},
    )
    assert "not-a-password" not in repr(database)


def test_embedded_database_is_rejected_on_cluster():
    with pytest.raises(ValueError, match=settings.URL_SETTING):
        Database.embedded(SimpleNamespace(sparkContext=SimpleNamespace(master="yarn")))
