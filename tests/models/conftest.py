"""Fixtures for evaluating models on held-out days."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tests.support import run_sql, get_scale_dir
from tillflow.specs import with_shared_definitions


@pytest.fixture(scope="package", params=["sf0.001", "sf0.01", "awkward"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else get_scale_dir(request.param)


@pytest.fixture(scope="package")
def sales(data_dir):
    """Return purchases with timestamps and finite prices computed in SQL, independently of the library's functions."""
    query = """
        SELECT product_name AS name, product_category AS category, price, client_ip AS client,
               event_time AS time, purchase_date AS day
        FROM sales
    """
    columns, rows = run_sql(data_dir, with_shared_definitions(query))
    return [SimpleNamespace(**dict(zip(columns, row, strict=True))) for row in rows]
