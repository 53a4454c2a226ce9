"""Executable specifications: one reference SQL query for each job with an exact expected result.

A job's query is stored in the ``sql`` directory of its package. It is written for DuckDB over views named after
the input tables, and for clarity rather than speed, so it shares no logic with the Spark job that it validates.
"""

from __future__ import annotations

from importlib.resources import files


def list_spec_names(package: str) -> list[str]:
    """List the names of the jobs in ``package`` that have a specification."""
    sql_dir = files(package) / "sql"
    return (
        sorted(file.name.removesuffix(".sql") for file in sql_dir.iterdir())
        if sql_dir.is_dir()
        else []
    )


def load_spec_sql(package: str, job_name: str) -> str:
    """Load a job's specification as a self-contained query."""
    return with_shared_definitions(
        (files(package) / "sql" / f"{job_name}.sql").read_text(encoding="utf-8")
    )


def with_shared_definitions(query: str) -> str:
    """Prepend the shared SQL definitions for IP addresses, networks, timestamps and CSV fields to ``query``."""
    definitions = (files("tillflow") / "spec_definitions.sql").read_text(
        encoding="utf-8"
    )
    return f"{definitions}SELECT * FROM (\n{query})"
