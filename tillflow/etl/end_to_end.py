"""End-to-end pipeline from raw input to the published country report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow import schemas
from tillflow.etl.geo_releases import load_release
from tillflow.operators.ranking import top_k
from tillflow.plans.reports import (
    TOP_COUNTRIES,
    money_spent_order,
    top_spending_countries,
)
from tillflow.sources.files import parse_purchase_lines, stream_lines
from tillflow.streaming.landing import land_lines, read_landed
from tillflow.workspace import Workspace


def raw_lines_to_top_countries(
    lines: DataFrame,
    blocks_path: str,
    locations_path: str,
    workspace: Workspace,
    k: int = 10,
) -> DataFrame:
    """Land a stream of ``raw_line`` values, load both geo releases and overwrite the country report.

    A rerun in the same workspace lands only new lines and reports on all landed data.
    """
    landing = land_lines(lines, workspace)
    try:
        blocks = load_release(workspace, "geo_blocks", blocks_path, schemas.GEO_BLOCK)
        locations = load_release(
            workspace, "geo_locations", locations_path, schemas.GEO_LOCATION
        )
        purchases = parse_purchase_lines(read_landed(workspace.spark, landing.drain()))
    finally:
        landing.query.stop()
    report = top_spending_countries(purchases, blocks, locations, k)
    return top_k(workspace.replace_table(TOP_COUNTRIES, report), money_spent_order(), k)


def inbox_to_top_countries(
    spark: SparkSession,
    inbox: str,
    blocks_path: str,
    locations_path: str,
    output_dir: str,
) -> DataFrame:
    """Land new text files from an inbox directory and rebuild the country report from all landed lines."""
    workspace = Workspace(spark, output_dir)
    return raw_lines_to_top_countries(
        stream_lines(spark, inbox), blocks_path, locations_path, workspace
    )
