"""Tests for running jobs from the command line."""

from __future__ import annotations

import pytest

from tests.support import assert_matches_sql
from tillflow.cli import main
from tillflow.specs import load_spec_sql


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        main(["top_categories"])
    assert "--data-dir" in capsys.readouterr().err


def test_save_option_writes_result_as_parquet(spark, awkward_dir, tmp_path):
    main(
        [
            "count_by_category",
            "--data-dir",
            awkward_dir,
            "--save",
            str(tmp_path / "counts"),
        ]
    )
    saved = spark.read.parquet(str(tmp_path / "counts"))
    assert_matches_sql(
        saved, awkward_dir, load_spec_sql("tillflow.plans", "count_by_category")
    )


def test_generates_lands_and_compacts_purchases(spark, tmp_path, capsys):
    (tmp_path / "words").write_text("cup\npen\n")
    for command in (
        "export_synthetic_purchases --products-path {0}/words --categories-path {0}/words "
        "--folder {0}/inbox --start 2021-05-01 --amount 700",
        "land_inbox --inbox {0}/inbox --output-dir {0}",
        "compact_days --landed-root {0}/landed --table-path {0}/table",
    ):
        main([arg.format(tmp_path) for arg in command.split()])
    assert "2021-05-07" in capsys.readouterr().out
    assert (
        spark.read.parquet(str(tmp_path / "table")).filter("product_price > 0").count()
        == 700
    )
