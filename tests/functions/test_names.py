"""Tests for product name normalization and product family extraction."""

from __future__ import annotations

from tests.support import collect_rows
from tillflow.functions.names import normalize_name, product_family


def test_normalizes_names_and_groups_variants_preserving_accents(spark):
    cafe = "caf\N{LATIN SMALL LETTER E WITH ACUTE}"
    expected = [
        ("CAFE\N{COMBINING ACUTE ACCENT}", cafe, cafe),
        (" Desk\N{NO-BREAK SPACE} \tLamp\r\n", "desk lamp", "desk lamp"),
        ("desk lamp X200 40w", "desk lamp x200 40w", "desk lamp"),
        ("3d lamp", "3d lamp", "3d lamp"),
        ("x200", "x200", "x200"),
        (" ", "", ""),
        (None, None, None),
    ]
    names_df = spark.createDataFrame(
        [(name,) for name, _, _ in expected], "name string"
    )
    assert (
        collect_rows(
            names_df.select("name", normalize_name("name"), product_family("name"))
        )
        == expected
    )
