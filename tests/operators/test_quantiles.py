"""Test that bucketed quantile selection returns the same values as a full sort."""

from __future__ import annotations

import random
import sys

import numpy as np
import pytest
from pyspark.sql.functions import ceil, lit

from tests.support import assert_same_rows, collect_rows
from tillflow.operators.quantiles import SORT_LIMIT, Distribution


def make_distribution(spark, groups, value_type="double"):
    rows = [(key, value) for key, values in groups.items() for value in values]
    return Distribution(
        spark.createDataFrame(rows, f"key string, value {value_type}"), ["key"], "value"
    )


@pytest.mark.parametrize("sort_limit", [SORT_LIMIT, 3])
def test_values_at_positions_are_exact(spark, sort_limit, either_join_path):
    rng = random.Random(0)
    groups = {
        "spread": [rng.gauss(0, 1000) for _ in range(301)],
        "one bucket": [1000 + rng.random() * 1e-7 for _ in range(200)] + [1001.0],
        "copies": [5.0] * 50 + [5.001],
        "extreme": [-sys.float_info.max, sys.float_info.max, *[0.0, 5e-324] * 4],
        None: [-2.5],
    }
    positions = {
        "least": lambda _: lit(1),
        "middle": lambda size: ceil(size / 2),
        "most": lambda size: size,
    }
    expected = {
        (
            key,
            len(values),
            min(values),
            sorted(values)[(len(values) - 1) // 2],
            max(values),
        )
        for key, values in groups.items()
    }
    assert (
        set(
            collect_rows(
                make_distribution(spark, groups).values_at(positions, sort_limit)
            )
        )
        == expected
    )


def test_distinguishes_integers_beyond_double_precision(spark):
    groups = {"huge": [2**62 + offset for offset in range(9)]}
    result = make_distribution(spark, groups, "long").values_at(
        {"fourth": lambda _: lit(4)}, sort_limit=2
    )
    assert collect_rows(result) == [("huge", 9, 2**62 + 3)]


def test_quantile_interpolation_matches_numpy(spark):
    rng = random.Random(1)
    groups = {
        str(size): [round(rng.uniform(-5, 50), 1) for _ in range(size)]
        for size in (1, 2, 3, 4, 5, 100)
    }
    probabilities = {
        "bottom": 0.0,
        "quarter": 0.25,
        "median": 0.5,
        "high": 0.9,
        "top": 1.0,
    }
    expected = [
        (key, len(values), *np.quantile(values, list(probabilities.values())).tolist())
        for key, values in groups.items()
    ]
    assert_same_rows(
        make_distribution(spark, groups).quantiles(probabilities), expected
    )
