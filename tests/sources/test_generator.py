"""Tests that generated purchases follow the configured distributions and are deterministic."""

from __future__ import annotations

import statistics
import time
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta, timezone
from ipaddress import IPv4Address

import pytest

from tests.support import assert_same_rows, collect_rows, get_scale_dir
from tillflow.sources.generator import (
    DEMO_TRAFFIC,
    PurchaseGenerator,
    TrafficProfile,
    build_generator_from_purchases,
    run_generate_purchases,
)
from tillflow.sources.tables import Tables
from tillflow.streaming.landing import run_generate_purchase_stream

TRAFFIC = TrafficProfile(
    start=datetime(2020, 3, 6, tzinfo=timezone(timedelta(hours=3))), seed=5
)


def make_generator(spark, traffic=TRAFFIC):
    def make_vocab(*values):
        return spark.createDataFrame([(value,) for value in values], "word string")

    return PurchaseGenerator(
        make_vocab("cup", "pen", "pen", "rug", "", None),
        make_vocab("home", "office"),
        traffic,
    )


def test_distributions(spark, in_new_york):
    names, categories, prices, timestamps, addresses = zip(
        *collect_rows(make_generator(spark).table(30_000)), strict=True
    )
    pair_counts = Counter(zip(names, categories, strict=True))
    assert len(pair_counts) == 6 and all(
        count == pytest.approx(5000, rel=0.06) for count in pair_counts.values()
    )

    assert statistics.mean(prices) == pytest.approx(1000, abs=3)
    assert statistics.stdev(prices) == pytest.approx(100, abs=2)
    assert statistics.mean(900 < price < 1100 for price in prices) == pytest.approx(
        0.683, abs=0.01
    )

    offsets = [
        datetime.fromisoformat(timestamp) - TRAFFIC.start for timestamp in timestamps
    ]
    assert all(timestamp.endswith(".000+03:00") for timestamp in timestamps)
    assert {offset.days for offset in offsets} == set(range(7))
    assert statistics.mean(offset.seconds for offset in offsets) == pytest.approx(
        43_200, abs=90
    )
    assert statistics.stdev(offset.seconds for offset in offsets) == pytest.approx(
        3600, abs=70
    )
    assert {int(IPv4Address(address)) >> 24 for address in addresses} == set(range(128))


def test_wide_distributions_are_clamped(spark):
    traffic = replace(TRAFFIC, days=1, price_mean=0, peak_deviation=timedelta(days=2))
    _, _, prices, timestamps, _ = zip(
        *collect_rows(make_generator(spark, traffic).table(500)), strict=True
    )
    assert min(prices) == 0
    assert (min(timestamps), max(timestamps)) == (
        "2020-03-06T00:00:00.000+03:00",
        "2020-03-07T00:00:00.000+03:00",
    )


def test_rows_depend_on_seed_but_not_on_partitioning(spark, either_join_path):
    expected = collect_rows(make_generator(spark).table(200))
    assert_same_rows(
        make_generator(spark).for_ids(spark.range(200).repartition(3), "id"), expected
    )
    assert not set(
        collect_rows(make_generator(spark, replace(TRAFFIC, seed=6)).table(200))
    ) & set(expected)


def test_rate_limited_stream_matches_batch_output(spark):
    generator = make_generator(spark)
    query = (
        generator.stream(per_second=1000, amount=40)
        .writeStream.format("memory")
        .queryName("paced")
        .start()
    )
    try:
        deadline = time.monotonic() + 120
        while (
            spark.table("paced").count() < 40
            and query.isActive
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        assert_same_rows(spark.table("paced"), collect_rows(generator.table(40)))
    finally:
        query.stop()


def test_synthetic_purchases_match_source_row_count_and_vocabulary(spark, awkward_dir):
    source = collect_rows(Tables(spark, awkward_dir).purchases)
    synthetic = collect_rows(run_generate_purchases(spark, awkward_dir))
    assert len(synthetic) == len(source)
    for column in (0, 1):
        assert {row[column] for row in synthetic} == {row[column] for row in source} - {
            None,
            "",
        }


def test_synthetic_stream_lands_one_purchase_per_source_line(spark):
    tables = Tables(spark, get_scale_dir("sf0.001"))
    expected = collect_rows(
        build_generator_from_purchases(tables.purchases, DEMO_TRAFFIC).for_ids(
            tables.purchase_lines, "line_id"
        )
    )
    assert_same_rows(
        run_generate_purchase_stream(spark, tables.data_dir),
        [(datetime.fromisoformat(row[3]).date(), *row) for row in expected],
    )
