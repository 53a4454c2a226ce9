"""Tests that event time parsing is independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import lit, timestamp_seconds

from tests.support import collect_rows
from tillflow.functions import times

pytestmark = pytest.mark.usefixtures("in_new_york")


def evaluate_expression(spark, texts, expression):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(collect_rows(df.select("text", expression.alias("result"))))


def test_event_time_uses_first_match_and_ignores_offset(spark):
    expected = {
        "lamp,2020-03-06T01:00:00.123+03:00,x": datetime(2020, 3, 6, 1, 0, 0, 123_000),
        "2020-03-06T01:00:00.123999Z": datetime(2020, 3, 6, 1, 0, 0, 123_000),
        "2020-03-08T02:30:00.000": datetime(2020, 3, 8, 2, 30),
        "2020-02-29T00:00:00.000 2021-01-01T00:00:00.000": datetime(2020, 2, 29),
        "2021-02-29T00:00:00.000 2021-01-01T00:00:00.000": None,
        "2020-03-06T24:00:00.000": None,
        "2020-03-06T23:59:60.000": None,
        "2020-03-06T01:00:00Z": None,
        "2020-03-06 01:00:00.000": None,
        None: None,
    }
    assert evaluate_expression(spark, expected, times.event_time("text")) == expected


def test_instant_requires_valid_offset_immediately_after_timestamp(spark):
    offsets = {
        "Z": 0,
        "+00:00": 0,
        "+05:45": 345,
        "-00:30": -30,
        "-09:30": -570,
        "+18:00": 1080,
    }
    expected = {
        f"2020-03-08T02:30:00.000{suffix}": None
        for suffix in ("", "+18:01", "+03:60", "+0300", "1Z", " Z")
    }
    for suffix, minutes in offsets.items():
        zone = timezone(timedelta(minutes=minutes))
        expected[f"2020-03-08T02:30:00.000{suffix}"] = datetime(
            2020, 3, 8, 2, 30, tzinfo=zone
        )
    assert (
        evaluate_expression(spark, expected, times.parse_zoned_time("text")) == expected
    )
    expected["2020-03-08T02:30:00.000,2020-03-08T02:30:00.000Z"] = None
    assert evaluate_expression(spark, expected, times.event_instant("text")) == expected


def test_time_bucket_rounds_down_before_and_after_epoch(spark):
    expected = {
        "1969-12-31T23:29:59.999": -2,
        "1969-12-31T23:30:00.000": -1,
        "1970-01-01T00:29:59.999": 0,
    }
    assert (
        evaluate_expression(
            spark,
            expected,
            times.time_bucket(times.event_time("text"), timedelta(minutes=30)),
        )
        == expected
    )


def test_epoch_millis_and_day_path_in_dst_gap(spark):
    text = "2020-03-08T02:30:00.001"
    event_time = times.event_time("text")
    assert evaluate_expression(spark, [text], times.epoch_millis(event_time)) == {
        text: 1583634600001
    }
    assert evaluate_expression(spark, [text], times.day_path(event_time)) == {
        text: "2020/03/08"
    }


def test_local_hour_handles_all_supported_time_zones(spark):
    zones = times.get_supported_time_zones(spark)
    local_hour = times.local_hour(timestamp_seconds(lit(0)), "text")
    assert {"UTC", "Asia/Kathmandu", "EST"} <= set(zones)
    assert None not in evaluate_expression(spark, zones, local_hour).values()
