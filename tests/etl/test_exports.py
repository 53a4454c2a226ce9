"""Tests for the output of the export and quarantine jobs."""

from __future__ import annotations

import csv
import io
from itertools import chain

import pyarrow.parquet as pq
import pytest

from tests import awkward_tables
from tests.support import assert_same_rows, make_purchase, collect_rows, table
from tillflow.etl.exports import (
    anonymize_client_addresses,
    cluster_by_category,
    run_purchase_to_csv,
)
from tillflow.etl.quarantine import quarantine_bad_lines, repair_lines


@pytest.mark.parametrize(
    ("length", "network"), [(0, "0.0.0.0"), (12, "162.160.0.0"), (32, "162.167.191.5")]
)
def test_anonymization_is_idempotent_for_any_prefix_length(spark, length, network):
    first_pass_df = anonymize_client_addresses(
        table(spark, "purchases", [make_purchase(ip="162.167.191.005")]), length
    )
    second_pass_df = anonymize_client_addresses(
        first_pass_df.withColumnRenamed("client_network", "client_ip"), length
    )
    assert (
        collect_rows(first_pass_df)
        == collect_rows(second_pass_df)
        == [make_purchase(ip=network)]
    )


def test_csv_export_round_trips(spark, awkward_dir):
    lines = collect_rows(run_purchase_to_csv(spark, awkward_dir))
    records = [next(csv.reader(io.StringIO(line, newline=""))) for (line,) in lines]
    parsed = [
        (name, category, float(price) if price else None, *rest)
        for name, category, price, *rest in records
    ]
    expected = [
        (name or "", category or "", price, timestamp or "", ip or "")
        for name, category, price, timestamp, ip in awkward_tables.purchases()
    ]
    assert_same_rows(parsed, expected)


def test_clustering_sorts_across_files_and_splits_hot_key(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = awkward_tables.purchases() + [make_purchase()] * 1000
    cluster_by_category(table(spark, "purchases", rows).repartition(16)).write.parquet(
        str(tmp_path / "table")
    )

    def read_sort_keys(path):
        file_rows = pq.read_table(
            path, columns=["product_category", "product_name"]
        ).to_pylist()
        return [
            [(value is not None, value or "") for value in row.values()]
            for row in file_rows
        ]

    keys_per_file = sorted(
        map(read_sort_keys, tmp_path.glob("table/part-*")),
        key=lambda keys: (keys[0], keys[-1]),
    )
    all_keys = list(chain.from_iterable(keys_per_file))
    assert len(all_keys) == len(rows) and all_keys == sorted(all_keys)
    assert max(map(len, keys_per_file)) < 600


def test_every_line_is_either_accepted_or_quarantined_after_rerun(spark, workspace):
    lines = awkward_tables.purchase_lines()
    for batch in (lines[:50], lines):
        rejected = collect_rows(
            quarantine_bad_lines(table(spark, "purchase_lines", batch), workspace)
        )
    accepted = collect_rows(spark.table(workspace.table_name("accepted_purchases")))
    assert sorted(row[0] for row in accepted + rejected) == [
        line_id for line_id, _, _ in lines
    ]
    assert {reason for _, _, reason in rejected} == {
        "blank",
        "fields",
        "price",
        "time",
        "address",
    }

    fields_by_line_id = {
        line_id: next(csv.reader([raw_line]), []) for line_id, _, raw_line in lines
    }
    for line_id, *values in accepted:
        name, category, price, timestamp, ip = fields_by_line_id[line_id]
        assert values == [name or None, category or None, float(price), timestamp, ip]


def test_repairs_only_unambiguous_malformed_lines(spark):
    timestamp = "2020-03-06T09:00:00.000Z"
    # These malformed lines are synthetic.
    malformed_lines = [
        f"cup;home;$2.5;{timestamp};10.0.0.1",
        f'cup,home,"2,5",{timestamp}, 10.0.0.1:443,web',
        f'cup,home,"1,250",{timestamp},10.0.0.1',
        f"cup,home,2.5,{timestamp},10.0.0.1,rug,home,9,{timestamp},10.0.0.2",
    ]
    purchase = ("cup", "home", 2.5, timestamp, "10.0.0.1")
    assert_same_rows(
        repair_lines(
            spark.createDataFrame(
                enumerate(malformed_lines), "line_id long, raw_line string"
            )
        ),
        [
            (0, *purchase, ["semicolons", "currency_sign"]),
            (1, *purchase, ["decimal_comma", "extra_fields", "padded_address"]),
        ],
    )
