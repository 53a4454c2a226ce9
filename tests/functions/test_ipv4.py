"""Tests comparing the IPv4 Column and SQL functions with Python's ``ipaddress`` module."""

from __future__ import annotations

import random
from ipaddress import IPv4Address, IPv4Network

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import coalesce, expr

from tests.support import collect_rows
from tillflow.functions import ipv4
from tillflow.functions.sql import register_address_functions

# Synthetic test data.
MALFORMED_ADDRESSES = [
    *(
        "",
        "1.2.3",
        "1.2.3.4.5",
        "1..3.4",
        "a.b.c.d",
        "256.18.1.0",
        "1.2.3.260",
        "1.2.3.0004",
        "-1.2.3.4",
    ),
    *(
        " 1.2.3.4",
        "1.2.3.4 ",
        "1.2.3.4\n",
        "1.2.3.4:80",
        "1.2.3.\N{ARABIC-INDIC DIGIT FOUR}",
        "::1",
    ),
]
MALFORMED_NETWORKS = [
    "256.18.1.0/0",
    *(f"1.2.3.4/{length}" for length in ("", "33", "008", "-1", "8/8", "8\n")),
]


@pytest.fixture(scope="module")
def cases():
    """Pair every prefix length with integer addresses near octet and sign boundaries, plus random ones."""
    boundary_values = [
        0,
        1,
        255,
        256,
        65535,
        65537,
        2**31 - 1,
        2**31,
        2**32 - 2**24,
        2**32 - 1,
    ]
    addresses = boundary_values + random.Random(0).sample(range(2**32), 30)
    return [
        (address, prefix_length) for address in addresses for prefix_length in range(33)
    ]


def create_text_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def to_signed_int32(value):
    return int.from_bytes(int(value).to_bytes(4), signed=True)


def test_column_functions_match_standard_library(spark, cases):
    networks_df = create_text_df(
        spark,
        [f"{IPv4Address(address)}/{prefix_length}" for address, prefix_length in cases],
    )
    parsed_df = networks_df.select(ipv4.parse_cidr("text").alias("cidr")).select(
        "cidr.*"
    )
    network_address = ipv4.mask_ip("address", "network_size")
    result_df = parsed_df.select(
        "*",
        ipv4.ip_to_number(ipv4.number_to_ip("address")).alias("again"),
        ipv4.format_cidr(network_address, "network_size").alias("network"),
        ipv4.last_address("address", "network_size").alias("last"),
        ipv4.block_size("network_size").alias("size"),
    )
    expected = [
        (
            address,
            prefix_length,
            address,
            str(network),
            int(network.broadcast_address),
            network.num_addresses,
        )
        for address, prefix_length in cases
        for network in [IPv4Network((address, prefix_length), strict=False)]
    ]
    assert collect_rows(result_df) == expected


def test_sql_functions_return_signed_integers(spark, cases):
    register_address_functions(spark)
    register_address_functions(spark)
    result_df = create_text_df(
        spark,
        [f"{IPv4Address(address)}/{prefix_length}" for address, prefix_length in cases],
    ).selectExpr(
        "get_ip(text)",
        "get_network_size(text)",
        "mask_ip(substring_index(text, '/', 1), get_network_size(text))",
    )
    assert [data_type for _, data_type in result_df.dtypes] == ["int"] * 3
    assert collect_rows(result_df) == [
        (
            to_signed_int32(address),
            prefix_length,
            to_signed_int32(
                IPv4Network((address, prefix_length), strict=False).network_address
            ),
        )
        for address, prefix_length in cases
    ]


def test_zero_padded_octets_parse_as_decimal(spark):
    result_df = create_text_df(spark, ["010.001.008.009"]).select(
        ipv4.number_to_ip(ipv4.ip_to_number("text"))
    )
    assert collect_rows(result_df) == [("10.1.8.9",)]


def test_bare_address_parses_with_null_prefix_length(spark):
    result_df = create_text_df(spark, ["127.0.0.1"]).select(
        ipv4.cidr_address("text"), ipv4.cidr_prefix_length("text")
    )
    assert collect_rows(result_df) == [(2130706433, None)]


def test_malformed_input_returns_null(spark):
    register_address_functions(spark)
    result_df = create_text_df(spark, MALFORMED_ADDRESSES + MALFORMED_NETWORKS).select(
        ipv4.is_valid_ip("text") | ipv4.is_valid_cidr("text"),
        coalesce(
            ipv4.ip_to_number("text"),
            ipv4.cidr_address("text"),
            ipv4.cidr_prefix_length("text"),
        ),
        expr(
            "coalesce(get_ip(text), get_network_size(text), mask_ip(text, 0), mask_ip('1.2.3.4', 33))"
        ),
    )
    assert set(collect_rows(result_df)) == {(False, None, None)}


@pytest.mark.parametrize(
    "parse", [ipv4.ip_to_number, ipv4.cidr_address, ipv4.cidr_prefix_length]
)
def test_strict_parsers_raise_on_malformed_input_but_allow_null(spark, parse):
    assert collect_rows(
        create_text_df(spark, [None]).select(parse("text", strict=True))
    ) == [(None,)]
    with pytest.raises(
        SparkRuntimeException, match=r"malformed IPv4 \w+: 256.18.1.0/0"
    ):
        create_text_df(spark, ["256.18.1.0/0"]).select(
            parse("text", strict=True)
        ).collect()


@pytest.mark.parametrize(
    "call", ["get_ip(text)", "get_network_size(text)", "mask_ip(text, 8)"]
)
def test_strict_sql_functions_raise_on_malformed_input_but_allow_null(spark, call):
    session = spark.newSession()
    register_address_functions(session, strict=True)
    assert collect_rows(
        create_text_df(session, [None]).selectExpr(call, "mask_ip('1.2.3.4', NULL)")
    ) == [(None, None)]
    with pytest.raises(SparkRuntimeException, match="malformed IPv4"):
        create_text_df(session, ["256.18.1.0/0"]).selectExpr(call).collect()


def test_mask_ip_rejects_out_of_range_literal_prefix_length(spark):
    with pytest.raises(ValueError, match="between 0 and 32"):
        ipv4.mask_ip("address", 33)
