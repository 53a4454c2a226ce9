"""Shared views of the purchases table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillflow.functions import ipv4
from tillflow.functions.money import merge_totals, sales_totals
from tillflow.functions.text import is_non_empty
from tillflow.functions.times import event_date, event_time
from tillflow.operators.evaluation import with_pushdown_barrier


def filter_has_client(purchases: DataFrame) -> DataFrame:
    """Keep purchases with a non-empty ``client_ip``. The raw string identifies the client."""
    return purchases.filter(is_non_empty("client_ip"))


def filter_has_product(purchases: DataFrame) -> DataFrame:
    """Keep purchases with a non-empty ``product_name``."""
    return purchases.filter(is_non_empty("product_name"))


def with_purchase_date(purchases: DataFrame) -> DataFrame:
    """Add ``purchase_date``, which is null if the timestamp is missing or invalid."""
    return with_pushdown_barrier(purchases, purchase_date=event_date("tstmp"))


def filter_valid_date(purchases: DataFrame) -> DataFrame:
    """Add ``purchase_date`` and drop rows where it is null."""
    return with_purchase_date(purchases).filter("purchase_date IS NOT NULL")


def filter_valid_time(purchases: DataFrame) -> DataFrame:
    """Add ``event_time`` and drop rows where it is null."""
    return with_pushdown_barrier(purchases, event_time=event_time("tstmp")).filter(
        "event_time IS NOT NULL"
    )


def with_address(df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``client_ip`` into a numeric ``address`` column, which is null if the IP is malformed."""
    return with_pushdown_barrier(df, address=ipv4.ip_to_number("client_ip", strict))


def filter_valid_address(df: DataFrame) -> DataFrame:
    """Keep rows with a valid ``client_ip``, adding its numeric value as ``address``."""
    return with_address(df).filter("address IS NOT NULL")


def all_client_totals(purchases: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate purchases and spend by ``client_ip`` (including null) and ``group_cols``, then add ``address``.

    Aggregating first reduces a hot gateway IP to one row per task and parses each address only once.
    """
    return with_address(
        purchases.groupBy("client_ip", *group_cols).agg(*sales_totals())
    )


def client_totals(purchases: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``all_client_totals`` for valid IP addresses only."""
    return all_client_totals(purchases, *group_cols).filter("address IS NOT NULL")


def address_totals(purchases: DataFrame) -> DataFrame:
    """Aggregate purchases and spend by ``address``, merging IP strings that differ only in leading zeros."""
    return client_totals(purchases).groupBy("address").agg(*merge_totals())
