"""IPv4 functions for Spark SQL, returning signed 32-bit integers.

These are SQL UDFs: Spark inlines them into the query plan, so they benefit from code generation.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillflow.functions.ipv4 import (
    ADDRESS_OR_NETWORK_PATTERN,
    ADDRESS_PATTERN,
    NETWORK_PATTERN,
)

# Parses the dotted quad at the start of ``text``. The shifts operate on INTs, so the top bit becomes the sign bit.
_SIGNED_ADDRESS_SQL = """(
    shiftleft(int(substring_index(text, '.', 1)), 24)
    | shiftleft(int(substring_index(substring_index(text, '.', 2), '.', -1)), 16)
    | shiftleft(int(substring_index(substring_index(text, '.', 3), '.', -1)), 8)
    | int(substring_index(substring_index(text, '/', 1), '.', -1))
)"""

# (signature, validation predicate, result expression) for each function.
_FUNCTIONS = (
    (
        "get_ip(text STRING)",
        rf"text RLIKE r'\A{ADDRESS_OR_NETWORK_PATTERN}\z'",
        _SIGNED_ADDRESS_SQL,
    ),
    (
        "get_network_size(text STRING)",
        rf"text RLIKE r'\A{NETWORK_PATTERN}\z'",
        "int(substring_index(text, '/', -1))",
    ),
    (
        "mask_ip(text STRING, bits INT)",
        rf"text RLIKE r'\A{ADDRESS_PATTERN}\z' AND bits BETWEEN 0 AND 32",
        f"{_SIGNED_ADDRESS_SQL} & IF(bits = 0, 0, shiftleft(-1, 32 - bits))",
    ),
)


def register_address_functions(spark: SparkSession, strict: bool = False) -> None:
    """Register three temporary SQL functions in the session, replacing any existing definitions.

    - ``get_ip(text)``: the numeric value of an address or of a CIDR string's address, preserving host bits.
    - ``get_network_size(text)``: the prefix length of a CIDR string.
    - ``mask_ip(text, bits)``: the numeric value of an address, masked to its first ``bits`` bits.

    Null input returns null. Malformed arguments return null, or fail the query when ``strict``.
    """
    fallback_sql = (
        "raise_error('malformed IPv4 argument: ' || text)" if strict else "NULL"
    )
    for signature, is_valid_sql, result_sql in _FUNCTIONS:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS INT "
            f"RETURN CASE WHEN {is_valid_sql} THEN {result_sql} WHEN NOT ({is_valid_sql}) THEN {fallback_sql} END"
        )
