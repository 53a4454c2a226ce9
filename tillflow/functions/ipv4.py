"""Native column expressions for IPv4 addresses and CIDR networks.

An address is four dot-separated octets of one to three ASCII digits, each at most 255. Octets with leading zeros
are read as decimal, and whitespace is not trimmed. A network is an address, a slash and a prefix length from
0 to 32. Numeric addresses are unsigned 32-bit values stored as longs, with the first octet most significant.

Parsers return null for malformed input, or fail the job when ``strict``. Null input always returns null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    lit,
    raise_error,
    shiftright,
    struct,
    substring_index,
    when,
)

from tillflow.functions.columns import ColumnOrName, to_column
from tillflow.functions.text import matches

BITS = 32
ADDRESS_COUNT = 1 << BITS

_OCTET_PATTERN = r"(?:[01]?[0-9][0-9]?|2[0-4][0-9]|25[0-5])"
ADDRESS_PATTERN = r"\.".join([_OCTET_PATTERN] * 4)
LENGTH_PATTERN = r"/(?:3[0-2]|[0-2]?[0-9])"
NETWORK_PATTERN = ADDRESS_PATTERN + LENGTH_PATTERN
ADDRESS_OR_NETWORK_PATTERN = f"{ADDRESS_PATTERN}(?:{LENGTH_PATTERN})?"

PrefixLength = ColumnOrName | int


def is_valid_ip(text: ColumnOrName) -> Column:
    """Return whether the text is a valid IPv4 address, or null for null input."""
    return matches(text, ADDRESS_PATTERN)


def is_valid_cidr(text: ColumnOrName) -> Column:
    """Return whether the text is valid CIDR notation, or null for null input. Host bits may be set."""
    return matches(text, NETWORK_PATTERN)


def ip_to_number(text: ColumnOrName, strict: bool = False) -> Column:
    """Convert a dotted-quad address to its numeric value."""
    return _parse_if_valid(
        text, ADDRESS_PATTERN, _dotted_quad_to_number(text), "IPv4 address", strict
    )


def cidr_address(text: ColumnOrName, strict: bool = False) -> Column:
    """Extract the numeric address from a CIDR string, preserving host bits. Also accepts a bare address."""
    value = _dotted_quad_to_number(substring_index(text, "/", 1))
    return _parse_if_valid(
        text, ADDRESS_OR_NETWORK_PATTERN, value, "IPv4 network", strict
    )


def cidr_prefix_length(text: ColumnOrName, strict: bool = False) -> Column:
    """Extract the prefix length from a CIDR string."""
    value = substring_index(text, "/", -1).cast("int")
    return _parse_if_valid(text, NETWORK_PATTERN, value, "IPv4 network", strict)


def parse_cidr(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse a CIDR string into a struct of ``address`` and ``network_size`` (the prefix length)."""
    return struct(
        cidr_address(text, strict).alias("address"),
        cidr_prefix_length(text, strict).alias("network_size"),
    )


def number_to_ip(ip_number: ColumnOrName) -> Column:
    """Format a numeric address as a dotted quad, without leading zeros."""
    octets = [shiftright(ip_number, shift).bitwiseAND(255) for shift in (24, 16, 8, 0)]
    return when(to_column(ip_number).isNotNull(), concat_ws(".", *octets))


def format_cidr(ip_number: ColumnOrName, prefix_length: PrefixLength) -> Column:
    """Format a numeric address and prefix length in CIDR notation, without leading zeros."""
    return concat(
        number_to_ip(ip_number),
        lit("/"),
        _to_length_column(prefix_length).cast("string"),
    )


def block_size(prefix_length: PrefixLength) -> Column:
    """Return the number of addresses in a network with the given prefix length."""
    return call_function(
        "shiftleft", lit(1).cast("long"), BITS - _to_length_column(prefix_length)
    )


def mask_ip(ip_number: ColumnOrName, prefix_length: PrefixLength) -> Column:
    """Clear the host bits to get the first address of the network."""
    return to_column(ip_number).bitwiseAND(-block_size(prefix_length))


def last_address(ip_number: ColumnOrName, prefix_length: PrefixLength) -> Column:
    """Set the host bits to get the last address of the network."""
    return to_column(ip_number).bitwiseOR(block_size(prefix_length) - 1)


def _to_length_column(prefix_length: PrefixLength) -> Column:
    if not isinstance(prefix_length, int):
        return to_column(prefix_length)
    if not 0 <= prefix_length <= BITS:
        raise ValueError(
            f"a prefix length lies between 0 and {BITS}, got {prefix_length}"
        )
    return lit(prefix_length)


def _dotted_quad_to_number(text: ColumnOrName) -> Column:
    # substring_index works on the bytes in place and is about three times as fast as splitting.
    value = substring_index(text, ".", 1).cast("long")
    for leading_octets in (
        substring_index(text, ".", 2),
        substring_index(text, ".", 3),
        text,
    ):
        value = value * 256 + substring_index(leading_octets, ".", -1).cast("long")
    return value


def _parse_if_valid(
    text: ColumnOrName, pattern: str, value: Column, error_label: str, strict: bool
) -> Column:
    text = to_column(text)
    parsed = when(matches(text, pattern), value)
    if strict:
        return parsed.when(
            text.isNotNull(),
            raise_error(concat(lit(f"malformed {error_label}: "), text)),
        )
    return parsed
