"""Column expressions for splitting, parsing and formatting RFC 4180 CSV records.

Fields are split as strings and parsed individually, so a malformed field becomes null without affecting the
rest of its row. Parsing is stricter than a cast, which would trim spaces and accept ``5d`` or ``yes``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    from_csv,
    length,
    lit,
    overlay,
    regexp_extract,
    replace,
    substring_index,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructType,
)

from tillflow.functions.columns import ColumnOrName, to_column
from tillflow.functions.text import matches
from tillflow.schemas import to_string_schema

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
FIELD_PATTERN = f'(?:{_QUOTED_FIELD_PATTERN}|[^",]*+)'

# Spark's CSV file reader preallocates a slot per field, and fails on records that exceed this limit.
_MAX_FIELDS_IN_FILES = 1 << 20
_QUOTE_OPTIONS = {"escape": '"'}
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def csv_options(multiline: bool = False) -> dict[str, str]:
    """Return CSV reader options that treat a doubled quote as an escaped quote and a backslash as a literal.

    With ``multiline``, quoted fields may contain line breaks, and records end with a line feed.
    """
    line_options = {"multiLine": "true", "lineSep": "\n"} if multiline else {}
    return {**_QUOTE_OPTIONS, "maxColumns": str(_MAX_FIELDS_IN_FILES), **line_options}


def split_record(line: ColumnOrName, schema: StructType) -> Column:
    """Split a CSV line into a struct of string fields, mapped to ``schema`` by position.

    Missing and empty fields are null; any number of extra fields is ignored.
    """
    # Quote a first field that starts with a BOM; the parser would otherwise strip the BOM from its first line.
    line, first = to_column(line), substring_index(line, ",", 1)
    line = when(
        line.startswith(_BYTE_ORDER_MARK),
        overlay(line, _format_field(first), 1, length(first)),
    ).otherwise(line)
    field_pattern = f"(?:{_QUOTED_FIELD_PATTERN})?+[^,]*+"
    truncated_line = regexp_extract(
        line, rf"\A{field_pattern}(?:,{field_pattern}){{0,{len(schema) - 1}}}", 0
    )
    return from_csv(
        truncated_line, to_string_schema(schema).simpleString(), _QUOTE_OPTIONS
    )


def is_valid_record(line: ColumnOrName, field_count: int) -> Column:
    """Return whether the line consists of exactly ``field_count`` well-formed fields."""
    return matches(line, ",".join([FIELD_PATTERN] * field_count))


def parse_field(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null if it is invalid. Only doubles, such as prices, may be NaN."""
    text = to_column(text)
    match data_type:
        case StringType():
            return text
        case LongType():
            return when(matches(text, _INTEGER_PATTERN), text.try_cast(data_type))
        case FloatType():
            return when(matches(text, _DECIMAL_PATTERN), text.try_cast(data_type))
        case DoubleType():
            return when(
                matches(text, f"{_DECIMAL_PATTERN}|NaN"), text.try_cast(data_type)
            )
        case BooleanType():
            return when(matches(text, "(?i)1|true"), True).when(
                matches(text, "(?i)0|false"), False
            )
    raise TypeError(f"no rule for CSV fields of type {data_type.simpleString()}")


def parse_fields(schema: StructType) -> list[Column]:
    """Parse each field of ``schema`` from the string column of the same name."""
    return [
        parse_field(field.name, field.dataType).alias(field.name) for field in schema
    ]


def format_record(*cols: ColumnOrName) -> Column:
    """Format the columns as one CSV record. Nulls become empty fields, and fields are quoted only when needed."""
    return concat_ws(
        ",", *[_format_field(to_column(col).cast("string")) for col in cols]
    )


def _format_field(text: Column) -> Column:
    # Readers strip an unquoted BOM if its record is the first in a file.
    needs_quotes = text.startswith(_BYTE_ORDER_MARK)
    for special_char in ',"\r\n':
        needs_quotes |= text.contains(special_char)
    quote = lit('"')
    quoted = concat(quote, replace(text, quote, lit('""')), quote)
    return when(needs_quotes, quoted).otherwise(coalesce(text, lit("")))
