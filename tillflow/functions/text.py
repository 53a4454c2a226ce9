"""Helper expressions for string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, trim

from tillflow.functions.columns import ColumnOrName, to_column


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire text matches. Unlike ``$``, the anchor used here rejects a trailing line break."""
    return to_column(text).rlike(rf"\A(?:{pattern})\z")


def is_non_empty(text: ColumnOrName) -> Column:
    """Return whether the text is neither null nor empty. Whitespace-only text counts as non-empty."""
    text = to_column(text)
    return text.isNotNull() & (text != "")


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is empty or contains only spaces, or null for null input."""
    return trim(text) == ""


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(to_column(text), lit(""))
