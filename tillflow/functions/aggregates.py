"""General-purpose aggregate expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, grouping, isnull, lit, xxhash64

from tillflow.functions.columns import ColumnOrName


def sum_or_zero(col: ColumnOrName) -> Column:
    """Sum the column, returning zero instead of null when there are no non-null values."""
    return coalesce(F.sum(col), lit(0))


def fingerprint(*col_names: str) -> Column:
    """Compute an order-independent checksum of the given columns. Checksums are additive across sets of rows."""
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    return sum_or_zero(
        xxhash64(*col_names, *[isnull(name) for name in col_names]).cast(
            "decimal(28,0)"
        )
    )


def grouping_level_name(levels: Mapping[str, Sequence[str]]) -> Column:
    """Return a ``level`` column that labels each cube or rollup row with the key of its grouping set in ``levels``.

    This distinguishes a subtotal from a group whose key is null.
    """
    columns = list(
        dict.fromkeys(name for group_cols in levels.values() for name in group_cols)
    )
    grouping_mask = sum(grouping(name) * (1 << bit) for bit, name in enumerate(columns))
    level_names = [None] * (1 << len(columns))
    for level, group_cols in levels.items():
        level_names[
            sum(1 << bit for bit, name in enumerate(columns) if name not in group_cols)
        ] = level
    return get(lit(level_names), grouping_mask).alias("level")
