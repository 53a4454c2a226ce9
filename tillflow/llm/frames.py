"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_remove, coalesce, col, lit, split

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_ID = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class AliasedInput:
    """An operator's input DataFrame, with columns aliased to avoid name collisions with intermediate columns."""

    def __init__(self, rows: DataFrame):
        self._names = {
            f"input_{index}": name for index, name in enumerate(rows.columns)
        }
        self.rows = rows.toDF(*self._names)

    def alias_of(self, name: str) -> str:
        """Return the internal alias of the input column ``name``."""
        for alias, original in self._names.items():
            if original == name:
                return alias
        raise ValueError(
            f"the input has no column {name!r}, only {list(self._names.values())}"
        )

    def __getitem__(self, name: str) -> Column:
        return col(self.alias_of(name))

    def text(self, name: str) -> Column:
        """Cast the input column ``name`` to string, replacing nulls with an empty string."""
        return coalesce(self[name].cast("string"), lit(""))

    def sortable_id(self, name: str) -> Column:
        """Cast the input column ``name`` to long, replacing nulls with ``MAX_ID`` so they sort last."""
        return coalesce(self[name].cast("long"), lit(MAX_ID))

    def restore(
        self, rows: DataFrame, /, *names: str, **expressions: Column
    ) -> DataFrame:
        """Restore the original column names and append the result columns, replacing input columns of the same name."""
        result_cols = {name: col(name) for name in names} | expressions
        passthrough_cols = [
            col(alias).alias(name)
            for alias, name in self._names.items()
            if name.lower() not in result_cols
        ]
        return rows.select(
            *passthrough_cols,
            *[column.alias(name) for name, column in result_cols.items()],
        )


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return array_remove(split(text, r"[\x20\x09-\x0D]+"), "")


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Configure Spark to delete each step's shuffle files as soon as the step is checkpointed.

    Peak disk usage of a multi-step job is then that of its largest step instead of the sum of all steps.
    DataFrames built inside this context should be evaluated only once, so build the final result outside it.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
