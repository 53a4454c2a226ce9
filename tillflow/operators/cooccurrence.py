"""Count item co-occurrences without exploding each basket into pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size


def pair_counts(baskets: DataFrame) -> DataFrame:
    """Count the ``baskets`` that contain both ``first`` and ``second``, per ``scope``.

    The input must have a non-null string ``scope`` and an ``items`` array of distinct strings. ``first`` sorts
    before ``second``, and pairs that never co-occur are omitted.

    Each Arrow batch is encoded as one binary basket-by-item matrix ``X`` per scope, and ``X.T @ X`` gives the
    counts. A basket with every item therefore costs no more than one with two.
    """

    # Nested so that it is pickled by value and executors need only NumPy and pandas.
    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for scope, items in batch.groupby("scope", sort=False)["items"]:
                codes, names = pd.factorize(np.concatenate(items.to_numpy()), sort=True)
                incidence = np.zeros((len(items), len(names)))
                incidence[np.repeat(np.arange(len(items)), items.map(len)), codes] = 1
                cooccurrence = np.triu(incidence.T @ incidence, k=1).astype(np.int64)
                first, second = np.nonzero(cooccurrence)
                yield pd.DataFrame(
                    {
                        "scope": scope,
                        "first": names[first],
                        "second": names[second],
                        "baskets": cooccurrence[first, second],
                    }
                )

    partial_counts = (
        baskets.where(size("items") >= 2)
        .select("scope", "items")
        .sortWithinPartitions("scope")
        .mapInPandas(
            count_pairs, "scope string, first string, second string, baskets long"
        )
    )
    return partial_counts.groupBy("scope", "first", "second").agg(
        F.sum("baskets").alias("baskets")
    )
