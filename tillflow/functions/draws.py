"""Deterministic pseudorandom column expressions.

Each value is derived from a hash of a seed, a stream name and a row ID. Unlike ``rand``, it doesn't depend on
partitioning, so results are reproducible across task retries and cluster sizes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    cos,
    floor,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

_MANTISSA_BITS = 52


@dataclass(frozen=True)
class RowSampler:
    """Random value generator keyed by the ``row_id`` column. Streams with different names are independent."""

    seed: int
    row_id: str

    def uniform(self, stream: str) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        hashed = xxhash64(lit(f"{self.seed}:{stream}"), col(self.row_id).cast("long"))
        return (shiftrightunsigned(hashed, 64 - _MANTISSA_BITS) + 0.5) / float(
            1 << _MANTISSA_BITS
        )

    def below(self, stream: str, upper_bound: int) -> Column:
        """Sample an integer uniformly from ``[0, upper_bound)``."""
        return floor(self.uniform(stream) * upper_bound)

    def gaussian(self, stream: str, mean: float, stddev: float) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = sqrt(-2 * log(self.uniform(f"{stream}:radius")))
        return radius * cos(self.uniform(f"{stream}:angle") * math.tau) * stddev + mean
