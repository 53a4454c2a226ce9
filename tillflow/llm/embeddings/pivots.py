"""Pivot-based partitioning of the unit sphere, using the triangle inequality to route vectors to candidate matches.

A vector's home cell is that of its nearest pivot. The cell's core is the region within half the threshold angle
of the pivot, where all vectors are linked without being compared. The rest of the cell is its rim.
"""

from __future__ import annotations

import functools
import math

import numpy as np

# Well above the floating-point rounding error of a cosine similarity or distance.
TOLERANCE = 1e-6


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class PivotCells:
    """Voronoi cells for linking at cosine similarity ``threshold``. Region 2i is the rim of cell i, and 2i + 1 its core.

    Any of the ``candidates`` that links to an earlier one is dropped, so that near duplicates share one core.
    """

    def __init__(self, candidates: np.ndarray, threshold: float):
        candidates = l2_normalize(candidates)
        self.pivots = candidates[
            ~np.tril(candidates @ candidates.T >= threshold, -1).any(axis=1)
        ]
        self._radius = math.sqrt(2 - 2 * threshold)
        self._core = math.cos(math.acos(threshold) / 2) + TOLERANCE
        self._near_core = (
            math.cos(min(math.acos(threshold) * 3 / 2, math.pi)) - TOLERANCE
        )

    @functools.cached_property
    def _gaps(self) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * self.pivots @ self.pivots.T, 0))

    def route(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's home region and a boolean matrix of the regions it must be replicated to.

        A rim vector is replicated to cores within range and to rims whose boundary is within range. Between two
        rims or two cores, replication is one-way so that each pair is found once. The direction alternates so
        that each cell receives replicas from about half of the others.
        """
        similarities = l2_normalize(vectors) @ self.pivots.T
        home_cells = similarities.argmax(axis=1)
        max_similarity = similarities.max(axis=1, keepdims=True)
        in_core = max_similarity >= self._core
        cell_offsets = np.arange(len(self.pivots)) - home_cells[:, None]
        is_target = (cell_offsets != 0) & (
            (cell_offsets > 0) == (cell_offsets % 2 == 0)
        )
        # The difference in similarity to two pivots, divided by their distance, is the distance to their boundary.
        rim_mask = (
            (
                max_similarity - similarities
                <= self._radius * self._gaps[home_cells] + TOLERANCE
            )
            & is_target
            & ~in_core
        )
        core_mask = (similarities >= self._near_core) & (is_target | ~in_core)
        return 2 * home_cells + in_core[:, 0], np.stack(
            (rim_mask, core_mask), axis=2
        ).reshape(len(vectors), -1)
