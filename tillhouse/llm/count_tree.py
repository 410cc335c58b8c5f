"""An R-tree over count vectors that generates candidates for set similarity search.

Based on Zhang et al., "A Transformation-Based Framework for KNN Set Similarity Search" (2020). Tokens are hashed into
groups, and each set is represented by its vector of counts per group. Within a group, two sets cannot share more tokens
than the lower count, so the sum of the element-wise minima is an upper bound on their overlap. The upper corner of a
bounding box gives such a bound for all points inside it.
"""

from collections.abc import Sequence
from typing import TypeVar

import numpy as np
from pyspark.sql import Column

Numbers = TypeVar("Numbers", int, np.ndarray, Column)

_FAN_OUT = 16


def is_similar(
    overlap: Numbers, size: Numbers | int, other_size: Numbers, min_percent: int
) -> Numbers:
    """Check whether the Jaccard similarity is at least ``min_percent``, using integer arithmetic."""
    return 100 * overlap >= min_percent * (size + other_size - overlap)


class CountTree:
    """A bulk-loaded R-tree of sets. ``sizes`` may count tokens omitted from ``sets`` for occurring in only one set."""

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray, min_percent: int):
        n_groups = max(8, sum(map(len, sets)) // (2 * len(sets)))
        self._points = np.array(
            [np.bincount(tokens % n_groups, minlength=n_groups) for tokens in sets],
            np.int32,
        )
        self._sets = [np.sort(tokens) for tokens in sets]
        self.sizes = sizes
        self._min_percent = min_percent
        self._order = _sort_tile_recursive(
            np.column_stack([sizes, self._points]), np.arange(len(sets))
        )
        # Each level, from the leaves up, stores the upper corner and minimum set size of its bounding boxes.
        self._levels = [(self._points[self._order], sizes[self._order])]
        while len(self._levels[-1][1]) > _FAN_OUT:
            corners, min_sizes = self._levels[-1]
            box_starts = np.arange(0, len(min_sizes), _FAN_OUT)
            self._levels.append(
                (
                    np.maximum.reduceat(corners, box_starts),
                    np.minimum.reduceat(min_sizes, box_starts),
                )
            )

    def candidates(self, query_index: int, search_mask: np.ndarray) -> np.ndarray:
        """Return the indices of sets in ``search_mask`` that pass the overlap bound against set ``query_index``."""
        candidate_points = np.flatnonzero(search_mask[self._order])
        for height in reversed(range(len(self._levels))):
            corners, min_sizes = self._levels[height]
            boxes, point_to_box = np.unique(
                candidate_points // _FAN_OUT**height, return_inverse=True
            )
            upper_bounds = np.minimum(corners[boxes], self._points[query_index]).sum(
                axis=1, dtype=np.int64
            )
            may_match = is_similar(
                upper_bounds,
                self.sizes[query_index],
                min_sizes[boxes],
                self._min_percent,
            )
            candidate_points = candidate_points[may_match[point_to_box]]
        return self._order[candidate_points]

    def verified_overlap(self, query_index: int, candidate_index: int) -> int:
        """Return the exact intersection size of two sets if they meet the similarity threshold, otherwise 0."""
        query_tokens = self._sets[query_index]
        candidate_tokens = self._sets[candidate_index]
        overlap = np.count_nonzero(
            query_tokens.take(query_tokens.searchsorted(candidate_tokens), mode="clip")
            == candidate_tokens
        )
        return (
            overlap
            if is_similar(
                overlap,
                self.sizes[query_index],
                self.sizes[candidate_index],
                self._min_percent,
            )
            else 0
        )


def _sort_tile_recursive(coordinates: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points so that neighbours share a box: split along the widest dimension, then recurse into each slab."""
    if len(indices) <= _FAN_OUT:
        return indices
    points = coordinates[indices]
    indices = indices[
        np.argsort(points[:, np.ptp(points, axis=0).argmax()], kind="stable")
    ]
    slab_size = _FAN_OUT
    while slab_size * _FAN_OUT < len(indices):
        slab_size *= _FAN_OUT
    return np.concatenate(
        [
            _sort_tile_recursive(coordinates, indices[start : start + slab_size])
            for start in range(0, len(indices), slab_size)
        ]
    )
