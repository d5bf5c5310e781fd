"""Candidate split thresholds for each feature, computed in one pass over all training rows.

Feature values are bucketed by the leading bits of their binary representation, using as many bits as the bucket limit
allows. Low-cardinality features stay exact, an outlier takes only one bucket, and merging is order-independent.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np

from evenhand.learners.blocks import Block
from evenhand.learners.passes import Layout, PooledAggregator
from evenhand.learners.sparse_blocks import SparseBlock, SparseLayout
from evenhand.learners.sums import SparseSums

MAX_COUNTS = 4096


class _ValueCounts(NamedTuple):
    """Row counts per bucket. ``keys`` are order-preserving integer encodings of doubles, shifted right by ``shift``."""

    shift: int
    keys: np.ndarray
    rows: np.ndarray

    def packed(self) -> np.ndarray:
        """Coarsen to at most ``MAX_COUNTS`` buckets and serialise to an array of doubles, the result format of a pass."""
        order = np.argsort(self.keys, kind="stable")
        shift, keys = self.shift, self.keys[order]
        while np.count_nonzero(keys[1:] != keys[:-1]) >= MAX_COUNTS:
            shift, keys = shift + 1, keys >> 1
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return np.concatenate(
            [[shift], unique_keys.view(float), np.bincount(inverse, self.rows[order])]
        )

    @classmethod
    def unpacked(cls, packed: np.ndarray) -> _ValueCounts:
        keys, row_counts = np.split(packed[1:], 2)
        return cls(int(packed[0]), keys.view(np.int64), row_counts)


@dataclass(frozen=True)
class SplitCandidates:
    """The candidate splits available to a tree.

    Attributes:
        numbers: The indices of the numeric features, which have their own thresholds.
        cuts: The candidate thresholds for each numeric feature.
        flag_count: The number of sparse binary (0/1) features, such as one-hot encoded categories.
    """

    numbers: np.ndarray
    cuts: list[np.ndarray]
    flag_count: int

    @classmethod
    def survey(
        cls,
        layout: Layout,
        training: np.ndarray,
        aggregate: PooledAggregator,
        max_bins: int,
    ) -> SplitCandidates:
        """Compute the candidate splits. Sparse data needs an extra pass to separate binary from numeric features."""
        is_numeric = np.ones(layout.width, bool)
        if isinstance(layout, SparseLayout):
            is_numeric = aggregate(_count_other_than_one, np.add)[0] > 0
        numeric_indices = np.flatnonzero(is_numeric)
        value_counts = (
            aggregate(partial(count_values, training, numeric_indices), merge_counts)
            if len(numeric_indices)
            else []
        )
        return cls(
            numeric_indices,
            [choose_thresholds(counts, max_bins) for counts in value_counts],
            layout.width - len(numeric_indices),
        )

    @cached_property
    def features(self) -> np.ndarray:
        """The feature index of each numeric split candidate."""
        return np.repeat(self.numbers, np.array(list(map(len, self.cuts)), np.intp))


def _count_other_than_one(block: SparseBlock) -> list[SparseSums]:
    _, positions, values = block.matrix.entries()
    return [SparseSums((block.matrix.width,), positions, (values != 1).astype(float))]


def count_values(
    training: np.ndarray, positions: np.ndarray, block: Block | SparseBlock
) -> list[np.ndarray]:
    """Return packed value counts over the block's training rows for each feature in ``positions``."""
    row_counts = block.copies(training)
    feature_keys = (
        _to_sortable_bits((values[row_counts > 0] + 0.0).view(np.int64))
        for values in block.columns(positions)
    )
    return [
        _ValueCounts(0, keys, row_counts[row_counts > 0]).packed()
        for keys in feature_keys
    ]


def merge_counts(*packed: np.ndarray) -> np.ndarray:
    parts = list(map(_ValueCounts.unpacked, packed))
    shift = max(part.shift for part in parts)
    keys = np.concatenate([part.keys >> shift - part.shift for part in parts])
    return _ValueCounts(
        shift, keys, np.concatenate([part.rows for part in parts])
    ).packed()


def choose_thresholds(packed: np.ndarray, max_bins: int) -> np.ndarray:
    """Return thresholds between all adjacent buckets, or at quantiles if there are more than ``max_bins`` buckets."""
    shift, keys, row_counts = _ValueCounts.unpacked(packed)
    gaps = np.arange(len(keys) - 1)
    if len(keys) > max_bins:
        cdf = np.cumsum(row_counts)[:-2] / row_counts.sum()
        gaps = np.unique(np.searchsorted(cdf, np.arange(1, max_bins) / max_bins))
    lows, highs = _to_sortable_bits(
        np.array([(keys[gaps] + 1 << shift) - 1, keys[gaps + 1] << shift])
    ).view(float)
    return np.array(list(map(_shortest_decimal_between, lows.tolist(), highs.tolist())))


def _to_sortable_bits(bits: np.ndarray) -> np.ndarray:
    """Map the bit patterns of doubles to integers with the same sort order. The mapping is its own inverse."""
    return bits ^ (bits >> 63 & 2**63 - 1)


def _shortest_decimal_between(low: float, high: float) -> float:
    """Return the number with the fewest digits in the middle half of the interval, or ``low`` if there is none."""
    midpoint = low / 2 + high / 2
    candidates = (float(f"{midpoint:.{digits}e}") for digits in range(17))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= high / 4 - low / 4 and value < high
        ),
        low,
    )
