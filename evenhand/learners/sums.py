"""Partial sums whose cost scales with the input rows rather than the length of the output vector.

Sums too numerous for a vector are *keyed*: stored as a table with an integer ``key`` and value columns. They are
aggregated by key and filtered down to the relevant entries before they leave the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# A vector is serialized in sparse form if its fraction of non-zero entries is below this threshold.
_SPARSITY_THRESHOLD = 0.4
# Keyed sums are merged once the unmerged row count exceeds both this limit and the merged row count.
_MAX_UNMERGED_ROWS = 1 << 18

Combine = Callable[[np.ndarray, np.ndarray], np.ndarray]


class SparseSums(NamedTuple):
    """A sparse array with values ``amounts`` at the flat indices ``places``. Values at duplicate indices are summed."""

    shape: tuple[int, ...]
    places: np.ndarray
    amounts: np.ndarray


Sums = np.ndarray | SparseSums | pa.Table
# Selects from the fully aggregated totals for a subset of keys. That subset always includes all negative keys.
KeyedSumsFilter = Callable[[pa.Table], np.ndarray]


def filled(sums: Sums) -> np.ndarray:
    """Convert sums to a new dense array."""
    if not isinstance(sums, tuple):
        return np.array(sums, float)
    shape, indices, values = sums
    return (
        np.bincount(indices, values, math.prod(shape))
        .astype(float, copy=False)
        .reshape(shape)
    )


def reduce_sums(
    partials: Iterable[Sequence[Sequence[Sums]]], combine: Combine
) -> list[list[Sums]]:
    """Reduce partial results from several blocks or tasks to flattened totals per kernel and array."""
    totals: list[list[Sums]] = []
    for partial in partials:
        if totals:
            totals = [
                [_accumulate(*pair, combine) for pair in zip(*kernel_sums)]
                for kernel_sums in zip(totals, partial)
            ]
        else:
            totals = [
                list(map(_init_accumulator, kernel_sums)) for kernel_sums in partial
            ]
    return totals


def cut(total: Sums, lanes: int) -> list[Sums]:
    """Split a total into ``lanes`` buckets for separate tasks to reduce. Vectors are split into contiguous slices."""
    if isinstance(total, pa.Table):
        total = _sum_by_key(total)
        keys = total["key"].to_numpy()
        bucket_ids = keys % lanes
        return [
            total.filter((bucket_ids == bucket) | (keys < 0)) for bucket in range(lanes)
        ]
    return list(map(_compact, np.array_split(total, lanes)))


def finalize_totals(
    totals: Sequence[Sequence[Sums]], filters: Mapping[int, KeyedSumsFilter]
) -> list[list[np.ndarray]]:
    """Convert final totals to arrays, applying each kernel's filter to its keyed sums."""
    return [
        [
            (
                filters[index](_sum_by_key(total)).ravel()
                if isinstance(total, pa.Table)
                else total
            )
            for total in kernel_totals
        ]
        for index, kernel_totals in enumerate(totals)
    ]


def _sum_by_key(table: pa.Table) -> pa.Table:
    names = table.drop_columns("key").column_names
    sums = table.group_by("key", use_threads=False).aggregate(
        [(name, "sum") for name in names]
    )
    return (
        sums.rename_columns({f"{name}_sum": name for name in names})
        .select(table.column_names)
        .combine_chunks()
    )


def _init_accumulator(first: Sums) -> Sums:
    return first if isinstance(first, pa.Table) else filled(first).ravel()


def _accumulate(total: Sums, partial: Sums, combine: Combine) -> Sums:
    if isinstance(partial, pa.Table):
        merged_rows = len(total["key"].chunk(0))
        total = pa.concat_tables([total, partial])
        return (
            _sum_by_key(total)
            if len(total) - merged_rows > max(merged_rows, _MAX_UNMERGED_ROWS)
            else total
        )
    if isinstance(partial, tuple):
        np.add.at(total, *partial[1:])
    elif combine is np.add:
        total += partial.ravel()
    else:
        total = combine(total, partial.ravel()).ravel()
    return total


def _compact(values: np.ndarray) -> Sums:
    """Convert a mostly-zero vector to sparse form.

    Uses a plain tuple instead of :class:`SparseSums` so that it can be unpickled without this package.
    """
    indices = np.flatnonzero(values != 0)
    return (
        (values.shape, indices, values[indices])
        if len(indices) < _SPARSITY_THRESHOLD * len(values)
        else values
    )
