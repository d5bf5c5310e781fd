"""Exact sums of products of integer vectors, computed from bit planes.

Each dimension is shifted to a minimum of 0, and each of its bit planes is packed across rows into 64-bit words. The dot
product of two dimensions is then the sum, over all pairs of their planes, of the popcount of their bitwise AND,
weighted by the two planes' powers of two. There is no rounding, so the result doesn't depend on the partitioning.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.llm import arrays

# Sums are split into digits of this many bits with deferred carries, so Spark can add them as longs at any magnitude.
_DIGIT_BITS = 16


@dataclass(frozen=True)
class ScatterStats:
    """Vector ``count``, per-dimension ``sums`` and ``centred`` (covariance times count squared), as Python integers."""

    count: int
    sums: np.ndarray
    centred: np.ndarray


def compute_exact_scatter(vectors: DataFrame, n_dims: int) -> ScatterStats:
    """Compute scatter statistics of ``x`` (arrays of ``n_dims`` longs). Tasks emit one triangle regardless of row count."""
    minima = vectors.select(F.posexplode("x")).groupBy("pos").min("col").toArrow()
    lowest = np.zeros(n_dims, np.int64)
    lowest[minima[0].to_numpy()] = minima[1].to_numpy()
    totals = (
        vectors.select("x")
        .mapInArrow(
            partial(_product_digits, lowest), "digit int, row int, sums array<long>"
        )
        .select("digit", "row", F.posexplode("sums"))
        .groupBy("digit", "row", "pos")
        .sum("col")
        .toArrow()
    )
    digits, rows, offsets, sums = (column.to_numpy() for column in totals.columns)
    products = np.zeros((n_dims + 1, n_dims + 1), object)
    np.add.at(
        products,
        (rows, rows + offsets),
        sums.astype(object) << (_DIGIT_BITS * digits).astype(object),
    )
    products += np.triu(products, 1).T

    count = products[0, 0]
    shifted_sums = products[0, 1:]
    centred = count * products[1:, 1:] - np.outer(shifted_sums, shifted_sums)
    return ScatterStats(count, shifted_sums + count * lowest.astype(object), centred)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Pack rows of unsigned integers into words indexed by bit plane and dimension. Each word covers 64 rows."""
    by_dimension = np.pad(values.T, [(0, 0), (0, -len(values) % 64)]).copy()
    n_planes = int(values.max()).bit_length()
    return np.stack(
        [
            np.packbits(by_dimension & (1 << plane) > 0, axis=1).view(np.uint64)
            for plane in range(n_planes)
        ]
    )


def _product_digits(
    lowest: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield, per digit, the upper triangle of the Gram matrix of (1, x - lowest). Row 0 holds the count and sums."""
    size = len(lowest) + 1
    triangles = defaultdict(partial(np.zeros, (size, size), np.int64))
    for batch in batches:
        shifted = (
            arrays.flatten_list_column(batch["x"]).reshape(len(batch), len(lowest))
            - lowest
        ).view(np.uint64)
        planes = bit_planes(np.insert(shifted, 0, 1, axis=1))
        digits, powers = np.divmod(
            np.add.outer(np.arange(len(planes)), np.arange(len(planes))), _DIGIT_BITS
        )
        weights = np.array(
            [(digits == digit) << powers for digit in range(digits.max() + 1)]
        )
        for row in range(size):
            popcounts = [
                np.bitwise_count(planes[:, row:] & plane).sum(axis=-1, dtype=np.int64)
                for plane in planes[:, row]
            ]
            for digit, sums in enumerate(np.tensordot(weights, np.array(popcounts))):
                triangles[digit][row, row:] += sums
    for digit, triangle in triangles.items():
        sums = arrays.to_list_array(
            arrays.lengths_to_offsets(np.arange(size, 0, -1)),
            triangle[np.triu_indices(size)],
        )
        rows = np.arange(size, dtype=np.int32)
        yield pa.record_batch(
            {"digit": np.full_like(rows, digit), "row": rows, "sums": sums}
        )
