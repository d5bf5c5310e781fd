"""Aggregations over rows with index-encoded categories. Cost scales with column count, regardless of cardinality."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np

from evenhand.learners.blocks import CodedBlock
from evenhand.learners.sums import SparseSums


def block_spreads(
    cell_weights: np.ndarray, size: int, block: CodedBlock
) -> list[np.ndarray]:
    """Compute the weighted mean and standard deviation of each of the ``size`` elements of (1, features).

    Both are scaled by the square root of the total weight.
    """
    weights, (indices, values) = block.weights(cell_weights), block.entries()
    if not (weights >= 0).all():
        raise ValueError("This learner needs row weights that aren't negative.")
    if not weights.any():
        return [np.zeros((2, size))]

    def sum_by_index(data: np.ndarray) -> np.ndarray:
        return np.bincount(indices.ravel(), (data * weights).ravel(), size)

    weight_sums = sum_by_index(np.ones_like(values))
    means = sum_by_index(values) / weight_sums[0]
    sum_sq_deviations = (
        sum_by_index((values - means[indices]) ** 2)
        + (weight_sums[0] - weight_sums) * means**2
    )
    return [np.array([np.sqrt(weight_sums[0]) * means, np.sqrt(sum_sq_deviations)])]


def merge_spreads(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge two :func:`block_spreads` results, using a Givens rotation to avoid catastrophic cancellation."""
    (means, stds), (other_means, other_stds) = one.reshape(2, -1), other.reshape(2, -1)
    cosine, sine = np.array([means[0], other_means[0]]) / (
        np.hypot(means[0], other_means[0]) or 1
    )
    mean_delta = cosine * other_means - sine * means
    return np.array(
        [
            cosine * means + sine * other_means,
            np.hypot(np.hypot(stds, other_stds), mean_delta),
        ]
    )


def sum_upper_outer_products(
    indices: np.ndarray, values: np.ndarray, size: int
) -> SparseSums:
    """Return the upper triangle of the sum of the rows' outer products. Each row's indices must be ascending.

    Column pairs whose indices are the same in every row, such as numeric columns, reduce to a single dot product.
    """
    has_fixed_index = (indices == indices[:, :1]).all(axis=1)
    flat_indices = []
    products = []
    for i, j in combinations_with_replacement(range(len(indices)), 2):
        if has_fixed_index[i] and has_fixed_index[j]:
            flat_indices.append([indices[i, 0] * size + indices[j, 0]])
            products.append([values[i] @ values[j]])
        else:
            flat_indices.append(indices[i] * size + indices[j])
            products.append(values[i] * values[j])
    return SparseSums(
        (size, size), np.concatenate(flat_indices), np.concatenate(products)
    )


def triangle_to_symmetric(triangle: np.ndarray, size: int) -> np.ndarray:
    """Build the full symmetric matrix from the aggregated output of :func:`sum_upper_outer_products`."""
    upper = triangle.reshape(size, size)
    return upper + np.triu(upper, 1).T
