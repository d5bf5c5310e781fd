"""Expressions that score a row's features with a model stored in columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longer dot products are not unrolled, to keep the generated code small.
_MAX_UNROLLED_TERMS = 64


def dot(left: Column, right: Column, length: int | None = None) -> Column:
    """Compute the dot product of two arrays, unrolled into scalar arithmetic if ``length`` is known and small."""
    if length is not None and length <= _MAX_UNROLLED_TERMS:
        return sum((left[index] * right[index] for index in range(length)), F.lit(0.0))
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def sigmoid(score: Column) -> Column:
    return 1 / (1 + F.exp(-score))


def hidden_outputs(features: Column, hidden_layers: Column) -> Column:
    """Return the activations of a network's last ReLU layer. Each layer is an array of (bias, weights) units."""

    def apply_layer(inputs: Column, layer: Column) -> Column:
        return F.transform(
            layer,
            lambda unit: F.greatest(F.lit(0.0), unit.bias + dot(unit.weights, inputs)),
        )

    return F.aggregate(hidden_layers, features, apply_layer)


def tree_output(
    features: Column, nodes: Column, indices: Column | None = None
) -> Column:
    """Return the leaf value for a row. Node k is element k (1-based) of ``nodes``, with children 2k and 2k + 1.

    If ``indices`` is given, the row is sparse: ``features`` holds the values at those indices and all others are 0.
    """

    def get_feature(index: Column) -> Column:
        if indices is None:
            return F.get(features, index)
        return F.coalesce(
            F.get(features, F.array_position(indices, index).cast("int") - 1),
            F.lit(0.0),
        )

    def descend(node_id: Column, _: Column) -> Column:
        node = F.element_at(nodes, node_id)
        return F.coalesce(
            2 * node_id + (get_feature(node.feature) > node.threshold).cast("int"),
            node_id,
        )

    levels = F.array_repeat(F.lit(0), F.length(F.bin(F.size(nodes))) - 1)
    return F.element_at(nodes, F.aggregate(levels, F.lit(1), descend)).leaf_value
