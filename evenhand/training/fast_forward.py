"""Minimax regression for high-cardinality groups, using one pass over the cached groups per round.

A group's multiplier is the sum of its errors weighted by step size, and a linear model's error is linear in
the group's second moments (mean products of terms and label). One small vector shared by all groups therefore
determines every group's weight, and no state has to be joined or written between rounds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.learners import Learner
from evenhand.learners.basis import Basis, solve_symmetric
from evenhand.learners.blocks import Block, DenseLayout
from evenhand.learners.model import Model
from evenhand.learners.passes import CachedRows
from evenhand.operators.cleaning import recode
from evenhand.operators.factors import reduce_to_factors
from evenhand.operators.groups import GROUP_KEYS, over_type

_GROUP_ROW_SCHEMA = (
    "cells array<int>, label double, mass double, features array<double>"
)


def _groups_to_rows(
    basis: Basis, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert each group to a cacheable row: its type as the cell, log weight as the label and moments as features."""
    upper_indices = np.triu_indices(basis.terms + 1)
    for batch in batches:
        factors = (
            basis.restate(factor.values.to_numpy()) for factor in batch["factor"]
        )
        moments = [
            (factor.T @ factor)[upper_indices] / mass
            for factor, mass in zip(factors, batch["mass"].to_numpy())
        ]
        yield pa.record_batch(
            {
                "cells": batch["cells"],
                "label": batch["log_weight"],
                "mass": np.ones(len(batch)),
                "features": moments,
            }
        )


def _sum_weighted_products(
    pressure: np.ndarray, offsets: np.ndarray, block: Block
) -> list[np.ndarray]:
    """Sum the group weights and the weighted moments for each group type."""
    weights = block.mass * np.exp(
        block.label + pressure @ block.features - offsets[block.cells[0]]
    )
    weights_by_type = weights * (block.cells[0] == np.arange(len(offsets))[:, None])
    return [weights_by_type.sum(axis=1), weights_by_type @ block.features.T]


def fit_next_rounds(
    learner: Learner,
    cells: DataFrame,
    groups: DataFrame,
    group_types: Sequence[str],
    width: int,
    step_sizes: Sequence[float],
) -> list[Model]:
    """Fit the next rounds' models from the aggregated training ``cells`` and the current state of their ``groups``.

    Returns one model per step size, or fewer if a step is large enough to overflow the weights.
    """
    pooled_factor = np.reshape(
        reduce_to_factors(cells, ["split_name"], width).first().factor, (-1, width + 2)
    )
    basis = learner.basis(pooled_factor)
    log_weight = (
        F.log("row_share")
        + F.col("multiplier")
        - over_type(groups, F.max("multiplier"))
    )
    type_index = recode(
        F.col("group_type"), {name: index for index, name in enumerate(group_types)}
    )
    state_df = groups.select(
        *GROUP_KEYS, F.array(type_index).alias("cells"), log_weight.alias("log_weight")
    )
    moments_df = cells.join(state_df, list(GROUP_KEYS)).mapInArrow(
        partial(_groups_to_rows, basis), _GROUP_ROW_SCHEMA
    )

    row_idx, col_idx = np.triu_indices(basis.terms + 1)
    moments = np.empty((basis.terms + 1, basis.terms + 1))
    pressure = np.zeros(len(row_idx))
    offsets = np.zeros(len(group_types))
    models = []
    with closing(
        CachedRows(moments_df, len(group_types), DenseLayout((1,) * len(row_idx)))
    ) as cached:
        for step_size in step_sizes:
            ((weights, sums),) = cached.total(
                [partial(_sum_weighted_products, pressure, offsets)]
            )
            if not np.isfinite([*weights, *sums]).all():
                break
            moments[row_idx, col_idx] = moments[col_idx, row_idx] = (
                1 / weights
            ) @ sums.reshape(len(group_types), -1)
            parameters = solve_symmetric(moments[:-1, :-1], moments[:-1, -1])
            models.append(Model(basis.to_features(parameters)))
            residual = np.append(parameters, -1)
            pressure = pressure + step_size * residual[row_idx] * residual[
                col_idx
            ] * np.where(row_idx == col_idx, 1, 2)
            offsets = offsets + np.log(weights)
    return models


def compress_mixture(models: Sequence[Model], weights: Sequence[float]) -> list[Model]:
    """Return a few linear models whose unweighted average MSE equals the inputs' weighted average MSE on any data."""
    outputs = np.array([model.output for model in models])
    normalized_weights = np.divide(weights, np.sum(weights))
    mean = normalized_weights @ outputs
    cov_factor = np.linalg.qr(
        (outputs - mean) * np.sqrt(normalized_weights)[:, None], "r"
    )
    return [
        Model(mean + sign * np.sqrt(len(cov_factor)) * axis)
        for axis in cov_factor
        for sign in (1, -1)
    ]
