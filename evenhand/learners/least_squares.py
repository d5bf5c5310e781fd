"""Least-squares learners that compute sufficient statistics once and reuse them as the weights change.

Sparse data has too many features for these statistics, so it is fitted with a quasi-Newton solver instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np

from evenhand.learners.basis import Basis, solve_symmetric
from evenhand.learners.blocks import Block, BaseBlock
from evenhand.learners.design import Design, FactorDesign, FitResult, Learner
from evenhand.learners.model import Model, is_misclassified
from evenhand.learners.passes import Passes
from evenhand.learners.quasi_newton import MAX_SPARSE_PASSES, RowTerms, SparseProblem

# The normal equations are solved directly only if the min/max weight ratio exceeds this threshold.
_WEIGHT_RATIO_THRESHOLD = 1e-8


def _weighted_residuals(
    weights: np.ndarray, block: BaseBlock, score: np.ndarray
) -> RowTerms:
    residual = score - block.label
    weight = block.weights(weights)
    return RowTerms(
        weight * residual**2 / 2, weight * residual, weight, block.by_cell(residual**2)
    )


@dataclass(frozen=True)
class Linear(Learner):
    """Weighted least-squares regression. Supports constant and collinear features.

    ``tolerance`` and ``max_passes`` are the stopping criteria for the sparse solver. Dense data is solved directly.
    """

    name: ClassVar[str] = "linear"
    is_classifier: ClassVar[bool] = False

    intercept: bool = True
    tolerance: float = 1e-9
    max_passes: int = MAX_SPARSE_PASSES

    def basis(self, factor: np.ndarray) -> Basis:
        return Basis.from_factor(factor, self.intercept, decorrelate=True)

    def fit(
        self,
        design: FactorDesign | Design,
        weights: np.ndarray,
        previous: FitResult | None = None,
    ) -> Passes[FitResult]:
        if design.is_sparse:
            row_loss = partial(_weighted_residuals, weights / (weights @ design.mass))
            problem = SparseProblem(row_loss, design.width, self.intercept)
            optimum = yield from problem.solve(
                self.tolerance, self.max_passes, previous and previous.hint
            )
            return FitResult(optimum.model, {"squared": optimum.tallies}, hint=optimum)
        gram = design.weighted_products(weights)
        # In this basis, only highly skewed weights can make the system ill-conditioned.
        solve = (
            np.linalg.solve
            if weights[design.training].min() > _WEIGHT_RATIO_THRESHOLD * weights.max()
            else solve_symmetric
        )
        parameters = solve(gram[:-1, :-1], gram[:-1, -1])
        size = len(gram)
        residuals = (
            design.factors.reshape(-1, size) @ np.append(parameters, -1)
        ).reshape(-1, size)
        squared_errors = np.einsum("ij,ij->i", residuals, residuals)
        return FitResult(
            Model(design.basis.to_features(parameters)), {"squared": squared_errors}
        )


def _count_misclassified(parameters: np.ndarray, block: Block) -> list[np.ndarray]:
    return [block.by_cell(is_misclassified(block.label, block.forward(parameters)))]


def _signed_weight_residuals(
    weights: np.ndarray, training: np.ndarray, block: BaseBlock, score: np.ndarray
) -> RowTerms:
    multiplicity = block.copies(training)
    signed_weights = block.weights(weights) * (2 * block.label - 1)
    residual = score - np.divide(
        signed_weights,
        multiplicity,
        out=np.zeros_like(signed_weights),
        where=multiplicity > 0,
    )
    return RowTerms(
        multiplicity * residual**2 / 2,
        multiplicity * residual,
        multiplicity,
        block.by_cell(is_misclassified(block.label, score)),
    )


@dataclass(frozen=True)
class PairedRegression(Learner):
    """A classifier that regresses each prediction's cost on the features and predicts the lower-cost class.

    The weights are regression targets rather than sample weights, so they may be negative. The difference between
    the two regressions reduces to one regression on the class-signed weight. Only counting misclassifications needs
    a pass over the rows. ``tolerance`` and ``max_passes`` are the stopping criteria for the sparse solver.
    """

    name: ClassVar[str] = "paired"
    takes_negative_weights: ClassVar[bool] = True

    tolerance: float = 1e-9
    max_passes: int = MAX_SPARSE_PASSES

    def fit(
        self, design: Design, weights: np.ndarray, previous: FitResult | None = None
    ) -> Passes[FitResult]:
        if design.is_sparse:
            problem = SparseProblem(
                partial(_signed_weight_residuals, weights, design.training),
                design.width,
            )
            optimum = yield from problem.solve(
                self.tolerance, self.max_passes, previous and previous.hint
            )
            return FitResult(optimum.model, {"wrong": optimum.tallies}, hint=optimum)
        # The terms are uncorrelated with unit variance, so each coefficient reduces to a mean.
        parameters = weights @ (yield from design.signed_sums()) / design.training_mass
        (error_counts,) = yield partial(_count_misclassified, parameters)
        return FitResult(
            Model(design.basis.to_features(parameters)), {"wrong": error_counts}
        )
