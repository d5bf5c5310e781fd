"""Weighted logistic regression with an optional ridge or lasso penalty.

Dense data uses Newton's method, which takes a few passes that each return a full Hessian. Sparse data may have any
number of features, so it uses a quasi-Newton solver, which takes more passes that each return only a few vectors.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar

import numpy as np

from evenhand.learners.basis import Basis, CodedBasis, solve_symmetric
from evenhand.learners.blocks import Block, CodedBlock, DenseLayout, BaseBlock
from evenhand.learners.coded_sums import (
    block_spreads,
    sum_upper_outer_products,
    merge_spreads,
    triangle_to_symmetric,
)
from evenhand.learners.design import ConvergenceError, Design, FitResult, Learner
from evenhand.learners.model import Model, clipped_loss, cross_entropy, is_misclassified
from evenhand.learners.passes import AnyBasis, Layout, Passes, PooledAggregator
from evenhand.learners.quasi_newton import MAX_SPARSE_PASSES, RowTerms, SparseProblem
from evenhand.learners.sums import Sums

# Floating-point rounding alone can increase the loss by this much.
_ROUNDING_TOLERANCE = 1e-13
# Extrapolate from this many previous optima, unless the relative curvature in any direction is below the threshold.
_OPTIMA_HISTORY_LENGTH = 6
_LOW_CURVATURE_THRESHOLD = 1e-6
_MAX_LASSO_SWEEPS = 10_000
_MAX_NEWTON_PASSES = 100
COST_KINDS = ("wrong", "log", "wrong_log")


def aggregate_costs(block: BaseBlock, score: np.ndarray, loss: np.ndarray) -> Sums:
    """Return per-cell sums of the unclipped log loss (the training loss), followed by the reported costs."""
    misclassified = is_misclassified(block.label, score)
    clipped = clipped_loss(block.label, score, loss)
    return block.by_cell(
        np.stack([loss, misclassified, clipped, clipped * misclassified])
    )


def unpack_costs(cost_sums: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Split the summed output of :func:`aggregate_costs` into the training loss and the costs by kind."""
    loss, *costs = cost_sums.reshape(1 + len(COST_KINDS), -1)
    return loss, dict(zip(COST_KINDS, costs))


def _derivatives(
    parameters: np.ndarray, weights: np.ndarray, block: Block
) -> list[np.ndarray]:
    score = parameters @ block.terms
    loss = cross_entropy(block.label, score)
    error_prob = -np.expm1(-loss)
    # The components of a weight shifted to 0 can sum to a slightly negative value due to rounding.
    scaled_terms = block.terms * np.sqrt(
        np.abs(block.weights(weights)) * error_prob * (1 - error_prob)
    )
    gradients = block.by_cell(block.terms * ((1 - 2 * block.label) * error_prob))
    return [
        aggregate_costs(block, score, loss),
        gradients,
        scaled_terms @ scaled_terms.T,
    ]


def _coded_derivatives(
    output: np.ndarray, origin: np.ndarray, weights: np.ndarray, block: CodedBlock
) -> list[Sums]:
    """Like :func:`_derivatives`, but over (1, features) minus ``origin``, with only the Hessian's upper triangle."""
    indices, values = block.entries()
    values -= origin[indices]
    score = np.einsum("ij,ij->j", output[indices], values)
    loss = cross_entropy(block.label, score)
    error_prob = -np.expm1(-loss)
    scaled_values = values * np.sqrt(
        np.abs(block.weights(weights)) * error_prob * (1 - error_prob)
    )
    gradients = block.by_place_and_cell(
        indices, values * ((1 - 2 * block.label) * error_prob)
    )
    return [
        aggregate_costs(block, score, loss),
        gradients,
        sum_upper_outer_products(indices, scaled_values, len(origin)),
    ]


def _row_terms(weights: np.ndarray, block: BaseBlock, score: np.ndarray) -> RowTerms:
    loss = cross_entropy(block.label, score)
    weight = block.weights(weights)
    error_prob = -np.expm1(-loss)
    gradient = weight * (1 - 2 * block.label) * error_prob
    curvature = weight * error_prob * (1 - error_prob)
    return RowTerms(
        weight * loss, gradient, curvature, aggregate_costs(block, score, loss)
    )


@dataclass(frozen=True)
class _Evaluation:
    """The loss, costs and derivatives at a parameter vector, computed in one pass.

    Only ``curvature`` (the Hessian) depends on the cell ``weights``. In a fit's final evaluation, ``trail`` holds the
    optima of the most recent fits, ending with its own.
    """

    design: Design
    weights: np.ndarray
    parameters: np.ndarray
    loss: np.ndarray
    costs: dict[str, np.ndarray]
    slopes: np.ndarray
    curvature: np.ndarray
    trail: tuple[np.ndarray, ...] = ()


def _extrapolate_optimum(evaluation: _Evaluation) -> np.ndarray:
    """Extrapolate the next optimum from recent ones, adding higher-order finite differences while they shrink.

    Skip extrapolation if the loss is flat in some direction (e.g. with linearly separable classes), since there is
    no optimum to track.
    """
    eigenvalues = np.linalg.eigvalsh(evaluation.curvature)
    if (eigenvalues <= _LOW_CURVATURE_THRESHOLD * eigenvalues.max(initial=1)).any():
        return evaluation.parameters
    estimate = evaluation.trail[-1]
    differences = np.diff(evaluation.trail, axis=0)
    while len(differences) > 1:
        next_differences = np.diff(differences, axis=0)
        if (
            not np.linalg.norm(next_differences[-1])
            < np.linalg.norm(differences[-1]) / 2
        ):
            break
        estimate = estimate + differences[-1]
        differences = next_differences
    return estimate


def _evaluate_point(
    design: Design, parameters: np.ndarray, weights: np.ndarray
) -> Passes[_Evaluation]:
    if isinstance(design.basis, CodedBasis):
        matrix = design.basis.from_origin
        origin = design.basis.origin
        cost_sums, gradients, hessian = yield partial(
            _coded_derivatives, matrix @ parameters, origin, weights
        )
        derivatives = (
            matrix.T @ gradients.reshape(len(origin), -1),
            matrix.T @ triangle_to_symmetric(hessian, len(origin)) @ matrix,
        )
    else:
        cost_sums, gradients, hessian = yield partial(_derivatives, parameters, weights)
        num_terms = len(parameters)
        derivatives = gradients.reshape(num_terms, -1), hessian.reshape(
            num_terms, num_terms
        )
    return _Evaluation(
        design, weights, parameters, *unpack_costs(cost_sums), *derivatives
    )


@dataclass(frozen=True)
class _Objective:
    """The weighted mean log loss plus per-term ridge and lasso penalties."""

    weights: np.ndarray
    ridge: np.ndarray
    lasso: np.ndarray

    def penalty(self, parameters: np.ndarray) -> float:
        return self.ridge @ parameters**2 / 2 + self.lasso @ np.abs(parameters)

    def value(self, evaluation: _Evaluation) -> float:
        return self.weights @ evaluation.loss + self.penalty(evaluation.parameters)

    def newton_target(self, evaluation: _Evaluation) -> tuple[np.ndarray, float]:
        """Return the minimiser of the quadratic approximation and the step length in the Hessian norm."""
        gradient = evaluation.slopes @ self.weights + self.ridge * evaluation.parameters
        hessian = evaluation.curvature + np.diag(self.ridge)
        if self.lasso.any():
            target = _solve_lasso(evaluation.parameters, gradient, hessian, self.lasso)
        else:
            target = evaluation.parameters - solve_symmetric(hessian, gradient)
        step = target - evaluation.parameters
        return target, float(np.sqrt(abs(step @ hessian @ step)))


def _solve_lasso(
    start: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, lasso: np.ndarray
) -> np.ndarray:
    """Minimise a quadratic around ``start`` plus a lasso penalty by coordinate descent. Produces exact zeros."""
    point = start.copy()
    for _ in range(_MAX_LASSO_SWEEPS):
        previous_point = point.copy()
        for term in np.flatnonzero(np.diag(hessian) > 0):
            rho = (
                hessian[term, term] * point[term]
                - gradient[term]
                - hessian[term] @ (point - start)
            )
            point[term] = (rho - min(max(rho, -lasso[term]), lasso[term])) / hessian[
                term, term
            ]
        if np.abs(point - previous_point).max() < _ROUNDING_TOLERANCE:
            break
    return point


@dataclass(frozen=True)
class Logistic(Learner):
    """Logistic regression that minimises ``inverse_strength`` times the weighted sum of log losses, plus the penalty.

    Attributes:
        penalty: None, ``l1`` for the sum of absolute coefficients, or ``l2`` for half their sum of squares.
            The intercept is never penalised.
        inverse_strength: The inverse regularisation strength. Larger values weaken the penalty.
        penalty_in_loss: Whether the reported log loss includes the penalty divided by ``inverse_strength``.
        intercept: Whether to fit an intercept.
        tolerance: The convergence threshold for the next step's length in the Hessian norm.
        max_passes: The maximum number of passes over the rows before the fit fails. Defaults to 100 for dense data
            and 2,000 for sparse data.
    """

    name: ClassVar[str] = "logistic"

    penalty: str | None = None
    inverse_strength: float = 1.0
    penalty_in_loss: bool = False
    intercept: bool = True
    tolerance: float = 1e-9
    max_passes: int | None = None

    def __post_init__(self) -> None:
        if self.penalty not in (None, "l1", "l2") or not self.inverse_strength > 0:
            raise ValueError(
                "The penalty must be None, 'l1' or 'l2', and inverse_strength must be positive."
            )

    @property
    def depends_on_scale(self) -> bool:
        return self.penalty is not None

    @property
    def caveat(self) -> str | None:
        return (
            "The penalty is added to every log loss."
            if self.penalty and self.penalty_in_loss
            else None
        )

    def basis(self, factor: np.ndarray) -> Basis:
        return Basis.from_factor(
            factor, self.intercept, decorrelate=self.penalty is None
        )

    def survey(
        self, layout: Layout, training: np.ndarray, aggregate: PooledAggregator
    ) -> AnyBasis:
        """Compute the basis for the training rows.

        With a penalty, each term is a single feature, so high-cardinality categoricals need no one-hot expansion.
        """
        if not (
            self.penalty
            and isinstance(layout, DenseLayout)
            and layout.has_wide_categories
        ):
            return super().survey(layout, training, aggregate)
        (spreads,) = aggregate(
            partial(block_spreads, training, layout.width + 1), merge_spreads
        )
        return CodedBasis.from_spreads(spreads, layout.spans, self.intercept)

    def fit(
        self, design: Design, weights: np.ndarray, previous: FitResult | None = None
    ) -> Passes[FitResult]:
        total_weight = weights @ design.mass
        if design.is_sparse:
            return (
                yield from self._fit_sparse(
                    design.width, weights / total_weight, total_weight, previous
                )
            )
        coefficient_per_term = np.abs(design.basis.matrix[1:]).sum(axis=0)
        objective = _Objective(
            weights / total_weight,
            ridge=(self.penalty == "l2")
            * coefficient_per_term**2
            / (self.inverse_strength * total_weight),
            lasso=(self.penalty == "l1")
            * coefficient_per_term
            / (self.inverse_strength * total_weight),
        )
        start = previous and previous.hint
        optima_history = start.trail if start else ()
        if not start or start.design is not design:
            parameters = (
                _extrapolate_optimum(start) if start else np.zeros(design.basis.terms)
            )
            start = yield from _evaluate_point(design, parameters, objective.weights)
        # Newton's method converges quadratically, and the log loss after a step can be estimated from the
        # derivatives. The final step therefore needs no pass unless misclassification counts are required.
        final_step_tolerance = (
            self.tolerance**0.5 if design.wanted_costs == {"log"} else self.tolerance
        )
        evaluation, target = yield from self._descend(
            objective, start, final_step_tolerance
        )

        step = target - evaluation.parameters
        loss_delta = (
            step @ evaluation.slopes
            + design.mass * (step @ evaluation.curvature @ step) / 2
        )
        costs = {**evaluation.costs, "log": evaluation.costs["log"] + loss_delta}
        penalty = (
            float(objective.penalty(target) * total_weight)
            if self.penalty_in_loss
            else 0.0
        )
        hint = replace(
            evaluation, trail=(*optima_history, target)[-_OPTIMA_HISTORY_LENGTH:]
        )
        return FitResult(Model(design.basis.to_features(target)), costs, penalty, hint)

    def _fit_sparse(
        self,
        num_features: int,
        weights: np.ndarray,
        total_weight: float,
        previous: FitResult | None,
    ) -> Passes[FitResult]:
        ridge, lasso = (
            (self.penalty == kind) / (self.inverse_strength * total_weight)
            for kind in ("l2", "l1")
        )
        problem = SparseProblem(
            partial(_row_terms, weights), num_features, self.intercept, ridge, lasso
        )
        max_passes = self.max_passes or MAX_SPARSE_PASSES
        optimum = yield from problem.solve(
            self.tolerance, max_passes, previous and previous.hint
        )
        _, costs = unpack_costs(optimum.tallies)
        return FitResult(
            optimum.model,
            costs,
            optimum.penalty * total_weight if self.penalty_in_loss else 0.0,
            hint=optimum,
        )

    def _descend(
        self,
        objective: _Objective,
        evaluation: _Evaluation,
        final_step_tolerance: float,
    ) -> Passes[tuple[_Evaluation, np.ndarray]]:
        """Take Newton steps, halving any that increases the objective. Return the last evaluation and the optimum."""
        target, step_norm = objective.newton_target(evaluation)
        # The Hessian may have been computed with earlier weights, so the step error scales with their relative change.
        weight_drift = np.abs(objective.weights - evaluation.weights) / np.maximum(
            objective.weights, np.finfo(float).tiny ** 0.5
        )
        if step_norm <= self.tolerance or (
            step_norm <= final_step_tolerance
            and step_norm * weight_drift.max() <= self.tolerance
        ):
            return evaluation, target
        max_passes = self.max_passes or _MAX_NEWTON_PASSES
        for _ in range(max_passes):
            trial = yield from _evaluate_point(
                evaluation.design, target, objective.weights
            )
            if (
                not objective.value(trial)
                <= objective.value(evaluation) + _ROUNDING_TOLERANCE
            ):
                target = (target + evaluation.parameters) / 2
                continue
            evaluation = trial
            target, step_norm = objective.newton_target(evaluation)
            if step_norm <= final_step_tolerance:
                return evaluation, target
        raise ConvergenceError(
            f"Logistic regression didn't converge in {max_passes} passes."
        )
