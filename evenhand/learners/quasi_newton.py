"""Fit a linear model to sparse rows without building a Gram matrix or full Hessian.

The optimiser is L-BFGS (Nocedal, 1980), or its orthant-wise variant OWL-QN under a lasso penalty (Andrew and Gao,
2007). Each pass returns the gradient and, while updates are still large, two more vectors for the Hessian diagonal.
Diagonal preconditioning, and centring the features through the intercept, compensate for feature scale and sparsity.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from evenhand.learners.design import ConvergenceError
from evenhand.learners.model import Model
from evenhand.learners.passes import Passes
from evenhand.learners.sparse_blocks import SparseBlock

MAX_SPARSE_PASSES = 2000
# The L-BFGS history holds as many steps as fit in this memory budget, clamped to the bounds below.
_MEMORY_BYTES = 256 << 20
_FEWEST_STEPS, _MOST_STEPS = 5, 300
_ROUNDING_TOLERANCE = 1e-13
_SUFFICIENT_DECREASE = 1e-4
# The diagonal is only a preconditioner. It is recomputed once a coefficient's change or a step's length exceeds this.
_LARGE_CHANGE_THRESHOLD = 0.05


class RowTerms(NamedTuple):
    """Per-row weighted ``loss``, its score derivatives ``slope`` and ``curvature``, and ``tallies`` to be summed."""

    loss: np.ndarray
    slope: np.ndarray
    curvature: np.ndarray
    tallies: np.ndarray


RowLoss = Callable[[SparseBlock, np.ndarray], RowTerms]


class _CurvaturePair(NamedTuple):
    """An L-BFGS step (``move``) with ``moved`` non-zero entries, its gradient ``change``, and their dot ``product``."""

    move: np.ndarray
    change: np.ndarray
    product: float
    moved: int

    @classmethod
    def of(cls, step: np.ndarray, gradient_delta: np.ndarray) -> _CurvaturePair:
        return cls(step, gradient_delta, step @ gradient_delta, np.count_nonzero(step))


@dataclass(frozen=True)
class Optimum:
    """A ``model``, its ``penalty`` and summed ``tallies``, and the state to warm-start a fit with similar weights."""

    model: Model
    penalty: float
    tallies: np.ndarray
    centre: np.ndarray
    steps: tuple[_CurvaturePair, ...]
    unit: float


class _Evaluation(NamedTuple):
    """The result of evaluating the objective at a ``point``, whose intercept is the score at the centre."""

    point: np.ndarray
    value: float
    slope: np.ndarray
    inverse_diagonal: np.ndarray
    tallies: np.ndarray


def _sums(
    row_loss: RowLoss, model: Model, block: SparseBlock, with_diagonal: bool = True
) -> list[np.ndarray]:
    terms = row_loss(block, model.scores(block.matrix))
    term_sums = block.matrix.term_sums
    curvatures = [
        term_sums(terms.curvature, power) for power in (1, 2) if with_diagonal
    ]
    return [
        terms.tallies,
        terms.loss.sum(keepdims=True),
        term_sums(terms.slope),
        *curvatures,
    ]


@dataclass(frozen=True)
class SparseProblem:
    """An objective: the summed ``row_loss`` plus ``ridge`` and ``lasso`` penalties on ``width`` coefficients."""

    row_loss: RowLoss
    width: int
    intercept: bool = True
    ridge: float = 0.0
    lasso: float = 0.0

    def solve(
        self, tolerance: float, max_passes: int, warm_start: Optimum | None = None
    ) -> Passes[Optimum]:
        """Iterate until the step's Hessian norm is at most ``tolerance`` times the square root of the loss at 0."""
        model = warm_start.model if warm_start else Model(np.zeros(self.width + 1))
        sums = yield partial(_sums, self.row_loss, model)
        centre = (
            warm_start.centre
            if warm_start
            else self.intercept * np.append(0, sums[3][1:] / sums[3][0])
        )
        scale = warm_start.unit if warm_start else float(np.sqrt(sums[1][0]))
        history_size = int(
            np.clip(
                _MEMORY_BYTES // (2 * model.output.nbytes), _FEWEST_STEPS, _MOST_STEPS
            )
        )
        history = deque(warm_start.steps if warm_start else (), history_size)

        current = self._read(
            _recentre_intercept(model.output, centre), centre, sums, None
        )
        step_size = 1.0
        diagonal_point = current.point
        for _ in range(max_passes):
            gradient = self._steepest_slope(current)
            direction = self._direction(current, gradient, history)
            if (squared_norm := -(direction @ gradient)) <= (tolerance * scale) ** 2:
                model = Model(_recentre_intercept(current.point, -centre))
                return Optimum(
                    model,
                    self._penalty(current.point),
                    current.tallies,
                    centre,
                    tuple(history),
                    scale,
                )
            point = self._within_orthant(
                current.point + step_size * direction, current.point
            )
            if (
                refresh_diagonal := squared_norm
                > (_LARGE_CHANGE_THRESHOLD * scale) ** 2
                or np.abs(point - diagonal_point).max() > _LARGE_CHANGE_THRESHOLD
            ):
                diagonal_point = point
            sums = yield partial(
                _sums,
                self.row_loss,
                Model(_recentre_intercept(point, -centre)),
                with_diagonal=refresh_diagonal,
            )
            trial = self._read(point, centre, sums, current)
            step = point - current.point
            if trial.value <= current.value * (
                1 + _ROUNDING_TOLERANCE
            ) + _SUFFICIENT_DECREASE * (gradient @ step):
                history.append(_CurvaturePair.of(step, trial.slope - current.slope))
                current, step_size = trial, 1.0
            else:
                step_size /= 4
        raise ConvergenceError(
            f"The fit to sparse features didn't converge in {max_passes} passes."
        )

    def _penalty(self, point: np.ndarray) -> float:
        return float(
            self.ridge * (point[1:] @ point[1:]) / 2
            + self.lasso * np.abs(point[1:]).sum()
        )

    def _read(
        self,
        point: np.ndarray,
        centre: np.ndarray,
        sums: list[np.ndarray],
        previous: _Evaluation | None,
    ) -> _Evaluation:
        """Build an evaluation from a pass's sums. Coordinates with no curvature (e.g. constant features) stay fixed."""
        tallies, (loss,), gradient, *curvatures = sums
        ridge = np.append(0, np.full(self.width, self.ridge))
        if curvatures:
            linear, squared = curvatures
            diagonal = squared - 2 * centre * linear + centre**2 * linear[0] + ridge
            is_trainable = diagonal > _ROUNDING_TOLERANCE * squared
            is_trainable[0] &= self.intercept
            inverse_diagonal = np.divide(
                1, diagonal, out=np.zeros_like(diagonal), where=is_trainable
            )
        else:
            inverse_diagonal = previous.inverse_diagonal
        gradient = (gradient - centre * gradient[0] + ridge * point) * (
            inverse_diagonal > 0
        )
        return _Evaluation(
            point, loss + self._penalty(point), gradient, inverse_diagonal, tallies
        )

    def _steepest_slope(self, current: _Evaluation) -> np.ndarray:
        """Return the pseudo-gradient, including the lasso term. Zero coefficients use the minimum-norm subgradient."""
        if not self.lasso:
            return current.slope
        l1_term = np.where(
            current.point != 0,
            self.lasso * np.sign(current.point),
            -current.slope.clip(-self.lasso, self.lasso),
        )
        return current.slope + np.append(0, l1_term[1:])

    def _direction(
        self, current: _Evaluation, gradient: np.ndarray, history: deque
    ) -> np.ndarray:
        """Compute the search direction by two-loop recursion over the coordinates that the lasso doesn't fix at 0."""
        free = (
            np.flatnonzero((current.point != 0) | (gradient != 0))
            if self.lasso
            else slice(None)
        )
        pairs = [
            (step, pair.change[free], 1 / pair.product)
            for pair in history
            for step in [pair.move[free]]
            if pair.product > 0
            and (not self.lasso or np.count_nonzero(step) == pair.moved)
        ]
        free_direction, alphas = -gradient[free], []
        buffer = np.empty_like(free_direction)
        for step, gradient_delta, rho in reversed(pairs):
            alphas.append(rho * (step @ free_direction))
            free_direction -= np.multiply(alphas[-1], gradient_delta, out=buffer)
        free_direction *= current.inverse_diagonal[free]
        for (step, gradient_delta, rho), alpha in zip(pairs, reversed(alphas)):
            free_direction += np.multiply(
                alpha - rho * (gradient_delta @ free_direction), step, out=buffer
            )
        direction = np.zeros_like(gradient)
        direction[free] = free_direction
        if self.lasso:
            direction[1:][
                (current.point[1:] == 0) & (direction[1:] * gradient[1:] > 0)
            ] = 0
        return direction

    def _within_orthant(self, point: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Under a lasso penalty, project onto the orthant of ``start`` by zeroing coefficients that change sign."""
        if self.lasso:
            point[1:][point[1:] * start[1:] < 0] = 0
        return point


def _recentre_intercept(coefficients: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Return the coefficients with the intercept replaced by the score at ``centre``."""
    return np.append(coefficients[0] + centre @ coefficients, coefficients[1:])
