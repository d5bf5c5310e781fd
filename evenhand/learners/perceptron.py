"""A weighted perceptron whose result is independent of row order."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np

from evenhand.learners.blocks import Block
from evenhand.learners.design import Design, FitResult, Learner
from evenhand.learners.model import Model, is_misclassified
from evenhand.learners.passes import Passes
from evenhand.learners.plateau import EarlyStopping

_INITIAL_STEP_SIZE = 0.5
_ROUNDING_DIGITS = 13


def _direction(vector: np.ndarray) -> np.ndarray:
    return vector / (np.linalg.norm(vector) or 1.0)


def _errors_and_update(
    parameters: np.ndarray, weights: np.ndarray, block: Block
) -> list[np.ndarray]:
    errors = is_misclassified(block.label, block.forward(parameters))
    return [
        block.by_cell(errors),
        block.backward(block.weights(weights) * errors * (2 * block.label - 1)),
    ]


def _signed_sum(weights: np.ndarray, block: Block) -> list[np.ndarray]:
    return [block.backward(block.weights(weights) * (2 * block.label - 1))]


@dataclass(frozen=True)
class Perceptron(Learner):
    """Batch perceptron that steps toward the weighted, signed sum of the misclassified rows in each epoch.

    It never converges on overlapping classes, so the step size is halved whenever the error increases, and the best
    epoch is kept. Training stops once the total improvement over ``patience`` epochs is below ``tolerance``. Dense
    features are decorrelated first; sparse features are only standardised.
    """

    name: ClassVar[str] = "perceptron"

    max_epochs: int = 1000
    tolerance: float = 1e-4
    patience: int = 12

    def fit(
        self, design: Design, weights: np.ndarray, previous: FitResult | None = None
    ) -> Passes[FitResult]:
        weights = weights / (weights @ design.mass)
        # With all parameters at zero, every row counts as misclassified regardless of the weights.
        parameters = _direction(*(yield partial(_signed_sum, weights)))
        early_stopping = EarlyStopping(self.tolerance, self.patience)
        step_size, last_error = _INITIAL_STEP_SIZE, np.inf
        for _ in range(self.max_epochs):
            cell_errors, update = yield partial(_errors_and_update, parameters, weights)
            # Round so that epochs with equal errors tie regardless of floating-point summation order.
            error = round(weights @ cell_errors, _ROUNDING_DIGITS)
            early_stopping.offer(
                error,
                FitResult(
                    Model(design.basis.to_features(parameters)), {"wrong": cell_errors}
                ),
            )
            if early_stopping.has_stalled or not update.any():
                break
            step_size = step_size / 2 if error > last_error else step_size
            last_error = error
            parameters = _direction(parameters + step_size * _direction(update))
        return early_stopping.fit
