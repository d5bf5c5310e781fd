"""Early stopping for learners that train in epochs."""

from __future__ import annotations

import math

from evenhand.learners.design import FitResult


class EarlyStopping:
    """Tracks the lowest-loss fit and detects when the last ``patience`` epochs improved by less than ``tolerance``.

    A tolerance of 0 disables early stopping. ``recent`` holds the best loss before each of those epochs, followed by
    the current best loss.
    """

    def __init__(self, tolerance: float, patience: int) -> None:
        self.fit: FitResult | None = None
        self.recent = [math.inf]
        self._tolerance = tolerance
        self._patience = patience

    def offer(self, loss: float, fit: FitResult) -> None:
        if loss < self.recent[-1]:
            self.fit = fit
        self.recent = [*self.recent, min(self.recent[-1], loss)][-self._patience - 1 :]

    @property
    def has_stalled(self) -> bool:
        return self.recent[0] - self.recent[-1] < self._tolerance
