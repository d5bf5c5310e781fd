"""Rules for updating group multipliers and weights from a round's errors.

The same implementation works on NumPy arrays (for in-memory groups) and Spark columns.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Generic

from evenhand.learners.design import Amount
from evenhand.training.rules import EQUAL_ERROR, MINIMAX, RELAXED
from evenhand.training.settings import RunSettings


def target_error(settings: RunSettings, mean_loss: float) -> float:
    """Return the error threshold above which a group's multiplier increases."""
    return mean_loss if settings.mode == EQUAL_ERROR else float(settings.cap or 0)


@dataclass(frozen=True)
class UpdateRules(Generic[Amount]):
    """Update rules for a ``mode``, using the supplied operations. The ``*_over_type`` functions aggregate by group type."""

    mode: str
    exp: Callable[[Amount], Amount]
    at_least: Callable[[Amount, float], Amount]
    max_over_type: Callable[[Amount], Amount]
    sum_over_type: Callable[[Amount], Amount]

    def multipliers(
        self, previous: Amount, step_size: float, excess_error: Amount
    ) -> Amount:
        """Return the updated multipliers, where ``excess_error`` is each group's error minus the target."""
        updated = previous + step_size * excess_error
        return self.at_least(updated, 0.0) if self.mode == RELAXED else updated

    def weights(self, share: Amount, multipliers: Amount) -> Amount:
        if self.mode == MINIMAX:
            unnormalised = share * self.exp(
                multipliers - self.max_over_type(multipliers)
            )
            return unnormalised / self.sum_over_type(unnormalised)
        if self.mode == RELAXED:
            return share + multipliers
        return share * (1 - self.sum_over_type(multipliers)) + multipliers
