"""The settings of a training run."""

from __future__ import annotations

import warnings
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, replace
from typing import Any

import numpy as np

from evenhand.functions.losses import (
    FALSE_NEGATIVE_LOSS,
    FALSE_POSITIVE_LOSS,
    LOG_LOSS,
    LOSSES,
    SQUARED_LOSS,
    ZERO_ONE_LOSS,
    Loss,
)
from evenhand.learners import LEARNERS, Learner
from evenhand.training.rules import (
    EQUAL_ERROR,
    RULE_MESSAGES,
    MINIMAX,
    RELAXED,
    RunRequest,
)

# Minimum number of rounds before early stopping can trigger.
MIN_ROUNDS = 3


@dataclass(frozen=True)
class RunSettings:
    """Training configuration. Without ``cap`` or ``equal_error``, the run minimises the worst-group error.

    Attributes:
        learner: The learner that fits each round's model.
        loss: Name of the loss used to compare groups.
        rounds: Maximum number of training rounds, and therefore of models in the mixture.
        cap: Minimise the population error subject to this upper bound on each group's error.
        equal_error: Push every group's error toward the population error.
        step_size: Initial step size. Round t updates the weights with a step of ``step_size / t ** step_decay``.
        step_decay: Decay exponent; see ``step_size``.
        scale_step_by_label: Divide the step size by the square of the largest absolute label.
        stop_threshold: Stop early once every row weight changes by less than this in a round.
        stop_relative: Measure that change relative to the mean weight 1/n. An absolute threshold is reached
            sooner on larger datasets.
        extra_losses: Additional losses to track for a classifier.
        population_loss: The loss reported as the population error alongside ``loss``. Defaults to ``loss``
            itself, or to the 0/1 loss if ``loss`` is one-sided.
        test_size: Fraction of rows to hold out. They are evaluated but never affect the weights.
        split_seed: Random seed for the train/test split.
        rescale_features: Scale features to a common magnitude before fitting, if the learner is regularised.
        full_history: Keep every round in the history, rather than only the first and the last.
        groups_in_tables: Keep per-group state in tables even if it would fit in memory. The results are the same.
    """

    learner: Learner
    loss: str
    rounds: int
    cap: float | None = None
    equal_error: bool = False
    step_size: float = 1.0
    step_decay: float = 0.5
    scale_step_by_label: bool = True
    stop_threshold: float = 0.0
    stop_relative: bool = False
    extra_losses: tuple[str, ...] = ()
    population_loss: str | None = None
    test_size: float = 0.0
    split_seed: int = 0
    rescale_features: bool = True
    full_history: bool = True
    groups_in_tables: bool = False

    @property
    def mode(self) -> str:
        if self.cap is not None:
            return RELAXED
        return EQUAL_ERROR if self.equal_error else MINIMAX

    @property
    def losses(self) -> tuple[Loss, ...]:
        """All tracked losses, training loss first. Each one-sided loss adds its error rate and the 0/1 loss."""
        tracked = [
            LOSSES[name]
            for name in (
                self.loss,
                *self.extra_losses,
                self.population_loss or self.loss,
            )
        ]
        for loss in [loss for loss in tracked if loss.is_rate]:
            tracked += [
                FALSE_NEGATIVE_LOSS if loss.label_class else FALSE_POSITIVE_LOSS,
                ZERO_ONE_LOSS,
            ]
        return tuple(dict.fromkeys(tracked))

    def population_loss_of(self, loss: Loss) -> Loss:
        if self.population_loss and loss.name == self.loss:
            return LOSSES[self.population_loss]
        return ZERO_ONE_LOSS if loss.is_rate else loss

    @property
    def weighs_one_class(self) -> bool:
        """Whether a group's multiplier applies only to the label class that the one-sided loss is defined on."""
        return self.mode != MINIMAX and LOSSES[self.loss].is_rate

    @property
    def shifts_weights(self) -> bool:
        """Whether row weights may need shifting up because the learner does not support negative weights."""
        return self.equal_error and not self.learner.takes_negative_weights

    @property
    def needs_row_extremes(self) -> bool:
        """Whether each round needs the minimum row weight or the maximum change in a row weight."""
        return self.shifts_weights or self.stop_threshold > 0

    def step(self, round_no: int, label_bound: float) -> float:
        scale = label_bound**2 if self.scale_step_by_label and label_bound else 1.0
        return self.step_size / (scale * round_no**self.step_decay)

    def has_settled(
        self, round_no: int, max_weight_delta: float, training_mass: float
    ) -> bool:
        """Return whether the run has converged, given the round's largest change in a row weight."""
        delta = (
            max_weight_delta * training_mass if self.stop_relative else max_weight_delta
        )
        return bool(round_no >= MIN_ROUNDS and delta < self.stop_threshold)

    def records(self, round_no: int, converged: bool) -> bool:
        """Return whether to record this round in the history."""
        return self.full_history or converged or round_no in (1, self.rounds)

    def _request(self, loss: str) -> RunRequest:
        return RunRequest(
            learner_in=lambda names: np.bool_(self.learner.family in names),
            loss_in=lambda names: np.bool_(loss in names),
            log_loss=np.bool_(loss.endswith(LOG_LOSS.name)),
            relaxed=np.bool_(self.cap is not None),
            equal_error=np.bool_(self.equal_error),
            zero_cap=np.bool_(self.cap == 0),
        )

    def refuse_if_impossible(self) -> None:
        if self.rounds < 1 or not 0 <= self.test_size < 1:
            raise ValueError(
                "A run needs at least one round, and a test size from 0 to below 1."
            )
        for loss in (self.loss, *self.extra_losses, self.population_loss or self.loss):
            for name, condition in self._request(loss).refusals().items():
                if condition:
                    raise ValueError(RULE_MESSAGES[name])

    def checked(self, expected_warnings: Collection[str] = ()) -> RunSettings:
        """Validate and return the effective settings. Raise on invalid settings and warn on questionable ones."""
        self.refuse_if_impossible()
        for name, condition in self._request(self.loss).warnings().items():
            if condition and name not in expected_warnings:
                warnings.warn(RULE_MESSAGES[name], stacklevel=3)
        if self.learner.caveat:
            warnings.warn(self.learner.caveat, stacklevel=3)
        if self.learner.is_classifier:
            return self
        return replace(
            self,
            loss=SQUARED_LOSS.name,
            equal_error=False,
            extra_losses=(),
            population_loss=None,
        )

    def to_notes(self) -> dict[str, Any]:
        """Serialise the settings to a JSON-compatible dict."""
        return {
            **asdict(self),
            "learner": {"name": self.learner.name, **asdict(self.learner)},
        }

    @classmethod
    def from_notes(cls, config: Mapping[str, Any]) -> RunSettings:
        """Build settings from parsed JSON. The learner is either a name or a mapping of ``name`` and its options."""
        options = (
            {"name": config["learner"]}
            if isinstance(config["learner"], str)
            else dict(config["learner"])
        )
        if (name := options.pop("name")) not in LEARNERS:
            raise ValueError(RULE_MESSAGES["unknown_learner"])
        return cls(
            **{
                **_lists_as_tuples(config),
                "learner": LEARNERS[name](**_lists_as_tuples(options)),
            }
        )


def _lists_as_tuples(config: Mapping[str, Any]) -> dict[str, Any]:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in config.items()
    }
