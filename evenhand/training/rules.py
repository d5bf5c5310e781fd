"""Validation rules for combinations of learner, loss and training mode.

Each rule is defined once and evaluates on either Spark columns, to validate a table of requested runs,
or NumPy booleans, to validate the settings of a single run.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.functions.losses import CLASSIFICATION_LOSSES, LOG_LOSS, SQUARED_LOSS
from evenhand.learners import LEARNERS, Linear, PairedRegression
from evenhand.learners.model import PROBABILISTIC_LEARNERS

MINIMAX = "minimax"
RELAXED = "relaxed"
EQUAL_ERROR = "equal_error"

RULE_MESSAGES = {
    "no_probabilities": "A log loss needs a learner that gives probabilities.",
    "equal_and_relaxed": "Equal error can't be combined with a cap.",
    "unknown_learner": f"The learner must be one of {sorted(LEARNERS)}.",
    "unknown_loss": f"A classifier's loss must be one of {[loss.name for loss in CLASSIFICATION_LOSSES]}.",
    "zero_gamma": "A cap of 0 can hardly be met.",
    "trivial_rate": "Without a cap, always predicting one class minimises a one-sided loss.",
    "shifted_weights": "Equal error may need negative weights. Shifting them up changes the solution.",
    "fallback": "Regression knows neither other losses nor equal error, and uses squared error without it.",
}


@dataclass(frozen=True)
class RunRequest:
    """The properties of a requested run that the validation rules check."""

    learner_in: Callable[[Collection[str]], Any]
    loss_in: Callable[[Collection[str]], Any]
    log_loss: Any
    relaxed: Any
    equal_error: Any
    zero_cap: Any

    def refusals(self) -> dict[str, Any]:
        """Map each rejection reason to the condition that triggers it, in priority order."""
        is_classification_loss = self.loss_in(
            [loss.name for loss in CLASSIFICATION_LOSSES]
        )
        return {
            "no_probabilities": self.log_loss
            & ~self.learner_in(PROBABILISTIC_LEARNERS),
            "equal_and_relaxed": self.relaxed & self.equal_error,
            "unknown_learner": ~self.learner_in(
                sorted({learner_cls().family for learner_cls in LEARNERS.values()})
            ),
            "unknown_loss": ~self.learner_in([Linear.name]) & ~is_classification_loss,
        }

    def warnings(self) -> dict[str, Any]:
        """Map each non-fatal warning to the condition that triggers it."""
        is_rate_loss = self.loss_in(
            [loss.name for loss in CLASSIFICATION_LOSSES if loss.is_rate]
        )
        return {
            "zero_gamma": self.relaxed & self.zero_cap,
            "trivial_rate": ~self.relaxed & ~self.equal_error & is_rate_loss,
            "shifted_weights": self.equal_error
            & ~self.learner_in([PairedRegression.name]),
            "fallback": self.learner_in([Linear.name])
            & (self.equal_error | ~self.loss_in([SQUARED_LOSS.name])),
        }


def validate_runs(runs_df: DataFrame) -> DataFrame:
    """Return each run's ``refusal`` if it is invalid, otherwise its ``effective_loss``, ``run_mode`` and ``warnings``.

    Null flags default to false, a null ``gamma`` to 0, and null learner and loss names to empty strings.
    """
    learner = F.coalesce("learner", F.lit(""))
    loss = F.coalesce("loss", F.lit(""))
    request = RunRequest(
        learner_in=lambda names: learner.isin(*names),
        loss_in=lambda names: loss.isin(*names),
        log_loss=loss.endswith(LOG_LOSS.name),
        relaxed=F.col("relaxed").eqNullSafe(True),
        equal_error=F.col("equal_error").eqNullSafe(True),
        zero_cap=F.coalesce("gamma", F.lit(0.0)) == 0,
    )
    is_regression = learner == Linear.name
    rejection_reason = F.coalesce(
        *[F.when(condition, name) for name, condition in request.refusals().items()]
    )
    valid_run_columns = {
        "effective_loss": F.when(is_regression, SQUARED_LOSS.name).otherwise(loss),
        "run_mode": F.when(request.relaxed, RELAXED)
        .when(request.equal_error & ~is_regression, EQUAL_ERROR)
        .otherwise(MINIMAX),
        "warnings": F.array_compact(
            F.array(
                *[
                    F.when(condition, name)
                    for name, condition in request.warnings().items()
                ]
            )
        ),
    }
    return runs_df.withColumn("refusal", rejection_reason).select(
        "run_id",
        "refusal",
        *[
            F.when(F.col("refusal").isNull(), value).alias(name)
            for name, value in valid_run_columns.items()
        ],
    )
