"""Loss functions for training and auditing models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probabilities are clipped to stay at least this far from 0 and 1.
PROBABILITY_FLOOR = 1e-15


def log_loss(label: Column, probability: Column) -> Column:
    """Compute the natural-log loss from the probability of class 1, clipped to keep the result finite."""
    clipped = (
        F.when(probability < PROBABILITY_FLOOR, PROBABILITY_FLOOR)
        .when(probability > 1 - PROBABILITY_FLOOR, 1 - PROBABILITY_FLOOR)
        .otherwise(probability)
    )
    return -F.log(F.when(label == 1, clipped).when(label == 0, 1 - clipped))


@dataclass(frozen=True)
class Loss:
    """A per-row loss and the subset of rows it is averaged over to compute a group's error.

    Attributes:
        name: Name of the loss in settings and logs.
        column: Name of the audit table column that holds a group's mean loss.
        cost: ``squared``, ``wrong`` (0/1 loss), ``log``, or ``wrong_log`` (log loss on misclassified rows only).
        label_class: Class that the loss is restricted to, or None to include all rows.
    """

    name: str
    column: str
    cost: str
    label_class: int | None = None

    @property
    def is_rate(self) -> bool:
        return self.label_class is not None

    @property
    def needs_probability(self) -> bool:
        return self.cost in ("log", "wrong_log")

    def of(self, label: Column, prediction: Column, probability: Column) -> Column:
        """Return the per-row loss. If ``label_class`` is set, rows of the other class have a loss of 0."""
        if self.cost == "squared":
            return (label - prediction) * (label - prediction)
        if self.cost == "log":
            return log_loss(label, probability)
        is_error = label != prediction
        if self.is_rate:
            is_error = is_error & (label == self.label_class)
        if self.cost == "wrong":
            return is_error.cast("double")
        return F.when(is_error, log_loss(label, probability)).when(~is_error, 0.0)


SQUARED_LOSS = Loss("MSE", "squared_error", "squared")
ZERO_ONE_LOSS = Loss("0/1 Loss", "zero_one_loss", "wrong")
FALSE_POSITIVE_LOSS = Loss("FP", "fp_rate", "wrong", label_class=0)
FALSE_NEGATIVE_LOSS = Loss("FN", "fn_rate", "wrong", label_class=1)
LOG_LOSS = Loss("Log-Loss", "log_loss", "log")
FALSE_POSITIVE_LOG_LOSS = Loss("FP-Log-Loss", "fp_log_loss", "wrong_log", label_class=0)
FALSE_NEGATIVE_LOG_LOSS = Loss("FN-Log-Loss", "fn_log_loss", "wrong_log", label_class=1)

CLASSIFICATION_LOSSES = (
    ZERO_ONE_LOSS,
    FALSE_POSITIVE_LOSS,
    FALSE_NEGATIVE_LOSS,
    LOG_LOSS,
    FALSE_POSITIVE_LOG_LOSS,
    FALSE_NEGATIVE_LOG_LOSS,
)
LOSSES = {loss.name: loss for loss in (SQUARED_LOSS, *CLASSIFICATION_LOSSES)}


def is_rate_metric(metric: Column) -> Column:
    """Check whether a logged metric is restricted to one class. If so, the population error uses the 0/1 loss."""
    return metric.startswith("FP") | metric.startswith("FN")


def penalty(coefficients: Column, kind: str, inverse_strength: float) -> Column:
    """Compute the lasso (``l1``) or ridge (``l2``) penalty for an array of coefficients."""
    penalty_fns = {"l1": F.abs, "l2": lambda x: x * x / 2}
    if kind not in penalty_fns:
        raise ValueError(f"Unknown penalty {kind!r}; choose 'l1' or 'l2'.")
    total = F.aggregate(
        coefficients, F.lit(0.0), lambda acc, x: acc + penalty_fns[kind](x)
    )
    return total / inverse_strength
