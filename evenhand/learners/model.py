"""Fitted models and their serialisation to rows of a models table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from evenhand.functions.losses import PROBABILITY_FLOOR
from evenhand.plans.bounded import create_local_table

REGRESSION_LEARNER = "linear"
PROBABILISTIC_LEARNERS = ("logistic", "mlp")

# Losses below this bound are unaffected by probability clipping or rounding.
_UNCLIPPED_LOSS_BOUND = 12.0
_DOUBLE_LIST_TYPE = pa.list_(pa.float64())
_UNIT_TYPE = pa.struct({"bias": pa.float64(), "weights": _DOUBLE_LIST_TYPE})
_NODE_TYPE = pa.struct(
    {
        "feature": pa.int32(),
        **dict.fromkeys(["threshold", "row_count", "leaf_value"], pa.float64()),
    }
)
_LABEL_FIELDS = {
    "mixture_id": pa.int64(),
    "round_no": pa.int32(),
    "learner": pa.string(),
}
_LINEAR_FIELDS = {"intercept": pa.float64(), "coefficients": _DOUBLE_LIST_TYPE}
_FIELDS_BY_LEARNER = {
    "mlp": {**_LINEAR_FIELDS, "hidden_layers": pa.list_(pa.list_(_UNIT_TYPE))},
    "paired_trees": {"trees": pa.list_(pa.list_(_NODE_TYPE))},
}


class Scorer(Protocol):
    """A fitted model that can score feature rows and be serialised to a row of a models table."""

    def scores(self, features: np.ndarray) -> np.ndarray: ...

    def to_row(self) -> dict[str, Any]: ...


@dataclass(frozen=True)
class Model:
    """Zero or more ReLU layers followed by a single linear output.

    ``output`` holds the intercept followed by the coefficients. Each hidden layer has one such row per unit.
    """

    output: np.ndarray
    hidden: tuple[np.ndarray, ...] = ()

    def scores(self, features: np.ndarray) -> np.ndarray:
        for layer in self.hidden:
            features = np.maximum(layer[:, 0] + features @ layer[:, 1:].T, 0)
        return self.output[0] + features @ self.output[1:]

    def to_row(self) -> dict[str, Any]:
        layers = [
            [{"bias": unit[0], "weights": unit[1:]} for unit in layer.tolist()]
            for layer in self.hidden
        ]
        return {
            "intercept": float(self.output[0]),
            "coefficients": self.output[1:],
            "hidden_layers": layers,
        }

    @classmethod
    def from_row(cls, row: Mapping[str, Any]) -> Model:
        layers = row.get("hidden_layers") or ()
        hidden = tuple(
            np.array([[unit["bias"], *unit["weights"]] for unit in layer])
            for layer in layers
        )
        return cls(np.array([row["intercept"], *row["coefficients"]]), hidden)


def models_to_arrow(
    learner: str, models: Iterable[tuple[int, int, Scorer]]
) -> pa.Table:
    """Build an Arrow table with one row per (``mixture_id``, ``round_no``, model).

    Networks add ``hidden_layers`` to the linear columns; tree models replace them with ``trees``.
    """
    rows = [
        {
            "mixture_id": mixture_id,
            "round_no": round_no,
            "learner": learner,
            **model.to_row(),
        }
        for mixture_id, round_no, model in models
    ]
    return pa.Table.from_pylist(
        rows, pa.schema(_LABEL_FIELDS | _FIELDS_BY_LEARNER.get(learner, _LINEAR_FIELDS))
    )


def models_table(
    spark: SparkSession, learner: str, models: Iterable[tuple[int, int, Scorer]]
) -> DataFrame:
    return create_local_table(spark, models_to_arrow(learner, models))


def sigmoid(score: np.ndarray) -> np.ndarray:
    """Compute the logistic function. Numerically stable in both tails."""
    exp_neg_abs = np.exp(-np.abs(score))
    return np.where(score > 0, 1, exp_neg_abs) / (1 + exp_neg_abs)


def cross_entropy(label: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Compute the unclipped log loss from raw scores (logits)."""
    return np.log1p(np.exp(-np.abs(score))) + np.maximum((1 - 2 * label) * score, 0)


def log_loss(label: np.ndarray, probability: np.ndarray) -> np.ndarray:
    """Compute the reported log loss, clipping the probabilities first."""
    clipped = np.clip(probability, PROBABILITY_FLOOR, 1 - PROBABILITY_FLOOR)
    return -np.log(np.where(label > 0, clipped, 1 - clipped))


def clipped_loss(label: np.ndarray, score: np.ndarray, loss: np.ndarray) -> np.ndarray:
    """Compute :func:`log_loss`, reusing the precomputed :func:`cross_entropy` when clipping has no effect."""
    return (
        loss if loss.max() < _UNCLIPPED_LOSS_BOUND else log_loss(label, sigmoid(score))
    )


def row_costs(kind: str, label: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Compute per-row costs of the given kind: ``squared``, ``wrong``, ``log`` or ``wrong_log``."""
    if kind == "squared":
        return np.square(label - score)
    if kind == "wrong":
        return is_misclassified(label, score)
    loss = clipped_loss(label, score, cross_entropy(label, score))
    return loss if kind == "log" else loss * is_misclassified(label, score)


def is_misclassified(label: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Return a mask of misclassified rows. A strictly positive score predicts class 1."""
    return (score > 0) != (label > 0)
