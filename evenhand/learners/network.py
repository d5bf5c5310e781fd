"""A feed-forward classifier with sample weights, which Spark's built-in multilayer perceptron doesn't support."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Any, ClassVar

import numpy as np

from evenhand.learners.basis import Basis, ScaledBasis, solve_symmetric
from evenhand.learners.blocks import Block, DenseLayout
from evenhand.learners.design import Design, FitResult, Learner
from evenhand.learners.least_squares import Linear
from evenhand.learners.logistic import unpack_costs, aggregate_costs
from evenhand.learners.model import Model, cross_entropy, sigmoid
from evenhand.learners.passes import AnyBasis, Layout, Passes, PooledAggregator
from evenhand.learners.plateau import EarlyStopping

# These floors bound the initial scores when the classes are linearly separable or one class has zero weight.
_LEAST_UNEXPLAINED = 0.1
_LEAST_CLASS_SHARE = 1e-6
# A loose tolerance is enough for the linear fit that initialises a network on sparse data.
_ROUGH_LINE = 1e-3


def _gradients(
    layers: list[np.ndarray], weights: np.ndarray, block: Block
) -> list[np.ndarray]:
    """Compute the costs and per-layer gradients of the weighted loss. Each layer has one row per unit, bias first."""
    outputs = block.forward(layers[0])
    layer_inputs = []
    for layer in layers[1:]:
        activations = np.empty((len(outputs) + 1, len(block.label)))
        activations[0] = 1
        np.maximum(outputs, 0, out=activations[1:])
        layer_inputs.append(activations)
        outputs = layer @ activations
    (score,) = outputs

    delta = (block.weights(weights) * (sigmoid(score) - block.label))[None]
    gradients = []
    for layer, activations in zip(reversed(layers), reversed(layer_inputs)):
        gradients.append(delta @ activations.T)
        # The activations aren't needed again, so reuse their buffer for the backpropagated error.
        is_active = activations[1:] > 0
        delta = np.dot(layer[:, 1:].T, delta, out=activations[1:])
        delta *= is_active
    gradients.append(block.backward(delta))
    return [
        aggregate_costs(block, score, cross_entropy(block.label, score)),
        *reversed(gradients),
    ]


def _products(weights: np.ndarray, block: Block) -> list[np.ndarray]:
    values = np.vstack([block.terms, block.label])
    return [(values * block.weights(weights)) @ values.T]


def _label_sum(weights: np.ndarray, block: Block) -> list[np.ndarray]:
    return [np.array([block.weights(weights) @ block.label])]


def _fit_least_squares(
    design: Design, weights: np.ndarray
) -> Passes[tuple[np.ndarray, float, float]]:
    """Fit the label by least squares and return the parameters, label mean and explained variance."""
    if design.is_sparse:
        fit = yield from Linear(tolerance=_ROUGH_LINE).fit(design, weights)
        ((mean,),) = yield partial(_label_sum, weights)
        return (
            design.basis.from_features(fit.model.output),
            mean,
            mean * (1 - mean) - weights @ fit.costs["squared"],
        )
    (sums,) = yield partial(_products, weights)
    gram = sums.reshape(design.basis.terms + 1, -1)
    parameters = solve_symmetric(gram[:-1, :-1], gram[:-1, -1])
    return parameters, gram[0, -1], parameters @ gram[:-1, -1] - gram[0, -1] ** 2


def _linear_log_odds(design: Design, weights: np.ndarray) -> Passes[np.ndarray]:
    """Approximate a logistic fit with linear discriminant analysis, which takes only one pass on dense data."""
    parameters, mean, explained_var = yield from _fit_least_squares(design, weights)
    positive_rate = np.clip(mean, _LEAST_CLASS_SHARE, 1 - _LEAST_CLASS_SHARE)
    residual_var = max(
        positive_rate * (1 - positive_rate) - explained_var,
        _LEAST_UNEXPLAINED * positive_rate * (1 - positive_rate),
    )
    class_midpoint = (
        positive_rate
        + explained_var * (1 / positive_rate - 1 / (1 - positive_rate)) / 2
    )
    log_odds = parameters / residual_var
    log_odds[0] += (
        np.log(positive_rate / (1 - positive_rate)) - class_midpoint / residual_var
    )
    return log_odds


def _initial_layers(
    sizes: list[int], linear_parameters: np.ndarray, seed: int
) -> list[np.ndarray]:
    """Initialise the layers to reproduce a linear score, since narrow networks often stall with fully random weights.

    The first two units of each layer carry the score's positive and negative parts. The remaining units are randomly
    initialised and only begin to affect the output during training.
    """
    rng = np.random.default_rng(seed)
    layers = [
        rng.normal(0, (fan_in + 1) ** -0.5, (fan_out, fan_in + 1))
        for fan_in, fan_out in pairwise(sizes)
    ]
    for layer in layers:
        signs = np.array([1.0, -1.0])[: len(layer)]
        layer[:2] = np.outer(signs, linear_parameters)
        linear_parameters = np.pad(signs, (1, len(layer) - len(signs)))
    return layers


@dataclass(frozen=True)
class DescentState:
    """Optimiser state: the ``layers`` and their momentum ``velocities``. The first layer takes the design's terms."""

    layers: list[np.ndarray]
    velocities: list[np.ndarray]

    @classmethod
    def at_rest(cls, layers: list[np.ndarray]) -> DescentState:
        return cls(layers, [np.zeros_like(layer) for layer in layers])

    def to_notes(self) -> dict[str, Any]:
        return {
            name: [array.tolist() for array in arrays]
            for name, arrays in vars(self).items()
        }

    @classmethod
    def from_notes(cls, notes: Mapping[str, Any]) -> DescentState:
        return cls(
            **{name: list(map(np.array, arrays)) for name, arrays in notes.items()}
        )


class EpochRunner:
    """Runs gradient descent epochs for a network with a fixed design and cell weights."""

    def __init__(self, options: Network, design: Design, weights: np.ndarray) -> None:
        self._options = options
        self._basis = design.basis
        self.weights = weights / (weights @ design.mass)
        # In basis coordinates, weight decay is steep for low-variance features, so damp the first layer's updates.
        self._damped = design.basis.damping(
            options.learning_rate * options.weight_decay
        )

    def run(self, state: DescentState) -> Passes[tuple[float, FitResult, DescentState]]:
        """Run one pass and return the objective and fit at the current state, along with the updated state."""
        options, layers = self._options, state.layers
        cost_sums, *gradient_sums = yield partial(_gradients, layers, self.weights)
        loss, costs = unpack_costs(cost_sums)
        model_layers = [self._basis.to_features(layers[0]), *layers[1:]]
        objective = self.weights @ loss + options.weight_decay / 2 * sum(
            np.sum(layer**2) for layer in model_layers
        )
        fit = FitResult(
            Model(model_layers[-1][0], tuple(model_layers[:-1])), costs, hint=state
        )

        first_gradient, *other_gradients = (
            gradient.reshape(layer.shape)
            for gradient, layer in zip(gradient_sums, layers)
        )
        gradients = [
            self._damped(
                first_gradient
                + options.weight_decay * self._basis.to_term_sums(model_layers[0])
            )
        ]
        gradients += [
            gradient + options.weight_decay * layer
            for gradient, layer in zip(other_gradients, layers[1:])
        ]
        velocities = [
            options.momentum * velocity + gradient
            for velocity, gradient in zip(state.velocities, gradients)
        ]
        updated_layers = [
            layer - options.learning_rate * velocity
            for layer, velocity in zip(layers, velocities)
        ]
        return float(objective), fit, DescentState(updated_layers, velocities)


@dataclass(frozen=True)
class Network(Learner):
    """A network with ReLU layers and a logistic output, trained by full-batch gradient descent with momentum.

    Each epoch is one pass over all rows, and the best epoch's model is returned. If ``design.journal`` is set, the
    layers and momentum are checkpointed during training, so an interrupted fit resumes and produces the same result.

    Attributes:
        hidden: The number of units in each hidden layer. A float is a fraction of the number of features.
        learning_rate: The gradient descent step size.
        momentum: The fraction of the previous update carried into the next.
        weight_decay: The L2 penalty strength. Half this value times the sum of squared weights and biases, in the
            original feature space, is added to the loss.
        max_epochs: The maximum number of training epochs.
        tolerance: The minimum total improvement over ``patience`` epochs to keep training. 0 disables early stopping.
        patience: The early stopping window, in epochs. See ``tolerance``.
        seed: The random seed for weight initialisation.
        warm_start: Whether each round starts from the previous round's layers and momentum.
        standardize: Whether to train on standardised features. The model is converted back to the original scale.
    """

    name: ClassVar[str] = "mlp"

    hidden: tuple[int | float, ...] = (0.5,)
    learning_rate: float = 0.1
    momentum: float = 0.9
    weight_decay: float = 0.0
    max_epochs: int = 2000
    tolerance: float = 1e-4
    patience: int = 10
    seed: int = 0
    warm_start: bool = True
    standardize: bool = True

    @property
    def depends_on_scale(self) -> bool:
        return self.weight_decay > 0

    def basis(self, factor: np.ndarray) -> Basis:
        return Basis.from_factor(factor, intercept=True, decorrelate=False)

    def survey(
        self, layout: Layout, training: np.ndarray, aggregate: PooledAggregator
    ) -> AnyBasis:
        if self.standardize:
            return super().survey(layout, training, aggregate)
        if isinstance(layout, DenseLayout):
            return Basis.identity(layout.width)
        return ScaledBasis(np.zeros(layout.width), np.ones(layout.width))

    def fit(
        self, design: Design, weights: np.ndarray, previous: FitResult | None = None
    ) -> Passes[FitResult]:
        runner = EpochRunner(self, design, weights)
        early_stopping = EarlyStopping(self.tolerance, self.patience)
        checkpointer = design.journal
        if checkpoint := checkpointer and checkpointer.last():
            epoch, state, early_stopping.recent = (
                checkpoint["epochs"],
                DescentState.from_notes(checkpoint["next"]),
                checkpoint["recent"],
            )
            _, early_stopping.fit, _ = yield from runner.run(
                DescentState.from_notes(checkpoint["best"])
            )
        else:
            epoch, state = 0, (yield from self._start(design, runner.weights, previous))
        while epoch < self.max_epochs and not early_stopping.has_stalled:
            objective, fit, state = yield from runner.run(state)
            early_stopping.offer(objective, fit)
            epoch += 1
            if checkpointer and (
                epoch % checkpointer.every == 0
                or epoch == self.max_epochs
                or early_stopping.has_stalled
            ):
                snapshots = {
                    "next": state.to_notes(),
                    "best": early_stopping.fit.hint.to_notes(),
                }
                checkpointer.note(
                    {"epochs": epoch, "recent": early_stopping.recent, **snapshots}
                )
        return early_stopping.fit

    def _start(
        self, design: Design, weights: np.ndarray, previous: FitResult | None
    ) -> Passes[DescentState]:
        if self.warm_start and previous:
            return previous.hint
        if (
            self.warm_start
            and design.journal
            and (checkpoint := design.journal.preceding.last())
        ):
            return DescentState.from_notes(checkpoint["best"])
        hidden_sizes = [
            max(1, int(size * design.width)) if isinstance(size, float) else size
            for size in self.hidden
        ]
        linear_parameters = yield from _linear_log_odds(design, weights)
        return DescentState.at_rest(
            _initial_layers(
                [design.basis.terms - 1, *hidden_sizes, 1], linear_parameters, self.seed
            )
        )
