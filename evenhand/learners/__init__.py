"""Weighted learners. Spark reduces the rows to small aggregates, and only the update step runs on the driver."""

from evenhand.learners.design import ConvergenceError, Learner
from evenhand.learners.least_squares import Linear, PairedRegression
from evenhand.learners.logistic import Logistic
from evenhand.learners.network import Network
from evenhand.learners.perceptron import Perceptron
from evenhand.learners.single import fit
from evenhand.learners.trees import PairedTrees

LEARNERS = {
    learner.name: learner
    for learner in (
        Linear,
        Logistic,
        PairedRegression,
        PairedTrees,
        Perceptron,
        Network,
    )
}

__all__ = [
    "LEARNERS",
    "ConvergenceError",
    "Learner",
    "Linear",
    "Logistic",
    "Network",
    "PairedRegression",
    "PairedTrees",
    "Perceptron",
    "fit",
]
