"""Evenhand: measure and reduce the gap in model error between groups, on Spark."""

import sys

from pyspark import cloudpickle

from evenhand.learners import (
    Linear,
    Logistic,
    Network,
    PairedRegression,
    PairedTrees,
    Perceptron,
    fit,
)
from evenhand.operators.prepare import DatasetSpec, Prepared, prepare
from evenhand.sources.dataset_store import DatasetStore
from evenhand.training.experiment import Experiment, run_experiment
from evenhand.training.result import Result
from evenhand.training.resume import train_resumably
from evenhand.training.settings import RunSettings
from evenhand.training.store import ResultStore
from evenhand.training.sweep import sweep
from evenhand.training.trainer import train

# Pickle the few functions that run inside tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "DatasetSpec",
    "DatasetStore",
    "Experiment",
    "Linear",
    "Logistic",
    "Network",
    "PairedRegression",
    "PairedTrees",
    "Perceptron",
    "Prepared",
    "Result",
    "ResultStore",
    "RunSettings",
    "fit",
    "prepare",
    "run_experiment",
    "sweep",
    "train",
    "train_resumably",
]
