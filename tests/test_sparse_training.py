import tracemalloc
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from evenhand import (
    DatasetSpec,
    Linear,
    Logistic,
    Network,
    PairedRegression,
    RunSettings,
    fit,
    prepare,
    train,
)
from evenhand.learners import (
    ConvergenceError,
    Perceptron,
    network,
    passes,
    quasi_newton,
)
from evenhand.learners.logistic import _row_terms
from evenhand.learners.model import Model
from evenhand.learners.sparse_blocks import SparseLayout
from tests import brute_force
from tests.helpers import assert_same_rows

pytestmark = pytest.mark.filterwarnings("ignore::UserWarning")

RNG = np.random.default_rng(3)
NUMERIC_FEATURES = RNG.normal(size=(500, 3))
X = np.column_stack(
    [
        NUMERIC_FEATURES * [1e-4, 1e5, 1] + [0, 0, 1e3],
        np.eye(4)[RNG.integers(4, size=500)],
        np.full(500, 7.0),
    ]
)
Y_CONTINUOUS = NUMERIC_FEATURES @ [1, -1, 0.1] + X[:, 3] + RNG.normal(size=500)
WEIGHTS = RNG.uniform(0.1, 2, 500)


def make_dense_and_sparse_dfs(spark, label, features=X):
    common_cols = {"label": label, "weight": WEIGHTS}
    sparse_cols = {
        "feature_positions": [np.flatnonzero(x) for x in features],
        "feature_values": [x[x != 0] for x in features],
    }
    return [
        spark.createDataFrame(pa.table({**common_cols, **cols}))
        for cols in ({"features": list(features)}, sparse_cols)
    ]


@pytest.mark.parametrize(
    "learner",
    [
        Logistic(),
        Logistic("l2", 0.05, penalty_in_loss=True),
        Logistic("l1", 0.05, penalty_in_loss=True),
        Logistic("l2", 0.05, intercept=False),
        Linear(),
    ],
)
def test_low_dimensional_sparse_fit_matches_dense(spark, learner):
    label = (Y_CONTINUOUS > 0) * 1.0 if learner.is_classifier else Y_CONTINUOUS * 1e6
    dense, sparse = (
        fit(df, 8, learner, F.col("weight"))
        for df in make_dense_and_sparse_dfs(spark, label)
    )
    np.testing.assert_allclose(
        sparse.model.scores(X), dense.model.scores(X), atol=1e-6 * label.max()
    )
    assert sparse.mean_costs == pytest.approx(dense.mean_costs, rel=1e-7)
    if getattr(learner, "penalty", None) == "l1":
        assert (
            (sparse.model.output == 0) == (dense.model.output == 0)
        ).all() and not dense.model.output[:7].all()


def test_sparse_fit_raises_when_not_converged(spark):
    _, sparse_df = make_dense_and_sparse_dfs(spark, (Y_CONTINUOUS > 0) * 1.0)
    with pytest.raises(ConvergenceError):
        fit(sparse_df, 8, Logistic(max_passes=2), F.col("weight"))


def test_sparse_network_fit_matches_dense(spark, monkeypatch):
    monkeypatch.setattr(network, "_ROUGH_LINE", 1e-10)
    x = np.column_stack([NUMERIC_FEATURES + 5, X[:, 3:6]])
    learner = Network((4, 3), max_epochs=12, weight_decay=0.01)
    dense, sparse = (
        fit(df, 6, learner, F.col("weight"))
        for df in make_dense_and_sparse_dfs(spark, (Y_CONTINUOUS > 0) * 1.0, x)
    )
    np.testing.assert_allclose(sparse.model.scores(x), dense.model.scores(x), atol=1e-7)


def test_perceptron_separates_sparse_rows_by_uncentered_and_one_hot_features(spark):
    _, sparse_df = make_dense_and_sparse_dfs(
        spark, (NUMERIC_FEATURES[:, 2] + 2 * X[:, 4] > 1) * 1.0
    )
    assert fit(sparse_df, 8, Perceptron(), F.col("weight")).mean_costs["wrong"] < 0.02


def measure_peak_bytes(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_block_aggregation_memory_scales_with_nonzeros_not_vector_width():
    layout = SparseLayout(1_000_000)
    model = Model(np.zeros(1_000_001))
    vectors = {
        "feature_positions": [[0, 999 * n + 1] for n in range(500)],
        "feature_values": [[0.3, 1.0]] * 500,
    }
    batch = pa.record_batch(
        {
            "cells": [[0]] * 500,
            "label": (Y_CONTINUOUS > 0) * 1.0,
            "mass": WEIGHTS,
            **vectors,
        }
    )
    (block,) = layout.unpack(layout.pack([batch]), None, 1)
    assert (
        measure_peak_bytes(
            partial(quasi_newton._sums, partial(_row_terms, np.ones(1)), model, block)
        )
        < 1 << 20
    )


def test_solver_aggregates_only_gradient_near_optimum():
    layout = SparseLayout(8)
    label = (Y_CONTINUOUS > 0) * 1.0
    vectors = {
        "feature_positions": [np.flatnonzero(x) for x in X],
        "feature_values": [x[x != 0] for x in X],
    }
    batch = pa.record_batch(
        {"cells": [[0]] * 500, "label": label, "mass": WEIGHTS, **vectors}
    )
    packed = list(layout.pack([batch]))
    array_counts = []

    def aggregate(kernels):
        sums = passes.reduce_sums(
            passes._scan(kernels.values(), layout, None, 1, packed), np.add
        )
        array_counts.append(len(sums[0]))
        return sums

    problem = quasi_newton.SparseProblem(
        partial(_row_terms, np.ones(1) / WEIGHTS.sum()), 8, ridge=1e-3
    )
    beta = passes.run_with_shared_passes({0: problem.solve(1e-9, 200)}, aggregate)[
        0
    ].model.output
    residuals = (
        WEIGHTS
        * (brute_force.probability(beta[0] + X @ beta[1:]) - label)
        / WEIGHTS.sum()
    )
    np.testing.assert_allclose(residuals @ X[:, 3:7] + 1e-3 * beta[4:8], 0, atol=1e-8)
    assert (array_counts[0], array_counts[-1]) == (5, 3)


def test_lasso_step_copies_only_active_coefficients():
    point = np.append(np.ones(10), np.zeros(200_000))
    problem = quasi_newton.SparseProblem(None, len(point) - 1, lasso=0.1)
    evaluation = quasi_newton._Evaluation(
        point, 1.0, point, np.ones(len(point)), np.zeros(1)
    )
    curvature_pairs = [quasi_newton._CurvaturePair.of(point, point)] * 50
    assert (
        measure_peak_bytes(
            partial(problem._direction, evaluation, point, curvature_pairs)
        )
        < 5 * point.nbytes
    )


def test_high_dimensional_training_aggregates_scale_linearly_with_feature_count(
    spark, monkeypatch
):
    aggregate_sizes = []
    original_total = passes.CachedRows.total

    def spy_total(cached_rows, kernels):
        sums = original_total(cached_rows, kernels)
        aggregate_sizes.append(sum(map(len, sums[0])))
        return sums

    monkeypatch.setattr(passes.CachedRows, "total", spy_total)
    monkeypatch.setattr(passes, "_MAX_TASK_VALUES", 60_000)
    monkeypatch.setattr(passes, "_MAX_COLLECTED_NUMBERS", 30_000)
    df = spark.range(90_000).selectExpr(
        "id", "1 AS team", "id % 30000 AS code", "int(id < 45000) AS y"
    )
    data = prepare(
        df, DatasetSpec("wide", "y", ("team",), ("id",), categorical=("code",))
    )
    model = train(
        data, RunSettings(Logistic("l2", 90_000.0), "Log-Loss", rounds=1)
    ).models.first()
    beta = np.array(model.coefficients)
    positive_counts = np.repeat([2, 1], 15_000)
    np.testing.assert_allclose(
        positive_counts - 3 * brute_force.probability(model.intercept + beta),
        beta,
        atol=1e-7,
    )
    assert max(aggregate_sizes) < 4 * 30_000


@pytest.mark.parametrize(
    ("label", "settings"),
    [
        (
            "passed",
            RunSettings(
                Logistic("l2", 100.0),
                "Log-Loss",
                2,
                test_size=0.25,
                groups_in_tables=True,
            ),
        ),
        (
            "passed",
            RunSettings(PairedRegression(), "FP", 2, equal_error=True, test_size=0.25),
        ),
        ("score", RunSettings(Linear(), "MSE", 2, cap=1.0, groups_in_tables=True)),
    ],
)
def test_sparse_training_history_matches_dense(spark, label, settings):
    groups = {"team": np.arange(500) % 3, "site": np.arange(500) % 2}
    features = {"x": X[:, 1], "kind": X[:, 3:7].argmax(axis=1).astype(str)}
    labels = {"score": Y_CONTINUOUS, "passed": Y_CONTINUOUS > 0}
    df = spark.createDataFrame(
        pa.table({"id": np.arange(500), **groups, **features, label: labels[label]})
    )
    spec = DatasetSpec("people", label, tuple(groups), ("id",))
    dense = train(prepare(df, spec), replace(settings, groups_in_tables=False))
    sparse = train(prepare(df, replace(spec, sparse=True)), settings)
    assert_same_rows(sparse.history, dense.history, rtol=1e-6, atol=1e-8)
