from contextlib import closing
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD
from pyspark.errors import PythonException
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from evenhand import Linear, Logistic, Network, PairedRegression, Perceptron, fit
from evenhand.learners import ConvergenceError, blocks, network, passes
from evenhand.learners.basis import Basis
from evenhand.learners.spark_ml import PairedRegressors
from evenhand.operators import factors
from tests import brute_force
from tests.brute_force import add_intercept
from tests.helpers import (
    as_pandas,
    count_jobs,
    simulate_executor_loss,
    get_query_plan,
    setting,
)

RNG = np.random.default_rng(11)
X = RNG.normal(size=(600, 3))
WEIGHTS = RNG.uniform(0.1, 2, 600)
Y_CONTINUOUS = X @ [1, -2, 0] + 3 + RNG.normal(size=600)
Y_BINARY = (Y_CONTINUOUS > 2) * 1.0


@pytest.fixture
def table(spark):
    def build_df(x, y, weights=WEIGHTS):
        return spark.createDataFrame(
            pa.table({"features": list(x), "label": y, "weight": weights})
        )

    return build_df


def fitted(rows, learner):
    return fit(rows, len(rows.first().features), learner, F.col("weight"))


def test_reduce_to_factors_preserves_weighted_gram_matrix(spark, table, monkeypatch):
    monkeypatch.setattr(factors, "_CORES_PER_LANE", 1)
    monkeypatch.setattr(factors, "_BUFFER_BYTES", 1)
    df = table(X, Y_CONTINUOUS).withColumn(
        "the.key", F.when(F.col("label") > 0, F.floor("label"))
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "17"):
        group_factors = factors.reduce_to_factors(
            df, ["the.key"], 3, F.col("weight")
        ).collect()
    assert sum(group.row_count for group in group_factors) == 600
    for key, row_count, weight_sum, label_bound, factor in group_factors:
        mask = Y_CONTINUOUS <= 0 if key is None else np.floor(Y_CONTINUOUS) == key
        values = add_intercept(np.column_stack([X, Y_CONTINUOUS]))[mask]
        r_factor = np.reshape(factor, (-1, 5))
        assert (row_count, weight_sum, label_bound) == (
            mask.sum(),
            pytest.approx(WEIGHTS[mask].sum()),
            abs(Y_CONTINUOUS[mask]).max(),
        )
        assert len(r_factor) <= 5
        np.testing.assert_allclose(
            r_factor.T @ r_factor, (values.T * WEIGHTS[mask]) @ values, atol=1e-9
        )


def test_blocks_preserve_exact_values_and_merge_duplicate_rows():
    features = [[1.0, 300.0, 0.5, 0.1, 1e300], [0.0, -2.0, 70000.0, 3.0, -1.0]] * 3
    batch = pa.record_batch(
        {
            "cells": [[1], [0]] * 3,
            "label": [1.0] * 6,
            "mass": [0.5] * 6,
            "features": features,
        }
    )
    layout = blocks.DenseLayout((1,) * 5)
    (block,) = layout.unpack(layout.pack([batch]), Basis(np.eye(6)), 2)
    assert block.terms[1:].T.tolist() == features[1::-1] and block.by_cell(
        block.label
    ).tolist() == [1.5, 1.5]


def test_packing_bounds_buffer_size_and_preserves_values_across_batch_dtypes():
    rng = np.random.default_rng(2)
    layout = blocks.DenseLayout((1,) * 20)
    inputs = []

    def generate_batches():
        for scale in [1, 300, 0.5, 0.1] * 5:
            inputs.append(rng.integers(100, size=(10_000, 20)) * float(scale))
            features = pa.FixedSizeListArray.from_arrays(inputs[-1].ravel(), 20)
            ones = np.ones(10_000)
            yield pa.record_batch(
                {
                    "cells": [[0]] * 10_000,
                    "label": ones,
                    "mass": ones,
                    "features": features,
                }
            )

    packed = layout.pack(generate_batches())
    first_batch = next(packed)
    assert sum(matrix.nbytes for matrix in inputs) < 16 << 20
    unpacked = np.vstack(
        [block.matrix for block in layout.unpack([first_batch, *packed], None, 1)]
    )
    np.testing.assert_array_equal(
        np.sort(unpacked, axis=0), np.sort(np.vstack(inputs), axis=0)
    )


@pytest.mark.parametrize(
    ("learner", "y", "plain"),
    [
        (Linear(), Y_CONTINUOUS, brute_force.least_squares),
        (Logistic(), Y_BINARY, brute_force.logistic),
    ],
)
def test_scores_are_invariant_to_rescaled_constant_and_collinear_features(
    table, learner, y, plain
):
    degenerate_x = np.column_stack(
        [
            X * [1e-8, 1e9, 1] + [0, 0, 1e4],
            np.full(600, 0.04),
            np.zeros(600),
            X[:, 0] - X[:, 1],
        ]
    )
    expected = add_intercept(X) @ plain(add_intercept(X), y, WEIGHTS)
    np.testing.assert_allclose(
        fitted(table(degenerate_x, y), learner).model.scores(degenerate_x),
        expected,
        atol=1e-8,
    )


@pytest.mark.parametrize(
    ("learner", "y", "plain"),
    [
        (Linear(intercept=False), Y_CONTINUOUS, brute_force.least_squares),
        (Logistic(intercept=False), Y_BINARY, brute_force.logistic),
    ],
)
def test_fit_without_intercept_matches_reference(table, learner, y, plain):
    np.testing.assert_allclose(
        fitted(table(X, y), learner).model.output, [0, *plain(X, y, WEIGHTS)], atol=1e-9
    )


def test_underdetermined_regression_fits_exactly(table):
    np.testing.assert_allclose(
        fitted(table(X[:2], Y_CONTINUOUS[:2], WEIGHTS[:2]), Linear()).model.scores(
            X[:2]
        ),
        Y_CONTINUOUS[:2],
    )


@pytest.mark.parametrize("penalty", ["l1", "l2"])
def test_regularized_logistic_regression_matches_spark_ml(table, penalty):
    df, inverse_strength = table(X, Y_BINARY), 0.05
    spark_model = LogisticRegression(
        weightCol="weight",
        regParam=1 / (inverse_strength * WEIGHTS.sum()),
        elasticNetParam=float(penalty == "l1"),
        standardization=False,
        tol=1e-10,
    ).fit(df.withColumn("features", array_to_vector("features")))
    result = fitted(df, Logistic(penalty, inverse_strength, penalty_in_loss=True))
    np.testing.assert_allclose(
        result.model.output,
        [spark_model.intercept, *spark_model.coefficients],
        atol=1e-4,
    )
    beta = result.model.output[1:]
    unpenalized_loss = np.average(
        brute_force.log_losses(Y_BINARY, result.model.scores(X)), weights=WEIGHTS
    )
    penalty_term = np.abs(beta).sum() if penalty == "l1" else beta @ beta / 2
    assert result.mean_costs["log"] == pytest.approx(
        unpenalized_loss + penalty_term / inverse_strength
    )


def test_paired_regression_with_signed_weights_matches_two_spark_ml_regressions(table):
    df = table(X, Y_BINARY, WEIGHTS - 0.5)
    scored_pdf = as_pandas(
        PairedRegressors.fit(LinearRegression(), df, F.col("weight")).score(df)
    )
    expected = fitted(df, PairedRegression()).model.scores(X)
    np.testing.assert_allclose(
        scored_pdf[["score", "prediction"]].T, [expected, expected > 0], atol=1e-9
    )


def test_tree_aggregation_of_partial_sums_gives_same_model(spark, table, monkeypatch):
    expected = fitted(table(X, Y_BINARY), Logistic()).model.output
    monkeypatch.setattr(blocks, "_ROWS_PER_BLOCK", 20)
    monkeypatch.setattr(passes, "_MAX_TASK_VALUES", 400)
    monkeypatch.setattr(passes, "FAN_IN", 2)
    np.testing.assert_allclose(
        fitted(table(X, Y_BINARY), Logistic()).model.output, expected, atol=1e-12
    )


def test_fit_recovers_from_executor_loss_before_every_pass(spark, table, monkeypatch):
    expected = fitted(table(X, Y_BINARY), Logistic()).model.output
    original_total = passes.CachedRows.total

    def total_after_executor_loss(cached, kernels):
        simulate_executor_loss(spark)
        return original_total(cached, kernels)

    monkeypatch.setattr(passes, "_MAX_TASK_VALUES", 800)
    monkeypatch.setattr(passes.CachedRows, "total", total_after_executor_loss)
    np.testing.assert_allclose(
        fitted(table(X, Y_BINARY), Logistic()).model.output, expected, atol=1e-12
    )


def test_fit_raises_when_not_converged(table):
    with pytest.raises(ConvergenceError):
        fitted(table(X, Y_BINARY), Logistic(max_passes=2))


def test_logistic_converges_under_quasi_complete_separation(table):
    rare_level = (np.arange(600) < 10) * Y_BINARY
    scores = fitted(
        table(np.column_stack([X, rare_level]), Y_BINARY), Logistic()
    ).model.scores(np.column_stack([X, rare_level]))
    is_common = rare_level == 0
    expected = add_intercept(X[is_common]) @ brute_force.logistic(
        add_intercept(X[is_common]), Y_BINARY[is_common], WEIGHTS[is_common]
    )
    np.testing.assert_allclose(scores[is_common], expected, atol=1e-7)
    assert scores[~is_common].min() > 20


@pytest.mark.parametrize("labels", [np.ones(600), Y_BINARY * 2, np.arange(600.0)])
def test_classifier_requires_zero_one_labels_with_both_classes(table, labels):
    with pytest.raises(ValueError, match="both classes"):
        fitted(table(X, labels), Logistic())


def test_rejects_negative_weights(table):
    with pytest.raises(PythonException, match="negative"):
        fitted(table(X, Y_CONTINUOUS, WEIGHTS - 1), Linear())


def test_perceptron_separates_imbalanced_classes(table):
    skewed_x = np.exp(X)
    assert (
        fitted(
            table(skewed_x, (skewed_x @ [1, -2, 1] > 2) * 1.0), Perceptron(patience=12)
        ).mean_costs["wrong"]
        < 0.02
    )


@pytest.mark.parametrize("kind", [Perceptron, Network])
def test_zero_tolerance_disables_early_stopping(spark, table, kind):
    df = table(X, Y_BINARY)
    job_counts = [
        count_jobs(
            spark, partial(fitted, df, kind(max_epochs=epochs, tolerance=0, patience=2))
        )
        for epochs in (1, 15)
    ]
    assert job_counts[1] - job_counts[0] == 14


def test_cached_rows_repartitions_skewed_but_not_balanced_input(spark, monkeypatch):
    monkeypatch.setattr(passes, "_MAX_TASK_VALUES", 100)
    df = spark.range(0, 800, 1, 4).selectExpr(
        "array(0) AS cells",
        "1D AS label",
        "1D AS mass",
        "array(double(id)) AS features",
    )
    for predicate, is_rebalanced in (
        ("features[0] % 4 = 0", False),
        ("features[0] < 200", True),
    ):
        with closing(
            passes.CachedRows(df.where(predicate), 1, blocks.DenseLayout((1,)))
        ) as cached:
            assert ("RoundRobin" in get_query_plan(cached._blocks)) == is_rebalanced


def test_cached_rows_repartitions_when_partition_count_is_not_divisible_by_task_count(
    spark, monkeypatch
):
    monkeypatch.setattr(passes, "_MAX_TASK_VALUES", 400)
    df = spark.range(0, 800, 1, 5).selectExpr(
        "array(0) AS cells",
        "1D AS label",
        "1D AS mass",
        "array(double(id)) AS features",
    )
    with closing(passes.CachedRows(df, 1, blocks.DenseLayout((1,)))) as cached:
        assert "RoundRobin" in get_query_plan(cached._blocks)


def test_long_fit_switches_to_rdd_cache_and_recovers_from_executor_loss(
    spark, table, monkeypatch
):
    expected = fitted(table(X, Y_BINARY), Logistic()).model.output
    original_total = passes.CachedRows.total
    used_rdd = []

    def total_after_executor_loss(cached, kernels):
        simulate_executor_loss(spark)
        used_rdd.append(isinstance(cached._batches, RDD))
        return original_total(cached, kernels)

    monkeypatch.setattr(passes, "_FEW_PASSES", 2)
    monkeypatch.setattr(passes, "_MAX_TASK_VALUES", 800)
    monkeypatch.setattr(passes, "_MAX_COLLECTED_NUMBERS", 1)
    monkeypatch.setattr(passes, "_NUMBERS_PER_LANE", 1)
    monkeypatch.setattr(passes.CachedRows, "total", total_after_executor_loss)
    np.testing.assert_allclose(
        fitted(table(X, Y_BINARY), Logistic()).model.output, expected, atol=1e-12
    )
    assert (used_rdd[0], used_rdd[-1]) == (False, True)


def test_epoch_does_not_materialize_standardized_features():
    block = blocks.Block(
        np.zeros((1, 600)), np.vstack([Y_BINARY, WEIGHTS, X.T]), Basis(np.eye(4)), 1
    )
    network._gradients([np.ones((2, 4)), np.ones((1, 3))], np.ones(1), block)
    assert block._terms.cache_info().misses == 0


def test_network_gradients_match_finite_differences():
    block = blocks.Block(
        np.zeros((1, 600)), np.vstack([Y_BINARY, WEIGHTS, X.T]), Basis(np.eye(4)), 1
    )
    layers = [RNG.normal(size=shape) / 2 for shape in [(4, 4), (3, 5), (1, 4)]]
    totals, *gradients = network._gradients(layers, np.ones(1), block)
    for layer, gradient in zip(layers, gradients):
        for index in np.ndindex(layer.shape):
            layer[index] += 1e-7
            numerical_gradient = (
                network._gradients(layers, np.ones(1), block)[0][0, 0] - totals[0, 0]
            ) / 1e-7
            layer[index] -= 1e-7
            assert gradient[index] == pytest.approx(
                numerical_gradient, rel=1e-4, abs=1e-4
            )


def test_network_learns_xor(table):
    xor_labels = (X[:, 0] * X[:, 1] > 0) * 1.0
    result = fitted(
        table(X[:, :2], xor_labels),
        Network(hidden=(8, 3.0), max_epochs=60, patience=60),
    )
    assert [len(layer) for layer in result.model.hidden] == [8, 6]
    assert ((result.model.scores(X[:, :2]) > 0) == xor_labels).mean() > 0.93
