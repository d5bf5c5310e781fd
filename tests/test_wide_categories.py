"""Test that penalised logistic fits match for index-encoded and one-hot encoded high-cardinality categories."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from evenhand import (
    DatasetSpec,
    Logistic,
    PairedRegression,
    RunSettings,
    prepare,
    train,
)
from evenhand.learners import passes
from evenhand.learners.blocks import DenseLayout
from evenhand.learners.design import Design
from evenhand.learners.sums import reduce_sums
from tests.helpers import assert_same_rows

pytestmark = pytest.mark.filterwarnings("ignore::UserWarning")


def make_encoded_rows(num_rows, num_levels):
    """Return the layout, feature columns and labels of a synthetic dataset.

    The features are a numeric column with a large offset, two categorical columns with some unknown levels,
    a small-scale numeric column and a constant.
    """
    rng = np.random.default_rng(5)
    x = rng.normal(size=(2, num_rows))
    code = rng.integers(num_levels + 1, size=num_rows)
    kind = rng.integers(4, size=num_rows)
    label = (x[0] - x[1] + np.sin(code) + 2 * rng.normal(size=num_rows) > 0) * 1.0
    return (
        DenseLayout((1, num_levels, 1, 3, 1)),
        [x[0] + 1e3, code, x[1] * 1e-3, kind, np.full(num_rows, 7.0)],
        label,
    )


def fit_on_cells(learner, layout, columns, label):
    """Fit the learner on rows split into four cells, holding out the last cell."""
    cells = np.arange(len(label)) % 4
    weights = 1.0 + np.arange(len(label)) % 3
    train_mask = np.arange(4) < 3
    array_columns = {
        "cells": list(cells[:, None]),
        "features": list(np.column_stack(columns)),
    }
    batches = pa.table({**array_columns, "label": label, "mass": weights}).to_batches(
        len(label) // 2
    )
    blocks = [block for batch in batches for block in layout.pack([batch])]

    def aggregate(kernels, basis, combine=np.add):
        return reduce_sums(passes._scan(kernels, layout, basis, 4, blocks), combine)

    basis = learner.survey(
        layout,
        train_mask,
        lambda kernel, combine: aggregate([kernel], None, combine)[0],
    )
    design = Design(
        layout.width,
        basis,
        np.bincount(cells, weights),
        train_mask,
        weights[cells < 3].sum(),
        None,
    )
    solver = learner.fit(design, np.array([1, 2, 0.5, 0]))
    return passes.run_with_shared_passes(
        {0: solver}, lambda kernels: aggregate(kernels.values(), basis)
    )[0]


@pytest.mark.parametrize(
    "learner",
    [Logistic("l2", 0.5), Logistic("l1", 0.1), Logistic("l2", 0.5, intercept=False)],
)
def test_index_encoded_fit_matches_one_hot_fit(learner):
    layout, columns, label = make_encoded_rows(1500, 60)
    indexed_fit = fit_on_cells(learner, layout, columns, label)
    one_hot_fit = fit_on_cells(
        learner, DenseLayout((1,) * layout.width), layout.expanded(columns), label
    )
    np.testing.assert_allclose(
        indexed_fit.model.output, one_hot_fit.model.output, rtol=1e-8, atol=1e-9
    )
    for kind, costs in one_hot_fit.costs.items():
        np.testing.assert_allclose(indexed_fit.costs[kind], costs, rtol=1e-9)


def test_ridge_fit_does_not_materialise_one_hot_matrix():
    encoded_data = make_encoded_rows(12_000, 300)
    tracemalloc.start()
    try:
        fit_on_cells(Logistic("l2"), *encoded_data)
        assert tracemalloc.get_traced_memory()[1] < 6000 * 300 * 8
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    "settings",
    [
        RunSettings(Logistic("l2", 100.0), "Log-Loss", 2, test_size=0.25),
        RunSettings(Logistic("l2", 100.0), "Log-Loss", 1, groups_in_tables=True),
        RunSettings(PairedRegression(), "0/1 Loss", 2),
    ],
)
def test_index_encoded_run_matches_one_hot_run(spark, settings):
    (_, (x, *_), label), ids = make_encoded_rows(600, 40), np.arange(600)
    common_columns = {"id": ids, "team": ids % 3, "site": ids % 7, "x": x, "y": label}
    categorical_table = pa.table(
        {**common_columns, "code": [f"{row_id % 40:02d}" for row_id in ids]}
    )
    one_hot_table = pa.table({**common_columns, "code": list(np.eye(40)[ids % 40])})
    spec = DatasetSpec("people", "y", ("team", "site"), ("id",), classes=(0, 1))
    runs = [
        train(prepare(spark.createDataFrame(table), spec), settings)
        for table in (categorical_table, one_hot_table)
    ]
    assert_same_rows(runs[0].history, runs[1].history)
