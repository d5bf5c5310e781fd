from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from evenhand import DatasetSpec, ResultStore, RunSettings, prepare, train
from evenhand.functions.losses import ZERO_ONE_LOSS
from evenhand.learners import PairedTrees, passes, trees
from evenhand.operators.scoring import score_by_sampled_model, score_rows, tree_nodes
from tests.helpers import assert_same_rows

pytestmark = pytest.mark.filterwarnings("ignore::UserWarning")

SPEC = DatasetSpec("shops", "y", ("team",), ("id",))
TREE_SETTINGS = RunSettings(PairedTrees(max_depth=4), ZERO_ONE_LOSS.name, rounds=2)


@pytest.fixture(scope="module")
def table(spark):
    """Return data with labels inverted for three shops and a mostly zero `balance` that takes both signs."""
    rng = np.random.default_rng(8)
    x = rng.normal(size=800)
    shop = rng.integers(25, size=800)
    balance = rng.choice([-3, 0, 0, 0, 1, 8], 800)
    y = ((x > 0.4) | (balance < 0)) ^ (shop < 3) ^ (rng.random(800) < 0.05)
    features = {
        "shop": shop.astype(str),
        "x": x,
        "balance": balance,
        "same": 1.0,
        "none": 0.0,
    }
    return spark.createDataFrame(
        pd.DataFrame({"id": range(800), "team": rng.choice(3, 800), **features, "y": y})
    )


@pytest.fixture(scope="module")
def dense(table):
    return train(prepare(table, SPEC), replace(TREE_SETTINGS, test_size=0.2))


@pytest.mark.parametrize("in_tables", [False, True])
def test_sparse_trees_match_dense_with_few_nodes_per_pass(
    table, dense, monkeypatch, in_tables
):
    monkeypatch.setattr(trees, "MAX_PASS_BINS", 1500)
    settings = replace(TREE_SETTINGS, test_size=0.2, groups_in_tables=in_tables)
    nodes_df = tree_nodes(
        train(prepare(table, replace(SPEC, sparse=True)), settings).models
    )
    assert_same_rows(nodes_df, tree_nodes(dense.models))
    assert (
        not nodes_df.where("feature < 25").isEmpty()
        and not nodes_df.where("feature = 26 AND threshold < 0").isEmpty()
    )


def test_categorical_splits_are_evaluated_on_executors_in_one_pass_per_depth(
    spark, monkeypatch
):
    df = spark.range(0, 6000, 1, 4).selectExpr(
        "id",
        "1 AS team",
        "id % 1500 AS code",
        "id % 7 AS x",
        "code % 300 = 7 OR pmod(hash(id), 28) < x AS y",
    )
    spec = replace(SPEC, categorical=("code",))
    settings = replace(TREE_SETTINGS, rounds=1)
    expected_df = tree_nodes(train(prepare(df, spec), settings).models)
    aggregate_sizes = []
    original_total = passes.CachedRows.total

    def spy_total(cached_rows, kernels):
        sums = original_total(cached_rows, kernels)
        aggregate_sizes.append(sum(map(len, sums[0])))
        return sums

    monkeypatch.setattr(passes.CachedRows, "total", spy_total)
    monkeypatch.setattr(trees, "MAX_PASS_BINS", 1500)
    for name in ("_MAX_TASK_VALUES", "_MAX_COLLECTED_NUMBERS", "_NUMBERS_PER_LANE"):
        monkeypatch.setattr(passes, name, 5000)
    nodes_df = tree_nodes(
        train(prepare(df, replace(spec, sparse=True)), settings).models
    )
    assert_same_rows(nodes_df, expected_df)
    assert not nodes_df.where("feature < 1500").isEmpty()
    assert (
        len(aggregate_sizes) == settings.learner.max_depth + 1
        and max(aggregate_sizes) < 1500
    )


def test_sparse_tree_scoring_matches_dense(table, dense):
    dfs = [
        prepare(table, replace(SPEC, sparse=is_sparse)).rows
        for is_sparse in (True, False)
    ]
    cols = ["id", "round_no", "score"]
    width = dense.encoding.width
    assert_same_rows(*(score_rows(df, dense.models, width).select(cols) for df in dfs))
    assert_same_rows(
        *(
            score_by_sampled_model(df, ["id"], dense.models, width, seed=3).select(cols)
            for df in dfs
        )
    )


def test_stored_tree_finds_high_cardinality_splits_with_bounded_aggregates(
    spark, monkeypatch, tmp_path
):
    aggregate_sizes = []
    original_total = passes.CachedRows.total

    def spy_total(cached_rows, kernels):
        sums = original_total(cached_rows, kernels)
        aggregate_sizes.append(sum(map(len, sums[0])))
        return sums

    monkeypatch.setattr(passes.CachedRows, "total", spy_total)
    df = spark.range(120_000).selectExpr(
        "id", "1 AS team", "id % 60000 AS code", "code IN (7, 31000, 59999) AS y"
    )
    result = train(
        prepare(df, replace(SPEC, categorical=("code",))),
        replace(TREE_SETTINGS, rounds=1),
    )
    stored = ResultStore(spark, str(tmp_path)).save("levels", result)
    assert {node.feature for node in tree_nodes(stored.models).collect()} == {
        7,
        31_000,
        59_999,
        None,
    }
    assert (
        stored.score(df, [ZERO_ONE_LOSS]).groupBy().sum(ZERO_ONE_LOSS.column).first()[0]
        == 0
    )
    assert max(aggregate_sizes) <= 2 * trees.MAX_PASS_BINS
