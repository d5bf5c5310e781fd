from dataclasses import replace
from functools import reduce

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression

from evenhand import (
    DatasetSpec,
    ResultStore,
    RunSettings,
    prepare,
    sweep,
    train,
    train_resumably,
)
from evenhand.functions.losses import ZERO_ONE_LOSS
from evenhand.learners import PairedRegression, PairedTrees, thresholds
from evenhand.learners.blocks import Block
from evenhand.operators.scoring import score_rows, tree_nodes
from evenhand.training.any_regressor import RegressorMixture, train_with_regressor
from tests.helpers import assert_same_rows, get_query_plan

pytestmark = pytest.mark.filterwarnings("ignore::UserWarning")

SPEC = DatasetSpec("rings", "y", ("team", "site"), ("id",))
TREE_SETTINGS = RunSettings(PairedTrees(max_depth=4), ZERO_ONE_LOSS.name, rounds=2)


@pytest.fixture(scope="module")
def table(spark):
    """Generate points labelled by box membership, which is not linearly separable. One feature has a large offset."""
    rng = np.random.default_rng(6)
    x, z = rng.normal(size=(2, 900))
    groups = {"team": rng.choice(list("abc"), 900), "site": rng.integers(2, size=900)}
    features = {"x": x, "z": z + 1e6, "same": 3.0, "kind": rng.choice(list("pqr"), 900)}
    y = ((abs(x) < 1) & (abs(z) < 1)) ^ (rng.random(900) < 0.05)
    return spark.createDataFrame(
        pd.DataFrame({"id": range(900), **groups, **features, "y": y})
    ).coalesce(2)


def test_saved_mixture_reproduces_training_error_with_constant_plan_size(
    spark, table, tmp_path
):
    data = prepare(table, SPEC)
    store = ResultStore(spark, str(tmp_path))
    store.save("trees", train(data, replace(TREE_SETTINGS, rounds=3)))
    loaded = store.load("trees")
    assert loaded.runs.first().population_error < 0.1

    expected = (
        loaded.group_summary()
        .where("group_type = 'team'")
        .select("group_value", "mixture_error")
    )
    predictions_df = score_rows(data.rows, loaded.models, data.encoding.width)
    loss_df = predictions_df.selectExpr(
        "team", "double(prediction != label) AS zero_one_loss"
    )
    for scored_df in (
        loss_df,
        loaded.score(table, [ZERO_ONE_LOSS]),
        loaded.score(table, [ZERO_ONE_LOSS], streamed=True),
    ):
        assert_same_rows(
            scored_df.groupBy("team").avg(ZERO_ONE_LOSS.column).toDF(*expected.columns),
            expected,
        )
    single_round_df = score_rows(
        data.rows, loaded.models.where("round_no = 1"), data.encoding.width
    )
    assert (
        get_query_plan(predictions_df).split("\n\n")[0]
        == get_query_plan(single_round_df).split("\n\n")[0]
    )


def test_trees_ignore_holdout_rows_and_partitioning_and_accept_negative_weights(table):
    settings = replace(TREE_SETTINGS, equal_error=True, step_size=300)
    data = prepare(table, SPEC).with_holdout(0.3, seed=1)
    table_result = train(data, replace(settings, groups_in_tables=True))
    assert (
        not table_result.group_history().where("weight < 0 AND round_no = 1").isEmpty()
    )
    train_data = replace(
        data, rows=data.rows.where("split_name = 'train'").repartition(5)
    )
    assert_same_rows(
        tree_nodes(table_result.models), tree_nodes(train(train_data, settings).models)
    )


def test_thresholds_split_exactly_or_at_quantiles_by_cardinality_regardless_of_outliers_and_block_count():
    rng = np.random.default_rng(7)
    discrete = rng.choice([-1e300, -2, -0.0, 0, 1, np.nextafter(1, 2), 40], 30_000)
    continuous = rng.normal(1e9, 1, 30_000)
    columns = np.array(
        [discrete * 0, discrete * 0 + 1, discrete, np.append(continuous[1:], -1e200)]
    )

    def compute_splits(block_count):
        blocks = [
            Block(chunk[:1], chunk, None, 1)
            for chunk in np.array_split(columns, block_count, axis=1)
        ]
        counts_by_feature = zip(
            *(
                thresholds.count_values(np.ones(1), np.arange(2), block)
                for block in blocks
            )
        )
        return [
            thresholds.choose_thresholds(
                reduce(thresholds.merge_counts, counts), 10
            ).tolist()
            for counts in counts_by_feature
        ]

    exact_splits, quantile_splits = compute_splits(1)
    assert compute_splits(17) == [exact_splits, quantile_splits] and np.searchsorted(
        exact_splits, np.unique(discrete)
    ).tolist() == list(range(6))
    np.testing.assert_allclose(
        np.bincount(np.searchsorted(quantile_splits, continuous)), 3000, rtol=0.02
    )


def test_tree_mixtures_support_resume_and_sweep(table, tmp_path):
    data = prepare(table, SPEC)
    train_resumably(data, TREE_SETTINGS, str(tmp_path), stop_after=1)
    resumed = train_resumably(data, TREE_SETTINGS, str(tmp_path))
    sweep_result = sweep(data, TREE_SETTINGS, steps=2)
    assert_same_rows(
        tree_nodes(resumed.models),
        tree_nodes(sweep_result.models.where("mixture_id = 0")),
    )
    assert not sweep_result.reports["frontier"].isEmpty()


def test_constant_feature_produces_root_only_trees(table):
    models_df = train(
        prepare(table, replace(SPEC, features=("same",))),
        replace(TREE_SETTINGS, rounds=1),
    ).models
    assert [
        (node.node_no, node.row_count) for node in tree_nodes(models_df).collect()
    ] == [(1, 900)] * 2


@pytest.mark.parametrize("kind", [DecisionTreeRegressor, LinearRegression])
def test_saved_spark_ml_mixture_matches_original_regressor_scores(
    spark, table, tmp_path, kind
):
    data = prepare(table, replace(SPEC, features=("x", "z")))
    trained = train_with_regressor(
        data, replace(TREE_SETTINGS, learner=PairedRegression()), kind()
    )
    trained.save(str(tmp_path))
    loaded = RegressorMixture.load(spark, str(tmp_path))
    scored_df = loaded.score(data.rows)
    assert_same_rows(
        scored_df.where("round_no = 2").drop("round_no"),
        trained.models[1].score(data.rows),
    )
    assert_same_rows(loaded.history, trained.history)
    assert loaded.encoding == data.encoding and (
        "UDF" in get_query_plan(scored_df)
    ) == (kind is LinearRegression)
