import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from evenhand.functions import losses
from evenhand.learners.model import Model, models_table
from evenhand.operators import model_blocks
from evenhand.operators.expectations import compute_mixture_means
from evenhand.operators.scoring import (
    score_by_sampled_model,
    score_rows,
    filter_valid_models,
)
from evenhand.plans import shared_blocks
from evenhand.queries import scoring
from tests.brute_force import log_losses, probability, add_intercept
from tests.helpers import as_pandas, assert_same_rows, get_query_plan, setting

RNG = np.random.default_rng(5)
FEATURES = np.repeat(RNG.normal(size=(15, 3)), 2, axis=0)
IDS = np.repeat(np.arange(15), 2)
LABELS = IDS % 2 * 1.0


@pytest.fixture
def rows(spark):
    """Return a DataFrame in which every row is duplicated, including its id."""
    return spark.createDataFrame(
        zip(IDS.tolist(), FEATURES.tolist(), LABELS.tolist()),
        ["id", "features", "label"],
    )


def _models(*shapes):
    *hidden, output = shapes
    return [
        Model(
            RNG.normal(size=output), tuple(RNG.normal(size=shape) for shape in hidden)
        )
        for _ in range(5)
    ]


def _table(spark, learner, models):
    return models_table(
        spark, learner, [(7, 3 * index, model) for index, model in enumerate(models)]
    )


def _expected_scores(model):
    activations = FEATURES
    for layer in model.hidden:
        activations = np.maximum(add_intercept(activations) @ layer.T, 0)
    return add_intercept(activations) @ model.output


def test_expected_squared_error_is_mean_of_model_errors(spark, either_way, rows):
    models = _models(4)
    scores = np.array([_expected_scores(model) for model in models])
    expected = {
        "id": IDS,
        "mixture_id": 7,
        "model_count": 5,
        "mean_prediction": scores.mean(axis=0),
    }
    expected |= {
        "mean_probability": np.nan,
        "squared_error": ((scores - LABELS) ** 2).mean(axis=0),
    }
    assert_same_rows(
        compute_mixture_means(
            rows, _table(spark, "linear", models), 3, [losses.SQUARED_LOSS]
        ),
        pd.DataFrame(expected),
    )


@pytest.mark.parametrize(
    ("learner", "shapes"), [("logistic", [4]), ("mlp", [(4, 4), (2, 5), 3])]
)
def test_expected_losses_of_classifiers(spark, either_way, rows, learner, shapes):
    models = _models(*shapes)
    scores = np.array([_expected_scores(model) for model in models])
    per_model = {
        "mean_prediction": scores > 0,
        "mean_probability": probability(scores),
        "fn_rate": (scores <= 0) * LABELS,
        "log_loss": log_losses(LABELS, scores),
        "fp_log_loss": log_losses(LABELS, scores) * (scores > 0) * (1 - LABELS),
    }
    expected = {"id": IDS, "mixture_id": 7, "model_count": 5} | {
        name: v.mean(axis=0) for name, v in per_model.items()
    }
    loss_functions = [
        losses.FALSE_NEGATIVE_LOSS,
        losses.LOG_LOSS,
        losses.FALSE_POSITIVE_LOG_LOSS,
    ]
    valid_models_df = filter_valid_models(_table(spark, learner, models), 3)
    assert_same_rows(
        compute_mixture_means(rows, valid_models_df, 3, loss_functions),
        pd.DataFrame(expected),
    )


def test_scoring_with_few_models_avoids_shuffle(spark, folder):
    for job in (
        scoring.score_models,
        scoring.score_mixture_expected,
        scoring.score_mixture_sampled,
    ):
        assert "hashpartitioning" not in get_query_plan(job(spark, folder))


def test_large_model_table_is_streamed_without_shuffling_rows(spark):
    def build_sine_array_sql(frequency):
        return f"transform(sequence(0, 999), place -> sin({frequency} * id * place)) AS"

    metadata_exprs = (
        "id % 2 AS mixture_id",
        "int(id) AS round_no",
        "'paired' AS learner",
    )
    models_df = spark.range(0, 5000, 1, 3).selectExpr(
        *metadata_exprs, "1D AS intercept", f"{build_sine_array_sql(1)} coefficients"
    )
    df = spark.range(0, 12, 1, 2).selectExpr(
        "id AS `row.id`", "id % 2 AS label", f"{build_sine_array_sql(0.37)} features"
    )
    blocks = model_blocks.ModelBlocks.of(models_df)
    footers = [
        pq.ParquetFile(path.removeprefix("file://")).metadata
        for path in blocks.shared.files
    ]
    sizes = [
        footer.row_group(group).total_byte_size
        for footer in footers
        for group in range(footer.num_row_groups)
    ]
    assert (
        blocks.held is None
        and sum(sizes) > 32 << 20
        and max(sizes) < 2 * model_blocks.MODEL_BLOCK_BYTES
    )

    scores = 1 + np.sin(np.outer(0.37 * np.arange(12), range(1000))) @ np.sin(
        np.outer(range(1000), range(5000))
    )
    scored_df = score_rows(df, blocks, 1000)
    means_df = compute_mixture_means(df, blocks, 1000, [losses.ZERO_ONE_LOSS])
    for result_df in (scored_df, means_df):
        assert not any(
            node in get_query_plan(result_df)
            for node in ("Exchange", "Aggregate", "Join", "ExistingRDD")
        )
    np.testing.assert_allclose(
        as_pandas(scored_df).sort_values(["row.id", "round_no"]).score,
        scores.ravel(),
        atol=1e-8,
    )
    misclassified = (scores > 0).reshape(12, 2500, 2) != (np.arange(12) % 2)[
        :, None, None
    ]
    sorted_pdf = as_pandas(means_df).sort_values(["row.id", "mixture_id"])
    np.testing.assert_allclose(
        sorted_pdf.zero_one_loss, misclassified.mean(axis=1).ravel()
    )


@pytest.mark.parametrize(("learner", "shapes"), [("linear", [4]), ("mlp", [(4, 4), 5])])
def test_sums_accumulate_across_model_blocks_and_row_buffers(
    spark, rows, monkeypatch, learner, shapes
):
    monkeypatch.setattr(model_blocks, "MODEL_BLOCK_BYTES", 200)
    monkeypatch.setattr(model_blocks, "ROW_BUFFER_BYTES", 100)
    records = [
        (index % 3, index, model) for index, model in enumerate(_models(*shapes) * 4)
    ]
    models_df = models_table(spark, learner, records)
    loss = losses.SQUARED_LOSS if learner == "linear" else losses.LOG_LOSS
    streamed = model_blocks.ModelBlocks.streamed(models_df)
    assert len(list(streamed.shared)) > 3
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "2"):
        assert_same_rows(
            compute_mixture_means(rows, streamed, 3, [loss]),
            compute_mixture_means(rows, models_df, 3, [loss]),
        )
        assert_same_rows(score_rows(rows, streamed, 3), score_rows(rows, models_df, 3))
    assert (
        compute_mixture_means(
            rows, model_blocks.ModelBlocks.streamed(models_df.limit(0)), 3
        ).count()
        == 0
    )


def test_models_stream_from_filesystem_only_spark_can_read(
    spark, rows, tmp_path, monkeypatch
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./shared", tmp_path.as_uri()
    )
    monkeypatch.setattr(
        shared_blocks, "new_folder", lambda *_: "viewfs://models/shared/blocks"
    )
    models_df = _table(spark, "logistic", _models(4))
    streamed = model_blocks.ModelBlocks.streamed(models_df)
    assert streamed.shared.fetched
    assert_same_rows(
        compute_mixture_means(rows, streamed, 3),
        compute_mixture_means(rows, models_df, 3),
    )


def test_sparse_scoring_matches_dense(spark, either_way, rows):
    dense_df = rows.selectExpr(
        "id", "array(features[0], 0D, features[2]) AS features", "label"
    )
    sparse_exprs = (
        "array(0L, 2L) AS feature_positions",
        "array(features[0], features[2]) AS feature_values",
    )
    sparse_df = rows.selectExpr("id", *sparse_exprs, "label")
    models_df = _table(spark, "logistic", _models(4))
    assert_same_rows(*(score_rows(df, models_df, 3) for df in (sparse_df, dense_df)))
    assert_same_rows(
        *(
            compute_mixture_means(df, models_df, 3, [losses.LOG_LOSS])
            for df in (sparse_df, dense_df)
        )
    )
    assert_same_rows(
        *(
            score_by_sampled_model(df, ["id"], models_df, 3, seed=1)
            for df in (sparse_df, dense_df)
        )
    )


def test_sampled_model_is_independent_of_other_rows(spark, either_way, rows):
    models_df = _table(spark, "paired", _models(4))
    all_scores_df = score_by_sampled_model(rows, ["id"], models_df, 3, seed=1)
    subset_scores_df = score_by_sampled_model(
        rows.where("id > 9").repartition(3), ["id"], models_df, 3, seed=1
    )
    assert_same_rows(subset_scores_df, all_scores_df.where("id > 9"))
