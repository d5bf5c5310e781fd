"""Test neural network warm starts and that resumed training matches uninterrupted training."""

from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from evenhand import DatasetSpec, Network, RunSettings, prepare, train, train_resumably
from evenhand.functions.losses import LOG_LOSS
from evenhand.learners import passes
from evenhand.learners.model import Model, models_table
from evenhand.operators.expectations import compute_mixture_means
from evenhand.training import continued
from tests.brute_force import probability
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(8)
    x, z = rng.normal(size=(2, 500))
    columns = {
        "id": range(500),
        "team": rng.choice(list("ab"), 500, p=[0.8, 0.2]),
        "x": 30 * x,
        "z": z,
    }
    pdf = pd.DataFrame({**columns, "y": x * z + rng.normal(0, 0.5, 500) > 0})
    return prepare(
        spark.createDataFrame(pdf).coalesce(1),
        DatasetSpec("crossed", "y", ("team",), ("id",)),
    )


class PassCounter:
    """Count passes over cached rows and raise ``InterruptedError`` when a pass would exceed ``limit``."""

    def __init__(self, monkeypatch):
        self.count = 0
        self.limit = None
        original_total = passes.CachedRows.total

        def count_and_run_pass(cached, kernels):
            if self.count == self.limit:
                raise InterruptedError
            self.count += 1
            return original_total(cached, kernels)

        monkeypatch.setattr(passes.CachedRows, "total", count_and_run_pass)

    def during(self, func):
        self.count, self.limit = 0, None
        return func(), self.count


def test_warm_start_reduces_passes_without_increasing_loss(data, monkeypatch):
    counter = PassCounter(monkeypatch)
    learner = Network((6,), learning_rate=0.5, tolerance=2e-3, patience=6)
    (warm_result, warm_passes), (cold_result, cold_passes) = (
        counter.during(
            partial(
                train,
                data,
                RunSettings(replace(learner, warm_start=flag), LOG_LOSS.name, rounds=3),
            )
        )
        for flag in (True, False)
    )
    first_round_passes = cold_passes / 3
    assert warm_passes - first_round_passes < (cold_passes - first_round_passes) / 2
    assert (
        warm_result.runs.first().worst_group_error
        <= cold_result.runs.first().worst_group_error
    )


def test_run_interrupted_mid_fit_resumes_exactly_without_repeating_checkpointed_epochs(
    data, monkeypatch, tmp_path
):
    counter = PassCounter(monkeypatch)
    settings = RunSettings(Network((4,), max_epochs=27, tolerance=0), LOG_LOSS.name, 2)
    baseline, baseline_passes = counter.during(lambda: train(data, settings))
    # Interrupt after epoch 25 of round 1, then again before round 2 has written a checkpoint.
    for counter.count, counter.limit in ((0, 26), (0, 3)):
        with pytest.raises(InterruptedError):
            train_resumably(data, settings, str(tmp_path))
    resumed, resumed_passes = counter.during(
        lambda: train_resumably(data, settings, str(tmp_path))
    )
    assert (baseline_passes, resumed_passes) == (55, 27)
    assert resumed.models.orderBy("round_no").collect() == baseline.models.collect()


def test_resumed_network_training_is_invariant_to_batching_and_interruption(
    spark, data, monkeypatch, tmp_path
):
    rng = np.random.default_rng(9)
    counter = PassCounter(monkeypatch)
    scaled = data.rescaled()
    layers = [
        (rng.normal(0, 0.02, (units, 3)), rng.normal(size=(2, units + 1)))
        for units in (2, 3, 4)
    ]
    models = [Model(rng.normal(size=3), hidden) for hidden in layers]
    networks_df = models_table(spark, "mlp", [(1, *pair) for pair in enumerate(models)])
    learner = Network(max_epochs=5)

    def resume_training(name, models_df=networks_df, options=learner, **kwargs):
        return continued.resume_network_training(
            scaled, F.lit(1.0), models_df, options, str(tmp_path / name), **kwargs
        )

    baseline, shared_passes = counter.during(lambda: resume_training("unbroken"))
    monkeypatch.setattr(continued, "BATCH_BYTES", 200)
    assert resume_training("stopped", stop_after=2).epoch == 2 and shared_passes == 6
    resumed = resume_training("stopped", networks_df.limit(0))
    assert sorted(resumed.networks.drop("batch").collect()) == sorted(
        baseline.networks.drop("batch").collect()
    )
    assert (
        counter.during(lambda: resume_training("stopped").epoch) == (5, 0)
        and resumed.encoding.divisors[0] >= 10
    )

    for df, models_df, loss_col in (
        (data.rows, networks_df, "first_loss"),
        (scaled.rows, resumed.networks, "loss"),
    ):
        scored_df = compute_mixture_means(
            df,
            models_df.select(networks_df.columns),
            2,
            [LOG_LOSS],
            by=("mixture_id", "round_no"),
        )
        mean_loss_df = scored_df.groupBy("round_no").agg(
            F.avg(LOG_LOSS.column).alias(loss_col)
        )
        assert_same_rows(
            mean_loss_df, resumed.networks.select("round_no", loss_col), rtol=1e-4
        )
    with pytest.raises(ValueError, match="other data or settings"):
        resume_training("stopped", options=replace(learner, momentum=0.5))
