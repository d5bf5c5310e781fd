"""Test that runs with multiple group types keep per-group state and table-backed rounds use few Spark actions."""

import pickle
from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pytest

from evenhand import (
    DatasetSpec,
    Linear,
    Logistic,
    PairedRegression,
    RunSettings,
    prepare,
    train,
)
from evenhand.learners import passes
from evenhand.plans.bounded import SMALL_ROWS_SETTING
from evenhand.plans.workspace import SnapshotStore
from evenhand.training import trainer
from tests.brute_force import Problem, least_squares, logistic, paired, play
from tests.helpers import (
    assert_same_rows,
    count_actions,
    simulate_executor_loss,
    get_query_plan,
    setting,
)

pytestmark = pytest.mark.filterwarnings("ignore::UserWarning")

LOG_LOSS_NAME = "Log-Loss"
GROUP_TYPES = ("team", "site", "shift")
SPEC = DatasetSpec("people", "y", GROUP_TYPES, ("id",), classes=(0, 1))
COMPARED_COLUMNS = [
    "round_no",
    "group_type",
    "group_value",
    "round_error",
    "population_error",
    "weight",
    "shifted",
]


@pytest.fixture(scope="module")
def people():
    """Generate three group types with eight groups each, giving nearly as many group intersections as rows."""
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(
        {
            "id": range(400),
            **{name: rng.choice(list("abcdefgh"), 400) for name in GROUP_TYPES},
        }
    )
    x = rng.normal(size=400)
    return pdf.assign(
        x=x, y=(x * np.where(pdf.team < "c", -1, 2) + rng.normal(size=400) > 0) * 1
    )


@pytest.fixture(scope="module")
def data(spark, people):
    return prepare(spark.createDataFrame(people).coalesce(2), SPEC)


@pytest.fixture(scope="module")
def courts(db):
    sql = """SELECT * REPLACE ((charge_degree = 'M')::INT AS charge_degree,
                              court_id::TEXT AS court_id, age::TEXT AS age)
             FROM court_cases WHERE failed_to_appear IN (0, 1)"""
    return Problem.of(
        db.sql(sql).df(), "failed_to_appear", ["court_id", "age", "release_type"]
    )


def expected_history(people, learner, settings):
    options = (
        settings.cap,
        settings.equal_error,
        settings.step_size,
        settings.stop_threshold,
    )
    metrics = [loss.name for loss in settings.losses]
    history = play(
        Problem.of(people, "y", GROUP_TYPES),
        learner,
        metrics,
        settings.rounds,
        *options
    )
    return history[history.metric == settings.loss][COMPARED_COLUMNS]


@pytest.mark.parametrize(
    ("learner", "settings"),
    [
        (
            logistic,
            RunSettings(
                Logistic(), LOG_LOSS_NAME, rounds=3, equal_error=True, step_size=5
            ),
        ),
        (least_squares, RunSettings(Linear(), "MSE", rounds=30, stop_threshold=1e-4)),
    ],
)
def test_small_group_state_stays_in_memory_regardless_of_intersection_count(
    spark, people, data, learner, settings
):
    expected = expected_history(people, learner, settings)
    assert (
        expected.shifted.any()
        if settings.equal_error
        else 3 < expected.round_no.max() < 30
    )
    with setting(spark, SMALL_ROWS_SETTING, "48"):
        result = train(data, settings)
    assert not result.history.inputFiles()
    assert_same_rows(
        result.group_history().select(COMPARED_COLUMNS), expected, rtol=1e-6, atol=1e-8
    )


def test_table_backed_equal_error_run_recovers_from_executor_loss_before_every_pass(
    spark, people, data, monkeypatch
):
    original_combine_over = passes.combine_over

    def combine_after_executor_loss(*args, **kwargs):
        simulate_executor_loss(spark)
        return original_combine_over(*args, **kwargs)

    monkeypatch.setattr(passes, "combine_over", combine_after_executor_loss)
    monkeypatch.setattr(passes, "_MAX_TASK_VALUES", 300)
    settings = RunSettings(
        PairedRegression(), "FP", rounds=3, equal_error=True, groups_in_tables=True
    )
    assert_same_rows(
        train(data, settings).group_history().select(COMPARED_COLUMNS),
        expected_history(people, paired, settings),
    )


def test_table_backed_run_avoids_overflow_on_large_steps_and_keeps_only_recorded_rounds(
    data,
):
    settings = RunSettings(
        PairedRegression(), "0/1 Loss", rounds=3, step_size=5000, full_history=False
    )
    history_df = train(data, replace(settings, groups_in_tables=True)).history
    assert_same_rows(history_df, train(data, settings).history, rtol=1e-7)
    assert {path.split("/")[-2] for path in history_df.inputFiles()} == {"1", "3"}


@pytest.mark.parametrize(
    ("options", "actions"),
    [({}, 1), ({"equal_error": True, "stop_threshold": 1e-12}, 2)],
)
def test_table_backed_round_uses_shuffle_free_passes_and_at_most_two_extra_actions(
    spark, data, monkeypatch, options, actions
):
    plans = []
    original_combine_over = passes.combine_over

    def record_plan_and_combine(blocks, *args, **kwargs):
        plans.append(get_query_plan(blocks.select("*")))
        return original_combine_over(blocks, *args, **kwargs)

    monkeypatch.setattr(passes, "_MAX_TASK_VALUES", 300)
    settings = RunSettings(
        Logistic(), LOG_LOSS_NAME, rounds=2, groups_in_tables=True, **options
    )
    with trainer.build_trainer(data, settings) as run_trainer:
        monkeypatch.setattr(passes, "combine_over", record_plan_and_combine)
        extra_actions = []
        for rounds in (1, 2):
            plans.clear()
            action_count = count_actions(
                spark,
                partial(
                    run_trainer.advance, [run_trainer.new_game(0, settings)], rounds
                ),
            )
            extra_actions.append(action_count - len(plans))
    assert extra_actions[1] - extra_actions[0] == actions
    # The last pass of a round reuses the weights cached by the first pass.
    plan_lines = plans[-1].split("\n\n")[0].splitlines()
    cache_scan_depth = min(
        line.index("InMemoryTableScan")
        for line in plan_lines
        if "InMemoryTableScan" in line
    )
    assert all(
        line.index("Exchange") > cache_scan_depth
        for line in plan_lines
        if "Exchange" in line
    )


def test_round_with_many_groups_collects_one_value_per_cell_regardless_of_task_count(
    spark, monkeypatch
):
    rng, rounds = np.random.default_rng(5), 4
    groups = {
        name: rng.integers(count, size=6000).astype(str)
        for name, count in zip(GROUP_TYPES, (900, 20, 3))
    }
    x = rng.normal(size=6000)
    people = pd.DataFrame(
        {"id": range(6000), **groups, "x": x, "y": (x + rng.normal(size=6000) > 0) * 1}
    )
    settings = RunSettings(Logistic(), LOG_LOSS_NAME, rounds)
    payload_sizes = []
    original_collect = passes._collected

    def collect_and_record_size(partial_results):
        collected = original_collect(partial_results)
        payload_sizes.append(len(pickle.dumps(collected)))
        return collected

    monkeypatch.setattr(passes, "_MAX_TASK_VALUES", 3000)
    monkeypatch.setattr(passes, "_MAX_COLLECTED_NUMBERS", 1000)
    monkeypatch.setattr(passes, "_NUMBERS_PER_LANE", 3000)
    monkeypatch.setattr(passes, "_collected", collect_and_record_size)
    history_df = train(
        prepare(spark.createDataFrame(people), SPEC), settings
    ).group_history()
    assert_same_rows(
        history_df.select(COMPARED_COLUMNS),
        expected_history(people, logistic, settings),
        rtol=1e-7,
    )
    assert sum(payload_sizes) < 1.5 * rounds * 8 * 2 * 923


def test_table_backed_round_computes_only_tracked_losses_and_limits_arrow_batch_size(
    spark, data, monkeypatch
):
    original_write = SnapshotStore.write
    recorded_writes = []

    def record_write(store, round_no, df):
        recorded_writes.append(
            (
                get_query_plan(df),
                spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None),
            )
        )
        return original_write(store, round_no, df)

    monkeypatch.setattr(SnapshotStore, "write", record_write)
    train(data, RunSettings(Logistic(), LOG_LOSS_NAME, 1, groups_in_tables=True))
    ((plan, batch_bytes),) = recorded_writes
    assert "_log#" in plan and "_wrong" not in plan
    assert batch_bytes == str(1 << 20)
