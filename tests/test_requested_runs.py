import json
from dataclasses import replace

import pandas as pd
import pytest

from evenhand import DatasetSpec, Linear, ResultStore, RunSettings, prepare, train
from evenhand.queries.datasets import SPLIT_SEED
from evenhand.training.requests import train_requested
from tests.brute_force import Problem, least_squares, play
from tests.helpers import assert_same_rows

pytestmark = pytest.mark.filterwarnings("ignore::UserWarning")

COMMON_SETTINGS = RunSettings(Linear(), "MSE", rounds=1)
REQUESTS_SCHEMA = "run_id long, relaxed boolean, gamma double, num_rounds int, step_a double, test_size double"


@pytest.fixture(scope="module")
def data(spark):
    df = spark.range(0, 60, 1, 2).selectExpr(
        "id", "id % 3 AS team", "sin(id) AS x", "sin(id) * (id % 3) AS y"
    )
    return prepare(
        df, DatasetSpec("slopes", "y", ("team",), ("id",), detect_classes=False)
    )


@pytest.mark.parametrize("in_tables", [False, True])
def test_train_requested_matches_standalone_run_and_skips_invalid_requests(
    spark, data, in_tables
):
    invalid_rows = [
        (1, None, 1.0, 2, 1.0, 0.0),
        (2, False, float("nan"), 2, 1.0, 0.0),
        (3, True, 1.0, 0, 1.0, 0.0),
    ]
    requests_df = spark.createDataFrame(
        [(0, True, None, 2, 5.0, 0.0), *invalid_rows, (4, False, 0.0, 2, 1.0, 1.0)],
        REQUESTS_SCHEMA,
    )
    with pytest.warns(UserWarning, match="1 run"):
        batch = train_requested(
            data, requests_df, replace(COMMON_SETTINGS, groups_in_tables=in_tables)
        )
    standalone = train(
        data,
        replace(
            COMMON_SETTINGS,
            rounds=2,
            cap=0.0,
            step_size=5.0,
            groups_in_tables=in_tables,
        ),
    )
    for name in ("runs", "models", "history"):
        assert_same_rows(getattr(batch, name), getattr(standalone, name))
    assert batch.reports["unmet_caps"].first().run_id == 0


def test_merge_upserts_results_by_run_id(spark, data, tmp_path):
    store = ResultStore(spark, str(tmp_path))
    for rounds_by_run in ({}, {7: 5, 8: 4}, {8: 2, 9: 3}):
        requests = [
            (run_id, run_id == 7, 0.0, rounds, 1.0, 0.0)
            for run_id, rounds in rounds_by_run.items()
        ]
        store.merge(
            "runs",
            train_requested(
                data, spark.createDataFrame(requests, REQUESTS_SCHEMA), COMMON_SETTINGS
            ),
        )
    stored = store.load("runs")
    expected = {7: 5, 8: 2, 9: 3}
    assert {
        row.run_id: json.loads(row.settings)["rounds"] for row in stored.runs.collect()
    } == expected
    assert dict(stored.models.groupBy("mixture_id").count().collect()) == expected
    assert (
        stored.history.count() == 4 * sum(expected.values())
        and stored.reports["unmet_caps"].count() == 1
    )
