import json
import warnings
from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from evenhand import (
    DatasetSpec,
    Experiment,
    Linear,
    Logistic,
    Network,
    PairedRegression,
    Perceptron,
    ResultStore,
    RunSettings,
    cli,
    prepare,
    run_experiment,
    sweep,
    train,
    train_resumably,
)
from evenhand.functions.losses import LOG_LOSS
from evenhand.learners import blocks, passes
from evenhand.operators import history
from evenhand.plans.bounded import SMALL_ROWS_SETTING
from evenhand.training import routed_rows, trainer
from evenhand.training.sampled import sample_groups
from tests import brute_force
from tests.helpers import as_pandas, assert_same_rows, count_jobs, setting

pytestmark = pytest.mark.filterwarnings("ignore::UserWarning")

REGRESSION_SETTINGS = RunSettings(Linear(), "MSE", rounds=3)
SCORE_SPEC = DatasetSpec(
    "score", "score", ("team", "site"), ("id",), ("x", "z"), detect_classes=False
)
PASSED_SPEC = replace(SCORE_SPEC, name="passed", label="passed", classes=(0, 1))


@pytest.fixture(scope="module")
def people():
    """Generate three teams across two sites, each with its own label rule. One team has only positive labels."""
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {"id": range(300), "team": rng.choice(list("abc"), 300, p=[0.7, 0.25, 0.05])}
    )
    pdf = pdf.assign(
        site=rng.choice([1, 2], 300), x=rng.normal(size=300), z=rng.normal(0, 500, 300)
    )
    score = (
        pdf.x * pdf.team.map({"a": 2, "b": -1, "c": 0})
        + pdf.site
        - 1.5
        + rng.normal(size=300)
    )
    return pdf.assign(score=score, passed=((score > 0) | (pdf.team == "c")) * 1)


@pytest.fixture(scope="module")
def table(spark, people, tmp_path_factory):
    path = tmp_path_factory.mktemp("people") / "people.parquet"
    people.to_parquet(path)
    return spark.read.parquet(str(path))


@pytest.fixture(scope="module")
def tiny(spark):
    """Prepare four rows with a constant feature: three labelled 0 in group A and one labelled 1 in group B."""
    df = spark.range(4).selectExpr(
        "id", "IF(id < 3, 'A', 'B') AS team", "7 AS x", "double(id = 3) AS y"
    )
    return prepare(
        df, DatasetSpec("tiny", "y", ("team",), ("id",), detect_classes=False)
    )


@pytest.mark.parametrize(
    ("cap", "early_weights", "final_errors"),
    [
        (None, [0.354661, 0.402978, 0.430199], [0.249611, 0.250494]),
        (0.36, [0.4525, 0.473008, 0.482284], [0.159921, 0.360147]),
    ],
)
def test_training_matches_hand_computed_values(tiny, cap, early_weights, final_errors):
    history_pdf = as_pandas(
        train(tiny, replace(REGRESSION_SETTINGS, rounds=2000, cap=cap)).group_history()
    )
    np.testing.assert_allclose(
        history_pdf.query("group_value == 'B'").weight[:3], early_weights, atol=1e-6
    )
    np.testing.assert_allclose(
        history_pdf.query("round_no == 2000").mixture_error, final_errors, atol=1e-6
    )


def test_minimax_over_discount_bands_matches_recursive_sql_results(spark, data_root):
    lineitem_df = spark.read.parquet(
        str(data_root / "sf0.01" / "lineitem.parquet")
    ).selectExpr(
        "l_orderkey",
        "CASE WHEN l_discount < 0.045 THEN 'low' WHEN l_discount < 0.085 THEN 'mid' ELSE 'deep' END AS band",
        "l_extendedprice / 1e5 AS price",
        "l_extendedprice * (1 - l_discount) / 1e4 AS revenue",
    )
    data = prepare(
        lineitem_df, DatasetSpec("revenue", "revenue", ("band",), ("l_orderkey",))
    )
    summary_df = train(
        data, replace(REGRESSION_SETTINGS, rounds=200, scale_step_by_label=False)
    ).group_summary()
    np.testing.assert_allclose(
        summary_df.orderBy("group_value")
        .select("first_error", "mixture_error", "weight")
        .collect(),
        [
            [0.070729, 0.063262, 0.318099],
            [0.034690, 0.039817, 0.478123],
            [0.013045, 0.010629, 0.203778],
        ],
        atol=1e-6,
    )


def test_supports_column_names_with_dots_and_spaces(either_way, table):
    renamed_df = table.withColumnsRenamed(
        {"id": "row.no", "team": "the.team (a)", "x": "x.1"}
    )
    spec = replace(
        PASSED_SPEC, keys=("row.no",), groups=("the.team (a)",), features=("x.1",)
    )
    result = train(
        prepare(renamed_df, spec),
        RunSettings(PairedRegression(), "0/1 Loss", rounds=1, test_size=0.5),
    )
    assert (
        result.group_history().count() == 3
        and result.score(renamed_df).select("`row.no`").count() == 300
    )


def test_population_error_can_use_a_different_loss(table):
    result = train(
        prepare(table, PASSED_SPEC),
        RunSettings(Logistic(), LOG_LOSS.name, rounds=1, population_loss="0/1 Loss"),
    )
    population_error = (
        result.history.where("group_type = 'population' AND metric = '0/1 Loss'")
        .first()
        .round_error
    )
    assert set(as_pandas(result.group_history()).population_error) == {population_error}


def test_loose_cap_stops_after_three_rounds_and_tight_cap_warns(tiny):
    with warnings.catch_warnings():
        warnings.simplefilter("error", UserWarning)
        result = train(
            tiny,
            replace(
                REGRESSION_SETTINGS,
                rounds=50,
                cap=1.0,
                stop_threshold=1e-12,
                full_history=False,
            ),
        )
    assert (
        tuple(result.runs.select("rounds_used", "settled").first()) == (3, True)
        and result.models.count() == 3
    )
    assert set(as_pandas(result.history).round_no) == {1, 3}
    with pytest.warns(UserWarning, match="isn't met"):
        train(tiny, replace(REGRESSION_SETTINGS, cap=0.1))


def test_relative_stop_threshold_is_divided_by_row_count(tiny):
    def get_rounds_used(**stop_options):
        return (
            train(tiny, replace(REGRESSION_SETTINGS, rounds=500, **stop_options))
            .runs.first()
            .rounds_used
        )

    assert get_rounds_used(stop_threshold=4e-3) < get_rounds_used(
        stop_threshold=4e-3, stop_relative=True
    )
    assert get_rounds_used(stop_threshold=1e-3) == get_rounds_used(
        stop_threshold=4e-3, stop_relative=True
    )


def test_large_step_size_does_not_overflow(tiny):
    history_pdf = as_pandas(
        train(
            tiny, replace(REGRESSION_SETTINGS, rounds=20, step_size=1e6)
        ).group_history()
    )
    np.testing.assert_allclose(history_pdf.groupby("round_no").weight.sum(), 1)


MODES = {
    "minimax_holdout": (
        SCORE_SPEC,
        replace(REGRESSION_SETTINGS, rounds=2, test_size=0.25, step_size=9),
        brute_force.least_squares,
    ),
    "capped_to_rest": (
        SCORE_SPEC,
        replace(REGRESSION_SETTINGS, rounds=9, cap=4.0, stop_threshold=1.0),
        brute_force.least_squares,
    ),
    "capped_rate": (
        PASSED_SPEC,
        RunSettings(PairedRegression(), "FP", rounds=2, cap=0.2),
        brute_force.paired,
    ),
    "shifted": (
        PASSED_SPEC,
        RunSettings(Logistic(), "Log-Loss", 2, equal_error=True, step_size=5),
        brute_force.logistic,
    ),
}


@pytest.mark.parametrize(
    ("spec", "settings", "plain_learner"), MODES.values(), ids=MODES
)
def test_in_memory_and_table_trainers_match_brute_force(
    spark, people, table, spec, settings, plain_learner
):
    problem = brute_force.Problem.of(
        people[["id", "team", "site", "x", "z", spec.label]], spec.label, spec.groups
    )
    problem = (
        problem.holding_out_a_quarter(settings.split_seed)
        if settings.test_size
        else problem
    )
    options = (
        settings.cap,
        settings.equal_error,
        settings.step_size,
        settings.stop_threshold,
    )
    metrics = [loss.name for loss in settings.losses]
    expected = brute_force.play(
        problem, plain_learner, metrics, settings.rounds, *options
    )
    expected = expected.astype({"group_value": str}).drop(
        columns=["weight", "multiplier", "first_error"]
    )
    assert expected.shifted.any() == settings.equal_error

    memory_result = train(prepare(table, spec), settings)
    assert_same_rows(
        memory_result.history.where("group_type != 'population'").select(*expected),
        expected,
        rtol=1e-7,
    )
    with setting(spark, SMALL_ROWS_SETTING, "4"):
        table_result = train(prepare(table, spec), settings)
    assert table_result.history.inputFiles() and not memory_result.history.inputFiles()
    for name in ("history", "models", "runs"):
        assert_same_rows(
            getattr(table_result, name), getattr(memory_result, name), rtol=1e-7
        )


@pytest.fixture
def many_blocks(monkeypatch):
    monkeypatch.setattr(routed_rows, "ROUTES_PER_LANE", 2)
    monkeypatch.setattr(blocks, "_ROWS_PER_BLOCK", 40)
    monkeypatch.setattr(passes, "_MAX_TASK_VALUES", 700)


def run_on_both_trainers(spark, train_fn):
    memory_result = train_fn()
    with setting(spark, SMALL_ROWS_SETTING, "4"):
        table_result = train_fn()
    assert table_result.history.inputFiles() and not memory_result.history.inputFiles()
    for name in ("history", "runs"):
        assert_same_rows(
            getattr(table_result, name).drop("settings"),
            getattr(memory_result, name).drop("settings"),
            rtol=1e-6,
        )
    return table_result


def test_both_trainers_include_penalty_in_loss(spark, people, table, many_blocks):
    settings = RunSettings(
        Logistic("l2", 10.0, penalty_in_loss=True), LOG_LOSS.name, rounds=2, cap=0.6
    )
    result = run_on_both_trainers(
        spark, partial(train, prepare(table, PASSED_SPEC), settings)
    )
    problem = brute_force.Problem.of(
        people[["id", "team", "site", "x", "z", "passed"]], "passed", PASSED_SPEC.groups
    )
    ridge = np.append(0, (np.array([1, 1000]) / problem.x.std(axis=0)) ** 2) / 10
    reference_pdf = brute_force.play(
        problem,
        partial(brute_force.logistic, ridge=ridge),
        [LOG_LOSS.name],
        2,
        0.6,
        penalty=lambda beta: ridge @ beta**2 / 2,
    )
    expected = reference_pdf.astype({"group_value": str})[
        ["round_no", "group_value", "round_error", "multiplier"]
    ]
    assert_same_rows(result.group_history().select(*expected), expected, rtol=1e-6)


@pytest.mark.parametrize(
    "learner",
    [Perceptron(max_epochs=4), Network((3,), max_epochs=4, weight_decay=0.01)],
)
def test_epoch_based_learners_match_across_trainers(spark, table, many_blocks, learner):
    data = prepare(
        table, replace(PASSED_SPEC, features=("team", "x"), groups_as_features=True)
    )
    run_on_both_trainers(
        spark, partial(train, data, RunSettings(learner, "0/1 Loss", rounds=2))
    )


@pytest.mark.parametrize(
    ("spec", "settings"),
    [
        (PASSED_SPEC, RunSettings(PairedRegression(), "FP", 2)),
        (SCORE_SPEC, MODES["minimax_holdout"][1]),
    ],
)
def test_table_trainer_sweep_matches_in_memory_and_shares_jobs_across_caps(
    spark, table, spec, settings
):
    data, settings = prepare(table, replace(spec, groups=("team",))), replace(
        settings, test_size=0.25
    )
    run_on_both_trainers(spark, partial(sweep, data, settings, 2))
    with setting(spark, SMALL_ROWS_SETTING, "4"), setting(
        spark, "spark.sql.adaptive.enabled", "false"
    ):
        job_counts = [
            count_jobs(spark, partial(sweep, data, settings, steps)) for steps in (2, 3)
        ]
    assert job_counts[0] == job_counts[1]


def test_table_trainer_rounds_do_not_rescan_source(spark, people, tmp_path):
    people.to_parquet(tmp_path / "people.parquet")
    data = prepare(spark.read.parquet(str(tmp_path / "people.parquet")), PASSED_SPEC)
    settings = RunSettings(Logistic(), LOG_LOSS.name, rounds=2)
    with setting(spark, SMALL_ROWS_SETTING, "4"), trainer.build_trainer(
        data, settings
    ) as table_trainer:
        # Corrupt the source file so that any further scan fails.
        (tmp_path / "people.parquet").write_text("no longer a table")
        assert (
            len(table_trainer.advance([table_trainer.new_game(0, settings)], 2).rounds)
            == 2
        )


def test_high_cardinality_category_is_index_encoded_and_uses_in_memory_trainer(spark):
    df = spark.range(2400).selectExpr(
        "id",
        "id % 40 AS team",
        "string(id % 600) AS code",
        "int(id % 600 % 7 < 3) AS y",
    )
    data = prepare(df, DatasetSpec("wide", "y", ("team",), ("id",)))
    assert (
        data.encoding.spans == (600,)
        and trainer._max_in_memory_cells(spark, Logistic(), blocks.DenseLayout((4096,)))
        > 200
    )
    result = train(data, RunSettings(PairedRegression(), "0/1 Loss", rounds=1))
    assert (
        not result.history.inputFiles() and result.runs.first().worst_group_error == 0
    )


def test_equal_error_warns_that_shifting_changes_the_solution():
    with pytest.warns(UserWarning, match="Shifting them up changes the solution"):
        RunSettings(Logistic(), LOG_LOSS.name, rounds=1, equal_error=True).checked()


@pytest.mark.parametrize(("rounds", "step_size"), [(25, 9.0), (4, 1e6)])
def test_fast_forwarding_unrecorded_rounds_matches_in_memory_result(
    spark, table, rounds, step_size
):
    data = prepare(table, SCORE_SPEC).with_holdout(0.25, seed=0)
    settings = replace(
        REGRESSION_SETTINGS, rounds=rounds, step_size=step_size, full_history=False
    )
    memory_result = train(data, settings)
    with setting(spark, SMALL_ROWS_SETTING, "7"):
        table_result = train(data, settings)
    assert table_result.history.inputFiles()
    for name in ("history", "models", "runs"):
        assert_same_rows(
            getattr(table_result, name), getattr(memory_result, name), rtol=1e-7
        )


def test_flushing_history_in_batches_preserves_rows(tiny, monkeypatch):
    expected = train(tiny, replace(REGRESSION_SETTINGS, rounds=7)).history
    monkeypatch.setattr(trainer, "MAX_HISTORY_ROWS", 9)
    assert_same_rows(
        train(tiny, replace(REGRESSION_SETTINGS, rounds=7)).history, expected
    )


def test_regression_rounds_trigger_no_extra_spark_jobs(spark, tiny):
    job_counts = [
        count_jobs(
            spark, partial(train, tiny, replace(REGRESSION_SETTINGS, rounds=rounds))
        )
        for rounds in (1, 500)
    ]
    assert job_counts[0] == job_counts[1]


def test_sweep_shares_jobs_across_caps(spark, table):
    data = prepare(table, PASSED_SPEC)
    settings = RunSettings(PairedRegression(), "FP", rounds=4)
    job_counts = [
        count_jobs(spark, partial(sweep, data, settings, steps)) for steps in (1, 12)
    ]
    assert job_counts[0] == job_counts[1]


def test_history_reports_match_sweep_output(table):
    result = sweep(
        prepare(table, SCORE_SPEC),
        replace(REGRESSION_SETTINGS, rounds=40, step_size=9),
        steps=3,
    )
    runs_pdf = as_pandas(result.runs)
    grid_df = history.cap_grids(result.runs, result.history, 3).orderBy("step_no")
    np.testing.assert_allclose(as_pandas(grid_df).gamma, runs_pdf.gamma[1:])
    columns = ["run_id", "population_error", "worst_group_error"]
    assert_same_rows(
        history.cap_tradeoffs(result.runs, result.history).select(columns),
        runs_pdf[columns][1:],
    )
    assert_same_rows(result.reports["frontier"].select(columns), runs_pdf[columns][1:])
    assert result.reports["trajectories"].count() == 5 * 40


def test_single_group_sweep_has_one_cap(table):
    result = sweep(
        prepare(table.where("team = 'a' AND site = 1"), SCORE_SPEC),
        replace(REGRESSION_SETTINGS, rounds=30),
    )
    assert [row.on_frontier for row in result.reports["frontier"].collect()] == [True]


@pytest.mark.parametrize("small_rows", ["1000", "4"])
def test_resumed_run_matches_uninterrupted_run_without_refitting(
    spark, table, tmp_path, small_rows
):
    data = prepare(table, PASSED_SPEC)
    settings = RunSettings(PairedRegression(), "FP", rounds=2, cap=0.2)
    with setting(spark, SMALL_ROWS_SETTING, small_rows):
        assert (
            train_resumably(data, settings, str(tmp_path), stop_after=1).models.count()
            == 1
        )
        (first_checkpoint,) = tmp_path.glob("v*")
        (tmp_path / "v0000000002-failed" / "history").mkdir(parents=True)
        resumed = train_resumably(data, settings, str(tmp_path))
    assert (
        len(list(tmp_path.glob("*/_manifest.json"))) == 2 and first_checkpoint.exists()
    )
    uninterrupted = train(data, settings)
    for name in ("history", "models", "runs"):
        assert_same_rows(getattr(resumed, name), getattr(uninterrupted, name))
    with pytest.raises(ValueError, match="other data or settings"):
        train_resumably(data, replace(settings, cap=0.3), str(tmp_path))


def test_saved_mixture_reproduces_training_error_on_raw_rows(spark, table, tmp_path):
    settings = RunSettings(Logistic("l2", 10.0), LOG_LOSS.name, rounds=2)
    result = ResultStore(spark, str(tmp_path)).save(
        "run", train(prepare(table, PASSED_SPEC), settings)
    )
    assert result.encoding.divisors == (1, 1000)
    errors_df = (
        result.score(table, [LOG_LOSS])
        .groupBy("team")
        .avg(LOG_LOSS.column)
        .toDF("group_value", "mixture_error")
    )
    assert_same_rows(
        errors_df,
        result.group_summary().where("group_type = 'team'").select(errors_df.columns),
    )
    assert result.score(table.select("id", "x", "z")).count() == 300


def test_save_overwrites_only_the_result_with_the_same_name(spark, tiny, tmp_path):
    store = ResultStore(spark, str(tmp_path))
    for name, rounds in [("a", 5), ("b", 4), ("a", 2)]:
        store.save(name, train(tiny, replace(REGRESSION_SETTINGS, rounds=rounds)))
    assert [store.load(name).models.count() for name in "ab"] == [2, 4]
    assert RunSettings.from_notes(
        json.loads(store.load("a").runs.first().settings)
    ) == replace(REGRESSION_SETTINGS, rounds=2)
    with pytest.raises(FileNotFoundError):
        store.load("c")


def test_sampling_preserves_group_shares(table, people):
    sample = sample_groups(
        prepare(table, replace(SCORE_SPEC, groups=("team",))), size=20, seed=1
    )
    first_round_pdf = as_pandas(
        train(sample, REGRESSION_SETTINGS).group_history().where("round_no = 1")
    )
    sizes = people.team.value_counts().sort_index()
    np.testing.assert_allclose(
        first_round_pdf[["row_count", "row_share"]].T,
        [sizes.clip(upper=20), sizes / 300],
    )


@pytest.mark.parametrize(
    ("settings", "message"),
    [
        (RunSettings(Perceptron(), "Log-Loss", 1), "probabilities"),
        (
            RunSettings(Perceptron(), "FP", 1, extra_losses=("FN-Log-Loss",)),
            "probabilities",
        ),
        (
            RunSettings(PairedRegression(), "FP", 1, cap=0.1, equal_error=True),
            "combined with a cap",
        ),
        (RunSettings(Logistic(), "MSE", 1), "loss must be one of"),
        (RunSettings(Linear(), "MSE", 0), "at least one round"),
    ],
)
def test_rejects_invalid_settings_before_reading_data(
    spark, tmp_path, settings, message
):
    with pytest.raises(ValueError, match=message):
        run_experiment(
            spark,
            Experiment("x", PASSED_SPEC, settings),
            lambda: pytest.fail("Data was read."),
            str(tmp_path),
        )


def test_regression_falls_back_to_minimax_squared_error():
    with pytest.warns(UserWarning, match="uses squared error"):
        assert (
            RunSettings(Linear(), "0/1 Loss", 3, equal_error=True).checked()
            == REGRESSION_SETTINGS
        )


def test_classifier_rejects_continuous_label_or_missing_class(table):
    with pytest.raises(ValueError, match="two classes"):
        train(prepare(table, SCORE_SPEC), RunSettings(Logistic(), LOG_LOSS.name, 1))
    with pytest.raises(ValueError, match="both classes"):
        train(
            prepare(table.where("passed = 1"), PASSED_SPEC),
            RunSettings(Logistic(), LOG_LOSS.name, 1),
        )


def test_settings_round_trip_through_json():
    settings = RunSettings(
        Network(hidden=(4, 0.5)), "FP-Log-Loss", 2, cap=0.1, extra_losses=("FN",)
    )
    assert (
        RunSettings.from_notes(json.loads(json.dumps(settings.to_notes()))) == settings
    )


def test_cli_trains_on_csv_without_key_column(spark, people, tmp_path):
    people.drop(columns=["id", "passed"]).to_csv(
        tmp_path / "people.csv", sep=";", index=False
    )
    experiment = {
        "name": "scores",
        "source": {"format": "csv", "path": str(tmp_path / "people.csv")},
        "dataset": {"name": "people", "label": "score", "groups": ["team"]},
        "settings": {
            "learner": "linear",
            "loss": "MSE",
            "rounds": 5,
            "test_size": 0.25,
        },
    }
    (tmp_path / "experiment.json").write_text(json.dumps(experiment))
    cli.main([str(tmp_path / "experiment.json"), str(tmp_path)])
    summary_df = (
        ResultStore(spark, f"{tmp_path}/results").load("scores").group_summary()
    )
    holdout_counts = dict(
        summary_df.where("split_name = 'validation'")
        .select("group_value", "row_count")
        .collect()
    )
    assert holdout_counts == np.ceil(people.team.value_counts() / 4).to_dict()


def test_cli_runs_example_sweep(spark, tmp_path, capsys):
    cli.main(
        [
            str(Path(__file__).parents[1] / "examples" / "generated_sweep.json"),
            str(tmp_path),
        ]
    )
    assert capsys.readouterr().out.count("relaxed") == 4
    runs_pdf = as_pandas(
        ResultStore(spark, f"{tmp_path}/results")
        .load("generated_sweep")
        .runs.where("relaxed")
    )
    assert (
        runs_pdf.population_error.is_monotonic_decreasing
        and runs_pdf.worst_group_error.is_monotonic_increasing
    )
