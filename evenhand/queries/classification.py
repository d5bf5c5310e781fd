"""Jobs that train classifier mixtures to predict recidivism, bank subscriptions and credit card default."""

from __future__ import annotations

from functools import partial

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.functions.losses import (
    FALSE_NEGATIVE_LOSS,
    FALSE_POSITIVE_LOSS,
    FALSE_POSITIVE_LOG_LOSS,
    LOG_LOSS,
    ZERO_ONE_LOSS,
    penalty,
)
from evenhand.learners import (
    Logistic,
    Network,
    PairedRegression,
    PairedTrees,
    Perceptron,
)
from evenhand.operators.expectations import compute_mixture_means
from evenhand.operators.groups import GROUP_KEYS
from evenhand.operators.prepare import DatasetSpec, Prepared, prepare
from evenhand.operators.scoring import tree_nodes
from evenhand.plans.joins import lookup_join
from evenhand.queries import datasets
from evenhand.queries.outputs import get_dataset_store, get_state_folder, store_result
from evenhand.queries.views import (
    ERROR_COLUMNS,
    join_mixture_error,
    cast_group_column,
    minimax_summary,
)
from evenhand.sources.tables import read_table
from evenhand.training.any_regressor import train_with_regressor
from evenhand.training.result import Result, weight_trajectory
from evenhand.training.resume import train_resumably
from evenhand.training.sampled import sample_groups
from evenhand.training.settings import RunSettings
from evenhand.training.trainer import train

SAMPLE_ROWS_PER_GROUP = 3000


def prepare_screenings(
    spark: SparkSession, folder: str, spec: DatasetSpec = datasets.RECIDIVISM
) -> Prepared:
    return prepare(read_table(spark, folder, "screenings"), spec)


def prepare_bank_calls(spark: SparkSession, folder: str) -> Prepared:
    return prepare(read_table(spark, folder, "bank_calls"), datasets.SUBSCRIPTIONS)


def prepare_card_accounts(
    spark: SparkSession, folder: str, spec: DatasetSpec = datasets.DEFAULTS
) -> Prepared:
    return prepare(read_table(spark, folder, "card_accounts"), spec)


def _history_with_models(result: Result) -> DataFrame:
    return result.group_history().join(
        result.models.withColumnRenamed("mixture_id", "run_id"), ["run_id", "round_no"]
    )


def run_minimax_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Minimise worst-group log loss by race with logistic models, save the run, and return its training history."""
    settings = RunSettings(
        Logistic(), LOG_LOSS.name, rounds=20, extra_losses=(ZERO_ONE_LOSS.name,)
    )
    result = store_result(
        "minimax_recidivism", train(prepare_screenings(spark, folder), settings)
    )
    return join_mixture_error(result.history, ZERO_ONE_LOSS, "mixture_zero_one").select(
        "round_no",
        cast_group_column("race"),
        *ERROR_COLUMNS,
        "weight",
        "population_error",
        "mixture_zero_one",
    )


def run_logistic_until_settled(spark: SparkSession, folder: str) -> DataFrame:
    """Minimise worst-group log loss by sex on card default until convergence or 2,000 rounds, and save the run."""
    settings = RunSettings(Logistic(), LOG_LOSS.name, rounds=2000, stop_threshold=1e-12)
    result = store_result(
        "settled_defaults", train(prepare_card_accounts(spark, folder), settings)
    )
    return result.group_summary().select(
        cast_group_column("sex", "int"),
        "row_count",
        "first_error",
        "mixture_error",
        "weight",
        "population_error",
        F.col("round_no").alias("rounds_used"),
    )


def run_equal_error(spark: SparkSession, folder: str) -> DataFrame:
    """Train for equal 0/1 loss across race groups, targeting the population's loss, and save the run."""
    settings = RunSettings(
        PairedRegression(), ZERO_ONE_LOSS.name, rounds=20, equal_error=True
    )
    result = store_result(
        "equal_error_recidivism", train(prepare_screenings(spark, folder), settings)
    )
    return result.group_history().select(
        "round_no",
        cast_group_column("race"),
        *ERROR_COLUMNS,
        "population_error",
        "multiplier",
        "weight",
    )


def resume_training_run(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a card default run halfway, then resume it using only the persisted dataset and training state."""
    settings = RunSettings(PairedRegression(), ZERO_ONE_LOSS.name, rounds=10)
    store = get_dataset_store(spark, folder)
    state_folder = get_state_folder(spark, "default_rounds", folder)
    data = store.load_or_prepare(
        datasets.DEFAULTS, partial(read_table, spark, folder, "card_accounts")
    )
    train_resumably(data, settings, state_folder, stop_after=5)

    result = train_resumably(store.load(datasets.DEFAULTS.name), settings, state_folder)
    return result.group_history().select(
        "round_no", cast_group_column("sex", "int"), *ERROR_COLUMNS, "weight"
    )


def train_minimax_paired(spark: SparkSession, folder: str) -> DataFrame:
    """Minimise worst-group 0/1 loss by job, using wide one-hot features."""
    result = train(
        prepare_bank_calls(spark, folder),
        RunSettings(PairedRegression(), ZERO_ONE_LOSS.name, rounds=20),
    )
    return result.group_history().select(
        "round_no", cast_group_column("job"), "row_count", *ERROR_COLUMNS, "weight"
    )


def train_relaxed_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Minimise overall log loss on card default, with each sex group's log loss capped at 0.6."""
    result = train(
        prepare_card_accounts(spark, folder),
        RunSettings(Logistic(), LOG_LOSS.name, rounds=10, cap=0.6),
    )
    return result.group_history().select(
        "round_no",
        cast_group_column("sex", "int"),
        *ERROR_COLUMNS,
        "multiplier",
        "population_error",
    )


def train_capped_penalized_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Train lasso models on card default, capping each sex group's log loss, including the L1 penalty, at 0.65."""
    learner = Logistic("l1", inverse_strength=100.0, penalty_in_loss=True)
    data = prepare_card_accounts(spark, folder, datasets.DEFAULTS_NUMERIC)
    result = train(data, RunSettings(learner, LOG_LOSS.name, rounds=20, cap=0.65))
    model_penalty = penalty(
        F.col("coefficients"), learner.penalty, learner.inverse_strength
    ).alias("penalty")
    return _history_with_models(result).select(
        "round_no",
        cast_group_column("sex", "int"),
        model_penalty,
        *ERROR_COLUMNS,
        "multiplier",
        "population_error",
    )


def train_minimax_many_groups_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Minimise worst-group log loss by court on missed hearings. There are many courts, most with few cases."""
    data = prepare(read_table(spark, folder, "court_cases"), datasets.APPEARANCES)
    return minimax_summary(
        train(
            data, RunSettings(Logistic(), LOG_LOSS.name, rounds=100, full_history=False)
        ),
        "bigint",
    )


def train_minimax_wide_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Minimise worst-group log loss by race with ridge models, using the high-cardinality charge description."""
    data = prepare_screenings(spark, folder, datasets.RECIDIVISM_WITH_CHARGES)
    result = train(
        data,
        RunSettings(Logistic("l2", inverse_strength=1000.0), LOG_LOSS.name, rounds=20),
    )
    level_count = (
        F.lit(len(data.encoding.sources[-1].levels)).cast("long").alias("level_count")
    )
    return minimax_summary(result).select(
        "race", "row_count", level_count, "first_error", "mixture_error", "weight"
    )


def _train_sparse_court_mixture(
    spark: SparkSession, folder: str, name: str, settings: RunSettings
) -> Result:
    """Train and save a run on missed hearings, with one feature per court and per (court, priors count) pair."""
    data = prepare(
        read_table(spark, folder, "court_cases"), datasets.APPEARANCES_WITH_COURTS
    )
    return store_result(name, train(data, settings))


def train_minimax_sparse_features(spark: SparkSession, folder: str) -> DataFrame:
    """Minimise worst-group log loss by release type with sparse per-court features, and save the run."""
    settings = RunSettings(
        Logistic("l2", inverse_strength=10_000.0), LOG_LOSS.name, rounds=10
    )
    result = _train_sparse_court_mixture(spark, folder, "court_ridge_mixture", settings)
    feature_count = F.lit(result.encoding.width).cast("long").alias("feature_count")
    return minimax_summary(result).select(
        "release_type",
        "row_count",
        feature_count,
        "first_error",
        "mixture_error",
        "weight",
    )


def rescore_sparse_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Save a lasso mixture with per-court features, and return each case's mean probability and expected losses.

    Model size grows with the number of courts, so the models are streamed from storage during scoring.
    """
    settings = RunSettings(
        Logistic("l1", inverse_strength=10_000.0), LOG_LOSS.name, rounds=3
    )
    result = _train_sparse_court_mixture(spark, folder, "court_lasso_mixture", settings)
    scored_df = result.score(
        read_table(spark, folder, "court_cases"),
        [ZERO_ONE_LOSS, LOG_LOSS],
        streamed=True,
    )
    return scored_df.select(
        "docket_id",
        "release_type",
        "model_count",
        "mean_probability",
        ZERO_ONE_LOSS.column,
        LOG_LOSS.column,
    )


def train_minimax_sparse_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Minimise worst-group 0/1 loss by release type with paired trees on per-court features, and save the run.

    Returns the saved trees' nodes. Each split includes its source column and, if categorical, its level.
    """
    settings = RunSettings(PairedTrees(max_depth=5), ZERO_ONE_LOSS.name, rounds=5)
    result = _train_sparse_court_mixture(spark, folder, "court_tree_mixture", settings)
    features_df = result.encoding.entries.select(
        F.col("position").alias("feature"), "source_column", "level"
    )
    return lookup_join(
        tree_nodes(result.models),
        features_df.dropna(subset="feature"),
        ["feature"],
        "left",
    ).select(
        "round_no",
        "side",
        "node_no",
        "source_column",
        "level",
        "threshold",
        F.col("row_count").cast("long"),
        "leaf_value",
    )


def train_overlapping_many_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Minimise worst-group log loss by court, age and release type, where intersections far outnumber groups."""
    data = prepare(
        read_table(spark, folder, "court_cases"),
        datasets.APPEARANCES_BY_COURT_AGE_AND_RELEASE,
    )
    result = train(
        data, RunSettings(Logistic(), LOG_LOSS.name, rounds=100, full_history=False)
    )
    return result.group_summary().select(
        *GROUP_KEYS, "row_count", "first_error", "mixture_error", "weight"
    )


def train_capped_groups_in_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Cap the log loss of every court, age and release type at 0.7, and return each group's ten-round history.

    Group state stays in DataFrames regardless of size, so nothing that scales with the number of courts is collected.
    """
    data = prepare(
        read_table(spark, folder, "court_cases"),
        datasets.APPEARANCES_BY_COURT_AGE_AND_RELEASE,
    )
    result = train(
        data,
        RunSettings(
            Logistic(), LOG_LOSS.name, rounds=10, cap=0.7, groups_in_tables=True
        ),
    )
    return result.group_history().select(
        "round_no",
        *GROUP_KEYS,
        "row_count",
        *ERROR_COLUMNS,
        "multiplier",
        "population_error",
    )


def train_minimax_paired_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Minimise worst-group 0/1 loss by race with paired regression trees, and score every case with each pair."""
    data = prepare_screenings(spark, folder)
    settings = RunSettings(PairedRegression(), ZERO_ONE_LOSS.name, rounds=5)
    mixture = train_with_regressor(
        data, settings, DecisionTreeRegressor(maxDepth=5, maxBins=128, seed=0)
    )
    sample_weights_df = weight_trajectory(mixture.history).select(
        (F.col("round_no") + 1).alias("round_no"),
        cast_group_column("race"),
        (F.col("weight") / F.col("row_count")).alias("row_weight"),
    )
    return lookup_join(
        mixture.score(data.rows), sample_weights_df, ["round_no", "race"]
    ).select(
        "round_no",
        "case_id",
        "race",
        "row_weight",
        F.col("cost_of_zero").alias("positive_fit"),
        F.col("cost_of_one").alias("negative_fit"),
        F.col("prediction").cast("int"),
    )


def store_tree_mixture_and_rescore(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a minimax paired-tree mixture by race. Return the saved copy's nodes and error on all cases."""
    data = prepare_screenings(spark, folder, datasets.RECIDIVISM_ALL_CASES)
    result = store_result(
        "recidivism_trees",
        train(data, RunSettings(PairedTrees(max_depth=5), ZERO_ONE_LOSS.name, 10)),
    )
    (error,) = (
        result.score(read_table(spark, folder, "screenings"), [ZERO_ONE_LOSS])
        .agg(F.avg(ZERO_ONE_LOSS.column))
        .first()
    )
    return tree_nodes(result.models).select(
        "round_no",
        "side",
        "node_no",
        F.get(F.lit(result.encoding.columns), "feature").alias("feature"),
        "threshold",
        F.col("row_count").cast("long"),
        "leaf_value",
        F.lit(error).alias("mixture_error"),
    )


def train_false_negative_capped(spark: SparkSession, folder: str) -> DataFrame:
    """Minimise 0/1 loss on subscriptions, with each job group's false negative rate capped at 0.4."""
    result = train(
        prepare_bank_calls(spark, folder),
        RunSettings(PairedRegression(), FALSE_NEGATIVE_LOSS.name, rounds=20, cap=0.4),
    )
    return join_mixture_error(
        result.group_summary(), ZERO_ONE_LOSS, "mixture_zero_one"
    ).select(
        cast_group_column("job"),
        F.col("denominator").cast("long").alias("positives"),
        "first_error",
        "mixture_error",
        "multiplier",
        "mixture_zero_one",
        "population_error",
    )


def train_fp_log_capped(spark: SparkSession, folder: str) -> DataFrame:
    """Cap each race group's false positive log loss at 0.2, and also report the false positive rate."""
    result = train(
        prepare_screenings(spark, folder),
        RunSettings(Logistic(), FALSE_POSITIVE_LOG_LOSS.name, rounds=10, cap=0.2),
    )
    return join_mixture_error(
        result.group_summary(), FALSE_POSITIVE_LOSS, "mixture_fp_rate"
    ).select(
        cast_group_column("race"),
        "mixture_error",
        "mixture_fp_rate",
        "population_error",
        "multiplier",
    )


def train_equal_error_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Equalise log loss across race groups, and flag the rounds in which negative weights were shifted up."""
    settings = RunSettings(
        Logistic(), LOG_LOSS.name, rounds=10, equal_error=True, step_size=5.0
    )
    result = train(prepare_screenings(spark, folder), settings)
    return result.group_history().select(
        "round_no", cast_group_column("race"), *ERROR_COLUMNS, "weight", "shifted"
    )


def train_overlapping_minimax(spark: SparkSession, folder: str) -> DataFrame:
    """Minimise worst-group log loss across overlapping race and sex groups."""
    data = prepare_screenings(spark, folder, datasets.RECIDIVISM_BY_RACE_AND_SEX)
    result = train(data, RunSettings(Logistic(), LOG_LOSS.name, rounds=20))
    return result.group_history().select(
        "round_no", *GROUP_KEYS, *ERROR_COLUMNS, "weight"
    )


def train_overlapping_rate_capped(spark: SparkSession, folder: str) -> DataFrame:
    """Cap the false positive rate of every race group and every sex group at 0.15 in one run."""
    data = prepare_screenings(spark, folder, datasets.RECIDIVISM_BY_RACE_AND_SEX)
    result = train(
        data,
        RunSettings(PairedRegression(), FALSE_POSITIVE_LOSS.name, rounds=20, cap=0.15),
    )
    fp_rates_df = result.group_summary().filter(
        F.col("metric") == FALSE_POSITIVE_LOSS.name
    )
    return fp_rates_df.select(
        *GROUP_KEYS, "first_error", "mixture_error", "multiplier", "population_error"
    )


def train_minimax_ridge_all_races(spark: SparkSession, folder: str) -> DataFrame:
    """Minimise worst-group log loss across all race groups, including small ones, with race as a feature.

    A ridge penalty keeps the models from overfitting the small groups.
    """
    data = prepare_screenings(spark, folder, datasets.RECIDIVISM_ALL_RACES)
    return minimax_summary(
        train(
            data,
            RunSettings(
                Logistic("l2", inverse_strength=1000.0), LOG_LOSS.name, rounds=10
            ),
        )
    )


def train_minimax_perceptron(spark: SparkSession, folder: str) -> DataFrame:
    """Minimise worst-group 0/1 loss by race with perceptrons, and return each round's model."""
    result = train(
        prepare_screenings(spark, folder),
        RunSettings(Perceptron(), ZERO_ONE_LOSS.name, rounds=5),
    )
    return _history_with_models(result).select(
        "round_no",
        cast_group_column("race"),
        "row_count",
        "intercept",
        "coefficients",
        "round_error",
        "weight",
    )


def train_minimax_network(spark: SparkSession, folder: str) -> DataFrame:
    """Minimise worst-group log loss by race using neural networks with two hidden units.

    The ``network`` column lists each hidden unit's bias and weights, followed by those of the output layer.
    """
    result = train(
        prepare_screenings(spark, folder),
        RunSettings(Network(hidden=(2,)), LOG_LOSS.name, rounds=3),
    )
    hidden_params = F.transform(
        F.flatten("hidden_layers"),
        lambda unit: F.array_prepend(unit.weights, unit.bias),
    )
    network_params = F.concat(
        F.flatten(hidden_params), F.array("intercept"), "coefficients"
    ).alias("network")
    return _history_with_models(result).select(
        "round_no",
        cast_group_column("race"),
        "row_count",
        network_params,
        "round_error",
        "weight",
    )


def approx_minimax_from_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Train a minimax logistic mixture on a sample stratified by race, and evaluate it on all screenings."""
    data = prepare_screenings(spark, folder)
    sample = sample_groups(data, SAMPLE_ROWS_PER_GROUP, datasets.SPLIT_SEED)
    result = train(sample, RunSettings(Logistic(), LOG_LOSS.name, rounds=20))
    sample_sizes_df = result.group_summary().select(
        cast_group_column("race"), F.col("row_count").alias("sample_rows")
    )
    return (
        compute_mixture_means(
            data.rows.drop("case_id"), result.models, data.encoding.width, [LOG_LOSS]
        )
        .groupBy("race")
        .agg(
            F.count("*").alias("row_count"),
            F.avg(LOG_LOSS.column).alias("mixture_error"),
        )
        .join(sample_sizes_df, "race")
        .select("race", "row_count", "sample_rows", "mixture_error")
    )
