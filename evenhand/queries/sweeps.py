"""Jobs that sweep group error caps to trade off population error against worst-group error, and save the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.functions.losses import (
    FALSE_NEGATIVE_LOSS,
    FALSE_POSITIVE_LOSS,
    FALSE_POSITIVE_LOG_LOSS,
    LOG_LOSS,
    ZERO_ONE_LOSS,
)
from evenhand.learners import Logistic, PairedRegression
from evenhand.operators.prepare import Prepared, prepare
from evenhand.queries import datasets
from evenhand.queries.classification import (
    prepare_card_accounts,
    prepare_bank_calls,
    prepare_screenings,
)
from evenhand.queries.outputs import store_result
from evenhand.queries.regression import MINIMAX_REGRESSION
from evenhand.queries.views import cast_group_column
from evenhand.sources.tables import read_table
from evenhand.training.settings import RunSettings
from evenhand.training.sweep import sweep

_FRONTIER_COLUMNS = ("gamma", "population_error", "worst_group_error", "on_frontier")


def _compute_frontiers(name: str, data: Prepared, settings: RunSettings) -> DataFrame:
    frontier = store_result(name, sweep(data, settings)).reports["frontier"]
    return frontier.withColumn("step_no", (F.col("run_id") - 1).cast("int"))


def _compute_training_loss_frontier(
    name: str, data: Prepared, settings: RunSettings
) -> DataFrame:
    return (
        _compute_frontiers(name, data, settings)
        .filter(F.col("metric") == settings.loss)
        .select("step_no", *_FRONTIER_COLUMNS)
    )


def sweep_regression_caps(spark: SparkSession, folder: str) -> DataFrame:
    """Sweep six caps on the per-season squared error of rentals and report the population error for each."""
    data = prepare(read_table(spark, folder, "bike_rentals"), datasets.RENTALS)
    return _compute_training_loss_frontier(
        "rental_error_caps", data, MINIMAX_REGRESSION
    )


def sweep_log_loss_caps(spark: SparkSession, folder: str) -> DataFrame:
    """Sweep six caps on the per-race log loss and report the population error for each."""
    return _compute_training_loss_frontier(
        "log_loss_caps",
        prepare_screenings(spark, folder),
        RunSettings(Logistic(), LOG_LOSS.name, rounds=10),
    )


def sweep_false_positive_caps(spark: SparkSession, folder: str) -> DataFrame:
    """Sweep caps on the per-race false positive rate, starting at 0, and report the population 0/1 loss for each."""
    settings = RunSettings(PairedRegression(), FALSE_POSITIVE_LOSS.name, rounds=20)
    return _compute_training_loss_frontier(
        "false_positive_caps", prepare_screenings(spark, folder), settings
    )


def sweep_zero_one_caps(spark: SparkSession, folder: str) -> DataFrame:
    """Sweep six caps on the per-sex 0/1 loss for card defaults and report the population log loss for each."""
    settings = RunSettings(
        Logistic(), ZERO_ONE_LOSS.name, rounds=20, population_loss=LOG_LOSS.name
    )
    return _compute_training_loss_frontier(
        "zero_one_caps", prepare_card_accounts(spark, folder), settings
    )


def sweep_false_negative_caps(spark: SparkSession, folder: str) -> DataFrame:
    """Sweep caps on each job group's false negative rate and report the training and holdout population 0/1 loss."""
    settings = RunSettings(
        PairedRegression(),
        FALSE_NEGATIVE_LOSS.name,
        20,
        test_size=0.25,
        split_seed=datasets.SPLIT_SEED,
    )
    frontiers = _compute_frontiers(
        "false_negative_caps", prepare_bank_calls(spark, folder), settings
    )
    return frontiers.filter(F.col("metric") == settings.loss).select(
        "step_no", "split_name", *_FRONTIER_COLUMNS
    )


def sweep_equal_error_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare equalising false positive rates across races with capping them at the equal-error run's rate."""
    settings = RunSettings(
        PairedRegression(), FALSE_POSITIVE_LOSS.name, rounds=20, equal_error=True
    )
    result = store_result(
        "equal_or_capped", sweep(prepare_screenings(spark, folder), settings)
    )
    sweep_caps = result.runs.groupBy("sweep_id").agg(F.max("gamma").alias("gamma"))
    runs = result.runs.select("sweep_id", "run_id", "run_mode").join(
        sweep_caps, "sweep_id"
    )
    return (
        result.group_summary()
        .filter(F.col("metric") == settings.loss)
        .join(runs, "run_id")
        .select(
            "run_mode",
            cast_group_column("race"),
            "gamma",
            "mixture_error",
            "population_error",
        )
    )


def sweep_with_holdout_frontiers(spark: SparkSession, folder: str) -> DataFrame:
    """Sweep caps on the false positive log loss of race and sex groups, with a 25% holdout.

    Returns the final point for each cap, with a Pareto frontier flag, for both splits and four metrics:
    the capped loss, the false positive rate, the 0/1 loss and the log loss. The trajectories are saved.
    """
    settings = RunSettings(
        Logistic(),
        FALSE_POSITIVE_LOG_LOSS.name,
        rounds=10,
        extra_losses=(LOG_LOSS.name,),
        test_size=0.25,
        split_seed=datasets.SPLIT_SEED,
    )
    data = prepare_screenings(spark, folder, datasets.RECIDIVISM_BY_RACE_AND_SEX)
    return _compute_frontiers("false_positive_log_caps", data, settings).select(
        "split_name", "metric", "step_no", *_FRONTIER_COLUMNS
    )
