"""Jobs that train mixtures of linear models to predict hourly bike rentals."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.functions.losses import SQUARED_LOSS
from evenhand.learners import Linear
from evenhand.operators.groups import GROUP_KEYS, is_population
from evenhand.operators.history import CAP_MARGIN
from evenhand.operators.prepare import DatasetSpec, prepare
from evenhand.operators.splits import TRAIN, VALIDATION
from evenhand.queries import datasets
from evenhand.queries.outputs import get_state_folder, store_result
from evenhand.queries.views import ERROR_COLUMNS, cast_group_column, minimax_summary
from evenhand.sources.tables import read_table
from evenhand.training.requests import train_requested, filter_valid_requests
from evenhand.training.result import Result
from evenhand.training.settings import RunSettings
from evenhand.training.store import ResultStore
from evenhand.training.trainer import train

MINIMAX_REGRESSION = RunSettings(Linear(), SQUARED_LOSS.name, rounds=2000)
RENTAL_ERROR_CAP = 160_000.0
STOP_THRESHOLD = 1e-12


def _train_on_rentals(
    spark: SparkSession, folder: str, spec: DatasetSpec, **overrides: object
) -> Result:
    return train(
        prepare(read_table(spark, folder, "bike_rentals"), spec),
        replace(MINIMAX_REGRESSION, **overrides),
    )


def run_minimax_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Minimise the maximum per-season MSE, save the run, and return each season's training history."""
    result = store_result(
        "minimax_rentals",
        _train_on_rentals(
            spark, folder, datasets.RENTALS, stop_threshold=STOP_THRESHOLD
        ),
    )
    return result.group_history().select(
        "round_no",
        cast_group_column("seasons"),
        "row_count",
        *ERROR_COLUMNS,
        "weight",
        "population_error",
    )


def run_relaxed_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Minimise overall MSE subject to a per-season error cap, save the run, and report whether the cap was met."""
    training_result = _train_on_rentals(
        spark,
        folder,
        datasets.RENTALS,
        cap=RENTAL_ERROR_CAP,
        stop_threshold=STOP_THRESHOLD,
    )
    saved_result = store_result("capped_rentals", training_result)
    is_feasible = F.col("worst_group_error") <= F.col("gamma") + CAP_MARGIN
    feasibility_df = saved_result.runs.select(
        "run_id", "rounds_used", is_feasible.alias("feasible")
    )
    return (
        saved_result.group_summary()
        .join(feasibility_df, "run_id")
        .select(
            cast_group_column("seasons"),
            "first_error",
            "mixture_error",
            "multiplier",
            "population_error",
            "rounds_used",
            "feasible",
        )
    )


def run_with_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Train minimax regression on 75% of each season, and return the train and validation errors per round."""
    training_result = _train_on_rentals(
        spark,
        folder,
        datasets.RENTALS_WITH_FLAGS,
        test_size=0.25,
        split_seed=datasets.SPLIT_SEED,
    )
    return (
        store_result("minimax_rentals_with_holdout", training_result)
        .history.filter(~is_population())
        .select(
            "round_no",
            "split_name",
            cast_group_column("seasons"),
            "row_count",
            "mixture_error",
            "population_error",
        )
    )


def store_run_and_rescore(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a mixture, then use the saved copy to compute each rental's mean prediction and expected loss."""
    saved_result = store_result(
        "rental_mixture", _train_on_rentals(spark, folder, datasets.RENTALS)
    )
    scored_df = saved_result.score(
        read_table(spark, folder, "bike_rentals"), [SQUARED_LOSS]
    )
    return scored_df.select(
        "rental_id",
        "seasons",
        "mean_prediction",
        F.col(SQUARED_LOSS.column).alias("expected_loss"),
    )


def train_minimax_many_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Minimise the maximum per-station MSE. Station is a high-cardinality, heavily skewed group key."""
    return minimax_summary(
        _train_on_rentals(
            spark, folder, datasets.RENTALS_BY_STATION, full_history=False
        ),
        "long",
    )


def train_overlapping_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Minimise the maximum error across overlapping season and holiday groups, and compare train and validation errors."""
    holdout_options = {"test_size": 0.25, "split_seed": datasets.SPLIT_SEED}
    result = _train_on_rentals(
        spark,
        folder,
        datasets.RENTALS_BY_SEASON_AND_HOLIDAY,
        full_history=False,
        **holdout_options,
    )
    return result.group_summary().select(
        "split_name", *GROUP_KEYS, "row_count", "first_error", "mixture_error"
    )


def weight_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weight history of the season and holiday/workday groups in a run with an error cap."""
    result = _train_on_rentals(
        spark, folder, datasets.RENTALS_BY_SEASON_AND_HOLIDAY, cap=RENTAL_ERROR_CAP
    )
    return result.weight_trajectory().drop("run_id")


def train_requested_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the rental regressions in ``run_settings``, and return each season's final errors and weight."""
    requests_df = read_table(spark, folder, "run_settings").filter(
        (F.col("dataset") == "bike_rentals")
        & (F.col("learner") == Linear.name)
        & (F.col("loss") == SQUARED_LOSS.name)
        & ~F.col("equal_error")
    )
    dataset = prepare(read_table(spark, folder, "bike_rentals"), datasets.RENTALS)
    training_result = train_requested(
        dataset,
        requests_df,
        replace(MINIMAX_REGRESSION, split_seed=datasets.SPLIT_SEED),
    )
    saved_result = ResultStore(
        spark, get_state_folder(spark, "requested_runs", folder)
    ).merge("rentals", training_result)

    def get_split_error(split_name: str) -> Column:
        return F.max(F.when(F.col("split_name") == split_name, F.col("mixture_error")))

    return (
        saved_result.group_summary()
        .join(filter_valid_requests(requests_df), "run_id", "left_semi")
        .groupBy("run_id", cast_group_column("seasons"))
        .agg(
            get_split_error(TRAIN).alias("mixture_error"),
            get_split_error(VALIDATION).alias("validation_error"),
            F.max("weight").alias("weight"),
        )
        .filter(F.col("weight").isNotNull())
    )
