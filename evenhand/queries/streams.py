"""Streaming jobs that process all available files of a table and return the persisted results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.operators.audit import classify
from evenhand.operators.groups import GROUP_KEYS
from evenhand.operators.prepare import encode_unlabelled
from evenhand.queries import datasets
from evenhand.queries.audits import GROUP_TYPES
from evenhand.queries.outputs import get_state_folder
from evenhand.queries.regression import MINIMAX_REGRESSION
from evenhand.queries.scoring import CASE_ENCODING, load_case_models
from evenhand.queries.views import minimax_summary
from evenhand.sources.tables import stream_table
from evenhand.streaming.monitors import DailyWorstGroup, GroupAudit
from evenhand.streaming.regression import StreamingRegression
from evenhand.streaming.run_history import RunHistory
from evenhand.streaming.runner import run_available_now
from evenhand.streaming.scores import ScoreLog


def _read_prediction_stream(spark: SparkSession, folder: str) -> DataFrame:
    return classify(stream_table(spark, folder, "predictions"), "outcome")


def stream_group_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each model's error rates by race, sex and age band from deduplicated predictions."""
    audit = GroupAudit(
        spark, get_state_folder(spark, "group_audit", folder), GROUP_TYPES
    )
    run_available_now(spark, audit.follow(_read_prediction_stream(spark, folder)))
    return audit.read().select(
        "model_id", *GROUP_KEYS, "row_count", "zero_one_loss", "fp_rate", "fn_rate"
    )


def stream_daily_worst_group(spark: SparkSession, folder: str) -> DataFrame:
    """Track the race group with the highest error rate for each model and day."""
    monitor = DailyWorstGroup(
        spark, get_state_folder(spark, "daily_worst_group", folder), "race"
    )
    run_available_now(spark, monitor.follow(_read_prediction_stream(spark, folder)))
    return monitor.read()


def stream_score_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Score incoming screenings with the saved logistic mixtures and append the results to a table."""
    cases = encode_unlabelled(
        stream_table(spark, folder, "screenings"), CASE_ENCODING, ["case_id"]
    )
    score_log = ScoreLog(spark, get_state_folder(spark, "case_scores", folder))
    run_available_now(
        spark,
        score_log.follow(
            cases, load_case_models(spark, folder, ["logistic"]), CASE_ENCODING.width
        ),
    )
    positive_share = F.col("mean_prediction").alias("positive_share")
    return score_log.read().select(
        "case_id", "mixture_id", positive_share, "mean_probability"
    )


def stream_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge logs from active training runs into the persisted history and update each mixture's current error."""
    history = RunHistory(spark, get_state_folder(spark, "run_history", folder))
    run_available_now(spark, history.merge(stream_table(spark, folder, "round_errors")))
    run_available_now(spark, history.summarize())
    return history.current_errors().drop("first_error")


def stream_minimax_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Refit the minimax regression over seasons as new rentals arrive."""
    regression = StreamingRegression(
        spark,
        get_state_folder(spark, "live_rentals", folder),
        datasets.RENTALS,
        MINIMAX_REGRESSION,
    )
    run_available_now(
        spark, regression.follow(stream_table(spark, folder, "bike_rentals"))
    )
    return minimax_summary(regression.read())
