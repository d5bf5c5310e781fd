"""Jobs that audit the logged predictions of externally trained classifiers.

Only rows with an outcome of 0 or 1 and a probability in [0, 1] are used. Rows are not deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.functions import losses
from evenhand.functions.losses import Loss
from evenhand.operators.audit import audit, classify, group_errors, find_worst_group
from evenhand.operators.frontier import mark_frontier
from evenhand.sources.tables import read_table

GROUP_TYPES = ("race", "sex", "age_band")


def _load_scored_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return classify(read_table(spark, folder, "predictions"), "outcome")


def _errors_by_model_and_group(
    spark: SparkSession, folder: str, group_type: str, metrics: Sequence[Loss]
) -> DataFrame:
    predictions_df = _load_scored_predictions(spark, folder).filter(
        F.col(group_type).isNotNull()
    )
    return group_errors(predictions_df, ["model_id", group_type], metrics)


def group_zero_one_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's misclassification count and rate by race."""
    error_count = F.col("zero_one_loss_total").cast("long").alias("wrong_count")
    errors_df = _errors_by_model_and_group(
        spark, folder, "race", [losses.ZERO_ONE_LOSS]
    )
    return errors_df.select(
        "model_id", "race", "row_count", error_count, "zero_one_loss"
    )


def group_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's false positive and false negative rates by race."""
    errors_df = _errors_by_model_and_group(
        spark, folder, "race", [losses.FALSE_POSITIVE_LOSS, losses.FALSE_NEGATIVE_LOSS]
    )
    return errors_df.select(
        "model_id", "race", "negatives", "positives", "fp_rate", "fn_rate"
    )


def group_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's log loss by age band."""
    errors_df = _errors_by_model_and_group(spark, folder, "age_band", [losses.LOG_LOSS])
    return errors_df.select("model_id", "age_band", "row_count", "log_loss")


def group_one_sided_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's false positive and false negative log loss by race."""
    errors_df = _errors_by_model_and_group(
        spark,
        folder,
        "race",
        [losses.FALSE_POSITIVE_LOG_LOSS, losses.FALSE_NEGATIVE_LOG_LOSS],
    )
    return errors_df.select("model_id", "race", "fp_log_loss", "fn_log_loss")


def population_error(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's overall squared error (Brier score), 0/1 loss and log loss."""
    label = F.col("label")
    prediction = F.col("prediction")
    probability = F.col("probability")
    return (
        _load_scored_predictions(spark, folder)
        .groupBy("model_id")
        .agg(
            F.count("*").alias("row_count"),
            F.avg(losses.SQUARED_LOSS.of(label, probability, probability)).alias(
                "squared_error"
            ),
            F.avg(losses.ZERO_ONE_LOSS.of(label, prediction, probability)).alias(
                "zero_one_loss"
            ),
            F.avg(losses.LOG_LOSS.of(label, prediction, probability)).alias("log_loss"),
        )
    )


def audit_all_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each model on all six classification losses, by race, sex and age band and for the population."""
    return audit(
        _load_scored_predictions(spark, folder),
        ["model_id"],
        GROUP_TYPES,
        losses.CLASSIFICATION_LOSSES,
    )


def model_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's overall and worst-group log loss by race, flagging models on the convex Pareto frontier."""
    errors_df = _errors_by_model_and_group(spark, folder, "race", [losses.LOG_LOSS])
    return mark_frontier(
        find_worst_group(errors_df, ["model_id"], "race", losses.LOG_LOSS).drop(
            "row_count"
        )
    )
