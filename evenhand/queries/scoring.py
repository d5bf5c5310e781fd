"""Jobs that score new data with saved mixtures. Models with missing or invalid parameters are skipped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.functions import losses
from evenhand.operators.audit import errors_by_type, group_errors
from evenhand.operators.encoding import Encoding, Source
from evenhand.operators.expectations import compute_mixture_means
from evenhand.operators.groups import GROUP_KEYS
from evenhand.operators.model_blocks import MODEL, ModelBlocks
from evenhand.operators.prepare import encode_unlabelled, prepare
from evenhand.operators.scoring import (
    score_by_sampled_model,
    score_rows,
    squared_errors,
    filter_valid_models,
)
from evenhand.queries import datasets
from evenhand.sources.tables import read_table

# The features that the saved screening models were trained on.
CASE_ENCODING = Encoding(
    (
        Source("age"),
        Source("sex", indicator="Male"),
        Source("priors_count"),
        Source("c_charge_degree", indicator="M"),
        Source("juv_fel_count"),
    )
)
LINEAR_CLASSIFIERS = ("logistic", "paired", "perceptron")
DRAW_SEED = 0


def _read_saved_models(
    spark: SparkSession, folder: str, dataset: str, learners: Sequence[str]
) -> DataFrame:
    models = read_table(spark, folder, "saved_models")
    return models.filter(
        (F.col("dataset") == dataset) & F.col("learner").isin(*learners)
    ).drop("dataset")


def load_case_models(
    spark: SparkSession, folder: str, learners: Sequence[str] = LINEAR_CLASSIFIERS
) -> DataFrame:
    """Load the valid linear screening models for the given learners."""
    return filter_valid_models(
        _read_saved_models(spark, folder, "screenings", learners).drop("hidden_units"),
        CASE_ENCODING.width,
    )


def load_case_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid neural network screening models."""
    saved_models = _read_saved_models(spark, folder, "screenings", ["mlp"]).withColumn(
        "hidden_layers", F.array("hidden_units")
    )
    return filter_valid_models(saved_models.drop("hidden_units"), CASE_ENCODING.width)


def _load_rentals_and_models(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, int]:
    """Return the encoded rentals, the valid rental models and the feature count."""
    data = prepare(
        read_table(spark, folder, "bike_rentals"), datasets.RENTALS_WITH_FLAGS
    )
    saved_models = _read_saved_models(spark, folder, "bike_rentals", ["linear"]).drop(
        "hidden_units"
    )
    return (
        data.rows,
        filter_valid_models(saved_models, data.encoding.width),
        data.encoding.width,
    )


def _load_cases(spark: SparkSession, folder: str) -> DataFrame:
    return encode_unlabelled(
        read_table(spark, folder, "screenings"), CASE_ENCODING, ["case_id"]
    )


def _load_labelled_cases(
    spark: SparkSession, folder: str, *passthrough_cols: str
) -> DataFrame:
    screenings = read_table(spark, folder, "screenings").withColumnRenamed(
        "two_year_recid", "label"
    )
    return encode_unlabelled(
        screenings.filter(F.col("label").isin(0, 1)),
        CASE_ENCODING,
        [*passthrough_cols, "label"],
    )


def score_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the score and predicted class for each screening and saved linear classifier."""
    scored = score_rows(
        _load_cases(spark, folder), load_case_models(spark, folder), CASE_ENCODING.width
    )
    return scored.select(
        "case_id", *MODEL, "score", "probability", F.col("prediction").cast("int")
    )


def score_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the probability and predicted class for each screening and saved neural network."""
    networks = load_case_networks(spark, folder)
    # Treat each network as a single-model mixture so that rows are scored in batches by matrix multiplication.
    return compute_mixture_means(
        _load_cases(spark, folder), networks, CASE_ENCODING.width, by=MODEL
    ).select(
        "case_id",
        *MODEL,
        F.col("mean_probability").alias("probability"),
        F.col("mean_prediction").cast("int").alias("prediction"),
    )


def score_mixture_expected(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the expected 0/1 loss and log loss for each labelled screening and logistic mixture."""
    cases = _load_labelled_cases(spark, folder, "case_id")
    models = load_case_models(spark, folder, ["logistic"])
    return compute_mixture_means(
        cases, models, CASE_ENCODING.width, [losses.ZERO_ONE_LOSS, losses.LOG_LOSS]
    ).select(
        "case_id",
        "mixture_id",
        "model_count",
        F.col("zero_one_loss").alias("expected_zero_one"),
        F.col("log_loss").alias("expected_log_loss"),
    )


def _score_with_sampled_model(cases: DataFrame, folder: str) -> DataFrame:
    models = load_case_models(cases.sparkSession, folder)
    return score_by_sampled_model(
        cases, ["case_id"], models, CASE_ENCODING.width, DRAW_SEED
    )


def score_mixture_sampled(spark: SparkSession, folder: str) -> DataFrame:
    """Score each screening with one model per mixture, sampled with a fixed seed for reproducibility."""
    scored = _score_with_sampled_model(_load_cases(spark, folder), folder)
    return scored.select(
        "case_id",
        "mixture_id",
        "model_count",
        "round_no",
        F.col("prediction").cast("int"),
    )


def approx_mixture_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each mixture's 0/1 loss by race, using one sampled model per row."""
    scored = _score_with_sampled_model(
        _load_labelled_cases(spark, folder, "case_id", "race"), folder
    )
    errors = group_errors(scored, ["mixture_id", "race"], [losses.ZERO_ONE_LOSS])
    return errors.select(
        "mixture_id",
        "race",
        "row_count",
        F.col("zero_one_loss").alias("estimated_error"),
    )


def evaluate_saved_mixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each mixture's exact 0/1 loss and error rates by race and by sex."""
    metrics = [
        losses.ZERO_ONE_LOSS,
        losses.FALSE_POSITIVE_LOSS,
        losses.FALSE_NEGATIVE_LOSS,
    ]
    scored = score_rows(
        _load_labelled_cases(spark, folder, "race", "sex"),
        load_case_models(spark, folder),
        CASE_ENCODING.width,
    )
    return (
        errors_by_type(scored, MODEL, ["race", "sex"], metrics)
        .groupBy("mixture_id", *GROUP_KEYS)
        .agg(
            F.max("row_count").alias("row_count"),
            *[F.avg(metric.column).alias(metric.column) for metric in metrics],
        )
    )


def penalized_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each saved logistic model's unpenalized, L1-penalized and L2-penalized log loss by race."""
    models = load_case_models(spark, folder, ["logistic"])
    scored = score_rows(
        _load_labelled_cases(spark, folder, "race"), models, CASE_ENCODING.width
    )
    penalized_losses = [
        (
            F.col("log_loss")
            + losses.penalty(F.col("coefficients"), norm, inverse_strength=1.0)
        ).alias(f"{norm}_loss")
        for norm in ("l1", "l2")
    ]
    errors = group_errors(scored, [*MODEL, "race"], [losses.LOG_LOSS])
    return errors.join(models, list(MODEL)).select(
        *MODEL, "race", "log_loss", *penalized_losses
    )


def group_squared_error(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each saved rental model's mean squared error by season."""
    rentals, models, num_features = _load_rentals_and_models(spark, folder)
    return squared_errors(rentals, ["seasons"], models, num_features)


def group_absolute_error(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each saved rental model's mean and maximum absolute error by season.

    Unlike squared errors, these require row-level predictions. The models are streamed in blocks, so there is no limit
    on their number.
    """
    rentals, models, num_features = _load_rentals_and_models(spark, folder)
    error = F.abs(F.col("label") - F.col("prediction"))
    return (
        score_rows(
            rentals.drop("rental_id"), ModelBlocks.streamed(models), num_features
        )
        .groupBy(*MODEL, "seasons")
        .agg(
            F.count("*").alias("row_count"),
            F.avg(error).alias("mean_error"),
            F.max(error).alias("largest_error"),
        )
    )
