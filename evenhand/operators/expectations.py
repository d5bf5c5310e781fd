"""Per-row predictions and losses, averaged over the models in a mixture."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenhand.functions.columns import columns, with_positional_names
from evenhand.functions.losses import Loss
from evenhand.learners import model as numeric
from evenhand.learners.model import PROBABILISTIC_LEARNERS, REGRESSION_LEARNER, Model
from evenhand.operators.model_blocks import (
    Features,
    ModelBlocks,
    ModelStack,
    extract_features,
    vector_columns,
)
from evenhand.operators.prepare import VECTOR_COLUMNS


def _regression_sums(
    stack: ModelStack, features: Features, label: np.ndarray, losses: Sequence[Loss]
) -> np.ndarray:
    """Sum regression outputs, decomposing squared error into the mean model's error plus prediction variance."""
    mean_params = stack.outputs.mean(axis=0)
    sum_sq_dev = sum(
        Model(axis).scores(features) ** 2
        for axis in np.linalg.qr(stack.outputs - mean_params, "r")
    )
    prediction = Model(mean_params).scores(features)
    nans = np.full(len(features), np.nan)
    squared_error = len(stack) * (label - prediction) ** 2 + sum_sq_dev
    loss_sums = [squared_error if loss.cost == "squared" else nans for loss in losses]
    return np.stack([len(stack) * prediction, nans, *loss_sums])


def _classifier_sums(
    learner: str, scores: np.ndarray, label: np.ndarray, losses: Sequence[Loss]
) -> np.ndarray:
    probabilities = (
        numeric.sigmoid(scores)
        if learner in PROBABILISTIC_LEARNERS
        else np.full_like(scores, np.nan)
    )

    def compute_loss(loss: Loss) -> np.ndarray:
        penalty = (
            numeric.log_loss(label, probabilities) if loss.needs_probability else 1
        )
        class_mask = label == loss.label_class if loss.is_rate else True
        return (
            penalty
            if loss.cost == "log"
            else penalty * (numeric.is_misclassified(label, scores) & class_mask)
        )

    return np.stack(
        [
            values.sum(axis=0)
            for values in (scores > 0, probabilities, *map(compute_loss, losses))
        ]
    )


def _sums(
    stack: ModelStack, features: Features, label: np.ndarray, losses: Sequence[Loss]
) -> np.ndarray:
    """Sum each row's predictions, probabilities and losses over the models. Undefined values are NaN."""
    learner = stack.labels["learner"][0].as_py()
    if learner == REGRESSION_LEARNER:
        return _regression_sums(stack, features, label, losses)
    return np.hstack(
        [
            _classifier_sums(learner, scores, label[idx], losses)
            for idx, scores in stack.scores(features)
        ]
    )


def _score_batches(
    models: ModelBlocks,
    by: Sequence[str],
    width: int,
    losses: Sequence[Loss],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Score each batch one mixture at a time, accumulating a single set of sums across the mixture's blocks."""
    for batch, stacks in models.meet(batches, by):
        passthrough_arrays = [
            batch[name] for name in batch.schema.names if name in schema.names
        ]
        features = extract_features(batch, width)
        label = batch["label"].to_numpy()
        for key, mixture_stacks in groupby(
            stacks, lambda stack: [stack.labels[name][0] for name in by]
        ):
            sums, model_count = 0.0, 0
            for stack in mixture_stacks:
                sums, model_count = sums + _sums(
                    stack, features, label, losses
                ), model_count + len(stack)
            mixture_metadata = [
                pa.repeat(value, len(batch)) for value in (*key, model_count)
            ]
            means = [pa.array(total / model_count, from_pandas=True) for total in sums]
            yield pa.record_batch(
                [*passthrough_arrays, *mixture_metadata, *means], schema=schema
            )


def compute_mixture_means(
    df: DataFrame,
    models: DataFrame | ModelBlocks,
    width: int,
    losses: Sequence[Loss] = (),
    by: Sequence[str] = ("mixture_id",),
) -> DataFrame:
    """Return one row per input row and mixture, with means over the mixture's ``model_count`` models.

    The dense or sparse features and ``label`` are replaced by ``mean_prediction`` (for classifiers, the probability
    of predicting 1), ``mean_probability`` and one column per loss. Each loss is the mean of the per-model losses, not
    the loss of the mean prediction. The label is required only for losses. Add ``round_no`` to ``by`` to score each
    model separately.

    The input is scanned once and is never shuffled or persisted, regardless of the number of models.
    """
    blocks = ModelBlocks.of(models)
    passthrough = [
        name for name in df.columns if name not in (*VECTOR_COLUMNS, "label")
    ]
    label = F.col("label").cast("double") if losses else F.lit(0.0)
    input_df = with_positional_names(
        df.select(*columns(passthrough), *vector_columns(df), label.alias("label")),
        len(passthrough),
    )

    added_schema = StructType([blocks.schema[name] for name in by]).add(
        "model_count", "integer"
    )
    for name in (
        "mean_prediction",
        "mean_probability",
        *(loss.column for loss in losses),
    ):
        added_schema.add(name, "double")
    schema = StructType(
        input_df.schema.fields[: len(passthrough)] + added_schema.fields
    )
    scored_df = input_df.mapInArrow(
        partial(_score_batches, blocks, by, width, losses, to_arrow_schema(schema)),
        schema,
    )
    return scored_df.toDF(*passthrough, *added_schema.names)
