"""Applying stored models and mixtures to rows with features.

A models table has one row per ``mixture_id`` and ``round_no``, with ``learner``, ``intercept`` and ``coefficients``,
and ``hidden_layers`` if it holds networks. Pairs of trees have ``trees`` instead. A mixture decides by picking one of
its models uniformly at random.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenhand.functions import draws
from evenhand.functions.columns import columns, is_finite, with_positional_names
from evenhand.functions.scores import dot, hidden_outputs, sigmoid, tree_output
from evenhand.learners.model import PROBABILISTIC_LEARNERS, REGRESSION_LEARNER
from evenhand.operators.factors import (
    reduce_to_factors,
    explode_factors,
    squared_residual,
)
from evenhand.operators.model_blocks import (
    MODEL,
    PARAMETERS,
    ModelBlocks,
    extract_features,
    vector_columns,
)
from evenhand.operators.prepare import VECTOR_COLUMNS
from evenhand.operators.sparse_encoding import POSITIONS, VALUES
from evenhand.plans.bounded import materialize_and_count
from evenhand.plans.joins import (
    lookup_join,
    cross_join_items,
    cross_join_collected_items,
)
from evenhand.plans.running import running_sums
from evenhand.plans.workspace import checkpoint_table

TREE_SIDES = ("positive", "negative")


def _is_valid_layer(bias: Column, weights: Column, inputs: Column) -> Column:
    finite = is_finite(bias) & F.forall(weights, is_finite)
    return (finite & (F.size(weights) == inputs)).eqNullSafe(True)


def filter_valid_models(models: DataFrame, width: int) -> DataFrame:
    """The models that take ``width`` features, whose layers fit together and whose numbers are all finite."""

    def outputs(inputs: Column, layer: Column) -> Column:
        sound = F.forall(
            layer, lambda unit: _is_valid_layer(unit.bias, unit.weights, inputs)
        )
        return F.when(sound & (F.size(layer) > 0), F.size(layer))

    inputs = F.lit(width)
    if "hidden_layers" in models.columns:
        inputs = F.aggregate("hidden_layers", inputs, outputs)
    return models.where(
        _is_valid_layer(F.col("intercept"), F.col("coefficients"), inputs)
    )


def _score(names: Sequence[str], width: int) -> Column:
    """The score of a row that has these columns, among them a model's."""
    features = F.col("features")
    coefficients = F.col("coefficients")
    if "trees" in names:
        values, positions = (
            (F.col(VALUES), F.col(POSITIONS))
            if POSITIONS in names
            else (features, None)
        )
        return tree_output(values, F.col("trees")[0], positions) - tree_output(
            values, F.col("trees")[1], positions
        )
    if "hidden_layers" in names:
        return F.col("intercept") + dot(
            coefficients, hidden_outputs(features, F.col("hidden_layers"))
        )
    if POSITIONS in names:
        listed = F.transform(
            POSITIONS, lambda position: F.get(coefficients, position.cast("int"))
        )
        return F.col("intercept") + dot(listed, F.col(VALUES))
    return F.col("intercept") + dot(coefficients, features, width)


def _with_predictions(scored: DataFrame) -> DataFrame:
    learner, score = F.col("learner"), F.col("score")
    return scored.withColumns(
        {
            "probability": F.when(
                learner.isin(*PROBABILISTIC_LEARNERS), sigmoid(score)
            ),
            "prediction": F.when(learner == REGRESSION_LEARNER, score).otherwise(
                (score > 0).cast("double")
            ),
        }
    )


def _apply_models(pairs: DataFrame, width: int) -> DataFrame:
    return _with_predictions(
        pairs.withColumn("score", _score(pairs.columns, width))
    ).drop(*PARAMETERS, *VECTOR_COLUMNS)


def _score_blocks(
    models: ModelBlocks,
    width: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows, stacks in models.meet(batches):
        carried, features = [
            rows[name] for name in rows.schema.names if name in schema.names
        ], extract_features(rows, width)
        for stack in stacks:
            for part, scores in stack.scores(features):
                model_numbers, row_numbers = np.indices(scores.shape).reshape(2, -1)
                of_rows = [values[part].take(row_numbers) for values in carried]
                of_models = [
                    values.combine_chunks().take(model_numbers)
                    for values in stack.labels.columns
                ]
                yield pa.record_batch(
                    [*of_rows, *of_models, scores.ravel()], schema=schema
                )


def score_rows(
    rows: DataFrame, models: DataFrame | ModelBlocks, width: int
) -> DataFrame:
    """One row per row and model, with a ``score``, ``prediction`` and maybe ``probability`` in place of the features.

    However many the models are, the rows are read once and never shuffled. Few models are applied to dense rows by
    expressions. Otherwise each task goes through the models block by block.
    """
    blocks = ModelBlocks.of(models)
    if blocks.held is not None and "features" in rows.columns:
        return _apply_models(
            cross_join_collected_items(rows, blocks.held, blocks.schema), width
        )
    carried = [name for name in rows.columns if name not in VECTOR_COLUMNS]
    plain = with_positional_names(
        rows.select(*columns(carried), *vector_columns(rows)), len(carried)
    )
    added = StructType(
        [field for field in blocks.schema if field.name not in PARAMETERS]
    ).add("score", "double")
    schema = StructType(plain.schema.fields[: len(carried)] + added.fields)
    scored = plain.mapInArrow(
        partial(_score_blocks, blocks, width, to_arrow_schema(schema)), schema
    )
    return _with_predictions(scored.toDF(*carried, *added.names))


def tree_nodes(models: DataFrame) -> DataFrame:
    """One row per model, ``side`` and ``node_no`` of pairs of trees.

    The ``positive`` tree is fitted to the weights of the rows of class 1, and the ``negative`` one to those of class 0.
    Every node has its ``row_count``, and either a ``feature``'s position and a ``threshold``, or a ``leaf_value``.
    """
    trees = models.select(*MODEL, F.posexplode("trees").alias("index", "nodes"))
    nodes = trees.select(
        *MODEL,
        F.get(F.lit(list(TREE_SIDES)), "index").alias("side"),
        F.posexplode("nodes"),
    )
    return nodes.where("col IS NOT NULL").select(
        *MODEL, "side", (F.col("pos") + 1).alias("node_no"), "col.*"
    )


def score_by_sampled_model(
    rows: DataFrame, keys: Sequence[str], models: DataFrame, width: int, seed: int
) -> DataFrame:
    """One row per row and mixture, scored by one of its ``model_count`` models.

    The model follows from the seed, the mixture and the row's ``keys`` alone, so a row is always decided
    the same way. The cost per row doesn't grow with the size of the mixture.
    """
    models, model_count = materialize_and_count(models)
    numbered = running_sums(
        models, ["mixture_id"], "round_no", {"_slot": F.lit(1)}, longest=model_count
    )
    mixtures = models.groupBy("mixture_id").agg(
        F.count("*").cast("int").alias("model_count")
    )
    slot = 1 + draws.choice(
        F.col("model_count"), seed, F.col("mixture_id"), *columns(keys)
    )
    drawn = cross_join_items(rows, mixtures).withColumn("_slot", slot.cast("long"))
    return _apply_models(
        lookup_join(drawn, numbered, ["mixture_id", "_slot"]).drop("_slot"), width
    )


def squared_errors(
    rows: DataFrame, by: Sequence[str], models: DataFrame, width: int
) -> DataFrame:
    """Every linear model's ``squared_error`` per value of ``by``.

    The rows are condensed first, so a thousand models cost hardly more than one.
    """
    condensed = checkpoint_table(reduce_to_factors(rows, by, width))
    return (
        cross_join_items(explode_factors(condensed, width), models)
        .groupBy(*MODEL, *columns(by))
        .agg(
            F.sum("row_count").alias("row_count"),
            (F.sum(squared_residual(width)) / F.sum("row_count")).alias(
                "squared_error"
            ),
        )
    )
