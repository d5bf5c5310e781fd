"""Fit a single model with per-row sample weights."""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.learners.blocks import DenseLayout
from evenhand.learners.design import (
    CellDesign,
    FactorDesign,
    Learner,
    RowDesign,
    reported_cost,
    aggregate_cells,
)
from evenhand.learners.journal import FitCheckpoint
from evenhand.learners.least_squares import Linear, PairedRegression
from evenhand.learners.model import Model
from evenhand.learners.sparse_blocks import SparseLayout
from evenhand.operators.factors import reduce_to_factors
from evenhand.operators.groups import POPULATION_TYPE, POPULATION_VALUE
from evenhand.operators.sparse_encoding import POSITIONS
from evenhand.operators.splits import TRAIN


@dataclass(frozen=True)
class FitSummary:
    """A fitted model, its training row count, and the weighted mean training cost for each cost type."""

    model: Model
    row_count: int
    mean_costs: dict[str, float]


def label_class() -> Column:
    """Return each row's class. Labels other than 0 and 1 map to -1, which learners reject."""
    return F.when(F.col("label").isin(0, 1), F.col("label").cast("int")).otherwise(-1)


def weighted_design(
    df: DataFrame, width: int, learner: Learner, weight: Column
) -> CellDesign:
    """Build a design with all rows in the training split and in one group, using ``weight`` as the ``mass`` column."""
    layout = (
        SparseLayout(width) if POSITIONS in df.columns else DenseLayout((1,) * width)
    )
    groups = [POPULATION_TYPE]
    weighted_df = df.select(
        F.lit(TRAIN).alias("split_name"),
        F.lit(POPULATION_VALUE).alias(POPULATION_TYPE),
        label_class().alias("label_class"),
        *layout.vector,
        F.col("label").cast("double"),
        weight.cast("double").alias("mass"),
    )
    if isinstance(layout, DenseLayout) and not learner.is_classifier:
        return FactorDesign(
            learner,
            reduce_to_factors(
                weighted_df, ["split_name"], width, F.col("mass")
            ).toArrow(),
            (),
            width,
        )
    return RowDesign(
        learner,
        aggregate_cells(weighted_df, learner, groups).toArrow(),
        groups,
        weighted_df,
        layout,
    )


def fit(
    df: DataFrame,
    width: int,
    learner: Learner,
    weight: Column,
    frequency: Column | None = None,
    checkpoint: FitCheckpoint | None = None,
) -> FitSummary:
    """Fit a learner to a DataFrame with a ``label`` and ``width`` finite features, dense or sparse.

    Each row counts as if it appeared ``frequency`` times, once by default. If ``checkpoint`` is given, a neural
    network saves its progress there, and repeating the call resumes an interrupted fit.
    """
    frequency = F.lit(1.0) if frequency is None else frequency
    if isinstance(learner, PairedRegression):
        signed_df = df.withColumn("label", (2 * F.col("label") - 1) * weight)
        return fit(
            signed_df,
            width,
            Linear(tolerance=learner.tolerance, max_passes=learner.max_passes),
            frequency,
        )
    if learner.takes_negative_weights:
        raise ValueError(
            f"The learner {learner.name!r} takes its weights by group; train it for one round instead."
        )
    with closing(weighted_design(df, width, learner, weight * frequency)) as design:
        design.journal = checkpoint
        (result,) = design.run([learner.fit(design, np.ones(len(design.mass)))])
    totals = {
        kind: reported_cost(kind, costs, design.mass, result.penalty).sum()
        for kind, costs in result.costs.items()
    }
    mean_costs = {
        kind: float(total / design.mass.sum()) for kind, total in totals.items()
    }
    return FitSummary(result.model, int(design.row_count.sum()), mean_costs)
