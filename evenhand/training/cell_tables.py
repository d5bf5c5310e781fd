"""Training data with too many groups to collect to the driver. Weights and costs are DataFrames keyed by run."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from evenhand.functions.columns import column
from evenhand.learners.design import (
    FactorDesign,
    FitResult,
    Learner,
    check_training_rows,
)
from evenhand.learners.journal import FitCheckpoint
from evenhand.learners.model import Model, models_table
from evenhand.operators.cleaning import recode
from evenhand.operators.factors import (
    reduce_to_factors,
    explode_factors,
    squared_residual,
)
from evenhand.operators.groups import GROUP_KEYS, POPULATION_TYPE, POPULATION_VALUE
from evenhand.operators.splits import TRAIN
from evenhand.plans.joins import cross_join_items

# Surrogate key for a (split, group type, group value) combination.
GROUP_KEY = "_group"


def cost_column(kind: str) -> str:
    return f"_{kind}"


class CellTables(ABC):
    """Base class for fitting models to checkpointed ``cells`` with ``row_count``, ``mass`` and ``label_bound``.

    Group keys are hashes, so they can be computed per row without a join. The first collision-free seed is used.
    """

    def __init__(
        self, learner: Learner, cells: DataFrame, group_types: Sequence[str]
    ) -> None:
        self.learner = learner
        self.group_types = group_types
        self.journal: FitCheckpoint | None = None
        cells = cells.withColumn("label_class", self.class_of_row())
        for self._seed in count():
            self.cells = cells.withColumn(
                GROUP_KEY, self.key(F.col("group_type"), F.col("group_value"))
            )
            totals = self._totals_by_split_and_type()
            if not any(total.collides for total in totals):
                break
        split_totals = {
            total.split_name: total
            for total in totals
            if total.group_type == group_types[0]
        }
        self.split_masses = {name: total.mass for name, total in split_totals.items()}
        self.training_mass = self.split_masses.get(TRAIN, 0.0)
        check_training_rows(
            learner,
            self.training_mass > 0,
            split_totals[TRAIN].classes if TRAIN in split_totals else (),
        )
        self.label_bound = max(total.label_bound for total in totals)
        self.row_count = sum(total.row_count for total in split_totals.values())
        self.finest_type = max(
            totals, key=lambda total: (total.group_count, total.group_type)
        ).group_type

    def _totals_by_split_and_type(self) -> list[Row]:
        group = F.struct("split_name", *GROUP_KEYS)
        label_class = F.col("label_class")
        aggregates = [F.sum(name).alias(name) for name in ("row_count", "mass")] + [
            F.max("label_bound").alias("label_bound")
        ]
        return (
            self.cells.groupBy(GROUP_KEY)
            .agg(
                *aggregates,
                F.min(group).alias("group"),
                (F.min(group) < F.max(group)).alias("collides"),
                F.array(F.min(label_class), F.max(label_class)).alias("classes"),
            )
            .groupBy("group.split_name", "group.group_type")
            .agg(
                *aggregates,
                F.count("*").alias("group_count"),
                F.bool_or("collides").alias("collides"),
                F.flatten(F.collect_set("classes")).alias("classes"),
            )
            .collect()
        )

    @property
    def training_cells(self) -> DataFrame:
        return self.cells.filter(F.col("split_name") == TRAIN)

    def counts_rows_once(self) -> Column:
        """Return a predicate for cells of the first group type, which cover the population exactly once."""
        return F.col("group_type") == self.group_types[0]

    def key(self, group_type: Column, group_value: Column) -> Column:
        """Hash the row's split, the group type and the group value into a group key."""
        return F.xxhash64(F.lit(self._seed), "split_name", group_type, group_value)

    def population_key(self) -> Column:
        return self.key(F.lit(POPULATION_TYPE), F.lit(POPULATION_VALUE))

    def class_of_row(self) -> Column:
        """Return the ``label_class`` column, which is always 0 for regression."""
        return (F.col("label_class") if self.learner.is_classifier else F.lit(0)).alias(
            "label_class"
        )

    def keys_of_row(self) -> list[Column]:
        """Return the group keys for a row that has one column per group type."""
        return [self.key(F.lit(name), column(name)) for name in self.group_types]

    @abstractmethod
    def fit(
        self,
        weights_df: DataFrame,
        total_weights: Mapping[int, float],
        previous_fits: Mapping[int, FitResult | None],
    ) -> dict[int, FitResult]:
        """Fit a model for each run in ``previous_fits``. ``total_weights`` holds each run's total sample weight.

        ``weights_df`` has one row per training group key and ``run_id``, with the group's ``row_count`` and ``parts``:
        its contribution to the sample weight of a class 0 row and of a class 1 row.
        """

    @abstractmethod
    def costs(
        self, models_by_run: Mapping[int, Sequence[Model]], cost_kinds: Sequence[str]
    ) -> DataFrame:
        """Return ``run_id``, a group or population key, ``label_class`` and a column for each of ``cost_kinds``.

        Summing a group's rows gives its costs averaged over the run's models.
        """

    def close(self) -> None:
        """Release any cached data."""


class CellFactors(CellTables):
    """Fits and evaluates regressions from per-group matrix factors alone, without rescanning the source rows."""

    def __init__(
        self, learner: Learner, cells: DataFrame, group_types: Sequence[str], width: int
    ) -> None:
        super().__init__(learner, cells, group_types)
        self.width = width

    def fit(
        self,
        weights_df: DataFrame,
        total_weights: Mapping[int, float],
        previous_fits: Mapping[int, FitResult | None],
    ) -> dict[int, FitResult]:
        weighted_df = self.cells.join(
            weights_df.drop("row_count").hint("merge"), GROUP_KEY
        )
        run_factors = reduce_to_factors(
            weighted_df, ["run_id", "split_name"], self.width, F.col("parts")[0]
        ).toArrow()
        fits = {}
        for index, run_id in enumerate(run_factors["run_id"].to_pylist()):
            design = FactorDesign(
                self.learner, run_factors.slice(index, 1), (), self.width
            )
            (fits[run_id],) = design.run([self.learner.fit(design, np.ones(1))])
        return fits

    def costs(
        self, models_by_run: Mapping[int, Sequence[Model]], cost_kinds: Sequence[str]
    ) -> DataFrame:
        model_records = [
            (run_id, 0, model)
            for run_id, models in models_by_run.items()
            for model in models
        ]
        joined_df = cross_join_items(
            explode_factors(self.cells, self.width),
            models_table(self.cells.sparkSession, self.learner.name, model_records),
        )
        run_id_col = F.col("mixture_id")
        model_count = recode(
            run_id_col,
            {run_id: len(models) for run_id, models in models_by_run.items()},
        )
        keys = F.array_compact(
            F.array(GROUP_KEY, F.when(self.counts_rows_once(), self.population_key()))
        )
        cost = (squared_residual(self.width) / model_count).alias(
            cost_column("squared")
        )
        return joined_df.select(
            run_id_col.alias("run_id"),
            F.explode(keys).alias(GROUP_KEY),
            "label_class",
            cost,
        )
