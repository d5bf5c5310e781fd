"""Train mixtures of paired classifiers backed by any Spark ML regressor."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.regression import Regressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.functions.scores import tree_output
from evenhand.learners import Learner, PairedRegression, PairedTrees
from evenhand.learners.design import FitResult, aggregate_cells
from evenhand.learners.model import models_table
from evenhand.learners.spark_ml import (
    COST_COLUMNS,
    OUTPUT_COLUMNS,
    PairedRegressors,
    with_decision,
)
from evenhand.operators.encoding import Encoding
from evenhand.operators.prepare import Prepared
from evenhand.plans.joins import lookup_join, cross_join_items
from evenhand.plans.workspace import checkpoint_table
from evenhand.sources.encoding_store import read_encoding, write_encoding
from evenhand.sources.versions import VersionedOutput
from evenhand.training.cell_tables import GROUP_KEY, CellTables, cost_column
from evenhand.training.overlaps import find_group_intersections
from evenhand.training.settings import RunSettings
from evenhand.training.table_game import TableGame, TableGameRunner
from evenhand.training.trainer import (
    build_cell_rows,
    split_and_scale,
    warn_if_infeasible,
)


@dataclass(frozen=True)
class RegressorMixture:
    """A mixture of one regressor pair per round, with its feature ``encoding`` and a standard run ``history``."""

    models: Sequence[PairedRegressors]
    encoding: Encoding
    history: DataFrame

    def save(self, path: str) -> None:
        """Publish the mixture as the current version at ``path``. Regressors are stored in Spark ML's format."""
        stages = [
            regressor
            for pair in self.models
            for regressor in (pair.cost_of_zero, pair.cost_of_one)
        ]
        with VersionedOutput(self.history.sparkSession, path).publish() as draft:
            PipelineModel(stages).save(draft.path("regressors"))
            draft.write({"history": self.history})
            write_encoding(draft, self.encoding)
            draft.notes["units"] = [pair.unit for pair in self.models]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RegressorMixture:
        """Load the latest mixture saved at ``path``. Raises ``FileNotFoundError`` if there is none."""
        version = VersionedOutput(spark, path).current()
        stages = PipelineModel.load(version.path("regressors")).stages
        models = list(
            map(PairedRegressors, stages[::2], stages[1::2], version.notes["units"])
        )
        return cls(models, read_encoding(version), version.table("history"))

    def score(self, df: DataFrame) -> DataFrame:
        """Score ``df`` with every round's model in a single scan, returning one row per input row and ``round_no``.

        Tree models share one node traversal. Any other regressor adds its own step to the query plan.
        """
        if all(tree_pairs := [model.as_trees() for model in self.models]):
            model_records = [
                (0, round_no, pair) for round_no, pair in enumerate(tree_pairs, start=1)
            ]
            trees_df = models_table(
                df.sparkSession, PairedTrees.name, model_records
            ).select("round_no", "trees")
            costs = {
                name: tree_output(F.col("features"), F.col("trees")[index])
                for index, name in enumerate(COST_COLUMNS)
            }
            return with_decision(
                cross_join_items(df, trees_df).withColumns(costs).drop("trees")
            )
        for round_no, model in enumerate(self.models, start=1):
            round_output = F.struct(F.lit(round_no).alias("round_no"), *OUTPUT_COLUMNS)
            df = (
                model.score(df)
                .withColumn(f"_round_{round_no}", round_output)
                .drop(*OUTPUT_COLUMNS)
            )
        round_cols = df.columns[-len(self.models) :]
        return df.select("*", F.inline(F.array(*round_cols))).drop(*round_cols)


class _RegressorRows(CellTables):
    """Cached rows for a single run, joined with the group weights in each round."""

    def __init__(
        self,
        learner: Learner,
        rows: DataFrame,
        group_types: Sequence[str],
        regressor: Regressor,
    ) -> None:
        super().__init__(
            learner,
            checkpoint_table(aggregate_cells(rows, learner, group_types)),
            group_types,
        )
        self._rows = rows.persist()
        self._regressor = regressor

    def fit(
        self,
        weights_df: DataFrame,
        total_weights: Mapping[int, float],
        previous_fits: Mapping[int, FitResult | None],
    ) -> dict[int, FitResult]:
        weighted_df = self._rows.withColumn("weight", F.lit(0.0))
        lookup_df = weights_df.select(GROUP_KEY, F.col("parts").alias("_parts"))
        for key in self.keys_of_row():
            joined_df = lookup_join(
                weighted_df.withColumn(GROUP_KEY, key), lookup_df, [GROUP_KEY]
            )
            weighted_df = joined_df.withColumn(
                "weight", F.expr("weight + _parts[label_class]")
            ).drop("_parts")
        model = PairedRegressors.fit(
            self._regressor, weighted_df, F.col("weight"), unit=1 / self.training_mass
        )
        (run_id,) = previous_fits
        return {run_id: FitResult(model, {})}

    def costs(
        self,
        models_by_run: Mapping[int, Sequence[PairedRegressors]],
        cost_kinds: Sequence[str],
    ) -> DataFrame:
        ((run_id, (model,)),) = models_by_run.items()
        misclassified = (
            (F.col("prediction") != F.col("label"))
            .cast("double")
            .alias(cost_column("wrong"))
        )
        keys = F.explode(F.array(*self.keys_of_row(), self.population_key())).alias(
            GROUP_KEY
        )
        return model.score(self._rows).select(
            F.lit(run_id).cast("long").alias("run_id"),
            keys,
            "label_class",
            misclassified,
        )

    def close(self) -> None:
        self._rows.unpersist()


def train_with_regressor(
    data: Prepared, settings: RunSettings, regressor: Regressor
) -> RegressorMixture:
    """Train a :class:`PairedRegression` mixture with ``settings``, using ``regressor`` instead of least squares."""
    if (
        not isinstance(settings.learner, PairedRegression)
        or "mass" in data.rows.columns
        or data.is_sparse
    ):
        raise ValueError(
            "Another regressor needs the paired classifier, and dense rows without masses."
        )
    game = TableGame(0, settings.checked())
    data = split_and_scale(data, game.settings)
    df, _ = build_cell_rows(data, settings.learner, coded=False)
    intersections_df = (
        checkpoint_table(find_group_intersections(df, data.spec.groups))
        if settings.needs_row_extremes
        else None
    )
    with closing(
        _RegressorRows(settings.learner, df, data.spec.groups, regressor)
    ) as tables:
        result = TableGameRunner(tables, [game], intersections_df).play(settings.rounds)
    warn_if_infeasible(game)
    return RegressorMixture(
        [round_result.model for round_result in result.rounds],
        data.encoding,
        result.history,
    )
