"""Paired regression classifier built on any Spark ML regressor, for costs that are nonlinear in the features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    RegressionModel,
    Regressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.learners.trees import MAX_DEPTH, Tree, TreePair

COST_COLUMNS = ("cost_of_zero", "cost_of_one")
OUTPUT_COLUMNS = (*COST_COLUMNS, "score", "prediction")


def with_decision(costs_df: DataFrame) -> DataFrame:
    """Add ``score`` (the cost of predicting 0 minus the cost of predicting 1) and ``prediction`` columns."""
    score = F.col("cost_of_zero") - F.col("cost_of_one")
    return costs_df.withColumns(
        {"score": score, "prediction": (score > 0).cast("double")}
    )


@dataclass(frozen=True)
class PairedRegressors:
    """Two regression models that estimate the costs of predicting 0 and 1. Row weights may be negative."""

    cost_of_zero: RegressionModel
    cost_of_one: RegressionModel
    unit: float = 1.0

    @classmethod
    def fit(
        cls, regressor: Regressor, df: DataFrame, weight: Column, unit: float = 1.0
    ) -> PairedRegressors:
        """Fit two copies of ``regressor`` to a DataFrame with ``features`` and a 0/1 ``label``.

        Costs are divided by ``unit``, a typical weight, because very small targets would be treated as constant.
        """

        def fit_cost_model(name: str, cost: Column) -> RegressionModel:
            train_df = df.select(
                array_to_vector("features").alias("_vector"),
                (cost / unit).alias("_cost"),
            )
            return (
                regressor.copy()
                .setFeaturesCol("_vector")
                .setLabelCol("_cost")
                .setPredictionCol(name)
                .fit(train_df)
            )

        label = F.col("label")
        return cls(
            fit_cost_model("cost_of_zero", label * weight),
            fit_cost_model("cost_of_one", (1 - label) * weight),
            unit,
        )

    def as_trees(self) -> TreePair | None:
        """Convert the models to node tables, or return None unless both are decision trees within ``MAX_DEPTH``."""
        models = self.cost_of_zero, self.cost_of_one
        if all(
            isinstance(model, DecisionTreeRegressionModel) and model.depth <= MAX_DEPTH
            for model in models
        ):
            return TreePair(tuple(_as_tree(model, self.unit) for model in models))
        return None

    def score(self, df: DataFrame) -> DataFrame:
        """Add both estimated cost columns and the resulting ``score`` and ``prediction``."""
        vector_df = df.withColumn("_vector", array_to_vector("features"))
        costs_df = self.cost_of_one.transform(
            self.cost_of_zero.transform(vector_df)
        ).drop("_vector")
        return with_decision(
            costs_df.withColumns(
                {name: F.col(name) * self.unit for name in COST_COLUMNS}
            )
        )


def _as_tree(model: DecisionTreeRegressionModel, unit: float) -> Tree:
    """Convert a Spark ML tree to a :class:`Tree`. PySpark doesn't expose the nodes, so they are read from the JVM."""
    rows = [None] * (2 << model.depth)
    queue = [(1, model._java_obj.rootNode())]
    for node_id, node in queue:
        if node.numDescendants():
            fields = {
                "feature": node.split().featureIndex(),
                "threshold": node.split().threshold(),
            }
            queue += [
                (2 * node_id, node.leftChild()),
                (2 * node_id + 1, node.rightChild()),
            ]
        else:
            fields = {"feature": None, "leaf_value": node.prediction() * unit}
        rows[node_id - 1] = {**fields, "row_count": node.impurityStats().count()}
    return Tree.from_rows(rows)
