"""Training result tables and their schemas."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.functions.losses import Loss
from evenhand.learners.model import Scorer
from evenhand.operators.encoding import Encoding
from evenhand.operators.expectations import compute_mixture_means
from evenhand.operators.groups import GROUP_KEYS, is_population
from evenhand.operators.history import SERIES_KEYS
from evenhand.operators.model_blocks import ModelBlocks
from evenhand.operators.prepare import (
    DatasetSpec,
    encode_rows,
    encode_unlabelled,
    filter_valid_rows,
)
from evenhand.operators.sparse_encoding import SparseEncoding
from evenhand.training.settings import RunSettings

HISTORY_SCHEMA = pa.schema(
    {
        "run_id": pa.int64(),
        "round_no": pa.int32(),
        **dict.fromkeys(["split_name", "metric", *GROUP_KEYS], pa.string()),
        "row_count": pa.int64(),
        **dict.fromkeys(
            ["row_share", "denominator", "round_error", "mixture_error"], pa.float64()
        ),
        **dict.fromkeys(["population_error", "weight", "multiplier"], pa.float64()),
        "shifted": pa.bool_(),
    }
)
RUNS_SCHEMA = pa.schema(
    {
        "run_id": pa.int64(),
        "sweep_id": pa.int64(),
        "dataset": pa.string(),
        "learner": pa.string(),
        "loss": pa.string(),
        "run_mode": pa.string(),
        "relaxed": pa.bool_(),
        "equal_error": pa.bool_(),
        "gamma": pa.float64(),
        "num_rounds": pa.int32(),
        "test_size": pa.float64(),
        "split_seed": pa.int64(),
        "rounds_used": pa.int32(),
        "settled": pa.bool_(),
        "population_error": pa.float64(),
        "worst_group_error": pa.float64(),
        "settings": pa.string(),
    }
)


@dataclass(frozen=True)
class RunStatus:
    """A run's convergence status after a round, and its mixture's training errors if computed."""

    rounds_used: int = 0
    settled: bool = False
    population_error: float | None = None
    worst_group_error: float | None = None

    def goes_on_to(self, last_round: int) -> bool:
        """Return True if the run has neither reached ``last_round`` nor converged."""
        return self.rounds_used < last_round and not self.settled


@dataclass(frozen=True)
class Round:
    """A completed training round."""

    run_id: int
    model: Scorer
    standing: RunStatus


@dataclass(frozen=True)
class RoundBatch:
    """Consecutive rounds of one or more runs, with their history rows."""

    rounds: list[Round]
    history: DataFrame


def build_runs_table(
    dataset: str,
    runs: Sequence[tuple[int, RunSettings, RunStatus]],
    sweep_id: int | None = None,
) -> pa.Table:
    """Build the runs table, with one row per (``run_id``, settings, final status) tuple."""
    rows = [
        {
            "run_id": run_id,
            "sweep_id": sweep_id,
            "dataset": dataset,
            "learner": settings.learner.name,
            "loss": settings.loss,
            "run_mode": settings.mode,
            "relaxed": settings.cap is not None,
            "equal_error": settings.equal_error,
            "gamma": settings.cap,
            "num_rounds": settings.rounds,
            "test_size": settings.test_size,
            "split_seed": settings.split_seed,
            **vars(status),
            "settings": json.dumps(settings.to_notes()),
        }
        for run_id, settings, status in runs
    ]
    return pa.Table.from_pylist(rows, RUNS_SCHEMA)


def weight_trajectory(history: DataFrame) -> DataFrame:
    """Return each group's ``multiplier`` and ``weight`` after every round, with the initial values as round 0."""
    weighted_df = history.filter(F.col("weight").isNotNull())
    initial_df = weighted_df.filter(F.col("round_no") == 1).withColumns(
        {"round_no": F.lit(0), "multiplier": F.lit(0.0), "weight": F.col("row_share")}
    )
    return initial_df.unionByName(weighted_df).select(
        "run_id", "round_no", *GROUP_KEYS, "row_count", "multiplier", "weight"
    )


@dataclass(frozen=True)
class Result:
    """The output of a single run or a sweep.

    Attributes:
        spec: The specification of the training dataset.
        encoding: The encoding from raw rows to model features.
        classes: The raw label values mapped to 0 and 1, if the label is binary.
        runs: One row per ``run_id``, with its settings and final status.
        models: One row per round. A run's mixture uses the run ID as its ``mixture_id``.
        history: One row per run, round, split, metric and group, including the population. ``round_error``
            is the error of that round's model and ``mixture_error`` is its running mean; ``population_error``
            is the running mean for the whole split. Training rows for the run's objective loss also include the
            group's ``weight`` and ``multiplier`` after the round.
        reports: Additional tables saved with the result, keyed by name.
    """

    spec: DatasetSpec
    encoding: Encoding | SparseEncoding
    classes: tuple | None
    runs: DataFrame
    models: DataFrame
    history: DataFrame
    reports: Mapping[str, DataFrame] = field(default_factory=dict)

    def group_history(self) -> DataFrame:
        """Return the history rows used for weight updates: training groups under the run's objective loss."""
        return self.history.filter(F.col("weight").isNotNull())

    def group_summary(self) -> DataFrame:
        """Return the latest history row per run, split, metric and group, with its ``first_error``."""
        value_columns = [
            name for name in self.history.columns if name not in SERIES_KEYS
        ]
        return (
            self.history.filter(~is_population())
            .groupBy(*SERIES_KEYS)
            .agg(
                F.min_by("round_error", "round_no").alias("first_error"),
                *[F.max_by(name, "round_no").alias(name) for name in value_columns],
            )
        )

    def weight_trajectory(self) -> DataFrame:
        return weight_trajectory(self.history)

    def score(
        self, df: DataFrame, losses: Sequence[Loss] = (), streamed: bool = False
    ) -> DataFrame:
        """Encode raw rows as in training and apply every run's mixture; see :func:`compute_mixture_means`.

        With ``losses``, rows are filtered as in training and keep their group columns. Otherwise, only keys
        and complete features are required. Models are streamed from shared storage if ``streamed`` is set
        or if there are too many to serialize with the tasks.
        """
        if losses:
            encoded_df = encode_rows(
                filter_valid_rows(df, self.spec), self.spec, self.encoding, self.classes
            ).rows
        else:
            encoded_df = encode_unlabelled(df, self.encoding, self.spec.keys)
        models = ModelBlocks.streamed(self.models) if streamed else self.models
        return compute_mixture_means(encoded_df, models, self.encoding.width, losses)
