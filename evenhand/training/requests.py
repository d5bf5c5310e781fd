"""Batch training of regression requests, each with its own mode, cap, round count, step size and test size.

Rows are reduced to factors once per distinct test size. If the factors are small, they are sent to the executors and
the runs are partitioned across tasks, so neither the requests nor their histories pass through a single process.
Otherwise the groups stay in a DataFrame and the runs are trained on it sequentially.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping
from dataclasses import replace
from functools import partial, reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from evenhand.functions.columns import is_finite
from evenhand.learners.model import models_to_arrow
from evenhand.operators.history import CAP_MARGIN
from evenhand.operators.prepare import Prepared
from evenhand.plans.workspace import SnapshotStore
from evenhand.training.game import GameRunner
from evenhand.training.result import (
    HISTORY_SCHEMA,
    RUNS_SCHEMA,
    Result,
    build_runs_table,
)
from evenhand.training.settings import RunSettings
from evenhand.training.trainer import MAX_HISTORY_ROWS, Trainer, build_trainer

# Each output row of a run populates exactly one of these struct columns.
_TABLE_SCHEMAS = {
    "runs": RUNS_SCHEMA,
    "models": models_to_arrow("linear", []).schema,
    "history": HISTORY_SCHEMA,
}
_OUTCOME_SCHEMA = pa.schema(
    {name: pa.struct(list(schema)) for name, schema in _TABLE_SCHEMAS.items()}
)


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests with valid ``relaxed``, ``gamma``, ``num_rounds``, ``step_a`` and ``test_size`` values.

    A null cap (``gamma``) defaults to 0.
    """
    step_size = F.col("step_a")
    test_size = F.col("test_size")
    return (
        requests.withColumn("gamma", F.coalesce("gamma", F.lit(0.0)))
        .where(
            F.col("relaxed").isNotNull()
            & is_finite(F.col("gamma"))
            & (F.col("num_rounds") > 0)
        )
        .where(
            is_finite(step_size) & (step_size > 0) & (test_size >= 0) & (test_size < 1)
        )
        .select("run_id", "relaxed", "gamma", "num_rounds", "step_a", "test_size")
    )


def train_requested(data: Prepared, requests: DataFrame, common: RunSettings) -> Result:
    """Train one run per request that passes :func:`filter_valid_requests`, keyed by its ``run_id``.

    ``common`` holds the settings shared by all runs. Capped runs whose worst-group error exceeds the cap are listed in
    the ``unmet_caps`` report, and a warning gives their count.
    """
    if common.learner.is_classifier:
        raise ValueError(
            "Only regressions can be trained as a batch; use a sweep for the caps of a classifier."
        )
    spark = data.rows.sparkSession
    requests = filter_valid_requests(requests)
    common = common.checked()
    snapshots = SnapshotStore(spark, "requested-runs")
    snapshots.write(
        0, spark.createDataFrame([], from_arrow_schema(_OUTCOME_SCHEMA)).coalesce(1)
    )
    for snapshot_id, outcomes_df in enumerate(
        _iter_outcomes(data, requests, common), start=1
    ):
        snapshots.write(snapshot_id, outcomes_df)

    runs, models, history = (
        snapshots.read_all().dropna(subset=name).select(f"{name}.*")
        for name in _TABLE_SCHEMAS
    )
    violations_df = runs.where(F.col("worst_group_error") > F.col("gamma") + CAP_MARGIN)
    if count := violations_df.count():
        warnings.warn(
            f"{count} run(s) don't meet their cap; the report 'unmet_caps' lists them.",
            stacklevel=2,
        )
    reports = {
        "unmet_caps": violations_df.select("run_id", "gamma", "worst_group_error")
    }
    return Result(
        data.spec, data.encoding, data.classes, runs, models, history, reports
    )


def _iter_outcomes(
    data: Prepared, requests: DataFrame, common: RunSettings
) -> Iterator[DataFrame]:
    """Yield DataFrames with ``_OUTCOME_SCHEMA``.

    Materialize each one before advancing the iterator, while its training data is still cached.
    """
    num_partitions = 4 * data.rows.sparkSession.sparkContext.defaultParallelism
    for (test_size,) in requests.select("test_size").distinct().toLocalIterator():
        matching_df = requests.where(F.col("test_size") == test_size)
        with build_trainer(data, replace(common, test_size=test_size)) as trainer:
            if runner := trainer.portable_arena():
                train_fn = partial(_train_in_task, runner, data.spec.name, common)
                yield matching_df.repartition(num_partitions, "run_id").mapInArrow(
                    train_fn, from_arrow_schema(_OUTCOME_SCHEMA)
                )
            else:
                yield from (
                    _train_distributed(trainer, common, request)
                    for request in matching_df.toLocalIterator()
                )


def _settings(common: RunSettings, request: Mapping[str, Any]) -> RunSettings:
    overrides = {
        "rounds": request["num_rounds"],
        "step_size": request["step_a"],
        "test_size": request["test_size"],
    }
    return replace(
        common, cap=request["gamma"] if request["relaxed"] else None, **overrides
    )


def _train_in_task(
    arena: GameRunner,
    dataset: str,
    common: RunSettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def to_outcome_batches(
        table_name: str, table: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in table.cast(_TABLE_SCHEMAS[table_name]).to_batches():
            null_columns = {
                field.name: pa.nulls(len(record_batch), field.type)
                for field in _OUTCOME_SCHEMA
            }
            yield pa.record_batch(
                null_columns | {table_name: record_batch.to_struct_array()}
            )

    for request in (request for batch in batches for request in batch.to_pylist()):
        game = arena.new_game(request["run_id"], _settings(common, request))
        for rounds, history in arena.play_in_parts(
            [game], game.settings.rounds, MAX_HISTORY_ROWS
        ):
            model_records = [
                (game.run_id, round_.standing.rounds_used, round_.model)
                for round_ in rounds
            ]
            yield from to_outcome_batches(
                "models", models_to_arrow(common.learner.name, model_records)
            )
            yield from to_outcome_batches("history", history)
        yield from to_outcome_batches(
            "runs",
            build_runs_table(dataset, [(game.run_id, game.settings, game.standing)]),
        )


def _train_distributed(
    trainer: Trainer, common: RunSettings, request: Mapping[str, Any]
) -> DataFrame:
    game = trainer.new_game(request["run_id"], _settings(common, request))
    result = trainer.result([game], [trainer.advance([game], game.settings.rounds)])
    struct_dfs = [
        getattr(result, name).select(F.struct("*").alias(name))
        for name in _TABLE_SCHEMAS
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs)
