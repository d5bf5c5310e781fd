"""Resumable training of stored networks on new data.

All networks share each pass over the data. Their parameters, momentum and epoch are checkpointed together every few
epochs, so a restart resumes from the latest checkpoint and gives exactly the same result as an uninterrupted fit.
"""

from __future__ import annotations

import json
import math
from contextlib import closing
from dataclasses import asdict, dataclass, replace
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.learners.design import CellDesign
from evenhand.learners.model import Model
from evenhand.learners.network import DescentState, EpochRunner, Network
from evenhand.learners.passes import Passes
from evenhand.learners.single import weighted_design
from evenhand.operators.encoding import Encoding
from evenhand.operators.model_blocks import MODEL
from evenhand.operators.prepare import Prepared
from evenhand.plans.bounded import create_local_table, estimate_row_bytes
from evenhand.plans.workspace import checkpoint_table
from evenhand.sources.encoding_store import read_encoding
from evenhand.sources.versions import VersionedOutput, Version

# Approximate size of each batch of networks that is collected to the driver and trained together.
BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class NetworkCheckpoint:
    """A checkpoint of networks trained up to ``epoch`` on ``row_count`` rows.

    ``networks`` is a models table for the features of ``encoding``, including its scaling divisors. It also holds each
    network's ``velocities``, its initial loss (``first_loss``) and its current ``loss``.
    """

    networks: DataFrame
    encoding: Encoding
    epoch: int
    row_count: int | None


def resume_network_training(
    data: Prepared,
    weight: Column,
    networks: DataFrame,
    learner: Network,
    path: str,
    checkpoint_interval: int = 50,
    stop_after: int | None = None,
) -> NetworkCheckpoint:
    """Resume training from the checkpoint at ``path``, up to the learner's ``max_epochs`` or to ``stop_after``.

    ``networks`` must be valid models for the unscaled features and are only read if no checkpoint exists. If the data
    is rescaled, their first layers are scaled inversely to preserve the initial predictions. Unlike a fresh fit, this
    does not standardize the features, and it keeps the last epoch rather than the best.
    """
    if data.is_sparse:
        raise ValueError(
            "Stored networks continue on dense features. For sparse ones, give a fit a journal."
        )
    output = VersionedOutput(data.rows.sparkSession, path)
    learner = replace(learner, standardize=False)
    hyperparams = [learner.learning_rate, learner.momentum, learner.weight_decay]
    fingerprint = json.dumps(
        [asdict(data.spec), data.encoding.to_notes(), hyperparams], sort_keys=True
    )
    latest = output.newest() or _publish_checkpoint(
        output,
        _init_training_state(networks, data.encoding),
        identity=fingerprint,
        encoding=data.encoding.to_notes(),
        epoch=0,
    )
    if latest.notes["identity"] != fingerprint:
        raise ValueError(f"The networks at {path} belong to other data or settings.")

    last_epoch = min(
        learner.max_epochs, learner.max_epochs if stop_after is None else stop_after
    )
    if latest.notes["epoch"] < last_epoch:
        with closing(
            weighted_design(data.rows, data.encoding.width, learner, weight)
        ) as design:
            while (completed_epochs := latest.notes["epoch"]) < last_epoch:
                epoch = min(completed_epochs + checkpoint_interval, last_epoch)
                trained_df = _train_epochs(
                    latest.table("networks"), design, learner, epoch - completed_epochs
                )
                progress = {"epoch": epoch, "row_count": int(design.row_count.sum())}
                latest = _publish_checkpoint(
                    output, trained_df, **latest.notes | progress
                )
    return NetworkCheckpoint(
        latest.table("networks"),
        read_encoding(latest),
        *map(latest.notes.get, ("epoch", "row_count")),
    )


def _publish_checkpoint(
    output: VersionedOutput, networks: DataFrame, **notes: Any
) -> Version:
    with output.publish() as staged_version:
        staged_version.write({"networks": networks})
        staged_version.notes.update(notes)
    return staged_version.reopen()


def _init_training_state(networks: DataFrame, encoding: Encoding) -> DataFrame:
    """Rescale the networks for the encoding, assign them to size-bounded batches and add empty optimizer state."""
    divisors = F.lit(list(encoding.divisors or [1.0] * encoding.width))

    def rescale_unit(unit: Column) -> Column:
        return unit.withField(
            "weights",
            F.zip_with(
                unit.weights, divisors, lambda weight, divisor: weight * divisor
            ),
        )

    def rescale_first_layer(units: Column, index: Column) -> Column:
        return F.when(index == 0, F.transform(units, rescale_unit)).otherwise(units)

    num_batches = math.ceil(
        (networks.agg(F.sum(estimate_row_bytes(networks.schema))).first()[0] or 1)
        / BATCH_BYTES
    )
    return networks.withColumns(
        {
            "hidden_layers": F.transform("hidden_layers", rescale_first_layer),
            "batch": F.pmod(F.xxhash64(*MODEL), F.lit(num_batches)),
            "velocities": F.lit(None).cast("array<array<array<double>>>"),
            **dict.fromkeys(["first_loss", "loss"], F.lit(None).cast("double")),
        }
    )


def _train_epochs(
    networks: DataFrame, design: CellDesign, learner: Network, num_epochs: int
) -> DataFrame:
    epochs = EpochRunner(learner, design, np.ones(len(design.mass)))
    batch_dfs = []
    batch_ids = [
        batch_id for (batch_id,) in networks.select("batch").distinct().collect()
    ]
    for batch_id in batch_ids:
        batch = networks.filter(F.col("batch") == batch_id).toArrow()
        trained_rows = design.run(
            [_descend(epochs, row, num_epochs) for row in batch.to_pylist()]
        )
        batch_df = create_local_table(
            networks.sparkSession,
            pa.Table.from_pylist(trained_rows, batch.schema),
            networks.schema,
        )
        batch_dfs.append(checkpoint_table(batch_df) if len(batch_ids) > 1 else batch_df)
    return reduce(DataFrame.union, batch_dfs, networks.limit(0))


def _descend(
    epochs: EpochRunner, row: dict[str, Any], num_epochs: int
) -> Passes[dict[str, Any]]:
    model = Model.from_row(row)
    state = DescentState.at_rest([*model.hidden, model.output[None]])
    losses = []
    if row["velocities"]:
        state = replace(state, velocities=list(map(np.array, row["velocities"])))
    for _ in range(num_epochs):
        loss, _, state = yield from epochs.run(state)
        losses.append(loss)
    # Each pass computes the loss before its update, so the final loss needs an extra pass whose update is discarded.
    loss, final_fit, _ = yield from epochs.run(state)
    first_loss = row["first_loss"] if row["velocities"] else losses[0]
    velocities = state.to_notes()["velocities"]
    return {
        **row,
        **final_fit.model.to_row(),
        "velocities": velocities,
        "first_loss": first_loss,
        "loss": loss,
    }
