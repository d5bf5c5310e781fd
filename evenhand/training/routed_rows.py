"""Classifier training data for groups too numerous to collect. Rows are partitioned once; only weights are shuffled.

Rows are sorted by the highest-cardinality group type and cached in blocks. Each block dictionary-encodes its group
keys across all group types, and a routing table maps each group to its blocks. Each round, the weights are joined to
the routing table and co-partitioned with the blocks, so every pass in that round can read them without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence, Set
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.learners import blocks, passes
from evenhand.learners.design import Design, FitResult, Learner, cell_costs
from evenhand.learners.model import Model
from evenhand.learners.passes import AnyBasis, Kernel, Layout
from evenhand.learners.sums import Combine, filled
from evenhand.plans.joins import lookup_join
from evenhand.plans.shared_blocks import rebatch_by_size
from evenhand.plans.workspace import checkpoint_table
from evenhand.training.cell_tables import GROUP_KEY, CellTables, cost_column

# Groups that span more blocks than this are salted (the "lane" column) to avoid skew in the routing join.
ROUTES_PER_LANE = 50_000


class RoutedRows(CellTables):
    """Training rows cached in blocks, with a routing table from groups to blocks.

    ``rows`` must have ``split_name``, a column per group type, ``label``, ``mass`` and the ``layout.vector`` columns.
    """

    def __init__(
        self,
        learner: Learner,
        cells: DataFrame,
        group_types: Sequence[str],
        rows: DataFrame,
        layout: Layout,
        required_costs: Set[str],
    ) -> None:
        super().__init__(learner, cells, group_types)
        self._layout = layout
        self._wanted_costs = required_costs
        self._tasks = passes.task_count(
            rows.sparkSession, self.row_count, layout.values_per_row
        )
        packed_df = checkpoint_table(
            self._packed(rows, group_types.index(self.finest_type))
        )
        self._blocks = packed_df.repartition(self._tasks, "block").persist()
        self._lanes = F.ceil(
            F.least("row_count", F.lit(self._blocks.count())) / ROUTES_PER_LANE
        )

        group_counts_df = self.training_cells.groupBy(GROUP_KEY).agg(
            F.sum("row_count").alias("row_count")
        )
        skewed_df = group_counts_df.select(
            GROUP_KEY, self._lanes.alias("lanes")
        ).filter("lanes > 1")
        self._routes = (
            lookup_join(
                packed_df.select(
                    "block", F.posexplode("keys").alias("slot", GROUP_KEY)
                ),
                skewed_df,
                [GROUP_KEY],
                "left",
            )
            .select(
                GROUP_KEY,
                F.pmod(F.xxhash64("block"), F.coalesce("lanes", F.lit(1))).alias(
                    "lane"
                ),
                "block",
                "slot",
            )
            .repartition(self._tasks, GROUP_KEY, "lane")
            .persist()
        )
        uniform_weights_df = group_counts_df.withColumns(
            {"run_id": F.lit(0), "parts": F.array(F.lit(1.0), F.lit(1.0))}
        )
        self._basis = learner.survey(
            layout, np.ones(1), partial(self._pooled, uniform_weights_df)
        )

    def _packed(self, rows: DataFrame, sort_key_index: int) -> DataFrame:
        """Range-partition the rows and pack them into blocks, salting large groups across tasks.

        Range boundaries are sampled and can change on recomputation, so the result must be checkpointed.
        """
        keys = F.array(*self.keys_of_row(), self.population_key()).alias("keys")
        salt = F.xxhash64(F.spark_partition_id(), *self._layout.vector).alias("spread")
        return (
            rows.select(
                keys, salt, self.class_of_row(), "label", "mass", *self._layout.vector
            )
            .repartitionByRange(self._tasks, F.col("keys")[sort_key_index], "spread")
            .sortWithinPartitions(F.col("keys")[sort_key_index])
            .mapInArrow(
                partial(_pack_blocks, self._layout),
                f"{blocks.SCHEMA}, keys array<long>",
            )
            .withColumn("block", F.monotonically_increasing_id())
        )

    def _pooled(
        self, weights: DataFrame, kernel: Kernel, combine: Combine
    ) -> list[np.ndarray]:
        with self._weighted_blocks(weights) as weighted_df:
            scan = partial(_scan_blocks, {0: kernel}, self._layout, None)
            return passes.combine_over(
                weighted_df, self._tasks, scan, combine, self._layout.width
            )[0]

    @contextmanager
    def _weighted_blocks(self, weights: DataFrame) -> Iterator[DataFrame]:
        """Yield the blocks that contain training rows, joined with their groups' ``weights``.

        Both sides of the join are cached and co-partitioned by block.
        """
        salted_df = weights.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), self._lanes - 1))
        ).drop("row_count")
        block_weights_df = (
            self._routes.join(
                salted_df.repartition(self._tasks, GROUP_KEY, "lane").hint(
                    "shuffle_hash"
                ),
                [GROUP_KEY, "lane"],
            )
            .repartition(self._tasks, "block")
            .groupBy("block")
            .agg(F.collect_list(F.struct("run_id", "slot", "parts")).alias("weights"))
            .persist()
        )
        try:
            yield self._blocks.join(block_weights_df.hint("shuffle_hash"), "block")
        finally:
            block_weights_df.unpersist()

    def fit(
        self,
        weights: DataFrame,
        masses: Mapping[int, float],
        previous: Mapping[int, FitResult | None],
    ) -> dict[int, FitResult]:
        """Fit each run, treating all rows as a single cell with the run's weights applied to the row masses."""
        fits = {}
        for run_id, previous_fit in previous.items():
            mass = np.array([masses[run_id]])
            train_mask = np.ones(1, bool)
            design = Design(
                self._layout.width,
                self._basis,
                mass,
                train_mask,
                self.training_mass,
                self._wanted_costs,
            )
            design.journal = self.journal
            fits[run_id] = self.learner.fit(design, np.ones(1), previous_fit)
        with self._weighted_blocks(weights) as weighted_df:

            def run_pass(kernels: Mapping[int, Kernel]) -> list[list[np.ndarray]]:
                scan = partial(_scan_blocks, kernels, self._layout, self._basis)
                metadata = passes.get_kernel_metadata(
                    kernels.values(), self._layout.width
                )
                return passes.combine_over(weighted_df, self._tasks, scan, **metadata)

            return passes.run_with_shared_passes(fits, run_pass)

    def costs(
        self, models: Mapping[int, Sequence[Model]], kinds: Sequence[str]
    ) -> DataFrame:
        schema = f"run_id long, {GROUP_KEY} long, label_class long, " + ", ".join(
            f"{cost_column(k)} double" for k in kinds
        )
        return self._blocks.mapInArrow(
            partial(_measure, models, kinds, self._layout), schema
        )

    def close(self) -> None:
        self._routes.unpersist()
        self._blocks.unpersist()


def _pack_blocks(
    layout: Layout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack rows into blocks with dictionary-encoded group keys.

    Within a block, the group at index s of ``keys`` maps to cells 2s and 2s + 1, one per label class.
    """
    for batch in rebatch_by_size(batches, layout.block_bytes):
        encoded_keys = batch["keys"].flatten().dictionary_encode()
        cells = (
            2 * encoded_keys.indices.to_numpy().reshape(len(batch), -1)
            + batch["label_class"].to_numpy()[:, None]
        )
        indexed_batch = batch.append_column(
            "cells", pa.FixedSizeListArray.from_arrays(cells.ravel(), cells.shape[1])
        )
        keys = pa.ListArray.from_arrays(
            [0, len(encoded_keys.dictionary)], encoded_keys.dictionary
        )
        yield from (
            block.append_column("keys", keys) for block in layout.pack([indexed_batch])
        )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each packed block as a single-row batch, along with its group keys."""
    rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
    return ((row, row["keys"].flatten().to_numpy()) for row in rows)


def _scan_blocks(
    kernels: Mapping[int, Kernel],
    layout: Layout,
    basis: AnyBasis | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[Sequence[np.ndarray]]]:
    for row, keys in _iter_blocks(batches):
        run_ids, slots, parts = row["weights"].flatten().flatten()
        run_ids = run_ids.to_numpy()
        cells = 2 * slots.to_numpy()[:, None] + [0, 1]
        parts = blocks.as_matrix(parts)
        train_mask = np.bincount(cells.ravel(), minlength=2 * len(keys)) > 0
        weights = {run_id: np.zeros(len(train_mask)) for run_id in kernels}
        for run_id, run_weights in weights.items():
            run_weights[cells[run_ids == run_id]] = parts[run_ids == run_id]
        for block in layout.unpack([row], basis, len(train_mask)):
            yield [
                kernel(block.as_one_cell(weights[run_id], train_mask))
                for run_id, kernel in kernels.items()
            ]


def _measure(
    models: Mapping[int, Sequence[Model]],
    kinds: Sequence[str],
    layout: Layout,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    columns = ["run_id", GROUP_KEY, "label_class", *map(cost_column, kinds)]
    for row, keys in _iter_blocks(batches):
        for block in layout.unpack([row], None, 2 * len(keys)):
            cells = np.flatnonzero(np.bincount(block.cells.ravel()))
            for run_id, (model,) in models.items():
                costs = np.array(list(map(filled, cell_costs(model, kinds, block))))
                yield pa.record_batch(
                    [
                        np.full(len(cells), run_id),
                        keys[cells // 2],
                        cells % 2,
                        *costs[:, cells],
                    ],
                    columns,
                )
