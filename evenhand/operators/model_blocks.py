"""Score rows against any number of models without shuffling the rows.

This is a block nested loop join: each task buffers rows and iterates over the models block by block. Small model
tables are serialized with the task. Larger ones are streamed from shared storage, so no process holds them in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from evenhand.learners.blocks import as_matrix
from evenhand.learners.model import Model
from evenhand.learners.sparse_blocks import SparseMatrix
from evenhand.learners.trees import TreePair
from evenhand.operators.sparse_encoding import POSITIONS, VALUES
from evenhand.plans.bounded import collect_if_small
from evenhand.plans.shared_blocks import SharedBlocks, rebatch_by_size

MODEL = ("mixture_id", "round_no")
PARAMETERS = ("intercept", "coefficients", "hidden_layers", "trees")
MODEL_BLOCK_BYTES = 8 << 20
# Each task scans the models once per row buffer of this size.
ROW_BUFFER_BYTES = 64 << 20
_SCORES_PER_SLICE = 1 << 18

Features = np.ndarray | SparseMatrix


class ModelStack:
    """Consecutive models stacked for batch scoring. ``labels`` holds all non-parameter columns."""

    def __init__(self, models: pa.Table) -> None:
        self.labels = models.select(
            [name for name in models.column_names if name not in PARAMETERS]
        )
        self.outputs: np.ndarray | None = None
        if "trees" in models.column_names:
            self._models = [TreePair.from_row(row) for row in models.to_pylist()]
        elif "hidden_layers" in models.column_names:
            self._models = [Model.from_row(row) for row in models.to_pylist()]
        else:
            self.outputs = np.column_stack(
                [
                    models["intercept"],
                    as_matrix(models["coefficients"].combine_chunks()),
                ]
            )

    def __len__(self) -> int:
        return len(self.labels)

    def scores(self, features: Features) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each row slice with its (models, rows) score matrix. Slicing bounds the size of each matrix."""
        slice_size = max(1, _SCORES_PER_SLICE // len(self))
        for rows in (
            slice(start, start + slice_size)
            for start in range(0, len(features), slice_size)
        ):
            if self.outputs is None:
                yield rows, np.array(
                    [model.scores(features[rows]) for model in self._models]
                )
            else:
                yield rows, np.ascontiguousarray(
                    (features[rows] @ self.outputs[:, 1:].T).T
                ) + self.outputs[:, :1]


@dataclass(frozen=True)
class ModelBlocks:
    """Models sorted by ``mixture_id`` and ``round_no``, in memory (``held``) or in shared storage (``shared``)."""

    schema: StructType
    held: pa.Table | None = None
    shared: SharedBlocks | None = None

    @classmethod
    def of(cls, models: DataFrame | ModelBlocks) -> ModelBlocks:
        """Collect the models into memory if the table is small, otherwise stream them from shared storage."""
        if isinstance(models, ModelBlocks):
            return models
        collected = collect_if_small(models)
        sort_keys = [(name, "ascending") for name in MODEL]
        return (
            cls.streamed(models)
            if collected is None
            else cls(models.schema, collected.sort_by(sort_keys))
        )

    @classmethod
    def streamed(cls, models: DataFrame) -> ModelBlocks:
        """Write the models to shared storage in blocks, regardless of table size."""
        return cls(
            models.schema,
            shared=SharedBlocks.write(models.orderBy(*MODEL), MODEL_BLOCK_BYTES),
        )

    def meet(
        self, batches: Iterable[pa.RecordBatch], by: Sequence[str] = ()
    ) -> Iterator[tuple[pa.RecordBatch, Iterable[ModelStack]]]:
        """Pair each batch of rows with all model stacks. Models in a stack share the same ``by`` values."""
        if self.held is None:
            return (
                (batch, _iter_stacks(self.shared, by))
                for batch in rebatch_by_size(batches, ROW_BUFFER_BYTES)
            )
        stacks = list(_iter_stacks([self.held], by))
        return ((batch, stacks) for batch in batches)


def vector_columns(rows: DataFrame) -> list[str]:
    return [POSITIONS, VALUES] if POSITIONS in rows.columns else ["features"]


def extract_features(rows: pa.RecordBatch, width: int) -> Features:
    return (
        SparseMatrix.of(rows, width)
        if POSITIONS in rows.schema.names
        else as_matrix(rows["features"])
    )


def _iter_stacks(blocks: Iterable[pa.Table], by: Sequence[str]) -> Iterator[ModelStack]:
    for block in filter(len, blocks):
        keys = list(zip(*(block[name].to_pylist() for name in by)))
        boundaries = [
            index
            for index, (prev_key, key) in enumerate(pairwise(keys), start=1)
            if key != prev_key
        ]
        yield from (
            ModelStack(block[start:end])
            for start, end in pairwise([0, *boundaries, len(block)])
        )
