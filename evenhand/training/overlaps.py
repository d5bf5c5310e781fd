"""Intersections between groups of different types.

A row's weight is a sum with one term per group type, so fitting and evaluation never need the intersections.
Only two rules require a min or max over the rows: early stopping and shifting negative weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.functions.columns import columns
from evenhand.learners.blocks import as_matrix
from evenhand.learners.passes import combine_over, task_count
from evenhand.operators.splits import TRAIN
from evenhand.plans.bounded import collect_or_checkpoint


def find_group_intersections(df: DataFrame, group_types: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of groups, and label class if present, in the training split."""
    key_columns = [
        name
        for name in ("split_name", "label_class", *group_types)
        if name in df.columns
    ]
    return (
        df.filter(F.col("split_name") == TRAIN).select(*columns(key_columns)).distinct()
    )


class GroupIntersections:
    """The ``cells`` of each intersection, collected to the driver if small and otherwise kept as a DataFrame."""

    def __init__(self, indexed_df: DataFrame, type_count: int) -> None:
        self._cells = collect_or_checkpoint(indexed_df.select("cells"))
        if isinstance(self._cells, DataFrame):
            self._tasks = task_count(
                indexed_df.sparkSession, self._cells.count(), type_count
            )

    def extremes(self, per_cell: np.ndarray) -> tuple[float, float]:
        """Sum ``per_cell`` over each training row's cells and return the min and max."""
        scan = partial(_signed_maxima, per_cell)
        if isinstance(self._cells, pa.Table):
            ((maxima,),) = np.max(list(scan(self._cells.to_batches())), axis=0)
        else:
            ((maxima,),) = combine_over(
                self._cells.coalesce(self._tasks), self._tasks, scan, np.maximum
            )
        return -maxima[0], maxima[1]


def _signed_maxima(
    per_cell: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[list[list[np.ndarray]]]:
    for batch in filter(len, batches):
        sums = per_cell[as_matrix(batch["cells"])].sum(axis=1)
        yield [[np.array([-sums.min(), sums.max()])]]
