"""Training data abstractions and the base learner interface.

A cell is the set of rows sharing a split, a group and, for classifiers, a class. Each row belongs to one cell per group
type, and its weight is the sum of those cells' weights. A learner takes one weight per cell and returns a model with
its total costs per cell. The cell count therefore scales with the total number of groups, not with their intersections.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence, Set
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Any, ClassVar, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.functions.columns import column
from evenhand.learners.basis import Basis, ScaledBasis
from evenhand.learners.blocks import FEW_CELLS, Block, DenseLayout
from evenhand.learners.journal import FitCheckpoint
from evenhand.learners.model import Scorer, row_costs
from evenhand.learners.passes import (
    AnyBasis,
    CachedRows,
    Kernel,
    Layout,
    Passes,
    PooledAggregator,
    block_factor,
    block_moments,
    annotate_kernel,
    run_with_shared_passes,
    stack_factors,
)
from evenhand.learners.sums import Sums
from evenhand.operators.groups import GROUP_KEYS, explode_groups
from evenhand.operators.splits import TRAIN

T = TypeVar("T")
Amount = TypeVar("Amount", np.ndarray, Column)


class ConvergenceError(RuntimeError):
    """Raised when a fit fails to converge."""


@dataclass(frozen=True)
class FitResult:
    """A fitted model and its per-cell ``costs``, keyed by cost kind.

    ``penalty`` is added to each row's log loss (see :func:`reported_cost`). ``hint`` warm-starts the next fit.
    """

    model: Scorer
    costs: Mapping[str, np.ndarray]
    penalty: float = 0.0
    hint: Any = None


def reported_cost(
    kind: str, cost: Amount, mass: Amount, penalty: float | Column
) -> Amount:
    """Return the total cost used for reporting and weight updates, adding the mass-scaled penalty to log loss."""
    return cost + mass * penalty if kind == "log" else cost


class Learner(ABC):
    """Base class for a model type's hyperparameters and fitting algorithm."""

    name: ClassVar[str]
    is_classifier: ClassVar[bool] = True
    takes_negative_weights: ClassVar[bool] = False

    @property
    def family(self) -> str:
        """The name of the learner whose losses and modes this one supports."""
        return self.name

    @property
    def depends_on_scale(self) -> bool:
        """Whether rescaling a feature changes the predictions."""
        return False

    @property
    def caveat(self) -> str | None:
        """The warning to emit for these options, if any."""
        return None

    def basis(self, factor: np.ndarray) -> Basis:
        return Basis.from_factor(factor, intercept=True, decorrelate=True)

    def survey(
        self, layout: Layout, training: np.ndarray, aggregate: PooledAggregator
    ) -> Any:
        """Compute the state shared by all fits on the ``training`` cells, usually a basis, in one pass."""
        if not isinstance(layout, DenseLayout):
            return ScaledBasis.from_moments(
                *aggregate(partial(block_moments, training), np.add)
            )
        (factor,) = aggregate(partial(block_factor, training), stack_factors)
        return self.basis(factor.reshape(-1, layout.width + 2))

    @abstractmethod
    def fit(
        self, design: Design, weights: np.ndarray, previous: FitResult | None = None
    ) -> Passes[FitResult]:
        """Fit a model, weighting each row by its mass times its cell weight."""


def cell_costs(model: Scorer, kinds: Sequence[str], block: Block) -> list[Sums]:
    """Sum a model's costs by cell for each cost kind."""
    score = model.scores(block.matrix)
    return [block.by_cell(row_costs(kind, block.label, score)) for kind in kinds]


def _run_as_single_cell(
    kernel: Kernel, weights: np.ndarray, training: np.ndarray, block: Block
) -> Sequence[Sums]:
    return kernel(block.as_one_cell(weights, training))


def _signed_term_sums(block: Block) -> list[Sums]:
    return [block.by_cell(block.terms * (2 * block.label - 1))]


class Design:
    """Dataset metadata available to a learner without a pass over the rows.

    Attributes:
        width: The number of features.
        basis: The result of :meth:`Learner.survey`, usually the coordinate system used for optimisation.
        mass: The total row mass (sample weight) of each cell.
        training: A boolean mask of the training cells.
        training_mass: The total mass of the training rows.
        wanted_costs: The cost kinds the caller needs, or None if unknown.
        journal: An optional checkpoint store for long-running fits.
    """

    def __init__(
        self,
        width: int,
        basis: AnyBasis,
        mass: np.ndarray,
        training: np.ndarray,
        training_mass: float,
        wanted_costs: Set[str] | None,
    ) -> None:
        self.width = width
        self.basis = basis
        self.mass = mass
        self.training = training
        self.training_mass = training_mass
        self.wanted_costs = wanted_costs
        self.journal: FitCheckpoint | None = None
        self._signed_sums: np.ndarray | None = None

    @property
    def is_sparse(self) -> bool:
        return isinstance(self.basis, ScaledBasis)

    def signed_sums(self) -> Passes[np.ndarray]:
        """Sum the terms by cell, negating rows of class 0. The result is cached, so only the first call runs a pass."""
        if self._signed_sums is None:
            (sums,) = yield _signed_term_sums
            self._signed_sums = sums.reshape(self.basis.terms, -1).T
        return self._signed_sums


def cell_keys(learner: Learner) -> list[str]:
    return [
        "split_name",
        *GROUP_KEYS,
        *(["label_class"] if learner.is_classifier else []),
    ]


class CellDesign(Design, ABC):
    """A design whose cells are collected on the driver.

    ``once`` masks the cells of the first group type, which cover every row exactly once. If ``group_types`` is empty,
    ``keys`` omits the group columns.
    """

    def __init__(
        self,
        learner: Learner,
        cells: pa.Table,
        group_types: Sequence[str],
        width: int,
        wanted_costs: Set[str] | None,
    ) -> None:
        keys = [
            key for key in cell_keys(learner) if group_types or key not in GROUP_KEYS
        ]
        cells = cells.sort_by([(key, "ascending") for key in keys])
        self.keys = cells.select(keys)
        self.group_types = group_types
        self.width = width
        self.row_count = cells["row_count"].to_numpy()
        mass = cells["mass"].to_numpy()
        self.training = cells["split_name"].to_numpy() == TRAIN
        self.once = (
            cells["group_type"].to_numpy() == group_types[0]
            if group_types
            else np.ones(len(cells), bool)
        )
        self.label_class = (
            cells["label_class"].to_numpy() if learner.is_classifier else None
        )
        has_training_mass = self.training & (mass > 0)
        check_training_rows(
            learner,
            has_training_mass.any(),
            () if self.label_class is None else self.label_class[has_training_mass],
        )
        self.label_bound = float(cells["label_bound"].to_numpy().max())
        training_mass = mass[self.training & self.once].sum()
        super().__init__(
            width,
            self._open(learner, cells),
            mass,
            self.training,
            training_mass,
            wanted_costs,
        )

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Add a ``cells`` column with each row's cell indices.

        The lookup table is safe to broadcast because the cells passed a size check when they were collected.
        """
        cell_lookup = self.keys.append_column(
            "_cell", pa.array(range(len(self.keys)), pa.int32())
        )
        cells_df = rows.sparkSession.createDataFrame(cell_lookup)
        join_keys = self.keys.drop_columns("group_type").column_names
        index_cols = [f"_cell_{index}" for index in range(len(self.group_types))]
        for group_type, index_col in zip(self.group_types, index_cols):
            lookup_df = cells_df.filter(F.col("group_type") == group_type).select(
                *join_keys, F.col("_cell").alias(index_col)
            )
            rows = rows.withColumn("group_value", column(group_type)).join(
                F.broadcast(lookup_df), join_keys
            )
        return rows.withColumn("cells", F.array(*index_cols))

    @abstractmethod
    def _open(self, learner: Learner, cells: pa.Table) -> AnyBasis:
        """Prepare the underlying data and compute the learner's basis from the training rows."""

    def _total(self, kernels: Mapping[int, Kernel]) -> list[list[np.ndarray]]:
        raise TypeError("This design has no rows to pass over.")

    def fit(
        self, learner: Learner, weights: np.ndarray, previous: FitResult | None
    ) -> Passes[FitResult]:
        """Fit a learner using one weight per cell."""
        return learner.fit(self, weights, previous)

    def run(self, fits: Sequence[Passes[T]]) -> list[T]:
        """Run multiple fits, sharing passes over the data."""
        return list(run_with_shared_passes(dict(enumerate(fits)), self._total).values())

    def close(self) -> None:
        """Release any cached data."""


class FactorDesign(CellDesign):
    """A regression design that needs no row data. ``cells`` is the collected result of ``reduce_to_factors``."""

    def __init__(
        self, learner: Learner, cells: pa.Table, group_types: Sequence[str], width: int
    ) -> None:
        super().__init__(learner, cells, group_types, width, None)

    def _open(self, learner: Learner, cells: pa.Table) -> Basis:
        self._factors = [
            factor.values.to_numpy().reshape(-1, self.width + 2)
            for factor in cells["factor"]
        ]
        return learner.basis(
            np.vstack([self._factors[cell] for cell in np.flatnonzero(self.training)])
        )

    @cached_property
    def factors(self) -> np.ndarray:
        """Each cell's R factor in the basis, as a square matrix over the terms followed by the label."""
        size = self.basis.terms + 1
        padded_factors = np.zeros((len(self._factors), size, size))
        for padded, factor in zip(padded_factors, self._factors):
            r_factor = np.linalg.qr(self.basis.restate(factor), "r")
            padded[: len(r_factor)] = r_factor
        return padded_factors

    @cached_property
    def _products(self) -> np.ndarray:
        return (self.factors.transpose(0, 2, 1) @ self.factors).reshape(
            len(self.factors), -1
        )

    def weighted_products(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted Gram matrix of the terms followed by the label, over all rows."""
        return (weights @ self._products).reshape(self.factors.shape[1:])


class RowDesign(CellDesign):
    """A design backed by cached rows. ``cells`` is the collected result of :func:`aggregate_cells`.

    ``rows`` contains the split, the groups as strings, the class (for classifiers), ``label``, ``mass`` and the
    layout's feature vector.
    """

    def __init__(
        self,
        learner: Learner,
        cells: pa.Table,
        group_types: Sequence[str],
        rows: DataFrame,
        layout: Layout,
        wanted_costs: Set[str] | None = None,
    ) -> None:
        self._rows, self._layout = rows, layout
        super().__init__(learner, cells, group_types, layout.width, wanted_costs)

    def _open(self, learner: Learner, cells: pa.Table) -> AnyBasis:
        self._cached = CachedRows(self.numbered(self._rows), len(cells), self._layout)
        self._cached.basis = learner.survey(
            self._layout, self.training, self._cached.pooled
        )
        return self._cached.basis

    def fit(
        self, learner: Learner, weights: np.ndarray, previous: FitResult | None
    ) -> Passes[FitResult]:
        """Fit a learner. With many cells, train on one merged cell and evaluate only the final model per cell.

        Paired learners, which accept negative weights, skip the merge because they only evaluate their final model.
        """
        if (
            len(self.mass) <= FEW_CELLS
            or self.wanted_costs is None
            or learner.takes_negative_weights
        ):
            return super().fit(learner, weights, previous)
        return self._fit_as_one_cell(learner, weights, previous)

    def _fit_as_one_cell(
        self, learner: Learner, weights: np.ndarray, previous: FitResult | None
    ) -> Passes[FitResult]:
        mass = np.array([weights @ self.mass])
        kinds = sorted(self.wanted_costs)
        merged_design = Design(
            self.width,
            self.basis,
            mass,
            np.ones(1, bool),
            self.training_mass,
            self.wanted_costs,
        )
        merged_design.journal = self.journal
        fit_passes = learner.fit(merged_design, np.ones(1), previous)
        sums = None
        try:
            while True:
                sums = yield annotate_kernel(
                    self.width,
                    partial(
                        _run_as_single_cell,
                        fit_passes.send(sums),
                        weights,
                        self.training,
                    ),
                )
        except StopIteration as stop:
            result = stop.value
        costs = yield annotate_kernel(
            len(kinds) * len(self.mass), partial(cell_costs, result.model, kinds)
        )
        return replace(result, costs=dict(zip(kinds, costs)))

    def _total(self, kernels: Mapping[int, Kernel]) -> list[list[np.ndarray]]:
        return self._cached.total(list(kernels.values()))

    def close(self) -> None:
        self._cached.close()


def aggregate_cells(
    rows: DataFrame, learner: Learner, group_types: Sequence[str]
) -> DataFrame:
    """Compute each cell's ``row_count``, ``mass`` and maximum absolute label without reading feature columns."""
    return (
        explode_groups(rows, group_types)
        .groupBy(*cell_keys(learner))
        .agg(
            F.count("*").alias("row_count"),
            F.sum("mass").alias("mass"),
            F.max(F.abs("label")).alias("label_bound"),
        )
    )


def check_training_rows(
    learner: Learner, has_rows: bool, classes: Sequence[float]
) -> None:
    """Raise ValueError if the training set is empty or a classifier's classes are not exactly 0 and 1."""
    if not has_rows:
        raise ValueError("There are no training rows.")
    if learner.is_classifier and set(classes) != {0, 1}:
        raise ValueError(
            "A classifier needs training rows of both classes, labelled 0 and 1."
        )
