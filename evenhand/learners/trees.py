"""Paired classifier based on regression trees, grown level-wise from histograms.

Each pass computes histograms for as many nodes of a level as fit within a size limit, covering both trees and all runs
of a sweep. Sparse categorical features are aggregated from stored entries only and compared on the executors, so their
cardinality is unlimited and adds no passes.
Trees are represented as node tables, so a mixture of trees is saved, loaded and scored like any other mixture.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa

from evenhand.learners.blocks import Block
from evenhand.learners.design import Design, FitResult, Learner
from evenhand.learners.model import is_misclassified
from evenhand.learners.passes import Layout, Passes, PooledAggregator, annotate_kernel
from evenhand.learners.sparse_blocks import MixedMatrix, SparseBlock, SparseMatrix
from evenhand.learners.sums import Sums
from evenhand.learners.thresholds import SplitCandidates

MAX_DEPTH = 12
# Approximate limit on numeric histogram bins across all nodes in a pass. At least two nodes are always allowed.
MAX_PASS_BINS = 1 << 19
# Gains and means that agree to this many digits are treated as equal, so results don't depend on summation order.
_DIGITS = 11
_MARGIN = 10.0**-_DIGITS
_LEAF = -1
_NODE = np.dtype(
    [("feature", int), ("threshold", float), ("row_count", float), ("mean", float)]
)


@dataclass(frozen=True)
class Tree:
    """Array-backed binary tree rooted at index 1. Node k routes rows at or below its threshold to 2k, others to 2k + 1."""

    nodes: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Tree:
        return cls(np.array([(_LEAF, 0, 0, 0)] * size, _NODE))

    def leaves(self, features: np.ndarray | SparseMatrix | MixedMatrix) -> np.ndarray:
        """Return the leaf index for each row."""
        node_ids = np.ones(len(features), np.intp)
        rows = np.arange(len(features))
        while (
            is_internal := (split_features := self.nodes["feature"][node_ids]) != _LEAF
        ).any():
            values = (
                features[rows, split_features]
                if isinstance(features, np.ndarray)
                else features.at(split_features)
            )
            node_ids = np.where(
                is_internal,
                2 * node_ids + (values > self.nodes["threshold"][node_ids]),
                node_ids,
            )
        return node_ids

    def to_rows(self) -> list[dict[str, Any] | None]:
        """Serialise the tree as a list with node k at 1-based position k, and null for absent nodes."""

        def node_to_row(
            feature: int, threshold: float, row_count: float, mean: float
        ) -> dict[str, Any] | None:
            fields = (
                {"leaf_value": mean}
                if feature == _LEAF
                else {"feature": feature, "threshold": threshold}
            )
            return {**fields, "row_count": row_count} if row_count else None

        return [
            node_to_row(*node)
            for node in self.nodes[
                1 : np.flatnonzero(self.nodes["row_count"])[-1] + 1
            ].tolist()
        ]

    @classmethod
    def from_rows(cls, rows: Sequence[Mapping[str, Any] | None]) -> Tree:
        tree = cls.empty(len(rows) + 1)
        for node_id, row in enumerate(rows, start=1):
            if row and row["feature"] is None:
                tree.nodes[node_id] = _LEAF, 0, row["row_count"], row["leaf_value"]
            elif row:
                tree.nodes[node_id] = (
                    row["feature"],
                    row["threshold"],
                    row["row_count"],
                    0,
                )
        return tree


@dataclass(frozen=True)
class TreePair:
    """Two trees that estimate the costs of predicting 0 and 1. The score is the cost of 0 minus the cost of 1."""

    trees: tuple[Tree, Tree]

    def scores(self, features: np.ndarray | SparseMatrix | MixedMatrix) -> np.ndarray:
        cost_of_zero, cost_of_one = (
            tree.nodes["mean"][tree.leaves(features)] for tree in self.trees
        )
        return cost_of_zero - cost_of_one

    def to_row(self) -> dict[str, Any]:
        return {"trees": [tree.to_rows() for tree in self.trees]}

    @classmethod
    def from_row(cls, row: Mapping[str, Any]) -> TreePair:
        return cls(tuple(map(Tree.from_rows, row["trees"])))


@dataclass(frozen=True)
class PairedTrees(Learner):
    """:class:`PairedRegression` with two regression trees, for costs that aren't linear in the features.

    Attributes:
        max_depth: The maximum number of splits between the root and a leaf.
        max_bins: The maximum number of bins per feature. Features with more distinct values are binned at quantiles
            of all training rows. Otherwise, there is a candidate threshold between each pair of adjacent values.
    """

    name: ClassVar[str] = "paired_trees"
    family: ClassVar[str] = "paired"
    takes_negative_weights: ClassVar[bool] = True

    max_depth: int = 5
    max_bins: int = 256

    def __post_init__(self) -> None:
        if not 1 <= self.max_depth <= MAX_DEPTH or self.max_bins < 2:
            raise ValueError(
                f"Trees are 1 to {MAX_DEPTH} splits deep, and need at least two bins."
            )

    def survey(
        self, layout: Layout, training: np.ndarray, aggregate: PooledAggregator
    ) -> SplitCandidates:
        """Compute the candidate splits, which trees use in place of a basis."""
        return SplitCandidates.survey(layout, training, aggregate, self.max_bins)

    def fit(
        self, design: Design, weights: np.ndarray, previous: FitResult | None = None
    ) -> Passes[FitResult]:
        splits = design.basis
        pair = TreePair(
            (Tree.empty(2 << self.max_depth), Tree.empty(2 << self.max_depth))
        )
        bins_per_node = len(splits.features) + len(splits.numbers) + 1
        nodes_per_pass = max(2, MAX_PASS_BINS // bins_per_node)
        select_candidates = partial(_select_flag_candidates, design.width)
        pending = [(side, 1) for side in range(2)]
        while pending:
            nodes, pending = pending[:nodes_per_pass], pending[nodes_per_pass:]
            kernel = partial(_histograms, pair, nodes, splits, weights, design.training)
            flags, *sums = yield annotate_kernel(
                design.width + 2 * splits.flag_count, kernel, select_candidates
            )
            flags = flags.reshape(-1, 4)
            node_stats = zip(nodes, *(part.reshape(len(nodes), -1, 2) for part in sums))
            for slot, ((side, node), (total,), *histograms) in enumerate(node_stats):
                is_split = _split_node(
                    pair.trees[side],
                    node,
                    total,
                    histograms,
                    flags[flags[:, 0] == slot, 1:],
                    splits,
                )
                if is_split and node.bit_length() < self.max_depth:
                    pending += [(side, 2 * node), (side, 2 * node + 1)]
        (misclassified,) = yield partial(_count_misclassified, pair)
        return FitResult(pair, {"wrong": misclassified})


def _histograms(
    pair: TreePair,
    nodes: Sequence[tuple[int, int]],
    splits: SplitCandidates,
    weights: np.ndarray,
    training: np.ndarray,
    block: Block | SparseBlock,
) -> list[Sums]:
    """Aggregate row counts and target sums for each (side, node): per binary feature, in total, and per numeric bin."""
    row_counts = block.copies(training)
    row_weights = block.weights(weights)
    row_stats = np.array(
        [
            [row_counts, row_counts],
            [row_weights * block.label, row_weights * (1 - block.label)],
        ]
    )
    # Rows outside the requested nodes go to an extra slot, which is dropped from the result.
    slot_lookup = np.full((2, len(pair.trees[0].nodes)), len(nodes))
    slot_lookup[tuple(zip(*nodes))] = range(len(nodes))
    slots = np.array(
        [
            tree_slots[tree.leaves(block.matrix)]
            for tree_slots, tree in zip(slot_lookup, pair.trees)
        ]
    )

    def build_histogram(bins: np.ndarray | int, size: int) -> np.ndarray:
        keys = (slots * size + bins).ravel()
        length = len(nodes) * size
        return np.array(
            [np.bincount(keys, stat.ravel(), length)[:length] for stat in row_stats],
            float,
        ).T

    columns = zip(splits.cuts, block.columns(splits.numbers))
    totals = build_histogram(0, 1)
    flag_sums = (
        _flag_sums(block.matrix, splits.numbers, slots, row_stats, totals)
        if splits.flag_count
        else np.empty(0)
    )
    return [
        flag_sums,
        totals,
        *(
            build_histogram(np.searchsorted(cuts, values), len(cuts) + 1)
            for cuts, values in columns
        ),
    ]


def _flag_sums(
    matrix: MixedMatrix,
    numbers: np.ndarray,
    slots: np.ndarray,
    row_stats: np.ndarray,
    totals: np.ndarray,
) -> pa.Table:
    """Return binary feature statistics keyed by ``slot * width + position``. Slot totals use the key ``-1 - slot``."""
    rows, positions, _ = matrix.entries(skipped=numbers)
    entry_slots = slots.take(rows, axis=1)
    is_active = entry_slots < len(totals)
    keys = np.append(
        -1 - np.arange(len(totals)), (entry_slots * matrix.width + positions)[is_active]
    )
    sums = [
        np.append(total, stat.take(rows, axis=1)[is_active])
        for total, stat in zip(totals.T, row_stats)
    ]
    return pa.table([keys, *sums], ["key", "row_count", "target"])


def _select_flag_candidates(width: int, flag_sums: pa.Table) -> np.ndarray:
    """Return (slot, position, count, target) for binary features whose gain is near the best and beats all earlier ones."""
    keys, *columns = (values.to_numpy() for values in flag_sums.sort_by("key").columns)
    sums = np.column_stack(columns)
    slot_count = np.searchsorted(keys, 0)
    selected = []
    starts = np.searchsorted(keys, width * np.arange(slot_count + 1))
    for total, start, end in zip(sums[:slot_count][::-1], starts, starts[1:]):
        gains = _split_gains(
            _unflagged_sums(total, sums[start:end]), sums[start:end], total
        )
        is_new_max = np.diff(np.maximum.accumulate(gains), prepend=0) > 0
        selected.append(
            start
            + np.flatnonzero(
                is_new_max & (gains >= gains.max(initial=0) * (1 - 2 * _MARGIN))
            )
        )
    selected = np.concatenate(selected)
    return np.column_stack([*np.divmod(keys[selected], width), sums[selected]])


def _unflagged_sums(total: np.ndarray, flagged: np.ndarray) -> np.ndarray:
    remainder = total - flagged
    remainder[np.abs(remainder) <= _MARGIN * np.abs(total)] = 0
    return remainder


def _split_side_sums(
    total: np.ndarray, histograms: Sequence[np.ndarray], flagged: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right (count, target sum) of each split. For binary features, left is total minus right."""
    left = np.concatenate(
        [
            *(np.cumsum(bins[:-1], axis=0) for bins in histograms),
            _unflagged_sums(total, flagged),
        ]
    )
    return left, np.concatenate(
        [*(np.cumsum(bins[:0:-1], axis=0)[::-1] for bins in histograms), flagged]
    )


def _split_gains(left: np.ndarray, right: np.ndarray, total: np.ndarray) -> np.ndarray:
    denominators = left[:, 0] * right[:, 0] * total[0]
    return (left[:, 1] * right[:, 0] - right[:, 1] * left[:, 0]) ** 2 / np.where(
        denominators > 0, denominators, np.inf
    )


def _split_node(
    tree: Tree,
    node: int,
    total: np.ndarray,
    histograms: Sequence[np.ndarray],
    flags: np.ndarray,
    splits: SplitCandidates,
) -> bool:
    """Apply the split that most reduces squared error, and return whether the node was split. Ties go to the first."""

    def make_leaf(row_count: float, target_sum: float) -> tuple:
        return _LEAF, 0, row_count, float(f"{target_sum / row_count:.{_DIGITS}e}")

    left, right = _split_side_sums(total, histograms, flags[:, 1:])
    gains = _split_gains(left, right, total)
    if gains.max(initial=0) <= _MARGIN * total[1] ** 2 / total[0]:
        tree.nodes[node] = make_leaf(*total)
        return False
    tied = np.flatnonzero(gains >= gains.max() * (1 - _MARGIN))
    features = np.append(splits.features, flags[:, 0].astype(int))
    thresholds = np.concatenate([*splits.cuts, np.full(len(flags), 0.5)])
    best = tied[features[tied].argmin()]
    tree.nodes[node] = features[best], thresholds[best], total[0], 0
    tree.nodes[2 * node], tree.nodes[2 * node + 1] = make_leaf(*left[best]), make_leaf(
        *right[best]
    )
    return True


def _count_misclassified(pair: TreePair, block: Block | SparseBlock) -> list[Sums]:
    return [block.by_cell(is_misclassified(block.label, pair.scores(block.matrix)))]
