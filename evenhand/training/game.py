"""Training loop for runs with few enough groups to keep their weights in memory.

Each round, the learner fits a model to the current weights and every group's multiplier grows in proportion to
its excess error over a target: 0 for minimax, the cap for a capped run, the mean loss for equal error.
The multipliers determine the next weights. Row data is only accessed through the learner's Spark aggregates.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from evenhand.learners.design import CellDesign, FitResult, reported_cost
from evenhand.learners.passes import Passes
from evenhand.operators.groups import GROUP_KEYS, POPULATION_TYPE, POPULATION_VALUE
from evenhand.operators.splits import TRAIN
from evenhand.training.overlaps import GroupIntersections
from evenhand.training.result import Round, RunStatus
from evenhand.training.settings import RunSettings
from evenhand.training.updates import UpdateRules, target_error

logger = logging.getLogger(__name__)


class GroupIndex:
    """Index of each split's groups and population, and of the cells they contain.

    Attributes:
        numbers: Entry indices keyed by split, group type and group value. Training groups come first, sorted by type.
        names: The entry keys as a table, in index order.
        weighted: Slice selecting the training groups, the only entries with weights.
        population: For each entry, the index of its split's population.
        group_of_cell: For each cell, the index of its group.
        overlaps: Which cells share rows, if there are multiple group types and a run requires it.
        mass: The total mass of each entry's rows.
        share: Each entry's mass as a fraction of its split's mass.
    """

    def __init__(
        self, design: CellDesign, intersections: GroupIntersections | None = None
    ) -> None:
        groups = list(
            zip(
                *(design.keys[name].to_pylist() for name in ("split_name", *GROUP_KEYS))
            )
        )
        populations = {
            (split, POPULATION_TYPE, POPULATION_VALUE) for split, *_ in groups
        }
        entries = sorted(
            {*groups, *populations},
            key=lambda key: (key[0] != TRAIN, key[1] == POPULATION_TYPE, key),
        )

        self.numbers = {entry: index for index, entry in enumerate(entries)}
        self.names = pa.table(
            list(map(list, zip(*entries))), names=["split_name", *GROUP_KEYS]
        )
        self.population = np.array(
            [
                self.numbers[split, POPULATION_TYPE, POPULATION_VALUE]
                for split, *_ in entries
            ]
        )
        self.weighted = slice(self.population[0])
        self.group_of_cell = np.array([self.numbers[group] for group in groups])
        self._members = np.append(
            self.group_of_cell, self.population[self.group_of_cell[design.once]]
        )
        self._once = design.once
        self._training = design.training
        self.overlaps = intersections
        group_types = [group_type for _, group_type, _ in entries[self.weighted]]
        _, self._type_starts, self._type = np.unique(
            group_types, return_index=True, return_inverse=True
        )
        self.mass = self.total(design.mass)
        self.share = self.mass / self.mass[self.population]

    def total(self, per_cell: np.ndarray) -> np.ndarray:
        """Sum per-cell values for every group and population."""
        return np.bincount(
            self._members, np.concatenate([per_cell, per_cell[self._once]])
        )

    def row_extremes(self, per_cell: np.ndarray) -> tuple[float, float]:
        """Return the min and max sum of a training row's cell values. Multiple group types require ``overlaps``."""
        if len(self._type_starts) > 1:
            return self.overlaps.extremes(per_cell)
        return per_cell[self._training].min(), per_cell[self._training].max()

    def over_type(self, reduction: np.ufunc, per_group: np.ndarray) -> np.ndarray:
        """Aggregate values by group type (sum or max) and return the matching aggregate for each weighted group."""
        return reduction.reduceat(per_group, self._type_starts)[self._type]


class _Weights(NamedTuple):
    """Group multipliers and weights, per-cell contributions to the row weights, and whether those were shifted up."""

    multipliers: np.ndarray
    groups: np.ndarray
    cells: np.ndarray
    shifted: bool


class _RoundRecord(NamedTuple):
    """The values recorded in the history for one round."""

    round_no: int
    round_error: np.ndarray
    mixture_error: np.ndarray
    weight: np.ndarray
    multiplier: np.ndarray
    shifted: bool


class Game:
    """A single training run. Error arrays have one row per tracked loss and one column per group index entry."""

    def __init__(
        self,
        design: CellDesign,
        group_index: GroupIndex,
        run_id: int,
        settings: RunSettings,
    ) -> None:
        self.run_id = run_id
        self.settings = settings
        self.standing = RunStatus()
        self._design = design
        self._roster = group_index
        self._losses = settings.losses
        all_cells = np.ones(len(design.mass), bool)
        self._counted = [
            design.label_class == loss.label_class if loss.is_rate else all_cells
            for loss in self._losses
        ]
        self._denominators = np.array(
            [group_index.total(design.mass * mask) for mask in self._counted]
        )
        self._divisors = np.where(self._denominators > 0, self._denominators, np.nan)
        self._measurable = self._denominators[0, group_index.weighted] > 0
        self._population_losses = [
            self._losses.index(settings.population_loss_of(loss))
            for loss in self._losses
        ]
        self._training_mass = group_index.mass[group_index.population[0]]
        self._mixture = np.zeros_like(self._denominators)
        self._fit: FitResult | None = None
        self._has_moved = True
        type_reducers = [
            partial(group_index.over_type, reduction)
            for reduction in (np.maximum, np.add)
        ]
        self._updates = UpdateRules(settings.mode, np.exp, np.maximum, *type_reducers)
        self._weights = self._weigh(np.zeros(group_index.weighted.stop))

    def restore(self, status: RunStatus, last_round_df: DataFrame) -> None:
        """Restore the run's state from the history rows of a checkpointed round."""
        multipliers = np.zeros_like(self._weights.multipliers)
        metrics = [loss.name for loss in self._losses]
        for row in last_round_df.head(self._mixture.size):
            entry_idx = self._roster.numbers[
                row.split_name, row.group_type, row.group_value
            ]
            self._mixture[metrics.index(row.metric), entry_idx] = row.mixture_error
            if row.multiplier is not None:
                multipliers[entry_idx] = row.multiplier
        self.standing = status
        self._weights = self._weigh(multipliers)

    def _weigh(self, multipliers: np.ndarray) -> _Weights:
        group_index = self._roster
        settings = self.settings
        train_mask = self._design.training
        group_weights = self._updates.weights(
            group_index.share[group_index.weighted], multipliers
        )
        group_ids = group_index.group_of_cell[train_mask]
        cell_weights = np.zeros(len(train_mask))
        if settings.weighs_one_class:
            extra_weights = np.where(
                self._measurable,
                multipliers / self._divisors[0, group_index.weighted],
                0,
            )
            cell_weights[train_mask] = (
                1 / self._training_mass
                + self._counted[0][train_mask] * extra_weights[group_ids]
            )
        else:
            cell_weights[train_mask] = (
                group_weights / group_index.mass[group_index.weighted]
            )[group_ids]
        type_count = len(self._design.group_types)
        shift = (
            max(-group_index.row_extremes(cell_weights)[0], 0.0) / type_count
            if settings.shifts_weights
            else 0.0
        )
        return _Weights(
            multipliers,
            group_weights,
            (cell_weights + shift * train_mask) / type_count,
            shift > 0,
        )

    def _play_round(self) -> Passes[_RoundRecord]:
        group_index = self._roster
        settings = self.settings
        old_weights = self._weights
        round_no = self.standing.rounds_used + 1
        # If every group meets the cap, the weights don't change and the previous fit can be reused.
        if self._has_moved:
            self._fit = yield from self._design.fit(
                settings.learner, old_weights.cells, self._fit
            )
        costs = {
            kind: reported_cost(kind, cost, self._design.mass, self._fit.penalty)
            for kind, cost in self._fit.costs.items()
        }
        totals = np.array(
            [
                group_index.total(costs[loss.cost] * mask)
                for loss, mask in zip(self._losses, self._counted)
            ]
        )
        errors = totals / self._divisors
        self._mixture = self._mixture + (errors - self._mixture) / round_no

        population_idx = group_index.population[0]
        target = target_error(settings, totals[0, population_idx] / self._training_mass)
        excess_error = np.where(
            self._measurable, errors[0, group_index.weighted] - target, 0
        )
        step_size = settings.step(round_no, self._design.label_bound)
        self._weights = self._weigh(
            self._updates.multipliers(old_weights.multipliers, step_size, excess_error)
        )

        weight_deltas = self._weights.cells - old_weights.cells
        self._has_moved = weight_deltas.any()
        max_delta = (
            max(map(abs, group_index.row_extremes(weight_deltas)))
            if settings.stop_threshold
            else np.inf
        )
        self.standing = RunStatus(
            round_no,
            settings.has_settled(round_no, max_delta, self._training_mass),
            float(self._mixture[self._population_losses[0], population_idx]),
            float(np.fmax.reduce(self._mixture[0, group_index.weighted])),
        )
        return _RoundRecord(
            round_no,
            errors,
            self._mixture,
            self._weights.groups,
            self._weights.multipliers,
            old_weights.shifted,
        )

    def play(self, last_round: int) -> Passes[tuple[list[Round], list[pa.Table]]]:
        """Train up to ``last_round`` or until the weights converge, and return the rounds and their history."""
        rounds, records = [], []
        while self.standing.goes_on_to(last_round):
            record = yield from self._play_round()
            logger.debug("Run %d: %s", self.run_id, self.standing)
            rounds.append(Round(self.run_id, self._fit.model, self.standing))
            if self.settings.records(self.standing.rounds_used, self.standing.settled):
                records.append(record)
        return rounds, [self._history(records)] if records else []

    def _history(self, records: list[_RoundRecord]) -> pa.Table:
        group_index = self._roster
        shape = (len(records), *self._mixture.shape)
        stacked = _RoundRecord(*map(np.array, zip(*records)))

        def to_column(values: np.ndarray) -> pa.Array:
            return pa.array(np.broadcast_to(values, shape).ravel(), from_pandas=True)

        def to_padded_column(values: np.ndarray) -> pa.Array:
            padded = np.full(shape, np.nan)
            padded[:, 0, group_index.weighted] = values
            return to_column(padded)

        keys = group_index.names.take(to_column(np.arange(shape[2])))
        population_errors = stacked.mixture_error[:, self._population_losses][
            :, :, group_index.population
        ]
        return pa.table(
            {
                "run_id": to_column(np.int64(self.run_id)),
                "round_no": to_column(stacked.round_no.astype(np.int32)[:, None, None]),
                "split_name": keys["split_name"],
                "metric": pa.array([loss.name for loss in self._losses]).take(
                    to_column(np.arange(shape[1])[:, None])
                ),
                **{name: keys[name] for name in GROUP_KEYS},
                "row_count": to_column(
                    group_index.total(self._design.row_count).astype(np.int64)
                ),
                "row_share": to_column(group_index.share),
                "denominator": to_column(self._denominators),
                "round_error": to_column(stacked.round_error),
                "mixture_error": to_column(stacked.mixture_error),
                "population_error": to_column(population_errors),
                "weight": to_padded_column(stacked.weight),
                "multiplier": to_padded_column(stacked.multiplier),
                "shifted": to_column(stacked.shifted[:, None, None]),
            }
        )


@dataclass(frozen=True)
class GameRunner:
    """Trains multiple runs together on a shared design and group index."""

    design: CellDesign
    roster: GroupIndex

    def new_game(self, run_id: int, settings: RunSettings) -> Game:
        return Game(self.design, self.roster, run_id, settings)

    def play_in_parts(
        self, games: Sequence[Game], last_round: int, max_rows: int
    ) -> Iterator[tuple[list[Round], pa.Table]]:
        """Yield the rounds up to ``last_round`` with their history, in batches of about ``max_rows`` history rows."""
        settings = games[0].settings
        rows_per_round = len(games) * len(settings.losses) * len(self.roster.names)
        rounds_per_batch = (
            max(1, max_rows // rows_per_round) if settings.full_history else last_round
        )
        while active_games := [
            game for game in games if game.standing.goes_on_to(last_round)
        ]:
            end_round = min(
                active_games[0].standing.rounds_used + rounds_per_batch, last_round
            )
            results = self.design.run([game.play(end_round) for game in active_games])
            history = pa.concat_tables(
                table for _, tables in results for table in tables
            )
            yield [round_ for rounds, _ in results for round_ in rounds], history
