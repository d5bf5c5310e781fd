"""The rounds of runs whose groups are too many to keep in memory.

The groups' state is a table, in which ``run_id`` is one more key, so the runs of a sweep share every job. Beyond the
learner's passes a round takes one action: it measures the models, moves the multipliers and writes the new state to
the shared folder, which cuts the lineage and makes up the history. The few totals that turn multipliers into weights
are observed on that write, and applied when the state is read. Only a run that stops early or shifts its weights
takes a second action, for the extremes of its row weights.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from evenhand.functions.losses import Loss
from evenhand.learners.design import FitResult, reported_cost
from evenhand.learners.model import Model
from evenhand.operators.cleaning import recode
from evenhand.operators.groups import (
    GROUP_KEYS,
    POPULATION_TYPE,
    POPULATION_VALUE,
    is_population,
)
from evenhand.operators.splits import TRAIN
from evenhand.plans.batches import small_batches
from evenhand.plans.bounded import create_local_table
from evenhand.plans.workspace import SnapshotStore, checkpoint_table
from evenhand.training.cell_tables import GROUP_KEY, CellTables, cost_column
from evenhand.training.fast_forward import fit_next_rounds, compress_mixture
from evenhand.training.result import HISTORY_SCHEMA, Round, RunStatus, RoundBatch
from evenhand.training.rules import EQUAL_ERROR, MINIMAX, RELAXED
from evenhand.training.settings import RunSettings
from evenhand.training.updates import UpdateRules, target_error

_ENTRY_KEYS = ["run_id", "split_name", "metric", *GROUP_KEYS]
_STATE_COLUMNS = [
    *_ENTRY_KEYS,
    "row_count",
    "row_share",
    "denominator",
    "round_error",
    "mixture_error",
    "multiplier",
]
_ROUND_METADATA_SCHEMA = pa.schema(
    {
        "run_id": pa.int64(),
        "round_no": pa.int32(),
        **dict.fromkeys(["split_name", "metric", "group_type"], pa.string()),
        **dict.fromkeys(["population_error", "lowered", "peak", "total"], pa.float64()),
    }
)
# A sum of exponentials is taken again if its largest exponent turns out to lie beyond this.
_MAX_EXPONENT = 600

logger = logging.getLogger(__name__)


class _TypeTotals(NamedTuple):
    """What the weights of one run and group type depend on.

    Written multipliers are ``lowered`` by a target that was known only afterwards. ``peak`` is the largest of them.
    ``total`` is their sum, or for minimax that of share * exp(multiplier - peak).
    """

    lowered: float = 0.0
    peak: float = 0.0
    total: float = 0.0


@dataclass
class TableGame:
    """One run. Its ``state`` is the history of its last round, and ``shift`` is added to every row's weight."""

    run_id: int
    settings: RunSettings
    standing: RunStatus = RunStatus()
    state: DataFrame | None = None
    totals: dict[str, _TypeTotals] = field(default_factory=dict)
    shift: float = 0.0
    fit: FitResult | None = None

    def restore(self, standing: RunStatus, last_round: DataFrame) -> None:
        """Continue after a stored round, given its rows of the history."""
        self.standing, self.state, self.totals = standing, last_round, {}


def _loss_indicator(loss: Loss) -> Column:
    """1 for the cells that a loss counts, 0 for the others."""
    return (
        (F.col("label_class") == loss.label_class).cast("int")
        if loss.is_rate
        else F.lit(1)
    )


def _lookup_by_run(values: Mapping[int, object]) -> Column:
    return recode(F.col("run_id"), values)


def _lookup_type_total(games: Sequence[TableGame], name: str) -> Column:
    """One of the totals of a row's run and group type."""
    values = {
        f"{game.run_id}:{kind}": getattr(totals, name)
        for game in games
        for kind, totals in game.totals.items()
    }
    return F.coalesce(
        recode(F.concat_ws(":", "run_id", "group_type"), values), F.lit(0.0)
    )


def _clip_lower(value: Column, floor: float) -> Column:
    """Unlike ``greatest``, this keeps the nulls of entries that have no multiplier."""
    return F.when(value < floor, floor).otherwise(value)


class TableGameRunner:
    """Plays runs side by side. They must be at the same round, and their settings may differ only in the cap.

    The pinned ``intersections`` of the training groups are needed if the settings ask for extremes of row weights.
    """

    def __init__(
        self,
        data: CellTables,
        games: Sequence[TableGame],
        intersections: DataFrame | None,
    ) -> None:
        self._data = data
        self._games = games
        self._intersections = intersections
        self._settings = games[0].settings
        self._weighted = (
            (F.col("split_name") == TRAIN)
            & (F.col("metric") == self._settings.loss)
            & ~is_population()
        )

    def play(self, last_round: int) -> RoundBatch:
        """Play up to ``last_round``. A run whose weights settle ends earlier."""
        drafts = SnapshotStore(self._data.cells.sparkSession, "history")
        rounds = []
        notes = []
        state, is_recorded = self._opening_state(), True
        while games := [
            game for game in self._games if game.standing.goes_on_to(last_round)
        ]:
            first = games[0].standing.rounds_used + 1
            state = state.filter(F.col("run_id").isin(*[game.run_id for game in games]))
            models = self._fit(games, state, last_round)
            round_no = first + len(models[games[0].run_id]) - 1
            state, populations = self._conclude(
                games, self._moved(games, state, models, round_no), round_no, drafts
            )
            for game in games:
                logger.debug("Run %d: %s", game.run_id, game.standing)
                standings = [*map(RunStatus, range(first, round_no)), game.standing]
                rounds += map(
                    partial(Round, game.run_id), models[game.run_id], standings
                )

            if not is_recorded:
                drafts.discard(first - 1)
            recording = [
                game
                for game in games
                if self._settings.records(round_no, game.standing.settled)
            ]
            notes += [
                note for game in recording for note in self._notes(game, populations)
            ]
            is_recorded = bool(recording)
        return RoundBatch(rounds, self._history(drafts.read_all(), notes))

    def _conclude(
        self,
        games: Sequence[TableGame],
        moved: DataFrame,
        round_no: int,
        drafts: SnapshotStore,
    ) -> tuple[DataFrame, dict[tuple, Row]]:
        """Write a round's state and update the games. Returns it, and its populations by run, split and metric."""
        observation = Observation()
        population = F.struct(
            "run_id", "split_name", "metric", "mixture_error", "total"
        )
        of_populations = F.collect_list(F.when(is_population(), population)).alias(
            "populations"
        )
        with small_batches(moved.sparkSession):
            written = drafts.write(
                round_no,
                moved.observe(
                    observation, of_populations, self._type_aggregates(games)
                ),
            )
        observed = observation.get
        populations = {row[:3]: row for row in observed["populations"]}

        self._take_totals(
            games,
            written,
            observed["types"],
            self._late_targets(games, round_no, populations),
        )
        state = self._completed(
            written, *(_lookup_type_total(games, name) for name in _TypeTotals._fields)
        )
        moves = self._take_extremes(games, state)
        for game in games:
            worst = max(
                row.worst for row in observed["types"] if row.run_id == game.run_id
            )
            game.state = state.filter(F.col("run_id") == game.run_id)
            game.standing = self._standing(
                game.run_id, round_no, populations, worst, moves[game.run_id]
            )
        return state, populations

    def _opening_state(self) -> DataFrame:
        data = self._data
        restored = [
            game for game in self._games if game.state is not None and not game.totals
        ]
        if fresh := [game for game in self._games if game.state is None]:
            start = self._start()
            for game in fresh:
                game.state = start.withColumn("run_id", F.lit(game.run_id).cast("long"))
                game.totals = dict.fromkeys(
                    data.group_types,
                    _TypeTotals(total=float(self._settings.mode == MINIMAX)),
                )
        state = reduce(
            DataFrame.union,
            [game.state.select(*_STATE_COLUMNS, "weight") for game in self._games],
        )
        state = state.withColumn(
            GROUP_KEY, data.key(F.col("group_type"), F.col("group_value"))
        )
        if restored:
            self._take_totals(
                restored,
                state,
                state.agg(self._type_aggregates(restored)).first().types,
                {},
            )
            self._take_extremes(restored, state.withColumn("used", self._parts()))
        return state

    def _start(self) -> DataFrame:
        """The state before the first round: every group and population of each split, under every tracked loss."""
        data, losses = self._data, self._settings.losses
        population = {
            "group_type": F.lit(POPULATION_TYPE),
            "group_value": F.lit(POPULATION_VALUE),
        }
        denominators = [
            F.struct(
                F.lit(loss.name).alias("metric"),
                F.sum(_loss_indicator(loss) * F.col("mass")).alias("denominator"),
            )
            for loss in losses
        ]
        entries = checkpoint_table(
            data.cells.unionByName(
                data.cells.filter(data.counts_rows_once()).withColumns(population)
            )
            .groupBy("split_name", *GROUP_KEYS)
            .agg(
                *[F.sum(name).alias(name) for name in ("row_count", "mass")],
                F.array(*denominators).alias("losses"),
            )
            .select("*", F.inline("losses"))
            .drop("losses")
        )
        share = F.col("mass") / recode(F.col("split_name"), data.split_masses)
        weights = {
            "weight": F.when(self._weighted, share),
            "multiplier": F.when(self._weighted, 0.0),
        }
        errors = dict.fromkeys(["round_error", "mixture_error"], F.lit(0.0))
        return entries.withColumns({"row_share": share, **errors, **weights})

    def _parts(self, shift: Column | float = 0.0) -> Column:
        """What a group adds to the weight of a row of class 0 and of class 1. A row weighs the mean of its groups'."""
        settings, data = self._settings, self._data
        if settings.weighs_one_class:
            extra = F.coalesce(F.try_divide("multiplier", "denominator"), F.lit(0.0))
            counted = settings.losses[0]
            parts = [
                1 / data.training_mass + extra * int(label == counted.label_class)
                for label in (0, 1)
            ]
        else:
            parts = [F.col("weight") / (F.col("row_share") * data.training_mass)] * 2
        return F.array(*[(part + shift) / len(data.group_types) for part in parts])

    def _weighted_mass(self, game: TableGame) -> float:
        """The sum of all row weights. It is 1, unless multipliers or a shift come on top of the groups' shares."""
        on_top = self._settings.mode == RELAXED or self._settings.weighs_one_class
        multipliers = sum(totals.total for totals in game.totals.values()) / len(
            game.totals
        )
        return 1 + on_top * multipliers + game.shift * self._data.training_mass

    def _fit(
        self, games: Sequence[TableGame], state: DataFrame, last_round: int
    ) -> dict[int, list[Model]]:
        """Each run's next model; for a minimax regression, those of all coming rounds that nobody will look at."""
        data = self._data
        settings = self._settings
        first = games[0].standing.rounds_used + 1
        unrecorded = takewhile(
            lambda round_no: not settings.records(round_no, False),
            range(first, last_round + 1),
        )
        steps = [settings.step(number, data.label_bound) for number in unrecorded]
        groups = state.filter(self._weighted)
        is_plain_regression = (
            "factor" in data.cells.columns
            and settings.mode == MINIMAX
            and len(games) == 1
        )
        if steps and is_plain_regression and not settings.stop_threshold:
            models = fit_next_rounds(
                data.learner,
                data.training_cells,
                groups,
                data.group_types,
                data.width,
                steps,
            )
            return {games[0].run_id: models}
        parts = self._parts(_lookup_by_run({game.run_id: game.shift for game in games}))
        fits = data.fit(
            groups.select("run_id", GROUP_KEY, "row_count", parts.alias("parts")),
            {game.run_id: self._weighted_mass(game) for game in games},
            {game.run_id: game.fit for game in games},
        )
        for game in games:
            game.fit = fits[game.run_id]
        return {game.run_id: [game.fit.model] for game in games}

    def _steps(self, games: Sequence[TableGame], round_no: int) -> list[float]:
        numbers = range(games[0].standing.rounds_used + 1, round_no + 1)
        return [
            self._settings.step(number, self._data.label_bound) for number in numbers
        ]

    def _with_costs(
        self, state: DataFrame, models: Mapping[int, Sequence[Model]], name: str
    ) -> DataFrame:
        """Add the models' mean summed cost in each entry's group, under the entry's loss."""
        losses = self._settings.losses
        keys = ["run_id", GROUP_KEY]
        sums = F.array(
            *[
                F.sum(_loss_indicator(loss) * F.col(cost_column(loss.cost)))
                for loss in losses
            ]
        )
        of_metric = recode(
            F.col("metric"),
            {loss.name: F.col(name)[index] for index, loss in enumerate(losses)},
        )
        costs = (
            self._data.costs(models, sorted({loss.cost for loss in losses}))
            .groupBy(*keys)
            .agg(sums.alias(name))
        )
        return (
            state.drop(name).join(costs.hint("merge"), keys).withColumn(name, of_metric)
        )

    def _moved(
        self,
        games: Sequence[TableGame],
        state: DataFrame,
        models: Mapping[int, Sequence[Model]],
        round_no: int,
    ) -> DataFrame:
        """The state after the models' rounds, without its weights, and with the parts that the last round ``used``.

        ``total`` is the models' mean summed loss, and ``stepped_total`` the mean weighted by their steps.
        """
        steps = self._steps(games, round_no)
        losses = self._settings.losses
        if len(steps) == 1:
            penalty = _lookup_by_run(
                {game.run_id: game.fit.penalty if game.fit else 0.0 for game in games}
            )
            totals = {
                loss.name: reported_cost(
                    loss.cost, F.col("cost"), F.col("denominator"), penalty
                )
                for loss in losses
            }
            state = self._with_costs(state, models, "cost")
            state = state.withColumns(
                dict.fromkeys(
                    ["total", "stepped_total"], recode(F.col("metric"), totals)
                )
            )
        else:
            for name, shares in (
                ("total", [1.0] * len(steps)),
                ("stepped_total", steps),
            ):
                state = self._with_costs(
                    state,
                    {
                        run: compress_mixture(many, shares)
                        for run, many in models.items()
                    },
                    name,
                )

        error = F.try_divide("total", "denominator")
        mixture = F.col("mixture_error")
        known_target = _lookup_by_run(
            {game.run_id: target_error(game.settings, 0.0) for game in games}
        )
        excess = F.coalesce(
            F.try_divide("stepped_total", "denominator") - known_target, F.lit(0.0)
        )
        changes = {
            "round_no": F.lit(round_no),
            "round_error": error,
            "mixture_error": mixture + (error - mixture) * len(steps) / round_no,
            "multiplier": self._updates().multipliers(
                F.col("multiplier"), sum(steps), excess
            ),
            "shifted": _lookup_by_run({game.run_id: game.shift > 0 for game in games}),
            "used": self._parts(),
        }
        return state.withColumns(changes).select(
            *_STATE_COLUMNS, GROUP_KEY, "round_no", "total", "shifted", "used"
        )

    def _updates(
        self, peak: Column | None = None, total: Column | None = None
    ) -> UpdateRules[Column]:
        return UpdateRules(
            self._settings.mode, F.exp, _clip_lower, lambda _: peak, lambda _: total
        )

    def _type_aggregates(self, games: Sequence[TableGame]) -> Column:
        """One struct per run and group type. ``raised`` is relative to the peak before the round."""

        def of_type(game: TableGame, kind: str) -> Column:
            is_own = (
                (F.col("run_id") == game.run_id)
                & (F.col("group_type") == kind)
                & F.col("multiplier").isNotNull()
            )
            multiplier = F.when(is_own, F.col("multiplier"))
            peak = game.totals.get(kind, _TypeTotals()).peak
            return F.struct(
                F.lit(game.run_id).alias("run_id"),
                F.lit(kind).alias("group_type"),
                F.max(F.when(is_own, F.col("mixture_error"))).alias("worst"),
                F.max(multiplier).alias("peak"),
                F.sum(multiplier).alias("total"),
                F.sum(F.col("row_share") * F.exp(multiplier - peak)).alias("raised"),
                F.count(F.when(is_own, F.col("round_error"))).alias("measured"),
            )

        return F.array(
            *[of_type(game, kind) for game in games for kind in self._data.group_types]
        ).alias("types")

    def _late_targets(
        self,
        games: Sequence[TableGame],
        round_no: int,
        populations: Mapping[tuple, Row],
    ) -> dict[int, float]:
        """For equal errors, the step times the mean loss, which nobody knew while the multipliers were written."""
        if self._settings.mode != EQUAL_ERROR:
            return {}
        step = sum(self._steps(games, round_no)) / self._data.training_mass
        return {
            game.run_id: step
            * populations[game.run_id, TRAIN, self._settings.loss].total
            for game in games
        }

    def _take_totals(
        self,
        games: Sequence[TableGame],
        state: DataFrame,
        types: Sequence[Row],
        lowered: Mapping[int, float],
    ) -> None:
        by_run = {game.run_id: game for game in games}
        overflowed = False
        for row in types:
            totals = by_run[row.run_id].totals
            late = lowered.get(row.run_id, 0.0)
            rise = row.peak - totals.get(row.group_type, _TypeTotals()).peak
            if self._settings.mode == MINIMAX:
                totals[row.group_type] = _TypeTotals(
                    0.0, row.peak, row.raised * math.exp(-rise)
                )
                overflowed |= rise > _MAX_EXPONENT
            else:
                totals[row.group_type] = _TypeTotals(
                    late, 0.0, row.total - late * row.measured
                )
        if overflowed:
            self._take_totals(
                games,
                state,
                state.agg(self._type_aggregates(games)).first().types,
                lowered,
            )

    def _completed(
        self, written: DataFrame, lowered: Column, peak: Column, total: Column
    ) -> DataFrame:
        """A written state with its final multipliers and its weights."""
        multiplier = F.col("multiplier") - F.when(
            F.col("denominator") > 0, lowered
        ).otherwise(0.0)
        weight = F.when(
            self._weighted,
            self._updates(peak, total).weights(F.col("row_share"), multiplier),
        )
        return written.withColumns({"multiplier": multiplier, "weight": weight})

    def _take_extremes(
        self, games: Sequence[TableGame], state: DataFrame
    ) -> dict[int, float]:
        """Set each run's shift, and return the most by which the weight of one of its rows has moved."""
        if not self._settings.needs_row_extremes:
            return {game.run_id: math.inf for game in games}
        label = F.col("label_class")
        parts = self._parts().alias("parts")
        rows = self._intersections.select(
            F.array(*self._data.keys_of_row()).alias("keys"), self._data.class_of_row()
        )
        rows = rows.withColumns({"now": F.lit(0.0), "before": F.lit(0.0)})
        for index, kind in enumerate(self._data.group_types):
            groups = state.filter(
                self._weighted & (F.col("group_type") == kind)
            ).select("run_id", GROUP_KEY, parts, "used")
            sums = {
                "now": F.col("now") + F.col("parts")[label],
                "before": F.col("before") + F.col("used")[label],
            }
            joined = rows.withColumn(GROUP_KEY, F.col("keys")[index]).join(
                groups, [GROUP_KEY, "run_id"] if index else GROUP_KEY
            )
            rows = joined.withColumns(sums).drop("parts", "used")
        move = F.col("now") - F.col("before")
        by_run = rows.groupBy("run_id").agg(
            F.array(F.min("now"), F.min(move), F.max(move))
        )

        extremes, moves = dict(by_run.collect()), {}
        for game in games:
            (lowest, *changes), before = extremes[game.run_id], game.shift
            game.shift = max(-lowest, 0.0) if self._settings.shifts_weights else 0.0
            moves[game.run_id] = max(
                abs(change + game.shift - before) for change in changes
            )
        return moves

    def _standing(
        self,
        run: int,
        round_no: int,
        populations: Mapping[tuple, Row],
        worst: float,
        move: float,
    ) -> RunStatus:
        settings = self._settings
        overall = populations[
            run, TRAIN, settings.population_loss_of(settings.losses[0]).name
        ].mixture_error
        return RunStatus(
            round_no,
            settings.has_settled(round_no, move, self._data.training_mass),
            overall,
            worst,
        )

    def _notes(self, game: TableGame, populations: Mapping[tuple, Row]) -> list[tuple]:
        """What completes the history of a run's last round, as rows of ``_NOTES``."""
        run, settings = game.run_id, self._settings
        return [
            (
                run,
                game.standing.rounds_used,
                split,
                loss.name,
                kind,
                overall,
                *game.totals.get(kind, _TypeTotals()),
            )
            for split in {split for _, split, _ in populations}
            for loss in settings.losses
            for overall in [
                populations[
                    run, split, settings.population_loss_of(loss).name
                ].mixture_error
            ]
            for kind in (*self._data.group_types, POPULATION_TYPE)
        ]

    def _history(self, written: DataFrame, notes: Sequence[tuple]) -> DataFrame:
        """The number of notes follows from the settings alone, whatever the data, so they can be broadcast."""
        listed = pa.Table.from_pylist(
            [dict(zip(_ROUND_METADATA_SCHEMA.names, note)) for note in notes],
            _ROUND_METADATA_SCHEMA,
        )
        noted = written.drop("total").join(
            F.broadcast(create_local_table(written.sparkSession, listed)),
            _ROUND_METADATA_SCHEMA.names[:5],
        )
        return self._completed(noted, *map(F.col, _TypeTotals._fields)).select(
            *HISTORY_SCHEMA.names
        )
