"""Train a single run: group the data into cells, run the training rounds and assemble the result."""

from __future__ import annotations

import logging
import warnings
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.functions.columns import column
from evenhand.learners.blocks import DenseLayout
from evenhand.learners.design import (
    CellDesign,
    FactorDesign,
    Learner,
    RowDesign,
    cell_keys,
    aggregate_cells,
)
from evenhand.learners.journal import FitCheckpoint
from evenhand.learners.model import models_table
from evenhand.learners.passes import Layout
from evenhand.learners.single import label_class
from evenhand.learners.sparse_blocks import SparseLayout
from evenhand.operators.factors import reduce_to_factors
from evenhand.operators.groups import explode_groups
from evenhand.operators.history import CAP_MARGIN
from evenhand.operators.prepare import CODES, Prepared
from evenhand.operators.splits import TRAIN
from evenhand.plans.bounded import (
    collect_or_checkpoint,
    create_local_table,
    small_row_limit,
)
from evenhand.plans.workspace import SnapshotStore, checkpoint_table
from evenhand.training.cell_tables import CellFactors, CellTables
from evenhand.training.game import GameRunner, Game, GroupIndex
from evenhand.training.overlaps import GroupIntersections, find_group_intersections
from evenhand.training.result import Result, Round, RoundBatch, build_runs_table
from evenhand.training.routed_rows import RoutedRows
from evenhand.training.settings import RunSettings
from evenhand.training.table_game import TableGame, TableGameRunner

# Regression cells are kept in memory if their factors fit within this limit.
MAX_FACTOR_BYTES = 256 << 20
# For cached rows, cells are kept in memory if the per-cell sums returned by each task of a pass fit within this limit.
MAX_SUM_BYTES = 8 << 20
# Longer histories are spilled to the shared folder in chunks of this many rows.
MAX_HISTORY_ROWS = 250_000

AnyGame = Game | TableGame

logger = logging.getLogger(__name__)


class Trainer(ABC):
    """Trains any number of runs on data prepared for one learner. Use it as a context manager."""

    def __init__(self, data: Prepared) -> None:
        self.data = data
        self.spark = data.rows.sparkSession

    @abstractmethod
    def new_game(self, run_id: int, settings: RunSettings) -> AnyGame:
        """Create a run with no completed rounds."""

    @abstractmethod
    def advance(self, games: Sequence[AnyGame], last_round: int) -> RoundBatch:
        """Train the runs together up to ``last_round``."""

    @abstractmethod
    def note_progress_in(self, checkpoint: FitCheckpoint) -> None:
        """Set the checkpoint that the next single-run fit saves its progress to and resumes from."""

    def portable_arena(self) -> GameRunner | None:
        """Return the runner if it is entirely in memory and can be sent to a Spark task, otherwise None."""
        return None

    def __enter__(self) -> Trainer:
        return self

    def __exit__(self, *_: object) -> None:
        """Release any cached data."""

    def models(self, learner: Learner, rounds: Sequence[Round]) -> DataFrame:
        model_rows = [
            (round_result.run_id, round_result.standing.rounds_used, round_result.model)
            for round_result in rounds
        ]
        return models_table(self.spark, learner.name, model_rows)

    def result(
        self,
        games: Sequence[AnyGame],
        batches: Sequence[RoundBatch],
        sweep_id: int | None = None,
    ) -> Result:
        data = self.data
        runs = [(game.run_id, game.settings, game.standing) for game in games]
        return Result(
            data.spec,
            data.encoding,
            data.classes,
            create_local_table(
                self.spark, build_runs_table(data.spec.name, runs, sweep_id)
            ),
            self.models(
                games[0].settings.learner,
                [round_result for batch in batches for round_result in batch.rounds],
            ),
            reduce(DataFrame.unionByName, [batch.history for batch in batches]),
        )


class _FewCellsTrainer(Trainer):
    def __init__(
        self, data: Prepared, design: CellDesign, intersections_df: DataFrame | None
    ) -> None:
        super().__init__(data)
        num_group_types = len(data.spec.groups)
        intersections = (
            None
            if intersections_df is None or num_group_types == 1
            else GroupIntersections(design.numbered(intersections_df), num_group_types)
        )
        self._arena = GameRunner(design, GroupIndex(design, intersections))

    def note_progress_in(self, checkpoint: FitCheckpoint) -> None:
        self._arena.design.journal = checkpoint

    def portable_arena(self) -> GameRunner | None:
        is_self_contained = (
            isinstance(self._arena.design, FactorDesign)
            and self._arena.roster.overlaps is None
        )
        return self._arena if is_self_contained else None

    def new_game(self, run_id: int, settings: RunSettings) -> Game:
        return self._arena.new_game(run_id, settings)

    def advance(self, games: Sequence[Game], last_round: int) -> RoundBatch:
        rounds, snapshots = [], None
        for new_rounds, history in self._arena.play_in_parts(
            games, last_round, MAX_HISTORY_ROWS
        ):
            rounds += new_rounds
            if not snapshots and not any(
                game.standing.goes_on_to(last_round) for game in games
            ):
                return RoundBatch(rounds, create_local_table(self.spark, history))
            snapshots = snapshots or SnapshotStore(self.spark, "history")
            snapshots.write(len(rounds), create_local_table(self.spark, history))
        return RoundBatch(rounds, snapshots.read_all())

    def __exit__(self, *_: object) -> None:
        self._arena.design.close()


class _ManyCellsTrainer(Trainer):
    def __init__(
        self, data: Prepared, tables: CellTables, intersections_df: DataFrame | None
    ) -> None:
        super().__init__(data)
        self._tables = tables
        self._crossings = (
            None if intersections_df is None else checkpoint_table(intersections_df)
        )

    def note_progress_in(self, checkpoint: FitCheckpoint) -> None:
        self._tables.journal = checkpoint

    def new_game(self, run_id: int, settings: RunSettings) -> TableGame:
        return TableGame(run_id, settings)

    def advance(self, games: Sequence[TableGame], last_round: int) -> RoundBatch:
        return TableGameRunner(self._tables, games, self._crossings).play(last_round)

    def __exit__(self, *_: object) -> None:
        self._tables.close()


def build_cell_rows(
    data: Prepared, learner: Learner, coded: bool = True
) -> tuple[DataFrame, Layout]:
    """Return the rows with their cell keys (split, groups and, for classifiers, label class), and the feature layout.

    If ``coded`` is true, each categorical feature of a classifier is represented by a single code.
    """
    input_cols = data.rows.columns
    encoding = data.encoding
    keys = {
        "split_name": (
            F.col("split_name") if "split_name" in input_cols else F.lit(TRAIN)
        )
    }
    keys.update({name: column(name).cast("string") for name in data.spec.groups})
    if learner.is_classifier:
        keys["label_class"] = label_class()
    if data.is_sparse:
        layout = SparseLayout(encoding.width, encoding.most_entries)
        feature_cols = SparseLayout.vector
    elif coded and learner.is_classifier and CODES in input_cols:
        layout = DenseLayout(encoding.spans)
        feature_cols = [F.col(CODES).alias("features")]
    else:
        layout = DenseLayout((1,) * encoding.width)
        feature_cols = DenseLayout.vector
    mass = F.col("mass").cast("double") if "mass" in input_cols else F.lit(1.0)
    key_cols = [key.alias(name) for name, key in keys.items()]
    return (
        data.rows.select(*key_cols, *feature_cols, "label", mass.alias("mass")),
        layout,
    )


def _max_in_memory_cells(spark: SparkSession, learner: Learner, layout: Layout) -> int:
    """Return the cell count limit for keeping weights in memory. Sparse fits don't compute per-cell feature sums."""
    width = layout.width if isinstance(layout, DenseLayout) else 0
    max_cells = (
        MAX_SUM_BYTES // (8 * (width + 5))
        if learner.is_classifier
        else MAX_FACTOR_BYTES // (8 * (width + 2) ** 2)
    )
    return min(small_row_limit(spark), max_cells)


def split_and_scale(data: Prepared, settings: RunSettings) -> Prepared:
    """Split and rescale the data according to ``settings``, which must already be validated."""
    learner = settings.learner
    if learner.is_classifier and not data.is_binary:
        raise ValueError(
            f"A classifier needs a label with two classes, which {data.spec.name!r} lacks."
        )
    if data.is_binary and not learner.is_classifier:
        warnings.warn(
            f"The label of {data.spec.name!r} is binary; a classifier may suit it better.",
            stacklevel=3,
        )
    if settings.test_size:
        data = data.with_holdout(settings.test_size, settings.split_seed)
    if settings.rescale_features and learner.depends_on_scale:
        data = data.rescaled()
    return data


def build_trainer(
    data: Prepared, settings: RunSettings, factors: DataFrame | None = None
) -> Trainer:
    """Group the data into cells and build a trainer. Subsequent rounds and runs never reread the source.

    Regression on dense features reduces each cell to a factor; all other fits cache the rows. The cell count then
    determines whether weights are kept in memory or in tables, with the same results either way. Regression also
    accepts precomputed ``factors`` in place of the rows, in which case the rows are never read.
    """
    data, learner, group_types = (
        split_and_scale(data, settings),
        settings.learner,
        data.spec.groups,
    )
    rows_df, layout = build_cell_rows(data, learner)
    if learner.is_classifier or data.is_sparse:
        cells = aggregate_cells(rows_df, learner, group_types)
        design_cls = RowDesign
        tables_cls = RoutedRows
        extra_args = (rows_df, layout, {loss.cost for loss in settings.losses})
    else:
        mass = (
            F.col("mass") if factors is None and "mass" in data.rows.columns else None
        )
        rows_df = rows_df if factors is None else factors
        cells = reduce_to_factors(
            explode_groups(rows_df, group_types), cell_keys(learner), layout.width, mass
        )
        design_cls = FactorDesign
        tables_cls = CellFactors
        extra_args = (layout.width,)

    intersections_df = (
        find_group_intersections(rows_df, group_types)
        if settings.needs_row_extremes
        else None
    )
    max_cells = (
        0
        if settings.groups_in_tables
        else _max_in_memory_cells(rows_df.sparkSession, learner, layout)
    )
    cells = collect_or_checkpoint(cells, max_cells, 2 * MAX_FACTOR_BYTES)
    if isinstance(cells, pa.Table):
        logger.info(
            "Training on %r with %d features in %d cells.",
            data.spec.name,
            layout.width,
            len(cells),
        )
        return _FewCellsTrainer(
            data, design_cls(learner, cells, group_types, *extra_args), intersections_df
        )
    logger.info(
        "%r has over %d cells, so its weights are kept in tables.",
        data.spec.name,
        max_cells,
    )
    return _ManyCellsTrainer(
        data, tables_cls(learner, cells, group_types, *extra_args), intersections_df
    )


def warn_if_infeasible(game: AnyGame) -> None:
    cap = game.settings.cap
    worst_error = game.standing.worst_group_error
    if cap is not None and worst_error > cap + CAP_MARGIN:
        warnings.warn(
            f"The cap of {cap} isn't met: the worst group's error is {worst_error}.",
            stacklevel=3,
        )


def train(
    data: Prepared, settings: RunSettings, factors: DataFrame | None = None
) -> Result:
    """Train a single mixture with run ID 0. For ``factors``, see :func:`build_trainer`."""
    settings = settings.checked()
    with build_trainer(data, settings, factors) as trainer:
        game = trainer.new_game(0, settings)
        batch = trainer.advance([game], settings.rounds)
    warn_if_infeasible(game)
    return trainer.result([game], [batch])
