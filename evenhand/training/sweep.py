"""Measure the fairness-accuracy trade-off by training one run per cap in a grid of group error caps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.functions.losses import LOSSES
from evenhand.operators.cleaning import recode
from evenhand.operators.frontier import X, Y, mark_frontier
from evenhand.operators.groups import is_population
from evenhand.operators.history import (
    METRIC_KEYS,
    SERIES_KEYS,
    population_and_worst_errors,
)
from evenhand.operators.prepare import Prepared
from evenhand.training.result import Result, RunStatus
from evenhand.training.settings import RunSettings
from evenhand.training.trainer import AnyGame, build_trainer

BOUNDING_RUN_ID = 0


def _build_cap_grid(
    statuses: list[RunStatus], from_zero: bool, steps: int
) -> list[float]:
    """Return evenly spaced caps, from the smallest feasible cap to the point where the cap stops binding."""
    low = 0.0 if from_zero else statuses[-1].worst_group_error
    evaluated = [status for status in statuses if status.population_error is not None]
    _, high = min(
        (status.population_error, status.worst_group_error) for status in evaluated
    )
    return (
        [low + step * (high - low) / steps for step in range(steps + 1)]
        if high > low
        else [low]
    )


def _build_reports(
    history_df: DataFrame, capped_runs: Sequence[AnyGame]
) -> dict[str, DataFrame]:
    gamma = recode(
        F.col("run_id"), {run.run_id: run.settings.cap for run in capped_runs}
    )
    last_round = recode(
        F.col("run_id"), {run.run_id: run.standing.rounds_used for run in capped_runs}
    )
    # Population rows use the population loss configured for the metric, which may differ from the metric itself.
    error = F.when(is_population(), F.col("population_error")).otherwise(
        F.col("mixture_error")
    )
    errors_df = history_df.select(
        *SERIES_KEYS, "round_no", error.alias("mixture_error")
    ).dropna()
    trajectories_df = (
        population_and_worst_errors(errors_df)
        .filter(F.col(Y).isNotNull())
        .withColumn("gamma", gamma)
    )
    final_points_df = trajectories_df.filter(F.col("round_no") == last_round).select(
        *METRIC_KEYS, "gamma", X, Y
    )
    return {
        "trajectories": trajectories_df,
        "frontier": mark_frontier(final_points_df, ["split_name", "metric"]),
    }


def sweep(data: Prepared, settings: RunSettings, steps: int = 5) -> Result:
    """Find the useful range of caps with run 0, then train runs 1 to ``steps + 1`` across that range.

    Run 0 is a minimax run. For a one-sided loss a single round is enough, because that error can always
    be reduced to 0. With ``equal_error`` the only cap is the final worst-group error of run 0, and for
    a one-sided loss run 0 then trains in equal-error mode.

    The capped runs train together and share every pass over the data. The result has two reports:
    ``trajectories``, each run's population and worst-group error per round, and ``frontier``, the
    final point of each capped run with an ``on_frontier`` flag, for every split and metric.
    """
    if settings.cap is not None or steps < 1:
        raise ValueError(
            "A sweep chooses its own caps, and needs at least one step between them."
        )
    settings = settings.checked(expected_warnings=["trivial_rate"])
    is_one_sided = LOSSES[settings.loss].is_rate
    from_zero = is_one_sided and not settings.equal_error
    bounding_settings = replace(
        settings,
        rounds=1 if from_zero else settings.rounds,
        equal_error=is_one_sided and settings.equal_error,
    )
    with build_trainer(data, settings) as trainer:
        bounding_run = trainer.new_game(BOUNDING_RUN_ID, bounding_settings)
        bounding_output = trainer.advance([bounding_run], bounding_settings.rounds)
        grid = _build_cap_grid(
            [round_result.standing for round_result in bounding_output.rounds],
            from_zero,
            steps,
        )
        capped_runs = [
            trainer.new_game(run_id, replace(settings, cap=cap, equal_error=False))
            for run_id, cap in enumerate(
                grid[:1] if settings.equal_error else grid, start=BOUNDING_RUN_ID + 1
            )
        ]
        capped_output = trainer.advance(capped_runs, settings.rounds)
    result = trainer.result(
        [bounding_run, *capped_runs], [bounding_output, capped_output], sweep_id=0
    )
    return replace(result, reports=_build_reports(result.history, capped_runs))
