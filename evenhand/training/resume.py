"""Resumable training for long runs, with a checkpoint after every round."""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict, replace

from evenhand.learners.journal import FitCheckpoint
from evenhand.operators.prepare import Prepared
from evenhand.plans.bounded import create_local_table
from evenhand.sources.versions import VersionedOutput, Version, read_across_versions
from evenhand.training.result import Result, RunStatus, build_runs_table
from evenhand.training.settings import RunSettings
from evenhand.training.trainer import build_trainer, warn_if_infeasible


def _load_checkpoints(output: VersionedOutput, fingerprint: str) -> list[Version]:
    checkpoints = output.versions()
    if checkpoints and checkpoints[-1].notes["identity"] != fingerprint:
        raise ValueError(
            f"The rounds at {output.path} belong to other data or settings."
        )
    if [version.number for version in checkpoints] != list(
        range(1, len(checkpoints) + 1)
    ):
        raise FileNotFoundError(
            f"Some of the finished rounds are missing from {output.path}."
        )
    return checkpoints


def train_resumably(
    data: Prepared, settings: RunSettings, path: str, stop_after: int | None = None
) -> Result:
    """Resume training from the checkpoints at ``path``, up to ``stop_after`` if given, and return all completed rounds.

    A round's model, errors and weights are published together as one numbered version, so each round is either
    committed once or rerun. Networks also checkpoint their layers and momentum within a round and resume from there.
    ``data`` should come from a :class:`DatasetStore`, so that it is unchanged across restarts.
    """
    spark = data.rows.sparkSession
    settings = replace(settings.checked(), full_history=True)
    last_round = min(settings.rounds, stop_after or settings.rounds)
    output = VersionedOutput(spark, path)
    fingerprint = json.dumps(
        [asdict(data.spec), data.encoding.to_notes(), settings.to_notes()],
        sort_keys=True,
    )
    checkpoints = _load_checkpoints(output, fingerprint)
    progress_path = (
        f"{path}/progress-{hashlib.sha256(fingerprint.encode()).hexdigest()[:16]}"
    )

    with build_trainer(data, settings) as trainer:
        game = trainer.new_game(0, settings)
        if checkpoints:
            game.restore(
                RunStatus(**checkpoints[-1].notes["standing"]),
                checkpoints[-1].table("history"),
            )
        while game.standing.goes_on_to(last_round):
            trainer.note_progress_in(
                FitCheckpoint(
                    spark, progress_path, fit_no=game.standing.rounds_used + 1
                )
            )
            batch = trainer.advance([game], game.standing.rounds_used + 1)
            with output.publish(game.standing.rounds_used) as staged_version:
                staged_version.write(
                    {
                        "models": trainer.models(settings.learner, batch.rounds),
                        "history": batch.history,
                    }
                )
                staged_version.notes.update(
                    identity=fingerprint, standing=asdict(game.standing)
                )
            checkpoints.append(staged_version)

    if last_round == settings.rounds:
        warn_if_infeasible(game)
    return Result(
        data.spec,
        trainer.data.encoding,
        data.classes,
        create_local_table(
            spark,
            build_runs_table(data.spec.name, [(game.run_id, settings, game.standing)]),
        ),
        read_across_versions(checkpoints, "models"),
        read_across_versions(checkpoints, "history"),
    )
