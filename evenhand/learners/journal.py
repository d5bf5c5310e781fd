"""Checkpointing for epoch-based learners, so that an interrupted fit can resume."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import SparkSession

from evenhand.sources.versions import VersionedOutput


@dataclass(frozen=True)
class FitCheckpoint:
    """Checkpoints for fit ``fit_no``, saved under ``path`` at intervals of ``every`` epochs and on completion."""

    spark: SparkSession
    path: str
    every: int = 25
    fit_no: int = 1

    @property
    def _output(self) -> VersionedOutput:
        return VersionedOutput(self.spark, f"{self.path}/fit-{self.fit_no}")

    @property
    def preceding(self) -> FitCheckpoint:
        return replace(self, fit_no=self.fit_no - 1)

    def note(self, state: dict[str, Any]) -> None:
        """Save JSON-serialisable state as a checkpoint. Numbers round-trip exactly."""
        with self._output.publish() as draft:
            draft.notes.update(state)

    def last(self) -> dict[str, Any] | None:
        latest_version = self._output.newest()
        return latest_version and latest_version.notes
