"""Run an experiment end to end from one configuration: prepare or load the data, train, and save the results."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from evenhand.operators.prepare import DatasetSpec
from evenhand.sources.dataset_store import DatasetStore
from evenhand.training.result import Result
from evenhand.training.settings import RunSettings
from evenhand.training.store import ResultStore
from evenhand.training.sweep import sweep
from evenhand.training.trainer import train


@dataclass(frozen=True)
class Experiment:
    """Configuration for a named run on a dataset, or for a sweep over caps if ``sweep_steps`` is set."""

    name: str
    dataset: DatasetSpec
    settings: RunSettings
    sweep_steps: int | None = None

    @classmethod
    def from_notes(cls, config: Mapping[str, Any]) -> Experiment:
        """Build an experiment from parsed JSON."""
        dataset = DatasetSpec.from_notes(config["dataset"])
        settings = RunSettings.from_notes(config["settings"])
        return cls(config["name"], dataset, settings, config.get("sweep_steps"))


def run_experiment(
    spark: SparkSession,
    experiment: Experiment,
    read_source: Callable[[], DataFrame],
    base_dir: str,
) -> Result:
    """Run an experiment and return its stored result.

    Prepared data is cached in ``<base_dir>/datasets``, and results are written to ``<base_dir>/results``.
    Settings are validated before any data is read.
    """
    experiment.settings.refuse_if_impossible()
    data = DatasetStore(spark, f"{base_dir}/datasets").load_or_prepare(
        experiment.dataset, read_source
    )
    if experiment.sweep_steps is None:
        result = train(data, experiment.settings)
    else:
        result = sweep(data, experiment.settings, experiment.sweep_steps)
    return ResultStore(spark, f"{base_dir}/results").save(experiment.name, result)
