"""Output locations and stores for the built-in jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from evenhand.plans.workspace import get_shared_folder
from evenhand.sources.dataset_store import DatasetStore
from evenhand.training.result import Result
from evenhand.training.store import ResultStore

OUTPUT_SETTING = "spark.evenhand.output.dir"


def get_output_folder(spark: SparkSession, name: str) -> str:
    """Return the folder for an output that is overwritten on each run.

    The root defaults to a path under the shared folder unless ``OUTPUT_SETTING`` is set in the session config.
    """
    root = (
        spark.conf.get(OUTPUT_SETTING, None)
        or f"{get_shared_folder(spark)}/evenhand/output"
    )
    return f"{root}/{name}"


def get_state_folder(spark: SparkSession, name: str, source_folder: str) -> str:
    """Return the folder for state reused across runs: prepared data, completed rounds or streaming checkpoints.

    State is specific to one set of input tables, so the path is keyed by ``source_folder``.
    """
    return f"{get_output_folder(spark, name)}/source-{hashlib.sha256(source_folder.rstrip('/').encode()).hexdigest()[:16]}"


def get_dataset_store(spark: SparkSession, source_folder: str) -> DatasetStore:
    return DatasetStore(spark, get_state_folder(spark, "datasets", source_folder))


def store_result(name: str, result: Result) -> Result:
    """Save a result, overwriting any existing one with the same name, and return the saved copy."""
    spark = result.runs.sparkSession
    return ResultStore(spark, get_output_folder(spark, "results")).save(name, result)
