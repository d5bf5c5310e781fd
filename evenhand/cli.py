"""Run an experiment from a JSON config file: ``python -m evenhand experiment.json output-folder``."""

from __future__ import annotations

import argparse
import json
from collections.abc import Mapping, Sequence
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from evenhand.session import build_session
from evenhand.sources.csv_records import read_csv
from evenhand.sources.synthetic import SyntheticSpec, generate_table
from evenhand.sources.text_files import read_cleaned
from evenhand.training.experiment import Experiment, run_experiment


def read_source(spark: SparkSession, source: Mapping[str, Any]) -> DataFrame:
    """Load a DataFrame from a source config containing a ``format`` and its options.

    ``csv`` detects the delimiter, ``cleaned`` reads the output of a cleaning job, ``synthetic`` takes the fields
    of a :class:`SyntheticSpec`, and ``table`` takes a catalog ``name``. Any other format is passed to Spark's reader.
    """
    options = dict(source)
    match options.pop("format"):
        case "csv":
            return read_csv(spark, **options)
        case "cleaned":
            return read_cleaned(spark, **options)
        case "synthetic":
            return generate_table(spark, SyntheticSpec(**options))
        case "table":
            return spark.table(options["name"])
        case source_format:
            return spark.read.load(format=source_format, **options)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="evenhand", description="Train a group-fair mixture, or a sweep of them."
    )
    parser.add_argument(
        "experiment",
        type=Path,
        help="a JSON file with name, source, dataset and settings",
    )
    parser.add_argument("output", help="the folder for prepared data and results")
    args = parser.parse_args(argv)

    config = json.loads(args.experiment.read_text(encoding="utf-8"))
    experiment = Experiment.from_notes(config)
    spark = build_session()
    result = run_experiment(
        spark, experiment, partial(read_source, spark, config["source"]), args.output
    )
    runs_df = result.runs.select(
        "run_id",
        "run_mode",
        "gamma",
        "rounds_used",
        "population_error",
        "worst_group_error",
    )
    runs_df.orderBy("run_id").show(truncate=False)
