"""Stratified sampling by group to approximate an expensive training run."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from evenhand.operators.prepare import Prepared
from evenhand.operators.splits import sample_strata
from evenhand.plans.workspace import checkpoint_table


def sample_groups(data: Prepared, size: int, seed: int) -> Prepared:
    """Sample up to ``size`` rows per combination of groups, weighted by the inverse sampling fraction.

    The weights preserve each group's share of the full table, so training on the sample targets the same
    mixture, and estimates for small groups are as precise as those for large ones.
    """
    sample_df = sample_strata(data.rows, data.identity, data.spec.groups, size, seed)
    weighted_df = sample_df.withColumn(
        "mass", F.col("stratum_rows") / F.col("sample_rows")
    )
    return replace(
        data, rows=checkpoint_table(weighted_df.drop("stratum_rows", "sample_rows"))
    )
