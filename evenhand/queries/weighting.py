"""Jobs that compute sample weights for any learner that supports them."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.operators import weights
from evenhand.operators.cleaning import recode
from evenhand.operators.groups import count_rows
from evenhand.sources.tables import read_table

RACE_MULTIPLIERS = {"Other": 0.2, "Hispanic": 0.1}
# Example weights like those from an equal-error run, keyed by sex code.
SIGNED_SEX_WEIGHTS = {1: 1.25, 2: -0.25}


def _create_multipliers_df(
    spark: SparkSession, group_type: str, multipliers: Mapping[str, float]
) -> DataFrame:
    rows = [
        {"group_type": group_type, "group_value": name, "multiplier": value}
        for name, value in multipliers.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def group_sample_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sample weights for bank calls that give every job group the same total weight."""
    calls = read_table(spark, folder, "bank_calls").select("call_id", "job").dropna()
    return weights.balance_groups(calls, ["job"])


def overlap_sample_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute one sample weight per bank call to balance the overlapping job, marital and education groups."""
    group_types = ["job", "marital", "education"]
    calls = (
        read_table(spark, folder, "bank_calls").select("call_id", *group_types).dropna()
    )
    return weights.balance_groups(calls, group_types).select("call_id", "weight")


def class_sample_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sample weights for screenings that penalize false positives or false negatives in two race groups."""
    cases = read_table(spark, folder, "screenings").select(
        "case_id", "race", "two_year_recid"
    )
    cases = cases.filter(F.col("race").isNotNull() & F.col("two_year_recid").isin(0, 1))
    return weights.class_weights(
        cases,
        ["race"],
        "two_year_recid",
        _create_multipliers_df(spark, "race", RACE_MULTIPLIERS),
    )


def shift_weights_nonnegative(spark: SparkSession, folder: str) -> DataFrame:
    """Compute signed weights for card accounts, plus a shifted copy for learners that require non-negative weights."""
    accounts = read_table(spark, folder, "card_accounts").select("account_id", "sex")
    accounts = accounts.filter(F.col("sex").isin(*SIGNED_SEX_WEIGHTS))
    group_weight = recode(F.col("group_value").cast("int"), SIGNED_SEX_WEIGHTS)
    groups = count_rows(accounts, ["sex"]).withColumn("weight", group_weight)
    weighted_accounts = weights.spread_group_weights(
        accounts, ["sex"], groups, output="raw_weight"
    )
    return weights.shift_nonnegative(weighted_accounts, "raw_weight")
