"""Helpers that transform a result's history into the output tables of the training jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.functions.losses import Loss
from evenhand.operators.groups import GROUP_KEYS
from evenhand.training.result import Result

ERROR_COLUMNS = ("round_error", "mixture_error")


def cast_group_column(name: str, data_type: str = "string") -> Column:
    """Cast and alias ``group_value`` to match its column in the source table."""
    return F.col("group_value").cast(data_type).alias(name)


def join_mixture_error(history: DataFrame, loss: Loss, output_col: str) -> DataFrame:
    """Join the mixture error for ``loss``, as ``output_col``, to the history rows with a non-null weight."""
    join_keys = ["run_id", "round_no", "split_name", *GROUP_KEYS]
    mixture_errors = history.filter(F.col("metric") == loss.name).select(
        *join_keys, F.col("mixture_error").alias(output_col)
    )
    return history.filter(F.col("weight").isNotNull()).join(mixture_errors, join_keys)


def minimax_summary(result: Result, group_data_type: str = "string") -> DataFrame:
    """Return each group's row count, baseline error, mixture error and final weight."""
    group_col = cast_group_column(result.spec.groups[0], group_data_type)
    return result.group_summary().select(
        group_col, "row_count", "first_error", "mixture_error", "weight"
    )
