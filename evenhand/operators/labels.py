"""Profile labels and encode binary labels as 0 and 1."""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.functions.columns import column, is_finite
from evenhand.plans.bounded import collect_if_small


def detect_binary_classes(df: DataFrame, label: str) -> tuple[Any, Any] | None:
    """Return the label's distinct non-null values in ascending order if there are exactly two, otherwise None."""
    classes = collect_if_small(
        df.select(column(label).alias("value")).dropna().distinct(), 2
    )
    if classes is None or classes.num_rows != 2:
        return None
    negative_class, positive_class = sorted(classes["value"].to_pylist())
    return negative_class, positive_class


def binarize(df: DataFrame, label: str, output: str = "label") -> DataFrame:
    """Encode a binary string, numeric or boolean label into ``output``: 1 for the greater value, 0 for the other.

    If the label doesn't have exactly two distinct values, emit a warning and set ``output`` to null.
    """
    classes = detect_binary_classes(df, label)
    if classes is None:
        warnings.warn(
            f"The label {label!r} doesn't have exactly two values.", stacklevel=2
        )
        return df.withColumn(output, F.lit(None).cast("int"))
    return df.withColumn(
        output,
        F.when(column(label) == classes[0], 0).when(column(label) == classes[1], 1),
    )


def profile_labels(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the count and range of the finite labels, and whether they are binary.

    Training multiplies its step size by ``step_scale`` so that updates don't depend on the label's scale.
    """
    numeric_label = column(label).cast("double")
    value_counts_df = df.groupBy(
        *by, F.when(is_finite(numeric_label), numeric_label).alias("value")
    ).count()
    max_abs = F.max(F.abs("value"))
    return value_counts_df.groupBy(*by).agg(
        F.coalesce(
            F.sum(F.when(F.col("value").isNotNull(), F.col("count"))), F.lit(0)
        ).alias("label_count"),
        (F.count("value") == 2).alias("is_binary"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        F.try_divide(F.lit(1.0), max_abs * max_abs).alias("step_scale"),
    )
