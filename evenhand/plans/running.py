"""Cumulative sums that distribute large window partitions across tasks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenhand.plans.bounded import small_row_limit
from evenhand.plans.workspace import checkpoint_table


def running_sums(
    df: DataFrame,
    series_cols: Sequence[str],
    order_col: str,
    sum_exprs: Mapping[str, Column],
    longest: int,
) -> DataFrame:
    """Add a per-series cumulative sum column for each entry in ``sum_exprs``, including the current row.

    ``order_col`` must be unique within a series, and ``longest`` is an upper bound on the rows per series.
    If it is within the small-row limit, a single window is used. Otherwise, the data is range-partitioned,
    summed within each partition, and offset by the totals of the preceding partitions.
    """

    def build_window_sums(*partition_cols: str) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return {name: F.sum(expr).over(window) for name, expr in sum_exprs.items()}

    if longest <= small_row_limit(df.sparkSession):
        return df.withColumns(build_window_sums(*series_cols))

    # Range boundaries are sampled, so checkpoint to ensure both branches see the same partitioning.
    partitioned_df = checkpoint_table(
        df.repartitionByRange(*series_cols, order_col).withColumns(
            {"_series": F.struct(*series_cols), "_range": F.spark_partition_id()}
        )
    )
    preceding_window = (
        Window.partitionBy("_series")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = [
        F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
        for name in sum_exprs
    ]
    offsets_df = (
        partitioned_df.groupBy("_series", "_range")
        .agg(*[F.sum(expr).alias(name) for name, expr in sum_exprs.items()])
        .select("_series", "_range", F.struct(*offset_cols).alias("_before"))
    )
    return (
        partitioned_df.withColumns(build_window_sums("_series", "_range"))
        .join(offsets_df, ["_series", "_range"])
        .withColumns({name: F.col("_before")[name] + F.col(name) for name in sum_exprs})
        .drop("_series", "_range", "_before")
    )
