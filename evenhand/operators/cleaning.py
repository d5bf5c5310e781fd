"""Column-level cleaning that turns raw files into labelled tables with a group column."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.functions.columns import column


def recode(value: Column, mapping: Mapping[Any, Any]) -> Column:
    """Map values by exact match. Values not in ``mapping`` become null."""
    return F.coalesce(
        *[F.when(value == old, new) for old, new in mapping.items()], F.lit(None)
    )


def assign_plurality_group(
    df: DataFrame, share_cols: Mapping[str, str], group_col: str
) -> DataFrame:
    """Replace the share columns with ``group_col``, the name of the group with the largest share.

    ``share_cols`` maps columns to group names. Ties go to the first column. Null and NaN shares are ignored.
    """
    shares = {
        name: F.nanvl(column(source), F.lit(None))
        for source, name in share_cols.items()
    }
    max_share = F.array_max(F.array(*shares.values()))
    plurality_group = F.coalesce(
        *[F.when(share == max_share, name) for name, share in shares.items()]
    )
    return df.withColumn(group_col, plurality_group).drop(*share_cols)


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames by column name, recording each row's source in a leading ``tag_col`` column."""
    tagged_dfs = [
        df.select(F.lit(source).alias(tag_col), "*") for source, df in dfs.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
