"""List groups, compute their sizes and assign rows to them.

A group type is a column such as race or sex. Each row belongs to one group per type. Types are always
reported separately, never as intersections.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.functions.columns import column, columns
from evenhand.operators.cleaning import recode
from evenhand.plans.bounded import materialize_and_count
from evenhand.plans.joins import lookup_join
from evenhand.plans.running import running_sums

GROUP_KEYS = ("group_type", "group_value")
POPULATION_TYPE = "population"
POPULATION_VALUE = "all"


def is_population() -> Column:
    """Return whether a report row describes the whole population rather than a single group."""
    return (F.col("group_type") == POPULATION_TYPE) & (
        F.col("group_value") == POPULATION_VALUE
    )


def explode_groups(
    df: DataFrame, group_types: Sequence[str], population: bool = False
) -> DataFrame:
    """Explode each row into one row per group it belongs to. A null excludes the row from that group type only."""
    groups = [(name, column(name).cast("string")) for name in group_types]
    if population:
        groups.append((POPULATION_TYPE, F.lit(POPULATION_VALUE)))
    structs = [
        F.struct(F.lit(name).alias("group_type"), value.alias("group_value"))
        for name, value in groups
    ]
    exprs = (
        [F.inline(F.array(*structs))]
        if len(structs) > 1
        else [structs[0][name].alias(name) for name in GROUP_KEYS]
    )
    return df.select("*", *exprs).filter(F.col("group_value").isNotNull())


def join_group_value(
    df: DataFrame, group_type: str, groups_df: DataFrame, value: Column, how: str
) -> DataFrame:
    """Join ``value``, an aliased expression over ``groups_df``, on each row's group for ``group_type``."""
    type_groups_df = groups_df.filter(F.col("group_type") == group_type)
    lookup_df = type_groups_df.select(F.col("group_value").alias("_group"), value)
    keyed_df = df.withColumn("_group", column(group_type).cast("string"))
    return lookup_join(keyed_df, lookup_df, ["_group"], how).drop("_group")


def over_type(groups_df: DataFrame, agg_expr: Column) -> Column:
    """Return a column that maps each row's ``group_type`` to that type's aggregate over ``groups_df``.

    A window would move all groups of a type into one partition. Collecting one value per type avoids that,
    and the result is small because there is only one type per group column.
    """
    type_aggregates = (
        groups_df.groupBy("group_type").agg(agg_expr.cast("double")).collect()
    )
    return recode(F.col("group_type"), dict(type_aggregates))


def count_rows(df: DataFrame, group_types: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` of each group."""
    return (
        explode_groups(df, group_types)
        .groupBy(*GROUP_KEYS)
        .agg(F.count("*").alias("row_count"))
    )


def count_classes(
    df: DataFrame, group_types: Sequence[str], label: Column
) -> DataFrame:
    """Count each group's ``positives`` and ``negatives``, the denominators of its error rates."""
    return (
        explode_groups(df.filter(label.isin(0, 1)), group_types)
        .groupBy(*GROUP_KEYS)
        .agg(
            F.count_if(label == 1).alias("positives"),
            F.count_if(label == 0).alias("negatives"),
        )
    )


def list_groups(
    df: DataFrame, group_types: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return each group's ``group_id``, ``row_count`` and ``row_share`` within its type.

    IDs start at 0 and follow the order of first appearance when sorted by ``keys``, with ties broken by group name.
    """
    sort_key = (
        column(keys[0]) if len(keys) == 1 else F.struct(*columns(keys), "group_value")
    )
    groups_df, group_count = materialize_and_count(
        explode_groups(df, group_types)
        .groupBy(*GROUP_KEYS)
        .agg(
            F.count("*").alias("row_count"),
            F.struct(F.min(sort_key), "group_value").alias("appearance"),
        )
    )
    ranked_df = running_sums(
        groups_df,
        ["group_type"],
        "appearance",
        {"number": F.lit(1)},
        longest=group_count,
    )
    return ranked_df.select(
        *GROUP_KEYS,
        (F.col("number") - 1).cast("int").alias("group_id"),
        "row_count",
        (F.col("row_count") / over_type(groups_df, F.sum("row_count"))).alias(
            "row_share"
        ),
    )


def with_group_ids(
    df: DataFrame, group_types: Sequence[str], groups_df: DataFrame
) -> DataFrame:
    """Add a ``<type>_id`` column for each group type, using the output of :func:`list_groups`."""
    for name in group_types:
        df = join_group_value(
            df, name, groups_df, F.col("group_id").alias(f"{name}_id"), "left"
        )
    return df
