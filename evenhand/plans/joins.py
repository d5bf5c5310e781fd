"""Joins of a large table with a side that is usually small but may grow with the data."""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from evenhand.functions.columns import columns
from evenhand.plans import bounded
from evenhand.plans.bounded import (
    collect_or_checkpoint,
    estimate_row_bytes,
    small_row_limit,
)
from evenhand.plans.workspace import checkpoint_table

MAX_HOT_KEYS = 10_000
MAX_LITERAL_BYTES = 1 << 20


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, handling skewed join keys.

    A small lookup table is broadcast to avoid shuffling ``df``. For a larger one, only the entries for the
    most frequent keys are broadcast, up to the row and byte limits, and the remaining rows use a sort-merge
    join. ``how`` is ``inner``, ``left`` or ``left_semi``.
    """
    spark, keys = df.sparkSession, list(keys)
    materialized = collect_or_checkpoint(lookup_df)
    if isinstance(materialized, pa.Table):
        return df.join(
            F.broadcast(spark.createDataFrame(materialized, lookup_df.schema)),
            keys,
            how,
        )

    frequency_order = [F.desc("_frequency"), *columns(keys)]
    top_keys_df = (
        df.groupBy(*columns(keys))
        .agg(F.count("*").alias("_frequency"))
        .join(
            materialized.select(
                *columns(keys), estimate_row_bytes(materialized.schema).alias("_bytes")
            ),
            keys,
        )
        .orderBy(*frequency_order)
        .limit(min(MAX_HOT_KEYS, small_row_limit(spark)))
        .withColumn("_bytes", F.sum("_bytes").over(Window.orderBy(*frequency_order)))
        .filter(F.col("_bytes") <= bounded.MAX_SMALL_BYTES)
    )
    hot_keys_df = F.broadcast(checkpoint_table(top_keys_df.select(*columns(keys))))
    hot_lookup_df = F.broadcast(materialized.join(hot_keys_df, keys, "left_semi"))
    hot_df = df.join(hot_keys_df, keys, "left_semi").join(hot_lookup_df, keys, how)
    cold_df = df.join(hot_keys_df, keys, "left_anti").join(
        materialized.hint("merge"), keys, how
    )
    return hot_df.unionByName(cold_df)


def cross_join_items(df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Cross join ``df`` with ``items_df``, choosing a strategy based on the size of ``items_df``.

    A small ``items_df`` is inlined as a literal or broadcast to avoid shuffling ``df``. Otherwise, ``df`` is
    salted, the items are replicated for each salt value, and the two are sort-merge joined on the salt.
    The salt hash includes the partition ID so that duplicate rows are also spread across buckets.
    """
    spark = df.sparkSession
    materialized = collect_or_checkpoint(items_df)
    if isinstance(materialized, DataFrame):
        num_buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
        salt = F.pmod(
            F.xxhash64(F.spark_partition_id(), *columns(df.columns)), F.lit(num_buckets)
        ).cast("int")
        replicated_df = materialized.withColumn(
            "_lane", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
        )
        return (
            df.withColumn("_lane", salt)
            .join(replicated_df.hint("merge"), "_lane")
            .drop("_lane")
        )
    return cross_join_collected_items(df, materialized, items_df.schema)


def cross_join_collected_items(
    df: DataFrame, items: pa.Table, schema: StructType
) -> DataFrame:
    """Like :func:`cross_join_items`, for items that have already been size-checked and collected."""
    if items.nbytes <= MAX_LITERAL_BYTES:
        return df.select(
            "*",
            F.inline(
                F.from_json(F.lit(json.dumps(items.to_pylist())), ArrayType(schema))
            ),
        )
    indexed_items = items.append_column(
        "_item", pa.array(np.arange(len(items), dtype=np.int32))
    )
    items_df = df.sparkSession.createDataFrame(
        indexed_items, StructType(list(schema)).add("_item", "integer")
    )
    item_index = F.explode(F.sequence(F.lit(0), F.lit(len(items) - 1)))
    return (
        df.withColumn("_item", item_index)
        .join(F.broadcast(items_df), "_item")
        .drop("_item")
    )
