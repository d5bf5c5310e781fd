"""Column expressions and join helpers shared by the corpus operators."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.plans.bounded import small_row_limit

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20
MAX_HOT_KEYS = 20_000
MAX_SALT_BUCKETS = 4096
ROWS_PER_SALT_BUCKET = 256


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace without materialising them.

    Text padded with a space at both ends has one more whitespace run than words. The number of runs is the number of
    spaces that don't follow another space. Replacing each space with an opening and a closing marker lets both the
    total and the repeated spaces be counted from string lengths.
    """
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    for whitespace in "\t\n\x0b\x0c\r":
        padded = F.replace(padded, F.lit(whitespace), F.lit(" "))
    marked = F.replace(padded, F.lit(" "), F.lit("\t\n"))
    n_spaces = F.octet_length(marked) - F.octet_length(text) - 2
    n_repeated = F.shiftright(
        F.octet_length(marked) - F.octet_length(F.replace(marked, F.lit("\n\t"))), 1
    )
    return (n_spaces - n_repeated - 1).cast("long")


def digest(value: Column) -> Column:
    """Return a 16-byte hash to use in place of the value in shuffles."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal of bounded size, sent to the JVM as a single JSON string."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it for every array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def count_below(
    bounds: Column, length: int, value: Column, or_equal: bool = False
) -> Column:
    """Count how many of the ``length`` ascending ``bounds`` are less than ``value``, by binary search. Null gives 0."""

    def advance(acc: Column, step: Column) -> Column:
        bound = F.get(bounds, acc + step - 1)
        return acc + F.when(
            bound <= value if or_equal else bound < value, step
        ).otherwise(0)

    steps = nested_literal(
        [1 << bit for bit in reversed(range(length.bit_length()))], "array<int>"
    )
    return F.aggregate(steps, F.lit(0), advance)


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that doesn't collide with any column of ``df``."""
    existing_names, name = {name.lower() for name in df.columns}, f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns."""
    name = unused_column_name(df, "record")
    extended_df = df.withColumn(name, struct_col)
    fields = extended_df.schema[name].dataType.names
    return extended_df.withColumns(
        {field: F.col(name)[field] for field in fields}
    ).drop(name)


def left_join_as_struct(
    df: DataFrame, lookup_df: DataFrame, join_keys: Mapping[str, Column], name: str
) -> DataFrame:
    """Add the single row of ``lookup_df`` matching ``join_keys`` as the struct ``name``, or null if none matches."""
    struct_df = lookup_df.select(F.struct("*").alias(name))
    return df.join(
        struct_df,
        [value == F.col(name)[key] for key, value in join_keys.items()],
        "left",
    )


def salted_join(
    df: DataFrame, totals_df: DataFrame, key: str, count_col: str, salt: Column
) -> DataFrame:
    """Inner join ``df`` to the materialised ``totals_df``, which has one row per key and its count in ``count_col``.

    A hot key's rows are hashed into buckets by ``salt``, and its totals row is replicated to each bucket. At most
    ``MAX_HOT_KEYS`` keys are broadcast, so a key excluded by that limit has under ``1 / MAX_HOT_KEYS`` of all rows.
    """
    hot_keys = F.broadcast(
        totals_df.filter(F.col(count_col) > ROWS_PER_SALT_BUCKET)
        .select(key, count_col)
        .orderBy(F.desc(count_col), key)
        .limit(MAX_HOT_KEYS)
        .select(
            key,
            F.least(
                F.ceil(F.col(count_col) / ROWS_PER_SALT_BUCKET), F.lit(MAX_SALT_BUCKETS)
            ).alias("_lanes"),
        )
    )
    n_buckets = F.coalesce("_lanes", F.lit(1))
    salted_df = (
        df.join(hot_keys, key, "left")
        .withColumn("_lane", F.pmod(F.xxhash64(salt), n_buckets))
        .drop("_lanes")
    )
    replicated_df = totals_df.join(hot_keys, key, "left").withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return salted_df.join(
        replicated_df.drop("_lanes").hint("merge"), [key, "_lane"]
    ).drop("_lane")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small enough. Expects a materialised table of a few numeric columns."""
    return F.broadcast(df) if df.count() <= small_row_limit(df.sparkSession) else df


def deduplicate_by_key(df: DataFrame, key: Column) -> DataFrame:
    """Return one arbitrary row per key, as a ``key`` column and a ``row`` struct."""
    return (
        df.select(key.alias("key"), F.struct("*").alias("row"))
        .groupBy("key")
        .agg(F.first("row").alias("row"))
    )


def bounded_sample(df: DataFrame, row_hash: Column, size: int) -> DataFrame:
    """Return the ``size`` rows with the smallest 64-bit ``row_hash``. Most rows are filtered out during the scan."""
    fraction = 2 * size / max(df.count(), 1)
    candidates_df = (
        df.filter(row_hash < int((fraction - 0.5) * 2**64)) if fraction < 1 else df
    )
    return candidates_df.orderBy(row_hash).limit(size)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, total_size: int, size_per_task: int) -> int:
    """Return a task count that uses every core and limits each task to roughly ``size_per_task``."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / size_per_task)
    )


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, since text lengths vary widely. An existing session setting is kept."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
