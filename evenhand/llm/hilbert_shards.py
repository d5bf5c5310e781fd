"""Sharding along a Hilbert curve, so that a filter on any of several metadata columns can skip most shards."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from evenhand.functions.columns import column
from evenhand.llm.frames import (
    limit_arrow_batch_bytes,
    nested_literal,
    count_below,
    shuffle_partitions,
    text_or_empty,
)
from evenhand.llm.ledger import RangePrefixSums
from evenhand.llm.scratch import ScratchDirectory
from evenhand.plans.concurrent import run_concurrently
from evenhand.plans.running import running_sums

ROW_OVERHEAD_BYTES = 8
MAX_CURVE_BITS = 36
MAX_AXIS_BITS = 16
_KEY_BITS = 52


def stored_size() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus its id."""
    return F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    size: Column | None = None,
    bits: int = 8,
    ticket: Column | None = None,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, the contiguous zero-based row number within the shard.

    Each dimension is quantised into ``2 ** bits`` cells with roughly equal row counts. Rows are sorted by the Hilbert
    index of their cells, then split into ranges of equal total ``size``, to within one row. ``size`` defaults to
    :func:`stored_size`; a constant gives equal row counts. A size that is null or below 1 is treated as 1.

    Nulls sort first in each dimension, and strings are compared in full. Ties on the curve are broken by the random
    value ``ticket`` (by default a hash of ``doc_id``, falling back to the size), which spreads a skewed cell across
    tasks and shards. Every row gets a slot, including duplicates and rows without an id. With fewer rows than shards,
    or a row larger than a shard, some shards stay empty. Empty input returns no rows.
    """
    if (
        n_shards < 1
        or not 0 < bits <= MAX_AXIS_BITS
        or not 0 < bits * len(dimensions) <= MAX_CURVE_BITS
    ):
        raise ValueError(
            f"Give a shard and a dimension, with up to {MAX_AXIS_BITS} bits each, {MAX_CURVE_BITS} in all."
        )
    spark = docs.sparkSession
    limit_arrow_batch_bytes(spark)

    @F.arrow_udf("long")
    def curve_index(*cells: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(np.array([axis.to_numpy() for axis in cells], np.int64), bits)
        )

    cells = run_concurrently(
        spark, [partial(_quantise_dimension, docs, name, bits) for name in dimensions]
    )
    tiebreak_range = 1 << (_KEY_BITS - bits * len(dimensions))
    size = F.greatest(stored_size() if size is None else size.cast("long"), F.lit(1))
    keyed_df = docs.select(
        F.struct("*").alias("row"),
        curve_index(*cells).alias("curve_index"),
        size.alias("size"),
        F.pmod(
            F.xxhash64(F.coalesce("doc_id", size)) if ticket is None else ticket,
            F.lit(tiebreak_range),
        ).alias("key"),
    ).withColumn("key", F.col("curve_index") * tiebreak_range + F.col("key"))

    with ScratchDirectory(spark, "shards") as scratch:
        sizes_df = scratch.store(keyed_df.select("key", "size"))
        prefix_sums = RangePrefixSums.of(sizes_df)
        relative_midpoint = (F.col("offset") + F.col("size") / 2) / max(
            prefix_sums.size_before[-1], 1
        )
        shard = F.least(
            F.floor(relative_midpoint * n_shards), F.lit(n_shards - 1)
        ).cast("int")
        first_ranks = dict(
            prefix_sums.number(sizes_df).groupBy(shard).agg(F.min("rank")).collect()
        )
    slot = (
        F.col("rank")
        - nested_literal(
            [first_ranks.get(index, 0) for index in range(n_shards)], "array<long>"
        )[shard]
    )
    new_cols = {"curve_index": F.col("curve_index"), "shard": shard, "slot": slot}
    input_cols = {
        name: F.col("row")[name]
        for name in docs.columns
        if name.lower() not in new_cols
    }
    return prefix_sums.number(keyed_df, "row.doc_id").select(
        *[value.alias(name) for name, value in (input_cols | new_cols).items()]
    )


def write_shards(
    sharded_df: DataFrame, dimensions: Sequence[str], path: str
) -> DataFrame:
    """Write one Parquet file per shard to a new directory, in slot order, and return the manifest for pruning.

    The manifest lists each ``shard``, its ``n_rows``, and the ``min`` and ``max`` of every dimension.
    """
    partitioned_df = sharded_df.repartitionById(
        shuffle_partitions(sharded_df.sparkSession), "shard"
    )
    partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
    min_max_stats = [
        F.struct(
            F.min(column(name)).alias("min"), F.max(column(name)).alias("max")
        ).alias(name)
        for name in dimensions
    ]
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
    return written_df.groupBy("shard").agg(F.count("*").alias("n_rows"), *min_max_stats)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each column of ``cells``, using the transform of Skilling (2004)."""
    axes = cells.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_upper = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_upper)
            axes[0] ^= swap_mask | low_mask * is_upper
            axis ^= swap_mask
    # Interleaving the bits of the axes now gives the Gray code of the index.
    index = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _quantise_dimension(docs: DataFrame, name: str, bits: int) -> Column:
    """Return each row's cell in a dimension: the midpoint percentile rank of its value, scaled to ``2 ** bits``."""
    data_type = docs.select(column(name)).schema[0].dataType
    value = column(name)
    counts = (
        docs.groupBy(value.alias("value"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("dimension", F.lit(name))
    )
    n_values, n_rows = counts.agg(F.count("*"), F.sum("n_rows")).first()
    cell = F.floor(
        (F.col("through") - F.col("n_rows") / 2) / (n_rows or 1) * (1 << bits)
    )
    lower_bound = (
        _shortest_separator(F.col("before"), F.col("lowest"))
        if isinstance(data_type, StringType)
        else F.col("lowest")
    )
    boundaries = F.sort_array(F.collect_list(F.struct("cell", "start")))
    cells, bounds_json = (
        running_sums(
            counts, ["dimension"], "value", {"through": F.col("n_rows")}, n_values
        )
        .filter(F.col("value").isNotNull())
        .groupBy("dimension", cell.alias("cell"))
        .agg(F.min("value").alias("lowest"), F.max("value").alias("highest"))
        .withColumn(
            "before",
            F.lag("highest").over(Window.partitionBy("dimension").orderBy("cell")),
        )
        .withColumn("start", lower_bound)
        .agg(boundaries["cell"], F.to_json(boundaries["start"]))
        .first()
    )
    cell_index = count_below(
        F.from_json(F.lit(bounds_json), ArrayType(data_type)),
        len(cells),
        value,
        or_equal=True,
    )
    return nested_literal([0, *cells], "array<int>")[cell_index]


def _shortest_separator(lower: Column, upper: Column) -> Column:
    """Return the shortest prefix of ``upper`` that sorts after ``lower``, which is enough to separate the two."""

    def extend_prefix(acc: Column, step: Column) -> Column:
        return acc + F.when(
            F.left(lower, acc + step) == F.left(upper, acc + step), step
        ).otherwise(0)

    steps = nested_literal([1 << bit for bit in reversed(range(30))], "array<int>")
    return F.left(upper, F.aggregate(steps, F.lit(0), extend_prefix) + 1)
