"""Reduce each group of rows to a small QR factor that gives the same least-squares results.

Each row is treated as (1, features, label). The R factor of a group's QR decomposition has the same
Gram matrix as the group itself, but no more rows than columns. Stacking factors and decomposing
again gives the factor of the union, so each partition is reduced locally and only factors are shuffled.
Any weighted regression, and any linear model's squared error, can then be computed from the factors alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from evenhand.functions.columns import columns, with_positional_names
from evenhand.functions.scores import dot
from evenhand.operators.encoding import check_width

_BUFFER_BYTES = 8 << 20
# Cores per salt bucket ("lane"). Large clusters pre-merge by bucket so no task receives all of a key's factors.
_CORES_PER_LANE = 64
_FACTOR = (
    StructType()
    .add("row_count", "long")
    .add("mass", "double")
    .add("label_bound", "double")
    .add("factor", ArrayType(DoubleType()))
)


def _as_factors(batch: pa.RecordBatch) -> pa.Table:
    """Convert a batch of rows or factors to factors, applying ``weight`` if present. Each row becomes one factor."""
    arrays = dict(zip(batch.schema.names, batch.columns))
    weight = arrays.pop("weight").to_numpy() if "weight" in arrays else None
    if "factor" in arrays:
        values = arrays["factor"].flatten().to_numpy()
        offsets = arrays["factor"].offsets.to_numpy()
    else:
        ones = np.ones(len(batch))
        label = arrays.pop("label").to_numpy()
        matrix = np.column_stack(
            [
                ones,
                arrays.pop("features").flatten().to_numpy().reshape(len(batch), -1),
                label,
            ]
        )
        values = matrix.ravel()
        offsets = np.arange(0, matrix.size + 1, matrix.shape[1], np.int32)
        arrays.update(
            row_count=ones.astype(np.int64), mass=ones, label_bound=np.abs(label)
        )
    if weight is not None:
        if not (weight >= 0).all():
            raise ValueError("This learner needs row weights that aren't negative.")
        values = values * np.repeat(np.sqrt(weight), np.diff(offsets))
        arrays["mass"] = weight * arrays["mass"]
    return pa.table(
        {**arrays, "factor": pa.ListArray.from_arrays(offsets - offsets[0], values)}
    )


def _merge_factors(table: pa.Table, keys: list[str], columns_per_row: int) -> pa.Table:
    """Merge the factors in an in-memory table into one factor per key."""
    aggs = [("row_count", "sum"), ("mass", "sum"), ("label_bound", "max")]
    indexed = table.drop_columns("factor").append_column(
        "row", pa.array(np.arange(len(table)))
    )
    groups = indexed.group_by(keys, use_threads=False).aggregate(
        [*aggs, ("row", "list")]
    )
    row_indices = groups["row_list"].combine_chunks()
    ordered_factors = table["factor"].combine_chunks().take(row_indices.flatten())
    stacked = ordered_factors.flatten().to_numpy().reshape(-1, columns_per_row)
    group_offsets = (
        ordered_factors.offsets.to_numpy()[row_indices.offsets.to_numpy()]
        // columns_per_row
    )
    blocks = (stacked[start:end] for start, end in pairwise(group_offsets))
    factors = [
        (np.linalg.qr(block, "r") if len(block) > columns_per_row else block).ravel()
        for block in blocks
    ]
    agg_arrays = [
        groups[name] for name in [*keys, *(f"{name}_{func}" for name, func in aggs)]
    ]
    return pa.table(
        [*agg_arrays, pa.array(factors, ordered_factors.type)], schema=table.schema
    )


def _reduce_partition(
    keys: list[str], columns_per_row: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, unmerged_bytes = [], 0
    for batch in batches:
        buffer.append(_as_factors(batch))
        unmerged_bytes += batch.nbytes
        if unmerged_bytes > max(_BUFFER_BYTES, buffer[0].nbytes):
            buffer = [_merge_factors(pa.concat_tables(buffer), keys, columns_per_row)]
            unmerged_bytes = 0
    if buffer:
        yield from _merge_factors(
            pa.concat_tables(buffer), keys, columns_per_row
        ).to_batches()


def reduce_to_factors(
    df: DataFrame, keys: Sequence[str], width: int, weight: Column | None = None
) -> DataFrame:
    """Reduce rows with ``width`` ``features`` and a ``label``, or existing factors, to one ``factor`` per key.

    The result includes the ``row_count``, total weight (``mass``) and maximum absolute label (``label_bound``)
    of each factor's source rows. If given, ``weight`` is applied to each input row as a frequency weight.
    """
    check_width(width)
    input_cols = _FACTOR.names if "factor" in df.columns else ["features", "label"]
    weight_cols = [] if weight is None else [weight.cast("double").alias("weight")]
    input_df = with_positional_names(
        df.select(*columns(keys), *input_cols, *weight_cols), len(keys)
    )
    key_aliases = input_df.columns[: len(keys)]
    reducer = partial(_reduce_partition, key_aliases, width + 2)
    schema = StructType(input_df.schema.fields[: len(keys)] + _FACTOR.fields)

    factors_df = input_df.mapInArrow(reducer, schema)
    num_buckets = df.sparkSession.sparkContext.defaultParallelism // _CORES_PER_LANE
    if num_buckets > 1:
        salted_df = factors_df.withColumn(
            "lane", F.spark_partition_id() % num_buckets
        ).repartition(*key_aliases, "lane")
        factors_df = salted_df.drop("lane").mapInArrow(reducer, schema)
    return (
        factors_df.repartition(*key_aliases)
        .mapInArrow(reducer, schema)
        .toDF(*keys, *_FACTOR.names)
    )


def explode_factors(factors_df: DataFrame, width: int) -> DataFrame:
    """Explode each factor into (``unit``, ``features``, ``label``) rows, keeping its totals on the first row only."""
    start = F.col("_start")
    df = factors_df.withColumn(
        "_start",
        F.explode(F.sequence(F.lit(0), F.size("factor") - 1, F.lit(width + 2))),
    )
    return df.withColumns(
        {
            "unit": F.get("factor", start),
            "features": F.slice("factor", start + 2, width),
            "label": F.get("factor", start + width + 1),
            "row_count": F.when(start == 0, F.col("row_count")).otherwise(0),
            "mass": F.when(start == 0, F.col("mass")).otherwise(0),
        }
    ).drop("_start", "factor")


def squared_residual(width: int) -> Column:
    """Return a factor row's squared residual under the model given by ``intercept`` and ``coefficients``."""
    fitted = F.col("intercept") * F.col("unit") + dot(
        F.col("coefficients"), F.col("features"), width
    )
    return F.pow(F.col("label") - fitted, 2)
