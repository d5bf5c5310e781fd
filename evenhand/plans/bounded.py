"""Size-checked collection to the driver. DataFrames of unknown size must only be collected through these helpers."""

from __future__ import annotations

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from evenhand.functions.columns import quoted
from evenhand.plans.workspace import checkpoint_table

SMALL_ROWS_SETTING = "spark.evenhand.smallTable.maxRows"
DEFAULT_SMALL_ROWS = 100_000
MAX_SMALL_BYTES = 32 << 20
_VALUE_BYTES = "8L"


def small_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows that may be broadcast or sent to a single task."""
    return int(spark.conf.get(SMALL_ROWS_SETTING, str(DEFAULT_SMALL_ROWS)))


def _size_estimate_sql(value: str, kind: DataType) -> str:
    if isinstance(kind, StructType):
        return " + ".join(
            [
                _VALUE_BYTES,
                *(
                    _size_estimate_sql(f"{value}.{quoted(f.name)}", f.dataType)
                    for f in kind
                ),
            ]
        )
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _size_estimate_sql(f"map_entries({value})", ArrayType(entry_type))
    if isinstance(kind, ArrayType):
        element_size = _size_estimate_sql("entry", kind.elementType)
        total_size = (
            f"aggregate({value}, 0L, (so_far, entry) -> so_far + {element_size})"
        )
        payload_size = (
            f"array_size({value}) * {element_size}"
            if element_size == _VALUE_BYTES
            else total_size
        )
    elif isinstance(kind, (StringType, BinaryType)):
        payload_size = f"octet_length({value})"
    else:
        return _VALUE_BYTES
    return f"{_VALUE_BYTES} + coalesce({payload_size}, 0)"


def estimate_row_bytes(schema: StructType) -> Column:
    """Return an expression that estimates a row's in-memory size in bytes."""
    return F.expr(
        " + ".join(
            _size_estimate_sql(quoted(field.name), field.dataType) for field in schema
        )
    )


def collect_if_small(
    df: DataFrame, max_rows: int | None = None, max_bytes: int | None = None
) -> pa.Table | None:
    """Collect ``df`` if it is within both limits, otherwise return None. The defaults are the broadcast limits.

    Row sizes are estimated on the executors. Rows over the per-row byte budget send only their size in the first pass,
    so the collected data never exceeds the byte limit.
    """
    max_rows = small_row_limit(df.sparkSession) if max_rows is None else max_rows
    max_bytes = MAX_SMALL_BYTES if max_bytes is None else max_bytes
    max_row_bytes = max_bytes // (max_rows + 1)
    masked_cols = [
        f"IF(_bytes <= {max_row_bytes}, {name}, NULL) AS {name}"
        for name in map(quoted, df.columns)
    ]
    head = (
        df.withColumn("_bytes", estimate_row_bytes(df.schema))
        .selectExpr("_bytes", *masked_cols)
        .limit(max_rows + 1)
        .toArrow()
    )
    row_sizes = head["_bytes"].to_numpy()
    if len(row_sizes) > max_rows or row_sizes.sum() > max_bytes:
        return None
    return df.toArrow() if (row_sizes > max_row_bytes).any() else head.remove_column(0)


def collect_or_checkpoint(
    df: DataFrame, max_rows: int | None = None, max_bytes: int | None = None
) -> pa.Table | DataFrame:
    """Compute ``df`` once, collecting it if :func:`collect_if_small` allows and checkpointing it otherwise."""
    needs_cache = df.storageLevel == StorageLevel.NONE
    if needs_cache:
        df.persist()
    try:
        collected = collect_if_small(df, max_rows, max_bytes)
        return checkpoint_table(df) if collected is None else collected
    finally:
        if needs_cache:
            df.unpersist()


def create_local_table(
    spark: SparkSession, rows: pa.Table, schema: StructType | None = None
) -> DataFrame:
    """Create a single-partition DataFrame from a small in-memory table, so grouping and joining it needs no shuffle."""
    return spark.createDataFrame(rows, schema).coalesce(1)


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    result = collect_or_checkpoint(df)
    if isinstance(result, DataFrame):
        return result, result.count()
    return create_local_table(df.sparkSession, result, df.schema), result.num_rows


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse across branches of a plan: in memory if small, otherwise as a checkpoint."""
    return materialize_and_count(df)[0]
