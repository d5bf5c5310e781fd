"""Stream deduplication for redelivered rows, including arbitrarily late duplicates."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def _deduplicate_within_batches(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed_keys = pa.table(batch.select(keys)).append_column(
            "_row", pa.array(np.arange(len(batch)))
        )
        first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("_row", "min")]
        )["_row_min"]
        yield batch.take(first_indices.combine_chunks())


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, keeping the first row for each key.

    Spark shuffles all rows for a key to one task, so each Arrow batch is deduplicated first to limit skew. There
    is no watermark because duplicates can arrive arbitrarily late, so the state store retains every key.
    """
    return df.mapInArrow(
        partial(_deduplicate_within_batches, list(keys)), df.schema
    ).dropDuplicates(list(keys))
