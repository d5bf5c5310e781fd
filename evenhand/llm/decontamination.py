"""Benchmark decontamination: find and drop documents that contain exact or approximate matches of test set items."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from evenhand.llm import arrays
from evenhand.llm.edit_search import EditSearch, Normaliser
from evenhand.llm.frames import limit_arrow_batch_bytes
from evenhand.plans.shared_blocks import SharedBlocks, rebatch_by_size

SEARCH_CHUNK_BYTES = 1 << 20
# The amount of text a task buffers for each scan of a multi-block benchmark.
TEXT_BUFFER_BYTES = 128 << 20
_LEAKS_SCHEMA = "array<struct<item_id long, distance int, end int>>"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    block_chars: int = 1 << 20,
) -> DataFrame:
    """Add a ``leaks`` column listing the ``benchmark`` items (item_id, text) found in each text within the edit limit.

    Matching ignores case and non-alphanumeric characters. An item of n normalised characters is allowed
    ``error_rate * n`` insertions, deletions and substitutions, rounded down. There are no false negatives. Each leak
    has the ``item_id``, the minimum edit ``distance``, and the code point offset where that match ends. Starting or
    ending inside a word counts as an edit, so items too short to allow any edits must match on word boundaries.

    The documents are read once and never shuffled. Benchmarks of up to ``block_chars`` characters are sent in the task
    closure, and larger ones are streamed in blocks of about that size. Texts and items that are null or have no
    alphanumeric characters never match. Rows are processed independently, items are deduplicated, and empty input
    produces empty output.
    """
    if not 0 <= error_rate <= 0.5:
        raise ValueError("error_rate must be from 0 to 0.5.")
    spark, text = docs.sparkSession, F.col("text")
    limit_arrow_batch_bytes(spark)
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .where(text.isNotNull())
        .distinct()
    )
    n_chars = items.agg(F.sum(F.length(text) + 1)).first()[0] or 0
    blocks = (
        items.toArrow()
        if n_chars <= block_chars
        else SharedBlocks.write(items, block_chars)
    )
    return docs.withColumn(
        "leaks", F.sort_array(_search_leaks(text, blocks, error_rate, block_chars))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return the rows that have no leaks, unchanged. ``options`` are passed to :func:`find_leaks`."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return (
        find_leaks(packed, benchmark, **options)
        .where(F.size("leaks") == 0)
        .select("row.*")
    )


class _BenchmarkIndex:
    """Search index over one block of benchmark items."""

    def __init__(self, block: pa.Table | pa.RecordBatch, error_rate: float) -> None:
        patterns = list(map(Normaliser(), block["text"].to_pylist()))
        self._ids = [
            item_id
            for item_id, pattern in zip(block["item_id"].to_pylist(), patterns)
            if pattern
        ]
        self._search = EditSearch(
            list(filter(None, patterns)), error_rate, whole_words=True
        )

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, tuple]]:
        """Yield ``(row, (item_id, distance, end))`` for each match in ``texts``."""
        for chunk in arrays.chunks(texts, SEARCH_CHUNK_BYTES):
            for row, pattern_idx, distance, end in self._search.search(
                texts[chunk].fill_null("").to_pylist()
            ):
                yield chunk.start + row, (self._ids[pattern_idx], distance, end)


def _search_leaks(
    text: Column, items: pa.Table | SharedBlocks, error_rate: float, block_chars: int
) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(_LEAKS_SCHEMA))

    def search_batch(texts: pa.Array, indexes: Iterable[_BenchmarkIndex]) -> pa.Array:
        leaks_by_row: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row, leak in (hit for index in indexes for hit in index.leaks(texts)):
            leaks_by_row[row].append(leak)
        return pa.array(leaks_by_row, arrow_type)

    @F.arrow_udf(_LEAKS_SCHEMA)
    def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if isinstance(items, pa.Table):
            indexes = [_BenchmarkIndex(items, error_rate)]
            yield from (search_batch(texts, indexes) for texts in batches)
            return
        for buffer in rebatch_by_size(
            (pa.record_batch({"text": texts}) for texts in batches), TEXT_BUFFER_BYTES
        ):
            blocks = rebatch_by_size(
                (batch for table in items for batch in table.to_batches()),
                block_chars // 2,
            )
            yield search_batch(
                buffer["text"], (_BenchmarkIndex(block, error_rate) for block in blocks)
            )

    return leaks(text)
