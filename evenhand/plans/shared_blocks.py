"""The inner side of a block nested loop join: a table too large to broadcast, streamed from storage by each task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from evenhand.plans.workspace import new_folder


@dataclass(frozen=True)
class SharedBlocks:
    """Parquet ``files`` in the shared folder that tasks iterate over in order, one row group at a time.

    Tasks read the files with PyArrow. If it can't access them directly, Spark downloads them to each
    executor's local disk and ``fetched`` is true.
    """

    files: tuple[str, ...]
    fetched: bool

    @classmethod
    def write(cls, df: DataFrame, block_bytes: int) -> SharedBlocks:
        spark = df.sparkSession
        folder = new_folder(df.sparkSession, "blocks")
        size_options = {
            "parquet.block.size": block_bytes,
            "parquet.page.size.row.check.min": 1,
        }
        # Disable compression and dictionary encoding so a block's size in memory matches its size on disk.
        encoding_options = {"compression": "none", "parquet.enable.dictionary": False}
        df.write.options(**size_options, **encoding_options).format("parquet").save(
            folder
        )
        files = spark.read.schema(df.schema).parquet(folder).inputFiles()
        if fetched := not all(map(_is_arrow_readable, files[:1])):
            for uri in files:
                spark.sparkContext.addFile(uri)
        return cls(tuple(sorted(files, key=lambda uri: (len(uri), uri))), fetched)

    def __iter__(self) -> Iterator[pa.Table]:
        for uri in self.files:
            fs, path = FileSystem.from_uri(
                SparkFiles.get(uri.rpartition("/")[2]) if self.fetched else uri
            )
            with pq.ParquetFile(path, filesystem=fs) as reader:
                yield from (
                    reader.read_row_group(index, use_threads=False)
                    for index in range(reader.num_row_groups)
                )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until each exceeds ``size`` bytes. The last batch may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes > size:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _is_arrow_readable(uri: str) -> bool:
    try:
        fs, path = FileSystem.from_uri(uri)
        return fs.get_file_info(path).is_file
    except (pa.ArrowException, OSError):
        return False
