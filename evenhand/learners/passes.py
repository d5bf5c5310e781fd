"""Iterative aggregation over training data cached on the executors.

A learner that needs a sum over all rows yields a kernel, a function from a block of rows to a list of
arrays, and is resumed with those arrays summed over the whole table. Concurrent fits, such as those
in a parameter sweep, share a single scan.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import (
    Callable,
    Collection,
    Generator,
    Iterable,
    Iterator,
    Mapping,
    Sequence,
)
from functools import partial
from operator import itemgetter
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

from evenhand.learners.basis import Basis, ScaledBasis
from evenhand.learners.blocks import SCHEMA, Block, DenseLayout
from evenhand.learners.sparse_blocks import SparseBlock, SparseLayout
from evenhand.learners.sums import (
    Combine,
    KeyedSumsFilter,
    Sums,
    reduce_sums,
    cut,
    finalize_totals,
)
from evenhand.plans.batches import small_batches
from evenhand.plans.workers import shared_workers
from evenhand.plans.workspace import checkpoint_table

# Number of partial aggregates merged by a single task or by the driver.
FAN_IN = 32
# Above this many values in total, partial sums are reduced on the executors in buckets of about _NUMBERS_PER_LANE.
_MAX_COLLECTED_NUMBERS = 1 << 16
_NUMBERS_PER_LANE = 1 << 20
_MIN_TASK_VALUES = 1_000_000
_MAX_TASK_VALUES = 32_000_000
# Blocks are repartitioned only if a task's row count exceeds this multiple of the mean.
_MAX_SKEW = 2
_MAX_SKEW_ON_ALL_CORES = 1.3
# Caching the blocks in Python's serialized format pays off for fits that run more than this many passes.
_FEW_PASSES = 24
_PARCELS = StructType(
    [StructField("lane", IntegerType()), StructField("sums", BinaryType())]
)

T = TypeVar("T")
AnyBasis = Basis | ScaledBasis
Layout = DenseLayout | SparseLayout
Kernel = Callable[[Block | SparseBlock], Sequence[Sums]]
Passes = Generator[Kernel, list[np.ndarray], T]
# Runs a kernel in one pass and merges its results with the given combine function.
PooledAggregator = Callable[[Kernel, Combine], list[np.ndarray]]
Scan = Callable[[Iterator[pa.RecordBatch]], Iterable[list[Sequence[Sums]]]]
# Scan input: a DataFrame or an RDD of record batches.
Batches = DataFrame | RDD
# A partition key that selects the target task, and the sums per kernel and array.
_PartialAggregate = tuple[int, list[list[Sums]]]


def annotate_kernel(
    numbers: int, kernel: Kernel, sums_filter: KeyedSumsFilter | None = None
) -> Kernel:
    """Wrap a kernel with metadata: its approximate output size and the filter for its keyed sums."""
    annotated = partial(kernel)
    annotated.numbers, annotated.sift = numbers, sums_filter
    return annotated


def get_kernel_metadata(
    kernels: Collection[Kernel], default_size: int
) -> dict[str, Any]:
    """Return the kernel metadata that :func:`combine_over` needs. Unannotated kernels count as ``default_size``."""
    return {
        "numbers": sum(getattr(kernel, "numbers", default_size) for kernel in kernels),
        "sifts": {
            index: kernel.sift
            for index, kernel in enumerate(kernels)
            if getattr(kernel, "sift", None)
        },
    }


def _map_totals(func: Callable, totals: Iterable[Iterable]) -> list[list]:
    return [list(map(func, kernel_totals)) for kernel_totals in totals]


def _extract_sums(parcels: Iterable[_PartialAggregate]) -> Iterator[list[list[Sums]]]:
    return (sums for _, sums in parcels)


def _reduce_partition(
    scan: Scan, combine: Combine, source: Iterator
) -> Iterator[_PartialAggregate]:
    if totals := reduce_sums(scan(source), combine):
        yield TaskContext.get().partitionId(), totals


def _split_into_buckets(
    scan: Scan, lanes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[_PartialAggregate]:
    if splits := _map_totals(
        partial(cut, lanes=lanes), reduce_sums(scan(batches), np.add)
    ):
        yield from (
            (bucket, _map_totals(itemgetter(bucket), splits)) for bucket in range(lanes)
        )


def _reduce_bucket(
    sifts: Mapping[int, KeyedSumsFilter], parcels: Iterable[_PartialAggregate]
) -> Iterator[_PartialAggregate]:
    return (
        (bucket, finalize_totals(totals, sifts))
        for bucket, totals in _reduce_partition(_extract_sums, np.add, parcels)
    )


def _to_batches(parcels: Iterable[_PartialAggregate]) -> Iterator[pa.RecordBatch]:
    for bucket, sums in parcels:
        yield pa.record_batch(
            {"lane": pa.array([bucket], pa.int32()), "sums": [pickle.dumps(sums)]}
        )


def _from_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[_PartialAggregate]:
    for batch in batches:
        yield from (
            (bucket.as_py(), pickle.loads(sums.as_buffer()))
            for bucket, sums in zip(*batch.columns)
        )


def _map_partitions(blocks: Batches, func: Callable) -> Batches:
    if isinstance(blocks, RDD):
        return blocks.mapPartitions(func)
    return blocks.mapInArrow(lambda batches: _to_batches(func(batches)), _PARCELS)


def _shuffle_partials(parcels: Batches, tasks: int, func: Callable) -> Batches:
    if isinstance(parcels, RDD):
        return parcels.partitionBy(tasks, int).mapPartitions(func)
    return _map_partitions(
        parcels.repartitionById(tasks, "lane"),
        lambda batches: func(_from_batches(batches)),
    )


def _collected(parcels: Batches) -> list[_PartialAggregate]:
    if isinstance(parcels, RDD):
        return parcels.collect()
    with small_batches(parcels.sparkSession):
        return list(_from_batches(parcels.toArrow().to_batches()))


def combine_over(
    blocks: Batches,
    tasks: int,
    scan: Scan,
    combine: Combine = np.add,
    numbers: int = 1,
    sifts: Mapping[int, KeyedSumsFilter] | None = None,
) -> list[list[np.ndarray]]:
    """Run ``scan`` over all blocks in one pass and return its flattened, aggregated results.

    ``numbers`` is the approximate result size. Small results use tree aggregation. Large sums are split into
    buckets, each reduced by its own task, so that only one copy is collected to the driver. ``sifts`` maps
    the index of each kernel that returns keyed sums to its filter.
    """
    sifts = sifts or {}
    if combine is np.add and (tasks - 1) * numbers > _MAX_COLLECTED_NUMBERS:
        num_buckets = min(tasks, math.ceil(tasks * numbers / _NUMBERS_PER_LANE))
        partials = _shuffle_partials(
            _map_partitions(blocks, partial(_split_into_buckets, scan, num_buckets)),
            num_buckets,
            partial(_reduce_bucket, sifts),
        )
        by_kernel = zip(*_extract_sums(sorted(_collected(partials), key=itemgetter(0))))
        return _map_totals(
            np.concatenate, (zip(*bucket_totals) for bucket_totals in by_kernel)
        )
    partials = _map_partitions(blocks, partial(_reduce_partition, scan, combine))
    while tasks > FAN_IN or (tasks - 1) * numbers > _MAX_COLLECTED_NUMBERS:
        tasks = math.ceil(tasks / FAN_IN)
        partials = _shuffle_partials(
            partials, tasks, partial(_reduce_partition, _extract_sums, combine)
        )
    return finalize_totals(
        reduce_sums(_extract_sums(_collected(partials)), combine), sifts
    )


def task_count(
    spark: SparkSession, row_count: int, width: int, coded_width: int | None = None
) -> int:
    """Return the number of tasks for a pass. Beyond one task per core, rows are sized by ``coded_width`` only."""
    num_values, num_encoded = (
        row_count * (count + 1) for count in (width, coded_width or width)
    )
    cores = spark.sparkContext.defaultParallelism
    return max(
        math.ceil(num_encoded / _MAX_TASK_VALUES),
        min(cores, math.ceil(num_values / _MIN_TASK_VALUES)),
    )


def block_factor(cell_weights: np.ndarray, block: Block) -> list[np.ndarray]:
    """Return the square R factor of the QR decomposition of a block's weighted (1, features, label) matrix."""
    weights = block.weights(cell_weights)
    if not (weights >= 0).all():
        raise ValueError("This learner needs row weights that aren't negative.")
    r_factor = np.linalg.qr(
        (
            np.vstack([np.ones(len(weights)), block.features, block.label])
            * np.sqrt(weights)
        ).T,
        "r",
    )
    return [np.pad(r_factor, [(0, r_factor.shape[1] - len(r_factor)), (0, 0)])]


def stack_factors(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    size = math.isqrt(one.size)
    return np.linalg.qr(
        np.vstack([one.reshape(size, size), other.reshape(size, size)]), "r"
    )


def block_moments(cell_weights: np.ndarray, block: SparseBlock) -> list[Sums]:
    """Return the weighted sums and sums of squares of a sparse block's (1, features)."""
    return [
        block.matrix.term_sums(block.weights(cell_weights), power) for power in (1, 2)
    ]


def _scan(
    kernels: Sequence[Kernel],
    layout: Layout,
    basis: AnyBasis | None,
    cell_count: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[Sequence[Sums]]]:
    return (
        [kernel(block) for kernel in kernels]
        for block in layout.unpack(batches, basis, cell_count)
    )


def _is_skewed(sizes: Sequence[int], tasks: int, cores: int) -> bool:
    """Return whether partition skew would cause a straggler task. A task may read several partitions."""
    if tasks < cores:
        return max(sizes) * tasks > _MAX_SKEW * sum(sizes)
    return sum(
        sorted(sizes)[-math.ceil(len(sizes) / tasks) :]
    ) * tasks > _MAX_SKEW_ON_ALL_CORES * sum(sizes)


def _as_batch(block: Row) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([block.asDict()])


class CachedRows:
    """Rows with ``cells``, ``label``, ``mass`` and a layout's vector columns, cached as blocks and read in a ``basis``.

    Rows are packed and cached in their input partitions. Whole blocks are shuffled only if those partitions are
    skewed. A retried task might pack its rows into different blocks, so blocks are checkpointed before the shuffle.
    Long-running fits re-cache the same blocks in Python's serialized format to avoid converting them on every pass.
    """

    def __init__(self, rows: DataFrame, cell_count: int, layout: Layout) -> None:
        self.basis: AnyBasis | None = None
        self._layout = layout
        self._cell_count = cell_count
        self._cached = (
            rows.select("cells", "label", "mass", *layout.vector)
            .mapInArrow(layout.pack, SCHEMA)
            .persist()
        )
        sizes = [
            size
            for _, size in self._cached.groupBy(F.spark_partition_id())
            .sum("row_count")
            .collect()
        ]
        coded_width = layout.coded_width if isinstance(layout, DenseLayout) else None
        self._tasks = task_count(
            rows.sparkSession, sum(sizes), layout.values_per_row, coded_width
        )
        if _is_skewed(
            sizes, self._tasks, rows.sparkSession.sparkContext.defaultParallelism
        ):
            checkpointed_df = checkpoint_table(self._cached)
            self._cached.unpersist()
            self._cached = checkpointed_df.repartition(self._tasks).persist()
        self._blocks = self._cached.coalesce(self._tasks)
        self._batches: Batches = self._blocks
        self._passes = 0

    def total(self, kernels: Sequence[Kernel]) -> list[list[np.ndarray]]:
        """Run one pass and return each kernel's arrays, flattened and summed over all rows."""
        scan = partial(_scan, kernels, self._layout, self.basis, self._cell_count)
        metadata = get_kernel_metadata(kernels, self._layout.width + self._cell_count)
        self._passes += 1
        with shared_workers(self._blocks.sparkSession):
            if should_recache := self._passes == _FEW_PASSES + 1:
                self._batches = self._blocks.rdd.map(_as_batch).persist(
                    StorageLevel.MEMORY_AND_DISK_DESER
                )
            sums = combine_over(self._batches, self._tasks, scan, **metadata)
        if should_recache:
            self._cached.unpersist()
        return sums

    def pooled(self, kernel: Kernel, combine: Combine) -> list[np.ndarray]:
        """Run one pass without a basis and return the kernel's arrays, flattened and combined over all rows."""
        scan = partial(_scan, [kernel], self._layout, None, self._cell_count)
        return combine_over(
            self._blocks, self._tasks, scan, combine, self._layout.width
        )[0]

    def close(self) -> None:
        if self._batches is not self._blocks:
            self._batches.unpersist()
        self._cached.unpersist()


def run_with_shared_passes(
    fits: Mapping[int, Passes[T]],
    total: Callable[[Mapping[int, Kernel]], list[list[np.ndarray]]],
) -> dict[int, T]:
    """Run fits, keyed by ID, to completion, batching the next pass of all active fits into one ``total`` call."""
    results: dict[int, T] = {}
    pending_sums = dict.fromkeys(fits)
    while pending_sums:
        kernels = {}
        for fit_id, sums in pending_sums.items():
            try:
                kernels[fit_id] = fits[fit_id].send(sums)
            except StopIteration as stop:
                results[fit_id] = stop.value
        pending_sums = dict(zip(kernels, total(kernels))) if kernels else {}
    return {fit_id: results[fit_id] for fit_id in fits}
