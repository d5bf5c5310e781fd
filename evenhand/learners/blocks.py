"""Training rows packed into columnar blocks, so each pass reads them without per-row overhead."""

from __future__ import annotations

import copy
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import ClassVar

import numpy as np
import pyarrow as pa

from evenhand.learners.basis import Basis
from evenhand.learners.sums import SparseSums, Sums, filled

SCHEMA = "row_count int, cells array<binary>, columns array<binary>"

# Up to this many cells, dense per-cell sums are cheap relative to processing a block's rows.
FEW_CELLS = 512
_ROWS_PER_BLOCK = 8192
# Blocks with more values than this after one-hot encoding are unpacked in chunks.
_MAX_BLOCK_VALUES = 1 << 21
# At this many features per column or more, aggregating category indices is cheaper than aggregating one-hot features.
_WIDE_SPAN = 8
# Deduplicating and sorting rows uses several times their size in memory, in every concurrent task on an executor.
_BUFFER_BYTES = 4 << 20
# A task stops deduplicating once the fraction of distinct rows in a chunk exceeds this threshold.
_WORTH_MERGING = 0.8
# Ordered narrowest first. A column's dtype is inferred from its item size.
_TYPES = {1: np.int8, 2: np.int16, 4: np.float32, 8: np.float64}


class BaseBlock:
    """A batch of a few thousand rows with their ``label``, ``mass`` and ``cells`` (one array per group type).

    Rows are sorted by their first cell. A row's weight is the sum of its cell weights, scaled by its mass.
    """

    def __init__(
        self, cells: np.ndarray, label: np.ndarray, mass: np.ndarray, cell_count: int
    ) -> None:
        self.cells = cells.astype(np.intp)
        self.label = label.astype(float)
        self.mass = mass.astype(float)
        self._copies = self.mass
        self._cell_count = cell_count
        self._cell_starts = np.flatnonzero(np.diff(self.cells[0], prepend=-1))

    def weights(self, cell_weights: np.ndarray) -> np.ndarray:
        return cell_weights[self.cells].sum(axis=0) * self.mass

    def copies(self, cell_mask: np.ndarray) -> np.ndarray:
        """Return the number of unweighted rows each row represents, or 0 for rows outside ``cell_mask``."""
        return cell_mask[self.cells[0]] * self._copies

    def as_one_cell(
        self, cell_weights: np.ndarray, train_mask: np.ndarray
    ) -> BaseBlock:
        """Return a copy with all rows in a single cell and the original cell weights multiplied into ``mass``."""
        merged = copy.copy(self)
        merged.mass, merged._copies = self.weights(cell_weights), self.copies(
            train_mask
        )
        merged.cells, merged._cell_count, merged._cell_starts = (
            np.zeros_like(self.cells[:1]),
            1,
            np.zeros(1, np.intp),
        )
        return merged

    def by_cell(self, values: np.ndarray) -> Sums:
        """Sum ``values`` per cell along the last axis, which indexes rows, weighting each row by its mass."""
        weighted = (values * self.mass).reshape(-1, len(self.mass))
        cells = np.concatenate([self.cells[0, self._cell_starts], *self.cells[1:]])
        data = np.hstack(
            [
                np.add.reduceat(weighted, self._cell_starts, axis=-1),
                *[weighted] * (len(self.cells) - 1),
            ]
        )
        indices = cells + self._cell_count * np.arange(len(weighted))[:, None]
        sums = SparseSums(
            (*values.shape[:-1], self._cell_count), indices.ravel(), data.ravel()
        )
        return sums if self._cell_count > FEW_CELLS else filled(sums)


class Block(BaseBlock):
    """A dense block with one array per feature. A basis is only required for operations on terms.

    Takes ownership of ``columns`` and modifies it in place.
    """

    def __init__(
        self,
        cells: np.ndarray,
        columns: np.ndarray,
        basis: Basis | None,
        cell_count: int,
    ) -> None:
        super().__init__(cells, columns[0], columns[1], cell_count)
        columns[1] = 1
        self._one_and_features = columns[1:]
        self.features = columns[2:]
        self._basis = basis
        # The per-run copies in a sweep share this cache, so the terms are computed only once.
        self._terms = (
            cache(partial(basis.to_terms, self.matrix))
            if isinstance(basis, Basis)
            else None
        )

    @property
    def matrix(self) -> np.ndarray:
        """The feature matrix with shape (rows, features), as models expect it."""
        return self.features.T

    @property
    def terms(self) -> np.ndarray:
        """The rows transformed into the basis, as one array per term."""
        return self._terms()

    def columns(self, positions: np.ndarray) -> Iterable[np.ndarray]:
        """Iterate over the feature columns at ``positions``, given in ascending order."""
        return (self.features[position] for position in positions)

    def forward(self, parameters: np.ndarray) -> np.ndarray:
        """Compute the scores ``parameters @ terms`` for one or more parameter vectors, without materializing terms."""
        return self._basis.to_features(parameters) @ self._one_and_features

    def backward(self, values: np.ndarray) -> np.ndarray:
        """Sum the terms over all rows, weighted by one or more arrays of per-row values."""
        return self._basis.to_term_sums(values @ self._one_and_features.T)


class CodedBlock(Block):
    """A block that one-hot encodes its categorical columns lazily, when a kernel accesses the features or terms."""

    def __init__(
        self,
        cells: np.ndarray,
        columns: Sequence[np.ndarray],
        layout: DenseLayout,
        basis: Basis | None,
        cell_count: int,
    ) -> None:
        BaseBlock.__init__(self, cells, columns[0], columns[1], cell_count)
        self._codes = columns[2:]
        self._spans = np.array([1, *layout.spans])
        self._basis = basis
        expand = self._expanded = cache(
            partial(layout.expanded, [np.ones(len(self.mass)), *self._codes])
        )
        self._terms = cache(lambda: basis.to_terms(expand()[1:].T))

    @property
    def _one_and_features(self) -> np.ndarray:
        return self._expanded()

    @property
    def features(self) -> np.ndarray:
        return self._expanded()[1:]

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's sparse indices and values in (1, features), one array per column. Other entries are 0."""
        values = np.array([np.ones(len(self.mass)), *self._codes], float)
        is_categorical = self._spans > 1
        indices = np.repeat(
            np.cumsum(self._spans) - self._spans, len(self.mass)
        ).reshape(values.shape)
        indices[is_categorical] += np.maximum(values[is_categorical] - 1, 0).astype(
            np.intp
        )
        values[is_categorical] = values[is_categorical] > 0
        return indices, values

    def by_place_and_cell(self, indices: np.ndarray, values: np.ndarray) -> Sums:
        """Sum per cell like :meth:`by_cell`, for sparse values at the given indices into (1, features)."""
        flat_indices = indices * self._cell_count + self.cells[:, None]
        data = np.broadcast_to(values * self.mass, flat_indices.shape)
        return SparseSums(
            (int(self._spans.sum()), self._cell_count),
            flat_indices.ravel(),
            data.flatten(),
        )


@dataclass(frozen=True)
class DenseLayout:
    """Layout for dense rows, where element ``i`` of ``features`` expands to ``spans[i]`` features."""

    vector: ClassVar[tuple[str, ...]] = ("features",)
    # Approximate size of a block's rows, in bytes.
    block_bytes: ClassVar[int] = 1 << 20

    spans: tuple[int, ...]

    @property
    def width(self) -> int:
        return sum(self.spans)

    @property
    def values_per_row(self) -> int:
        return self.width

    @property
    def coded_width(self) -> int:
        """The cost of a row, measured in dense features, when high-cardinality columns stay index-encoded."""
        return min(self.width, _WIDE_SPAN * (len(self.spans) + 1))

    @property
    def has_wide_categories(self) -> bool:
        return self.coded_width < self.width

    def pack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack rows with ``features``, ``cells``, ``label`` and ``mass`` columns into blocks.

        Duplicate rows are merged by summing their mass, which greatly shrinks tables of counts and flags.
        """
        should_dedupe = True
        for chunk in _iter_wide_tables(batches):
            rows = _merge_duplicate_rows(chunk) if should_dedupe else chunk
            should_dedupe = len(rows) <= _WORTH_MERGING * len(chunk)
            num_group_types = rows.column_names.index("label")
            for block in (
                rows.sort_by("cells0").combine_chunks().to_batches(_ROWS_PER_BLOCK)
            ):
                columns = [values.to_numpy() for values in block.columns]
                yield pack_block(columns[:num_group_types], columns[num_group_types:])

    def unpack(
        self, batches: Iterable[pa.RecordBatch], basis: Basis | None, cell_count: int
    ) -> Iterator[Block]:
        """Unpack blocks and one-hot encode their categorical columns, lazily if cardinality is high."""
        chunk_size = max(1, _MAX_BLOCK_VALUES // (self.width + 1))
        for cells, packed in iter_blocks(batches):
            unpacked = [unpack_array(values, cells.shape[1]) for values in packed]
            for row_slice in (
                slice(start, start + chunk_size)
                for start in range(0, cells.shape[1], chunk_size)
            ):
                columns = [values[row_slice] for values in unpacked]
                if self.has_wide_categories:
                    yield CodedBlock(
                        cells[:, row_slice], columns, self, basis, cell_count
                    )
                else:
                    yield Block(
                        cells[:, row_slice], self.expanded(columns), basis, cell_count
                    )

    def expanded(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Stack columns into a matrix, one-hot encoding the categorical ones.

        ``spans`` describes the trailing columns. A categorical column holds a 1-based level index, or 0 for no level.
        """
        if len(self.spans) == self.width:
            return np.array(columns, float)
        num_leading = len(columns) - len(self.spans)
        column_spans = zip(columns[num_leading:], self.spans)
        encoded = [
            values if span == 1 else values == np.arange(1, span + 1)[:, None]
            for values, span in column_spans
        ]
        return np.vstack([*columns[:num_leading], *encoded], dtype=float)


def pack_block(
    cells: Sequence[np.ndarray], columns: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Serialize a block as one row of ``SCHEMA``, downcasting each array to its smallest lossless dtype."""
    row_count = pa.array([len(cells[0])], pa.int32())
    cells, columns = (
        [_downcast(values).tobytes() for values in arrays]
        for arrays in (cells, columns)
    )
    return pa.record_batch(
        {"row_count": row_count, "cells": [cells], "columns": [columns]}
    )


def iter_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Yield each block's cells and its packed columns, which :func:`unpack_array` can decode."""
    for batch in batches:
        for row_count, cells, columns in zip(
            batch["row_count"].to_pylist(), batch["cells"], batch["columns"]
        ):
            yield np.array(
                [unpack_array(packed, row_count) for packed in cells.as_py()], np.intp
            ), columns.as_py()


def unpack_array(packed: bytes, count: int) -> np.ndarray:
    return np.frombuffer(packed, _TYPES[len(packed) // count if count else 1])


def as_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert equal-length arrays to a matrix with one row per array."""
    return arrays.flatten().to_numpy().reshape(len(arrays), -1)


def _downcast(values: np.ndarray) -> np.ndarray:
    """Cast to the smallest lossless dtype, so an indicator takes one byte instead of eight."""
    values = values.astype(float)
    with np.errstate(invalid="ignore", over="ignore"):
        candidates = (values.astype(dtype) for dtype in _TYPES.values())
        return next(
            (
                candidate
                for candidate in candidates
                if np.array_equal(candidate, values)
            ),
            values,
        )


def _iter_wide_tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield the rows as tables of bounded size, with one downcast column per cell and per feature."""
    buffer: dict[str, list[np.ndarray]] = {}
    buffered_bytes = 0

    def flush() -> pa.Table:
        return pa.table(
            {name: np.concatenate(buffer.pop(name)) for name in list(buffer)}
        )

    for batch in batches:
        cells, features = (
            {
                f"{name}{index}": _downcast(values)
                for index, values in enumerate(as_matrix(batch[name]).T)
            }
            for name in ("cells", "features")
        )
        label, mass = (
            batch[name].to_numpy(zero_copy_only=False).copy()
            for name in ("label", "mass")
        )
        for name, values in {
            **cells,
            "label": _downcast(label),
            "mass": mass,
            **features,
        }.items():
            buffer.setdefault(name, []).append(values)
            buffered_bytes += values.nbytes
        if buffered_bytes > _BUFFER_BYTES:
            yield flush()
            buffered_bytes = 0
    if buffer:
        yield flush()


def _merge_duplicate_rows(rows: pa.Table) -> pa.Table:
    grouped = rows.group_by(
        [name for name in rows.column_names if name != "mass"], use_threads=False
    )
    return (
        grouped.aggregate([("mass", "sum")])
        .rename_columns({"mass_sum": "mass"})
        .select(rows.column_names)
    )
