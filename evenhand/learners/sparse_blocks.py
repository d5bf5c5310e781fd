"""Row blocks that store only non-zero features, so the cost of a pass scales with the number of non-zero entries."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

import numpy as np
import pyarrow as pa

from evenhand.learners.basis import ScaledBasis
from evenhand.learners.blocks import (
    BaseBlock,
    as_matrix,
    iter_blocks,
    pack_block,
    unpack_array,
)
from evenhand.learners.sums import SparseSums, filled
from evenhand.operators.sparse_encoding import POSITIONS, VALUES
from evenhand.plans.shared_blocks import rebatch_by_size

# A neural network's per-block sums span all features. Block size grows with the width so that they don't dominate.
_BLOCK_BYTES = 8 << 20
_MAX_BLOCK_BYTES = 128 << 20
_BYTES_PER_ENTRY = 16
# A feature present in at least this fraction of a block's rows is cheaper as a dense column.
_DENSE_FEATURE_THRESHOLD = 0.25


@dataclass(frozen=True)
class SparseMatrix:
    """A CSR matrix with ``width`` columns. Row i holds the entries from ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    positions: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of(cls, batch: pa.RecordBatch, width: int) -> SparseMatrix:
        offsets = batch[POSITIONS].offsets.to_numpy()
        return cls(
            offsets - offsets[0],
            *(batch[name].flatten().to_numpy() for name in (POSITIONS, VALUES)),
            width,
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> SparseMatrix:
        offsets = self.offsets[rows.start : rows.stop + 1]
        entries = slice(offsets[0], offsets[-1])
        return SparseMatrix(
            offsets - offsets[0],
            self.positions[entries],
            self.values[entries],
            self.width,
        )

    def __matmul__(self, coefficients: np.ndarray) -> np.ndarray:
        if coefficients.ndim > 1:
            return np.stack(
                [self @ model_coefficients for model_coefficients in coefficients.T],
                axis=1,
            )
        return np.bincount(
            self.rows, self.values * coefficients[self.positions], len(self)
        ).astype(float)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each stored entry."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the value in column ``positions[i]`` for each row i."""
        return np.bincount(
            self.rows, self.values * (self.positions == positions[self.rows]), len(self)
        )

    def columns(self, positions: np.ndarray) -> Iterator[np.ndarray]:
        """Iterate over the columns at ``positions`` as dense arrays. Positions must be in ascending order."""
        selected = np.flatnonzero(np.isin(self.positions, positions))
        selected = selected[np.argsort(self.positions[selected], kind="stable")]
        for entries in np.split(
            selected, np.searchsorted(self.positions[selected], positions)
        )[1:]:
            yield np.bincount(
                self.rows[entries], self.values[entries], len(self)
            ).astype(float)


@dataclass(frozen=True)
class MixedMatrix:
    """A hybrid matrix with one ``dense`` array per sorted ``common`` position, and sparse ``rare`` entries."""

    common: np.ndarray
    dense: np.ndarray
    rare: SparseMatrix

    @classmethod
    def of(cls, matrix: SparseMatrix) -> MixedMatrix:
        positions, counts = np.unique(matrix.positions, return_counts=True)
        common = positions[counts >= _DENSE_FEATURE_THRESHOLD * len(matrix)]
        row_count = len(matrix)
        is_common = np.isin(matrix.positions, common)
        flat_indices = (
            np.searchsorted(common, matrix.positions[is_common]) * row_count
            + matrix.rows[is_common]
        )
        offsets = np.append(
            0, np.cumsum(np.bincount(matrix.rows[~is_common], minlength=row_count))
        )
        rare = SparseMatrix(
            offsets,
            matrix.positions[~is_common],
            matrix.values[~is_common],
            matrix.width,
        )
        return cls(
            common,
            filled(
                SparseSums(
                    (len(common), row_count), flat_indices, matrix.values[is_common]
                )
            ),
            rare,
        )

    @property
    def width(self) -> int:
        return self.rare.width

    def __len__(self) -> int:
        return len(self.rare)

    def __matmul__(self, coefficients: np.ndarray) -> np.ndarray:
        return self.dense.T @ coefficients[self.common] + self.rare @ coefficients

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the value in column ``positions[i]`` for each row i."""
        values = self.rare.at(positions).astype(float)
        rows = np.flatnonzero(np.isin(positions, self.common))
        values[rows] = self.dense[np.searchsorted(self.common, positions[rows]), rows]
        return values

    def columns(self, positions: np.ndarray) -> Iterator[np.ndarray]:
        """Iterate over the columns at ``positions`` as dense arrays. Positions must be in ascending order."""
        dense_by_position = dict(zip(self.common.tolist(), self.dense))
        return map(
            dense_by_position.get, positions.tolist(), self.rare.columns(positions)
        )

    def entries(self, skipped: Sequence[int] = ()) -> list[np.ndarray]:
        """Return the non-zero entries in COO format (rows, positions, values), excluding ``skipped`` positions."""
        columns = np.flatnonzero(~np.isin(self.common, skipped))
        rare_mask = ~np.isin(self.rare.positions, skipped)
        column_indices, rows = np.nonzero(self.dense[columns])
        dense_entries = (
            rows,
            self.common[columns[column_indices]],
            self.dense[columns[column_indices], rows],
        )
        rare_entries = self.rare.rows, self.rare.positions, self.rare.values
        return [
            np.append(dense, rare[rare_mask])
            for dense, rare in zip(dense_entries, rare_entries)
        ]

    def term_sums(self, row_weights: np.ndarray, power: int = 1) -> SparseSums:
        """Return the weighted sum of (1, features) over all rows, with the features raised to ``power``."""
        dense, rare = (
            values if power == 1 else values**power
            for values in (self.dense, self.rare.values)
        )
        contributions = np.concatenate(
            [
                [row_weights.sum()],
                dense @ row_weights,
                rare * row_weights[self.rare.rows],
            ]
        )
        return SparseSums((self.width + 1,), self._terms, contributions)

    @cached_property
    def _terms(self) -> np.ndarray:
        return np.concatenate([[-1], self.common, self.rare.positions]) + 1


class SparseBlock(BaseBlock):
    """A block backed by a sparse ``matrix``, with the same forward/backward interface as a dense :class:`Block`."""

    def __init__(
        self,
        cells: np.ndarray,
        label: np.ndarray,
        mass: np.ndarray,
        matrix: MixedMatrix,
        basis: ScaledBasis | None,
        cell_count: int,
    ) -> None:
        super().__init__(cells, label, mass, cell_count)
        self.matrix, self._basis = matrix, basis

    def columns(self, positions: np.ndarray) -> Iterable[np.ndarray]:
        return self.matrix.columns(positions)

    def forward(self, parameters: np.ndarray) -> np.ndarray:
        coefficients = self._basis.to_features(parameters)
        return coefficients[..., :1] + (self.matrix @ coefficients[..., 1:].T).T

    def backward(self, values: np.ndarray) -> np.ndarray:
        sums = np.apply_along_axis(
            lambda row_weights: filled(self.matrix.term_sums(row_weights)), -1, values
        )
        return self._basis.to_term_sums(sums)


@dataclass(frozen=True)
class SparseLayout:
    """Block layout for rows with about ``values_per_row`` non-zero features out of ``width``."""

    vector: ClassVar[tuple[str, ...]] = (POSITIONS, VALUES)

    width: int
    values_per_row: int = 16

    @property
    def block_bytes(self) -> int:
        return min(max(_BLOCK_BYTES, _BYTES_PER_ENTRY * self.width), _MAX_BLOCK_BYTES)

    def pack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack sparse rows into blocks. The input must also have ``cells``, ``label`` and ``mass`` columns.

        Common features are dictionary-encoded.
        """
        for chunk in rebatch_by_size(batches, self.block_bytes):
            rows = chunk.take(
                np.argsort(as_matrix(chunk["cells"])[:, 0], kind="stable")
            )
            matrix = SparseMatrix.of(rows, self.width)
            label = rows["label"].to_numpy()
            mass = rows["mass"].to_numpy()
            if not (mass >= 0).all():
                raise ValueError("This learner needs row weights that aren't negative.")
            mixed = MixedMatrix.of(matrix)
            columns = [
                label,
                mass,
                np.diff(mixed.rare.offsets),
                mixed.rare.positions,
                mixed.rare.values,
                mixed.common,
            ]
            for encoded in (
                pa.array(values).dictionary_encode() for values in mixed.dense
            ):
                columns += [encoded.indices.to_numpy(), encoded.dictionary.to_numpy()]
            yield pack_block(as_matrix(rows["cells"]).T, columns)

    def unpack(
        self,
        batches: Iterable[pa.RecordBatch],
        basis: ScaledBasis | None,
        cell_count: int,
    ) -> Iterator[SparseBlock]:
        for cells, packed in iter_blocks(batches):
            label, mass, lengths = (
                unpack_array(values, cells.shape[1]) for values in packed[:3]
            )
            offsets = np.append(0, np.cumsum(lengths.astype(np.intp)))
            positions, values = (
                unpack_array(values, offsets[-1]) for values in packed[3:5]
            )
            rare = SparseMatrix(
                offsets, positions.astype(np.intp), values.astype(float), self.width
            )
            dense = np.empty((len(packed[6::2]), len(rare)))
            for column, indices, dictionary in zip(dense, packed[6::2], packed[7::2]):
                indices = unpack_array(indices, len(rare)).astype(np.intp)
                column[:] = unpack_array(dictionary, indices.max() + 1)[indices]
            matrix = MixedMatrix(
                unpack_array(packed[5], len(dense)).astype(np.intp), dense, rare
            )
            yield SparseBlock(cells, label, mass, matrix, basis, cell_count)
