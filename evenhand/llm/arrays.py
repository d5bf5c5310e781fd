"""Vectorised building blocks for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# The odd constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Arrays with a 64-bit entry per byte of this much text still fit the processor's cache.
CHUNK_BYTES = 1 << 17


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets between them. A null text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of whole texts, each exceeding ``size`` bytes by less than its last text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    bounds = [
        *run_starts(lengths_to_offsets(lengths)[:-1] // size).tolist(),
        len(texts),
    ]
    return map(slice, bounds, bounds[1:])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + length - 1``, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(is_run_start(values))


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key's number among the distinct ones in order of appearance, and whether it is the first of its kind."""
    codes, _ = pd.factorize(keys, size_hint=len(keys))
    return codes, is_run_start(np.maximum.accumulate(codes))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_column(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The elements of a list column, end to end."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position, the eight bytes from there as one little-endian number, with zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span of bytes."""
    counts = (lengths + 7) >> 3
    skipped = 8 * concat_ranges(0, counts)
    left = (np.repeat(lengths, counts) - skipped).astype(np.uint64)
    parts = sliding_uint64(data)[np.repeat(starts, counts) + skipped] << (
        64 - 8 * np.minimum(left, 8)
    )
    return np.add.reduceat(
        mix64(mix64(parts) + left * GOLDEN_GAMMA), lengths_to_offsets(counts)[:-1]
    )
