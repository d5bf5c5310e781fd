"""Self-join of signatures by Hamming distance, using multi-index hashing (Norouzi et al., 2012).

Each signature is split into chunks. By the pigeonhole principle, two signatures that differ in at most ``radius``
values have a chunk in which they differ in at most ``chunk_errors``. Each chunk is therefore indexed once for every
combination of that many masked values, which guarantees that two such signatures share an index key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.llm import arrays
from evenhand.llm.frames import nested_literal, salted_join
from evenhand.llm.scratch import ScratchDirectory
from evenhand.llm.slab_links import LinkPredicate, CandidateFilter, ChunkLinker


@dataclass(frozen=True)
class SignatureLayout:
    """A signature is an array of ``chunks`` 64-bit words, each holding ``chunk_length`` values of ``bits`` bits."""

    chunks: int
    chunk_length: int = 8
    bits: int = 8
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8, 16) or self.bits * self.chunk_length > 64:
            raise ValueError(
                "Values have 1, 2, 4, 8 or 16 bits, and a chunk has at most 64."
            )
        if self.chunks < 1 or not 0 <= self.chunk_errors < self.chunk_length:
            raise ValueError(
                "A signature needs a chunk, and a chunk more values than errors."
            )

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_length

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which every pair is guaranteed to be found."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def pack(self, values: np.ndarray) -> np.ndarray:
        """Bit-pack each row of values into one 64-bit word per chunk. Rows must contain whole chunks."""
        shifts = np.arange(self.chunk_length, dtype=np.uint64) * np.uint64(self.bits)
        chunked = values.astype(np.uint64).reshape(len(values), -1, self.chunk_length)
        return np.bitwise_or.reduce(chunked << shifts, axis=-1).view(np.int64)

    def error_masks(self) -> list[int]:
        """Return a bitmask for each combination of ``chunk_errors`` positions to ignore in a chunk."""
        positions = np.arange(self.chunk_length)
        is_masked = np.array(
            [
                np.isin(positions, errors)
                for errors in combinations(positions, self.chunk_errors)
            ]
        )
        return self.pack(is_masked * (2**self.bits - 1)).ravel().tolist()

    def distances(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the Hamming distance from ``signature`` to each candidate, counted in values rather than bits."""
        differences = (candidates ^ signature).view(np.uint64)
        for step in range(self.bits.bit_length() - 1):
            differences |= differences >> (1 << step)
        low_bit_mask = sum(
            1 << position * self.bits for position in range(self.chunk_length)
        )
        return np.bitwise_count(differences & low_bit_mask).sum(axis=-1)


def index_cells(
    signatures: DataFrame, layout: SignatureLayout, scratch: ScratchDirectory
) -> DataFrame:
    """Return (``node``, ``cell``) rows such that nodes whose signatures share an index key share a cell.

    The cell id is the smallest node with that key, so the many keys shared by near-duplicates collapse into few cells.
    """
    index_keys = (
        signatures.select("node", F.posexplode("signature").alias("chunk", "word"))
        .withColumn(
            "mask", F.explode(nested_literal(layout.error_masks(), "array<long>"))
        )
        .select(
            "node",
            F.xxhash64("chunk", "mask", F.col("word").bitwiseOR(F.col("mask"))).alias(
                "key"
            ),
        )
    )
    shared_keys = scratch.store(
        index_keys.groupBy("key")
        .agg(F.count("*").alias("n_nodes"), F.min("node").alias("cell"))
        .filter("n_nodes > 1")
    )
    return scratch.store(
        salted_join(index_keys, shared_keys, "key", "n_nodes", F.col("node"))
        .select("node", "cell")
        .distinct()
    )


def hamming_components(
    signatures: DataFrame,
    cells: DataFrame,
    layout: SignatureLayout,
    distance: int,
    candidate_filter: CandidateFilter,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` within ``distance`` of another node in one of its cells.

    All pairs within the layout's radius are covered. With a larger ``distance``, pairs beyond the radius are linked
    only if they happen to share a cell.
    """
    linker = ChunkLinker(
        signatures.select("node", "signature"),
        partial(_make_hamming_matcher, layout, distance),
        candidate_filter,
        scratch,
    )
    return linker.components(
        cells.select(
            F.col("cell").alias("group"), "node", F.lit(layout.chunks).alias("size")
        )
    )


def _make_hamming_matcher(
    layout: SignatureLayout, distance: int, members: pa.Table
) -> LinkPredicate:
    signatures = arrays.flatten_list_column(members["signature"]).reshape(
        len(members), layout.chunks
    )
    return (
        lambda probe, candidates: layout.distances(
            signatures[probe], signatures[candidates]
        )
        <= distance
    )
