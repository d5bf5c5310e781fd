"""Build sets of word shingles (n-grams) for measuring document similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from evenhand.llm import arrays


def shingle_set(text: Column, width: int, share: float = 1.0) -> Column:
    """Return the distinct ``width``-word shingles of a text as 64-bit hashes.

    Text is tokenized on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``width`` words
    produces a single shingle, and a text with no words produces none. ``share`` samples the shingles by keeping
    only those in that lowest fraction of the hash range.
    """
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))

    @F.arrow_udf("array<long>")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                shingle_sets(texts[chunk], width, max_hash)
                for chunk in arrays.chunks(texts)
            ]
        )

    return shingles(text)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offsets into it."""
    space = pa.scalar(" ", texts.type)
    data, offsets = arrays.byte_view(
        pc.binary_join_element_wise(pc.ascii_lower(texts), space, space)
    )
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    return arrays.hash_spans(data, starts, ends - starts), np.searchsorted(
        starts, offsets
    )


def shingle_sets(
    texts: pa.Array, width: int, max_hash: np.uint64 | int = 2**64 - 1
) -> pa.ListArray:
    """Compute :func:`shingle_set` for an in-memory Arrow array of texts."""
    word_hashes, offsets = _hash_words(texts)
    n_words = np.diff(offsets)
    # Zero-pad each text so that one with fewer than ``width`` words still fills a shingle.
    text_starts = offsets[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(word_hashes) + width * (len(texts) + 1), np.uint64)
    padded[arrays.concat_ranges(text_starts, n_words)] = word_hashes
    hashes = np.zeros(len(padded) - width, np.uint64)
    for position in range(width):
        hashes = (
            hashes * arrays.GOLDEN_GAMMA + padded[position : position + len(hashes)]
        )

    counts = np.maximum(n_words - width + 1, n_words > 0)
    hashes = arrays.mix64(hashes[arrays.concat_ranges(text_starts, counts)])
    bounds = arrays.lengths_to_offsets(counts)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[start:end].sort()
    keep_mask = arrays.is_run_start(hashes)
    keep_mask[bounds[:-1][counts > 0]] = True
    keep_mask &= hashes <= max_hash
    return arrays.to_list_array(
        arrays.lengths_to_offsets(keep_mask)[bounds], hashes[keep_mask].view(np.int64)
    )
