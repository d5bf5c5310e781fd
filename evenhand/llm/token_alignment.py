"""Token alignment between two tokenizers over a corpus, for transferring logits or embeddings between vocabularies.

Token boundaries shared by both tokenizers split a text into *groups*, and two tokens with overlapping byte spans form
a *link*. Neither tokenizer looks past a word boundary, so each task aligns every distinct word once and builds the
per-text results from those alignments. Texts are never shuffled; only id pair counts are.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.llm import arrays
from evenhand.llm.frames import (
    left_join_as_struct,
    limit_arrow_batch_bytes,
    salted_join,
    unused_column_name,
    with_struct_fields,
)
from evenhand.llm.scratch import store
from evenhand.llm.token_groups import Group, TokenizerPair

# Bytes of text to buffer before aligning. A larger buffer deduplicates more repeated words.
BUFFER_BYTES = 32 << 20
# Broadcast the counts for up to this many id pairs (17 bytes each). Above that, join them to the links.
MAX_BROADCAST_PAIRS = 4_000_000
_WORDS_PER_CALL = 128
_SLICE_BYTES = 1 << 20
_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary"
_LINK = np.dtype([("pair", "<i8"), ("n", "<u4")])


def align_tokens(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Encode each text with both tokenizers, with a leading space and no special tokens, and align the tokens.

    Returns one row per input row with ``doc_id``, the counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, ``groups``
    serialized as ``a1,a2|b1;a3|b2,b3``, and ``links`` packed for :func:`count_links` and :func:`score_links`.

    A text has no tokens if it is null, empty, or fails a byte-exact round trip through either tokenizer. Duplicate
    rows and null ids are kept, other columns are ignored, and empty input gives empty output. Texts are never
    truncated, so memory use is proportional to text length.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    pair_broadcast = docs.sparkSession.sparkContext.broadcast(replace(pair))
    prefixed_text = F.when(
        F.col("text") != "", F.concat(F.lit(" "), F.try_validate_utf8("text"))
    ).cast("binary")
    texts = docs.select(F.col("doc_id").cast("long"), prefixed_text.alias("spaced"))
    return texts.mapInArrow(partial(_align_partition, pair_broadcast), _ALIGNED)


def count_links(aligned: DataFrame) -> DataFrame:
    """Return the link ``count`` per ``a_id`` and ``b_id``, with ``is_best`` marking each B id's highest count."""
    counts = store(
        aligned.select("links")
        .mapInArrow(_count_pairs, "pair long, n long")
        .groupBy("pair")
        .agg(F.sum("n").alias("count"))
        .selectExpr(
            "int(pair >> 32) AS a_id", f"int(pair & {2**32 - 1}) AS b_id", "count"
        ),
        "link-counts",
    )
    # Each window partition is bounded by the size of A's vocabulary.
    return counts.withColumn(
        "is_best", F.expr("count = max(count) OVER (PARTITION BY b_id)")
    )


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n_best`` (links whose id pair is best in ``counts``) and ``count_sum`` (pair counts summed over all links).

    All pairs tied for a B id's highest count are best. Pairs missing from ``counts`` count as 0.
    """
    pair_counts = counts.selectExpr(
        "bigint(a_id) << 32 | b_id AS pair", "count", "is_best"
    )
    if counts.count() > MAX_BROADCAST_PAIRS:
        return _score_links_by_join(aligned, store(pair_counts, "link-counts"))
    sorted_counts = pair_counts.toArrow().sort_by("pair")
    # Append a sentinel larger than any pair so that searchsorted indices stay in bounds.
    sentinels = (np.iinfo(np.int64).max, 0, False)
    lookup_broadcast = aligned.sparkSession.sparkContext.broadcast(
        [
            np.append(values.to_numpy(), sentinel)
            for values, sentinel in zip(sorted_counts.columns, sentinels)
        ]
    )

    @F.arrow_udf("n_best long, count_sum long")
    def score_batch(packed: pa.Array) -> pa.Array:
        (links, offsets), (pairs, totals, is_best) = (
            _unpack_links(packed),
            lookup_broadcast.value,
        )
        encoded = pa.array(links["pair"]).dictionary_encode()
        indices = np.searchsorted(pairs, encoded.dictionary.to_numpy())[
            encoded.indices.to_numpy()
        ]
        matched_counts = links["n"].astype(np.int64) * (pairs[indices] == links["pair"])
        sums = [
            pa.array(_sums(matched_counts * values[indices], offsets))
            for values in (is_best, totals)
        ]
        return pa.StructArray.from_arrays(sums, ["n_best", "count_sum"])

    return with_struct_fields(aligned, score_batch("links"))


def _score_links_by_join(aligned: DataFrame, pair_counts: DataFrame) -> DataFrame:
    row_id_col = unused_column_name(aligned, "row")
    scores_col = unused_column_name(aligned, "found")
    indexed = store(
        aligned.withColumn(row_id_col, F.monotonically_increasing_id()), "alignments"
    )
    links = indexed.select(F.col(row_id_col).alias("row"), "links").mapInArrow(
        _explode_links, "row long, pair long, n long"
    )
    row_scores = (
        salted_join(links, pair_counts, "pair", "count", F.col("row"))
        .groupBy("row")
        .agg(
            F.expr("sum(n * int(is_best)) AS n_best"),
            F.expr("sum(n * count) AS count_sum"),
        )
    )
    totals = {
        name: F.coalesce(F.col(scores_col)[name], F.lit(0))
        for name in ("n_best", "count_sum")
    }
    return (
        left_join_as_struct(indexed, row_scores, {"row": F.col(row_id_col)}, scores_col)
        .withColumns(totals)
        .drop(row_id_col, scores_col)
    )


def _unpack_links(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.byte_view(packed)
    return data.view(_LINK), offsets // _LINK.itemsize


def _explode_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links, offsets = _unpack_links(batch["links"])
        row_ids = np.repeat(batch["row"].to_numpy(), np.diff(offsets))
        yield pa.record_batch(
            {"row": row_ids, "pair": links["pair"], "n": links["n"].astype(np.int64)}
        )


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links, _ = _unpack_links(batch["links"])
        encoded = pa.array(links["pair"]).dictionary_encode()
        totals = np.bincount(encoded.indices.to_numpy(), links["n"]).astype(np.int64)
        yield pa.record_batch({"pair": encoded.dictionary, "n": totals})


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(arrays.lengths_to_offsets(values)[offsets])


def _align_partition(
    pair: Broadcast[TokenizerPair], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer threads, since Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= BUFFER_BYTES:
            yield from _align_texts(pair.value, pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield from _align_texts(pair.value, pa.concat_batches(buffer))


def _align_texts(
    pair: TokenizerPair, texts: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    data, offsets = arrays.byte_view(texts["spaced"])
    is_word_start = np.append((data == 0x20) & pair.keeps_words_apart, True)
    is_word_start[1:-1] &= _may_end_word(data)[:-1]
    # B encodes a lone space as no tokens, so keep a trailing space attached to the last word.
    is_word_start[offsets[1:] - 1] = False
    is_word_start[offsets] = True
    word_bounds = np.flatnonzero(is_word_start)
    words = _to_binary_array(word_bounds, data).dictionary_encode()

    lexicon = _Lexicon(pair, words.dictionary)
    word_ids = words.indices.to_numpy()
    text_offsets = np.searchsorted(word_bounds, offsets)
    for chunk in arrays.chunks(texts["spaced"], _SLICE_BYTES):
        chunk_offsets = text_offsets[chunk.start : chunk.stop + 1]
        columns = lexicon.assemble(
            word_ids[chunk_offsets[0] : chunk_offsets[-1]],
            chunk_offsets - chunk_offsets[0],
        )
        yield pa.record_batch({"doc_id": texts["doc_id"][chunk], **columns})


def _may_end_word(data: np.ndarray) -> np.ndarray:
    """Flag bytes that cannot end a whitespace character. Non-ASCII characters are checked by their UTF-8 lead byte."""
    is_non_whitespace = data > 0x20
    is_non_whitespace[1:] &= data[:-1] != 0xC2
    is_non_whitespace[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    return is_non_whitespace


def _to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


class _Lexicon:
    """Lookup tables from distinct words to group ids, and from group ids to token counts, serialized form and links."""

    def __init__(self, pair: TokenizerPair, words: pa.Array) -> None:
        group_to_id: dict[Group, int] = defaultdict(count().__next__)
        lengths, group_ids = [np.zeros(0, np.int64)], []
        for group_counts, groups in _align_words(pair, words):
            lengths.append(group_counts)
            group_ids.extend(map(group_to_id.__getitem__, groups))
        self._n_groups = np.concatenate(lengths)
        self._members = np.array(group_ids, np.int32)
        self._first_member = arrays.lengths_to_offsets(self._n_groups)

        self._n_a, self._n_b = (
            np.array([len(group[side]) for group in group_to_id], np.int64)
            for side in (0, 1)
        )
        serialized = [
            "|".join(",".join(map(str, ids)) for ids in group) for group in group_to_id
        ]
        self._written = pa.array(serialized, pa.string())
        self._n_links = self._n_a + self._n_b - 1
        self._first_link = arrays.lengths_to_offsets(self._n_links)
        links = [
            a_id << 32 | b_id
            for group in group_to_id
            for a_id, b_id in pair.links(group)
        ]
        self._pairs, self._links = np.unique(
            np.array(links, np.int64), return_inverse=True
        )

    def assemble(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> dict[str, np.ndarray | pa.Array]:
        """Build the output columns from each text's word ids. A text has no groups if any of its words has none."""
        is_lossless = _sums(self._n_groups[words] == 0, offsets) == 0
        n_groups = self._n_groups[words] * np.repeat(is_lossless, np.diff(offsets))
        groups = self._members[
            arrays.concat_ranges(self._first_member[words], n_groups)
        ]
        offsets = arrays.lengths_to_offsets(n_groups)[offsets]
        n_links = _sums(self._n_links[groups], offsets)
        return {
            "n_a": _sums(self._n_a[groups], offsets),
            "n_b": _sums(self._n_b[groups], offsets),
            "n_groups": np.diff(offsets),
            "n_links": n_links,
            "groups": pc.binary_join(
                arrays.to_list_array(offsets, self._written.take(groups)), ";"
            ),
            "links": self._packed(
                self._links[
                    arrays.concat_ranges(
                        self._first_link[groups], self._n_links[groups]
                    )
                ],
                n_links,
            ),
        }

    def _packed(self, links: np.ndarray, n_links: np.ndarray) -> pa.Array:
        """Pack each text's distinct id pairs and their link counts into one binary value."""
        text_keys = np.arange(len(n_links) + 1) << 32
        keys, counts = np.unique(
            np.repeat(text_keys[:-1], n_links) | links, return_counts=True
        )
        records = np.empty(len(keys), _LINK)
        records["pair"], records["n"] = self._pairs[keys & 0xFFFFFFFF], counts
        return _to_binary_array(
            np.searchsorted(keys, text_keys) * _LINK.itemsize, records.view(np.uint8)
        ).cast(pa.binary())


def _align_words(
    pair: TokenizerPair, words: pa.Array
) -> Iterator[tuple[np.ndarray, list[Group]]]:
    """Align words in batches, yielding the group count per word and the groups of each batch.

    A word that may end in whitespace ends its batch. A batch that fails to round-trip is retried word by word.
    """
    data, offsets = arrays.byte_view(words)
    is_batch_end = ~_may_end_word(data)[offsets[1:] - 1]
    is_batch_end[_WORDS_PER_CALL - 1 :: _WORDS_PER_CALL] = is_batch_end[-1:] = True
    for batch_start, batch_end in pairwise([0, *np.flatnonzero(is_batch_end) + 1]):
        bounds = offsets[batch_start : batch_end + 1]
        if aligned := pair.groups(data[bounds[0] : bounds[-1]].tobytes()):
            yield np.diff(
                np.searchsorted(aligned[0], bounds - bounds[0], "right")
            ), aligned[1]
            continue
        for start, end in pairwise(bounds):
            _, groups = pair.groups(data[start:end].tobytes()) or ([], [])
            yield np.array([len(groups)]), groups
