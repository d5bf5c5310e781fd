"""Deduplicate substrings by ranking suffixes with distributed prefix doubling.

A suffix's initial rank is its first eight bytes. Each step pairs that rank with the rank at an increasing offset,
then Spark sorts the pairs and assigns equal pairs the same new rank. Unique suffixes are pruned, and iteration
stops at the length threshold, where suffixes with the same rank start with the same ``min_length`` bytes.

Suffixes are stored in blocks of similar regions. Each block deduplicates its pairs before the shuffle, so a passage
adds one row per block regardless of its frequency. Pairs in windows that cannot occur in another block are ranked
locally. Only the first step reads the raw bytes. Each step persists its suffix equivalence classes for the next.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenhand.llm import arrays
from evenhand.llm.copies import distinct_texts, find_exact_duplicates
from evenhand.llm.frames import (
    left_join_as_struct,
    limit_arrow_batch_bytes,
    digest,
    let,
    unused_column_name,
    task_count,
    text_or_empty,
)
from evenhand.llm.scratch import ScratchDirectory, store
from evenhand.llm.shared_regions import (
    MAX_REGION_WINDOWS,
    find_shared_regions,
    compute_window_anchors,
)
from evenhand.plans.shared_blocks import rebatch_by_size

BLOCK_BYTES = 1 << 18
BLOCKS_PER_TASK = 16
# Approximate maximum number of blocks that send the same pair to one task (a lane is a salt bucket).
BLOCKS_PER_LANE = 1 << 16
# Batch size, in bytes, for ranking sorted pairs.
RANKING_BYTES = 16 << 20
# Bits reserved for a position within a block, so that a block id and a position pack into one integer.
_BITS = 20
_MASK = (1 << _BITS) - 1
_REGIONS = "doc_ids array<long>, starts array<int>, sizes array<long>"
_PAIRS = "head long, tail long, place long"
_PARCELS = "block long, parcel binary"
_RANK = np.dtype([("class", "<i4"), ("rank", "<i8")])
_STEP = f"block long, {_REGIONS}, exposed binary, leaders binary, pairs binary"


def remove_repeats(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Remove every substring of ``min_length`` UTF-8 bytes that also occurs in a document with a smaller id.

    Each row is returned with ``removed``, its maximal removed spans as byte offsets (end exclusive), and ``kept``,
    the remaining bytes. ``kept`` is binary because a span may split a multibyte character. Matches are evaluated on
    the original input and never cross document boundaries. Repeats within a single document are ignored.

    Null text is treated as empty. Duplicate rows get the same result and are not matched against each other. Rows
    with a null id are excluded from matching and kept intact, as are all but one of the distinct texts that share
    an id. Empty input produces empty output. Texts are never truncated, and use memory proportional to their length.
    """
    if not 8 < min_length <= MAX_REGION_WINDOWS:
        raise ValueError(f"min_length must be from 9 to {MAX_REGION_WINDOWS}.")
    limit_arrow_batch_bytes(docs.sparkSession)
    with ScratchDirectory(docs.sparkSession, "suffixes") as scratch:
        copies = find_exact_duplicates(docs, scratch).filter(
            F.col("n_bytes") >= min_length
        )
        total_bytes = (
            copies.filter("doc_id = first_id").agg(F.sum("n_bytes")).first()[0] or 0
        )
        regions = scratch.store(
            find_shared_regions(distinct_texts(docs, copies), min_length, total_bytes)
        )
        duplicate_doc_spans = copies.filter("doc_id > first_id").selectExpr(
            "doc_id", "0 AS start", "n_bytes AS end"
        )
        spans = _find_repeated_spans(regions, min_length, scratch).unionByName(
            duplicate_doc_spans
        )
        removals = store(
            _merge_spans(spans).join(copies.select("doc_id", "digest"), "doc_id"),
            "repeats",
        )

    match_column = unused_column_name(docs, "found")
    join_keys = {"doc_id": F.col("doc_id"), "digest": digest(text_or_empty())}
    removed = F.coalesce(F.col(match_column)["removed"], F.array())
    return (
        left_join_as_struct(
            docs, removals.hint("shuffle_hash"), join_keys, match_column
        )
        .withColumns(
            {
                "removed": removed,
                "kept": _remove_spans(text_or_empty().cast("binary"), removed),
            }
        )
        .drop(match_column)
    )


def _find_repeated_spans(
    regions: DataFrame, min_length: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return byte ranges (``doc_id``, ``start``, ``end``) of windows found in an earlier document. They may overlap."""
    total_bytes = regions.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    n_partitions = task_count(
        regions.sparkSession, total_bytes, BLOCK_BYTES * BLOCKS_PER_TASK
    )
    index_in_partition = F.monotonically_increasing_id().bitwiseAND(_MASK)
    blocks = scratch.store(
        regions.repartitionByRange(n_partitions, "sketch", "doc_id", "start")
        .sortWithinPartitions("sketch")
        .mapInArrow(_pack_blocks, f"{_REGIONS}, content binary")
        .withColumn(
            "block",
            F.shiftleft(F.spark_partition_id().cast("long"), _BITS)
            + index_in_partition,
        )
    )

    def with_ranks(blocks: DataFrame, pairs: DataFrame, label: str) -> DataFrame:
        ranks = scratch.store(_rerank(pairs, label, n_partitions))
        return blocks.repartition(n_partitions, "block").join(
            ranks.hint("merge"), "block", "left"
        )

    blocks = with_ranks(
        blocks,
        blocks.mapInArrow(partial(_anchor_pairs, min_length=min_length), _PAIRS),
        "place",
    )
    prefix_lengths = [
        min(min_length, 8 << step)
        for step in range(((min_length - 1) // 4).bit_length())
    ]
    for known, length in pairwise(prefix_lengths):
        step = scratch.store(
            blocks.mapInArrow(
                partial(_prefix_doubling_step, known, length, min_length), _STEP
            )
        )
        fields = ["head", "tail", "place", "doc_id"][: 3 + (length == min_length)]
        pairs = step.select("pairs").mapInArrow(
            partial(_unpack_pairs, fields), ", ".join(f"{f} long" for f in fields)
        )
        blocks = with_ranks(step.drop("pairs"), pairs, label=fields[-1])
    return blocks.mapInArrow(
        partial(_find_duplicate_windows, min_length), "doc_id long, start int, end int"
    )


def _rerank(pairs: DataFrame, label: str, n_partitions: int) -> DataFrame:
    """Sort the pairs, rank each run of equal pairs by its minimum ``label``, and group the ranks by block.

    Ranks are only compared for equality, so no global sort is needed. Pairs that occur only once get no rank.
    """
    lanes = math.ceil(n_partitions * BLOCKS_PER_TASK / BLOCKS_PER_LANE)
    if lanes == 1:
        # XORing the tail's hash into the head preserves pair (in)equality and lets Spark radix-sort on one column.
        mixed = pairs.repartition(n_partitions, "head", "tail").withColumn(
            "head", F.expr("head ^ xxhash64(tail)")
        )
        packed_ranks = mixed.sortWithinPartitions("head").mapInArrow(
            partial(_rank_runs, label), _PARCELS
        )
    else:
        packed_ranks = _rank_with_salting(pairs, label, n_partitions, lanes).mapInArrow(
            _pack_ranks, _PARCELS
        )
    return (
        packed_ranks.repartition(n_partitions, "block")
        .groupBy("block")
        .agg(F.collect_list("parcel").alias("ranked"))
    )


def _rank_runs(
    label: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rank pairs in a single streaming pass. The input must be sorted by ``head``."""
    for pairs in _rebatch_by_head(batches):
        starts = _find_pair_starts(pairs)
        if len(starts) > len(arrays.run_starts(pairs["head"].to_numpy())):
            pairs = pairs.sort_by([("head", "ascending"), ("tail", "ascending")])
            starts = _find_pair_starts(pairs)
        lengths = np.diff(starts, append=len(pairs))
        is_repeated = np.repeat(lengths > 1, lengths)
        ranks = np.repeat(np.minimum.reduceat(pairs[label].to_numpy(), starts), lengths)
        yield _group_ranks_by_block(
            pairs["place"].to_numpy()[is_repeated], ranks[is_repeated]
        )


def _find_pair_starts(pairs: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(
        arrays.is_run_start(pairs["head"].to_numpy())
        | arrays.is_run_start(pairs["tail"].to_numpy())
    )


def _rebatch_by_head(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted pairs so that rows with the same ``head`` stay in one batch."""
    pending: list[pa.RecordBatch] = []
    for batch in rebatch_by_size(batches, RANKING_BYTES):
        pairs = pa.concat_batches([*pending, batch])
        last_start = arrays.run_starts(pairs["head"].to_numpy())[-1]
        pending = [pairs[last_start:]]
        yield pairs[:last_start]
    yield from pending


def _pack_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        _group_ranks_by_block(batch["place"].to_numpy(), batch["rank"].to_numpy())
        for batch in rebatch_by_size(batches, RANKING_BYTES)
    )


def _group_ranks_by_block(
    global_positions: np.ndarray, ranks: np.ndarray
) -> pa.RecordBatch:
    """Pack ranks into one binary row per block, so Spark can shuffle and store them without per-rank overhead."""
    order = np.argsort(global_positions)
    records = np.empty(len(global_positions), _RANK)
    records["class"], records["rank"] = global_positions[order] & _MASK, ranks[order]
    block_ids = global_positions[order] >> _BITS
    block_starts = arrays.run_starts(block_ids)
    packed = pa.array(
        [part.tobytes() for part in np.split(records, block_starts)[1:]], pa.binary()
    )
    return pa.record_batch({"block": block_ids[block_starts], "parcel": packed})


def _unpack_ranks(block: pa.StructScalar) -> np.ndarray:
    return np.frombuffer(b"".join(block["ranked"].as_py() or []), _RANK)


def _rank_with_salting(
    pairs: DataFrame, label: str, n_partitions: int, lanes: int
) -> DataFrame:
    """Rank pairs with a two-stage salted aggregation to avoid skew, since a hot pair may occur in every block.

    Rows are spread over ``lanes`` salt buckets, and only partial aggregates are combined across buckets.
    """
    pair_window = Window.partitionBy("head", "tail")
    keys = ["head", "tail", "lane"]
    salted = pairs.withColumn(
        "lane", F.pmod(F.xxhash64("place"), F.lit(lanes))
    ).repartition(n_partitions, *keys)
    ranks_by_salt = (
        salted.groupBy(*keys)
        .agg(F.min(label).alias("rank"), F.count("*").alias("blocks"))
        .repartition(n_partitions, "head", "tail")
        .withColumns(
            {
                "rank": F.min("rank").over(pair_window),
                "blocks": F.sum("blocks").over(pair_window),
            }
        )
        .filter("blocks > 1")
    )
    return salted.join(ranks_by_salt.hint("merge"), keys).select("place", "rank")


class _SuffixClasses:
    """A block's suffixes, grouped into equivalence classes by their first ``length`` bytes.

    ``leaders`` maps each position to the first position in its class, or to -1 once it is known to be unique. A leader
    is ``shared`` if its class may also occur in another block. Only shared leaders have a valid entry in ``ranks``.
    """

    def __init__(self, block: pa.StructScalar, length: int) -> None:
        sizes = block["sizes"].values.to_numpy()
        self.block = block
        self.offsets = arrays.lengths_to_offsets(sizes)
        self.region = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        size = len(self.region)
        if length == 8:
            self.ranks = arrays.sliding_uint64(_block_content(block)).astype(np.int64)
            self.shared = np.ones(size, bool)
            self.classify(self.ranks, np.arange(size))
            return
        self.leaders = _unpack_leaders(block["leaders"].as_buffer())
        self.ranks = np.zeros(size, np.int64)
        self.shared = np.zeros(size, bool)
        global_ranks = _unpack_ranks(block)
        self.ranks[global_ranks["class"]], self.shared[global_ranks["class"]] = (
            global_ranks["rank"],
            True,
        )
        self.leaders[
            (np.bincount(self.leaders + 1, minlength=size + 1)[1:] == 1) & ~self.shared
        ] = -1

    def classify(self, keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Group ascending ``positions`` into new classes by key and return the class leaders."""
        codes, is_first = arrays.factorize(keys)
        class_leaders = positions[is_first]
        self.leaders = np.full(len(self.region), -1, np.int32)
        self.leaders[positions] = class_leaders[codes]
        return class_leaders

    def documents(self, positions: np.ndarray) -> np.ndarray:
        return self.block["doc_ids"].values.to_numpy()[self.region[positions]]

    def first_documents(self) -> np.ndarray:
        """Return the minimum document id of each class, indexed by its leader."""
        min_doc_ids = np.full(len(self.region), np.iinfo(np.int64).max)
        active = np.flatnonzero(self.leaders >= 0)
        np.minimum.at(min_doc_ids, self.leaders[active], self.documents(active))
        return min_doc_ids


def _pack_leaders(leaders: np.ndarray) -> bytes:
    """Run-length encode each position's distance to its leader, which is constant across a repeated passage."""
    distances = np.where(
        leaders < 0, -1, np.arange(len(leaders), dtype=np.int32) - leaders
    )
    starts = arrays.run_starts(distances)
    return np.array(
        [distances[starts], np.diff(starts, append=len(leaders))], np.int32
    ).tobytes()


def _unpack_leaders(packed: pa.Buffer) -> np.ndarray:
    distances = np.repeat(*np.frombuffer(packed, np.int32).reshape(2, -1))
    return np.where(
        distances < 0, -1, np.arange(len(distances), dtype=np.int32) - distances
    )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.chunks(batch["content"], BLOCK_BYTES):
            regions = batch[chunk]
            data, offsets = arrays.byte_view(regions["content"])
            fields = {
                "doc_ids": regions["doc_id"],
                "starts": regions["start"],
                "sizes": np.diff(offsets),
            }
            packed = {
                name: arrays.to_list_array(np.array([0, len(regions)]), values)
                for name, values in fields.items()
            }
            yield pa.record_batch({**packed, "content": [data.tobytes()]})


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (block for batch in batches for block in batch.to_struct_array())


def _block_content(block: pa.StructScalar) -> np.ndarray:
    return np.frombuffer(block["content"].as_buffer(), np.uint8)


def _compute_block_anchors(
    block: pa.StructScalar, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct anchors, the bounds of its anchor runs, and each run's index into those anchors.

    Anchor 0 is reserved for windows that cross a region boundary, since they don't exist in any source text.
    """
    anchors = compute_window_anchors(_block_content(block), min_length) | 1
    boundaries = np.cumsum(block["sizes"].values.to_numpy())[:-1]
    anchors[
        arrays.concat_ranges(
            boundaries - min_length + 1, np.full(len(boundaries), min_length - 1)
        )
    ] = 0
    starts = arrays.run_starts(anchors)
    distinct_anchors, anchor_indices = np.unique(anchors[starts], return_inverse=True)
    return (
        distinct_anchors.view(np.int64),
        np.append(starts, len(anchors)),
        anchor_indices,
    )


def _anchor_pairs(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield anchors as pairs, so that ranking them identifies the windows that may occur in another block."""
    for block in _iter_blocks(batches):
        anchors, _, _ = _compute_block_anchors(block, min_length)
        global_positions = block["block"].as_py() << _BITS | np.arange(len(anchors))
        yield pa.record_batch(
            {"head": anchors, "tail": np.zeros_like(anchors), "place": global_positions}
        ).filter(anchors != 0)


def _find_candidate_windows(block: pa.StructScalar, min_length: int) -> bytes:
    """Return interleaved start and end offsets for the runs of windows whose anchor occurs in another block."""
    _, bounds, anchor_indices = _compute_block_anchors(block, min_length)
    is_candidate = np.isin(anchor_indices, _unpack_ranks(block)["class"])
    return (
        bounds[np.diff(is_candidate, prepend=False, append=False)]
        .astype(np.int32)
        .tobytes()
    )


def _prefix_doubling_step(
    known: int, length: int, min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Refine each block's classes from ``known`` to ``length`` bytes and emit the rank pairs other blocks may share."""
    for block in _iter_blocks(batches):
        suffixes = _SuffixClasses(block, known)
        region = suffixes.region
        count = len(suffixes.region) - length + 1
        heads = suffixes.leaders[:count]
        tails = suffixes.leaders[length - known :][:count]
        active = np.flatnonzero(
            ((heads | tails) >= 0) & (region[:count] == region[length - 1 :])
        )
        class_leaders = suffixes.classify(
            heads[active].astype(np.int64) << _BITS | tails[active], active
        )

        windows = (
            _find_candidate_windows(block, min_length)
            if known == 8
            else block["exposed"].as_py()
        )
        starts, ends = np.frombuffer(windows, np.int32).reshape(-1, 2).T
        is_candidate = np.zeros(len(region) + 1, bool)
        is_candidate[
            suffixes.leaders[
                arrays.concat_ranges(starts, ends - starts + min_length - length)
            ]
        ] = True
        to_shuffle = class_leaders[
            is_candidate[class_leaders]
            & suffixes.shared[heads[class_leaders]]
            & suffixes.shared[tails[class_leaders]]
        ]
        pairs = [
            suffixes.ranks[heads[to_shuffle]],
            suffixes.ranks[tails[to_shuffle]],
            block["block"].as_py() << _BITS | to_shuffle,
        ]
        if length == min_length:
            pairs.append(suffixes.first_documents()[to_shuffle])
        passthrough = {
            name: pa.repeat(block[name], 1)
            for name in ("block", "doc_ids", "starts", "sizes")
        }
        packed = {
            "exposed": windows,
            "leaders": _pack_leaders(suffixes.leaders),
            "pairs": np.array(pairs).tobytes(),
        }
        yield pa.record_batch(
            passthrough | {name: [content] for name, content in packed.items()}
        )


def _unpack_pairs(
    fields: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        yield pa.record_batch(
            list(
                np.frombuffer(block["pairs"].as_py(), np.int64).reshape(len(fields), -1)
            ),
            fields,
        )


def _find_duplicate_windows(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the byte ranges of windows that also occur in an earlier document.

    After the final step, a shared class's rank is its minimum document id across all blocks.
    """
    for block in _iter_blocks(batches):
        suffixes = _SuffixClasses(block, min_length)
        min_doc_ids = np.where(
            suffixes.shared, suffixes.ranks, suffixes.first_documents()
        )
        active = np.flatnonzero(suffixes.leaders >= 0)
        duplicates = active[
            min_doc_ids[suffixes.leaders[active]] < suffixes.documents(active)
        ]
        runs = arrays.run_starts(duplicates - np.arange(len(duplicates)))
        regions = suffixes.region[duplicates[runs]]
        starts = (
            duplicates[runs]
            - suffixes.offsets[regions]
            + block["starts"].values.to_numpy()[regions]
        )
        ends = starts + np.diff(runs, append=len(duplicates)) + min_length - 1
        yield pa.record_batch(
            {
                "doc_id": suffixes.documents(duplicates[runs]),
                "start": starts.astype(np.int32),
                "end": ends.astype(np.int32),
            }
        )


def _merge_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("run", F.count_if("opens").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("span")).alias("removed"))
    )


def _remove_spans(content: Column, runs: Column) -> Column:
    """Remove the byte ranges in ``runs``. Casting between binary and string is lossless, even for invalid UTF-8."""

    def extract_gaps(data: Column) -> Column:
        starts = F.array_prepend(runs["end"], 0)
        ends = F.array_append(runs["start"], F.octet_length(data))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    return F.array_join(let(content, extract_gaps), "").cast("binary")
