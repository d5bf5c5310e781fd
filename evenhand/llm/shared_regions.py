"""Prefilter text that cannot contain a duplicate substring before sorting suffixes.

Each window of ``min_length`` bytes has an *anchor* (a minimizer): the minimum hash of its substrings of about half
that length. Identical windows have identical anchors, so a window with a unique anchor is itself unique.
Adjacent windows usually share an anchor, so there are far fewer anchors than bytes. Hash collisions can cause
false positives, but never false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.llm import arrays
from evenhand.llm.frames import shuffle_partitions

TEXT_BYTES_PER_BUCKET = 4 << 20
# On average, one in this many anchors starts a region. Content-defined boundaries split copies alike at any offset.
ANCHORS_PER_REGION = 16
# Longer regions are split into overlapping segments of at most this many windows.
MAX_REGION_WINDOWS = 1 << 14

_ANCHORS = "bucket int, anchor array<int>, doc_id array<long>, start array<int>, windows array<int>, known array<boolean>"
_RUNS = "doc_id long, start int, windows int, anchor int"
_REGIONS = "doc_id long, start int, sketch int, content binary"


def find_shared_regions(
    texts: DataFrame, min_length: int, total_bytes: int
) -> DataFrame:
    """Return regions of ``texts`` covering every ``min_length``-byte window that occurs in multiple documents.

    Each region has a ``doc_id``, a ``start``, its ``content``, and a ``sketch`` that similar regions tend to share.
    """
    n_partitions = shuffle_partitions(texts.sparkSession)
    buckets = n_partitions * max(
        1, math.ceil(total_bytes / TEXT_BYTES_PER_BUCKET / n_partitions)
    )
    runs = (
        texts.mapInArrow(
            partial(_bucket_anchors, min_length=min_length, buckets=buckets), _ANCHORS
        )
        # With so few buckets per partition, hash partitioning would cause significant skew.
        .repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_filter_repeated_anchors, _RUNS)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("runs"))
    )
    return texts.join(runs.hint("merge"), "doc_id").mapInArrow(
        partial(_extract_regions, min_length=min_length), _REGIONS
    )


def compute_window_anchors(data: np.ndarray, min_length: int) -> np.ndarray:
    """Return the anchor of each ``min_length``-byte sliding window in ``data``."""
    ngram_length = max(8, min_length // 2 + 1)
    words = arrays.sliding_uint64(data).copy()
    n_ngrams = len(data) - ngram_length + 1
    hashes = np.zeros(n_ngrams, np.uint64)
    for offset in [*range(0, ngram_length - 8, 8), ngram_length - 8]:
        hashes ^= hashes >> 32
        hashes += words[offset : offset + n_ngrams]
        hashes *= arrays.GOLDEN_GAMMA
    covered, width = 1, min_length - ngram_length + 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _anchor_runs(
    batch: pa.RecordBatch, min_length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Run-length encode window anchors, yielding arrays of anchors, document ids, start offsets and window counts."""
    for chunk in arrays.chunks(batch["text"], arrays.CHUNK_BYTES // 4):
        data, offsets = arrays.byte_view(batch["text"][chunk])
        if len(data) < min_length:
            continue
        anchors = compute_window_anchors(data, min_length)
        window_ends = np.maximum(offsets[1:] - min_length + 1, offsets[:-1])
        is_start = arrays.is_run_start(anchors)
        boundaries = np.concatenate([offsets, window_ends])
        is_start[boundaries[boundaries < len(anchors)]] = True
        starts = np.flatnonzero(is_start)
        n_windows = np.diff(starts, append=len(anchors))
        rows = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts < window_ends[rows]
        starts, rows = starts[in_bounds], rows[in_bounds]
        yield anchors[starts], batch["doc_id"][chunk].to_numpy()[
            rows
        ], starts - offsets[rows], n_windows[in_bounds]


def _bucket_anchors(
    batches: Iterator[pa.RecordBatch], min_length: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Bucket each anchor's first occurrence in a batch by hash. Later ones are known repeats, salted to avoid skew."""
    for batch in batches:
        run_chunks = list(_anchor_runs(batch, min_length))
        if not run_chunks:
            continue
        anchors, doc_ids, starts, n_windows = map(np.concatenate, zip(*run_chunks))
        anchors = arrays.mix64(anchors)
        codes, is_first = arrays.factorize(anchors)
        bucket = (
            np.where(is_first, anchors, arrays.mix64(anchors + doc_ids.view(np.uint64)))
            >> 32
        ) % buckets
        order = np.sort(bucket << 32 | np.arange(len(bucket), dtype=np.uint64)).astype(
            np.uint32
        )
        bucket = bucket[order].astype(np.int32)
        bucket_starts = arrays.run_starts(bucket)
        is_repeated = np.bincount(codes)[codes] > 1
        fields = (
            anchors.astype(np.int32),
            doc_ids,
            starts.astype(np.int32),
            n_windows.astype(np.int32),
            is_repeated,
        )
        packed = [
            arrays.to_list_array(np.append(bucket_starts, len(order)), field[order])
            for field in fields
        ]
        yield pa.record_batch(
            [bucket[bucket_starts], *packed],
            ["bucket", "anchor", "doc_id", "start", "windows", "known"],
        )


def _filter_repeated_anchors(
    bucket: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield runs as soon as their anchor is known to repeat. State holds one entry per anchor, however frequent."""
    repeated_anchors = pa.array([], pa.int32())
    pending = []
    for batch in bucket:
        columns = {
            name: batch[name].flatten()
            for name in ("doc_id", "start", "windows", "anchor", "known")
        }
        runs = pa.concat_batches([*pending, pa.record_batch(columns)])
        anchors = pa.concat_arrays(
            [runs["anchor"], repeated_anchors]
        ).dictionary_encode()
        is_repeated = np.bincount(anchors.indices.to_numpy()) > 1
        codes = anchors.indices.to_numpy()[: len(runs)]
        is_repeated[codes[runs["known"].to_numpy(zero_copy_only=False)]] = True
        repeated_anchors = anchors.dictionary.filter(is_repeated)
        pending = [runs.filter(~is_repeated[codes])]
        yield runs.filter(is_repeated[codes]).drop_columns("known")


def _extract_regions(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = arrays.byte_view(batch["text"])
        rows = batch["runs"].value_parent_indices().to_numpy()
        starts, n_windows, anchors = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        order = np.argsort(offsets[rows] + starts)
        rows, starts, anchors = (
            rows[order],
            (offsets[rows] + starts)[order],
            anchors[order],
        )
        run_ends = starts + n_windows[order]
        first_runs = np.flatnonzero(
            np.append(True, starts[1:] > run_ends[:-1])
            | (anchors % ANCHORS_PER_REGION == 0)
        )
        rows, starts, ends = (
            rows[first_runs],
            starts[first_runs],
            np.maximum.reduceat(run_ends, first_runs) + min_length - 1,
        )
        sketches = np.minimum.reduceat(anchors, first_runs)

        n_segments = (ends - starts - min_length) // MAX_REGION_WINDOWS + 1
        segment_indices = arrays.concat_ranges(0, n_segments)
        rows, starts = (
            np.repeat(rows, n_segments),
            np.repeat(starts, n_segments) + MAX_REGION_WINDOWS * segment_indices,
        )
        ends = np.minimum(
            np.repeat(ends, n_segments), starts + MAX_REGION_WINDOWS + min_length - 1
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": (starts - offsets[rows]).astype(np.int32),
                "sketch": (np.repeat(sketches, n_segments) + segment_indices).astype(
                    np.int32
                ),
                "content": pa.array(
                    [data[start:end].tobytes() for start, end in zip(starts, ends)],
                    pa.binary(),
                ),
            }
        )
