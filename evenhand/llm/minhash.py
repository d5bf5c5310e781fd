"""Near-duplicate detection using b-bit MinHash signatures (Li and König, 2010) and a multi-index Hamming join.

1. Compute all signatures in one scan and collapse identical texts into one node. Only signatures are shuffled.
2. Group nodes with similar signatures into candidate groups using the Hamming join.
3. Re-read the candidate texts and verify links against their full shingle sets.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.llm import arrays
from evenhand.llm.frames import (
    limit_arrow_batch_bytes,
    broadcast_if_small,
    digest,
    salted_join,
    shuffle_partitions,
    text_or_empty,
)
from evenhand.llm.hamming_join import SignatureLayout, hamming_components, index_cells
from evenhand.llm.scratch import ScratchDirectory, store
from evenhand.llm.shingles import shingle_set, shingle_sets
from evenhand.llm.slab_links import LinkPredicate, ChunkLinker

# Accepted probability that a pair exactly at the threshold shares no index key. It drops quickly as similarity rises.
MAX_MISS_PROBABILITY = 1e-7
_DEFAULT_CHUNKS = 32


def minhash_components(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    layout: SignatureLayout | None = None,
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``similarity``.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest id in its connected component)
    and ``kept`` (whether the two ids are equal). Every link is verified on the full sets of 64-bit shingle hashes.
    No link within the radius of the signature ``layout`` is missed; see :func:`choose_layout` for the default.

    A text that is null or has no words has no shingles and is kept. Rows with a null id are dropped. Rows are
    deduplicated by id, keeping the text with the smallest digest. Other columns are ignored, and empty input gives
    an empty result. Texts are never truncated, so memory use is proportional to text length.
    """
    if width < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "width must be positive, and similarity above 0 and at most 1."
        )
    spark = docs.sparkSession
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    layout = layout or choose_layout(similarity)
    limit_arrow_batch_bytes(spark)
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        digest(text_or_empty()).alias("digest"),
    )
    with ScratchDirectory(spark, "minhash") as scratch:
        sketches = scratch.store(
            texts.select(
                "doc_id",
                "digest",
                minhash(F.col("text"), width, layout).alias("sketch"),
            )
            .groupBy("doc_id")
            .agg(
                F.min("digest").alias("digest"),
                F.min_by("sketch", "digest").alias("sketch"),
            )
        )
        nodes = scratch.store(
            sketches.groupBy("digest")
            .agg(
                F.min("doc_id").alias("node"),
                F.count("*").alias("copies"),
                F.first("sketch").alias("sketch"),
            )
            .select("digest", "node", "copies", "sketch.*")
        )
        # Each signature expands into hundreds of keys, so partitioning by file size would create too few tasks.
        cells = index_cells(
            nodes.filter("size > 0").repartition(shuffle_partitions(spark), "node"),
            layout,
            scratch,
        )
        sets = _full_shingle_sets(
            texts, nodes.join(cells, "node", "left_semi"), width, scratch
        )

        prefilter = partial(_cross_component_candidates, sets, threshold, scratch)
        candidates = hamming_components(
            nodes,
            cells,
            layout,
            _max_candidate_distance(layout, similarity),
            prefilter,
            scratch,
        )
        candidate_groups = sets.join(broadcast_if_small(candidates), "node").selectExpr(
            "component AS group", "node", "size"
        )
        components = ChunkLinker(
            sets, partial(_make_jaccard_matcher, threshold), prefilter, scratch
        ).components(candidate_groups)

        node_components = scratch.store(
            nodes.drop("signature").join(broadcast_if_small(components), "node", "left")
        )
        component_id = F.when(
            F.col("size") > 0, F.coalesce("component", "node")
        ).otherwise(F.col("doc_id"))
        result = salted_join(
            sketches.drop("sketch"),
            node_components,
            "digest",
            "copies",
            F.col("doc_id"),
        ).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            (component_id == F.col("doc_id")).alias("kept"),
        )
        return store(result, "minhash-components")


def minhash(text: Column, width: int, layout: SignatureLayout) -> Column:
    """Return a struct with the ``size`` and ``signature`` of a text's shingle set (all zeros for an empty set)."""

    @F.arrow_udf("size long, signature array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_signatures(shingle_sets(texts[chunk], width), layout)
                for chunk in arrays.chunks(texts, 2 * arrays.CHUNK_BYTES)
            ]
        )

    return sketch(text)


def choose_layout(similarity: float) -> SignatureLayout:
    """Choose the most selective layout of typical size that satisfies ``MAX_MISS_PROBABILITY`` at ``similarity``.

    For 0.8 this is 24 chunks of eight bytes. Its radius is 47, and a pair at 0.8 differs in 38 values on average.
    """
    for chunk_length in range(8, 1, -1):
        chunk_miss_prob = _binomial_upper_tail(1, chunk_length, 1 - similarity)
        n_chunks = (
            math.ceil(math.log(MAX_MISS_PROBABILITY) / math.log(chunk_miss_prob))
            if chunk_miss_prob
            else 1
        )
        if n_chunks <= _DEFAULT_CHUNKS:
            break
    return SignatureLayout(n_chunks, chunk_length)


def _binomial_upper_tail(k: int, n: int, p: float) -> float:
    """Return P(X > k) for X ~ Binomial(n, p)."""
    pmf = np.ones(1)
    for _ in range(n):
        pmf = np.convolve(pmf, [1 - p, p])
    return float(pmf[k + 1 :].sum())


def _max_candidate_distance(layout: SignatureLayout, similarity: float) -> int:
    """Return the maximum Hamming distance at which to verify a candidate pair. It is at least the layout's radius."""
    distance = layout.radius
    while (
        _binomial_upper_tail(distance, layout.length, 1 - similarity)
        > MAX_MISS_PROBABILITY / 10
    ):
        distance += 1
    return distance


def _compute_signatures(sets: pa.ListArray, layout: SignatureLayout) -> pa.StructArray:
    """Compute the size and MinHash signature of each shingle set.

    Shingles are already hashed, so multiplying them by an odd constant gives an independent permutation.
    """
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    shingles = arrays.flatten_list_column(sets).astype(np.uint32)
    non_empty = np.flatnonzero(sizes)
    permuted = np.empty_like(shingles)
    starts = arrays.lengths_to_offsets(sizes)[non_empty]
    min_hashes = np.zeros((layout.length, len(sets)), np.uint64)
    multipliers = (
        arrays.mix64(
            np.arange(1, layout.length + 1, dtype=np.uint64) * arrays.GOLDEN_GAMMA
        ).astype(np.uint32)
        | 1
    )
    for row, multiplier in zip(min_hashes, multipliers):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), starts
        )
    packed = layout.pack(arrays.mix64(min_hashes.T) >> (64 - layout.bits))
    signatures = arrays.to_list_array(
        np.arange(len(sets) + 1) * layout.chunks, packed.ravel()
    )
    return pa.StructArray.from_arrays(
        [pa.array(sizes), signatures], ["size", "signature"]
    )


def _full_shingle_sets(
    texts: DataFrame, candidates: DataFrame, width: int, scratch: ScratchDirectory
) -> DataFrame:
    """Materialize the full shingle set of each candidate node.

    The candidates grow with the corpus, so they are never broadcast. The join's shuffle also deduplicates rows.
    """
    join_keys = candidates.select(F.col("node").alias("doc_id"), "digest")
    return scratch.store(
        texts.join(join_keys.hint("shuffle_hash"), join_keys.columns, "left_semi")
        .dropDuplicates(join_keys.columns)
        .select(
            F.col("doc_id").alias("node"),
            shingle_set(F.col("text"), width).alias("shingles"),
        )
        .withColumn("size", F.size("shingles").cast("long"))
    )


def _cross_component_candidates(
    sets: DataFrame, bar: Fraction, scratch: ScratchDirectory, nodes: DataFrame
) -> DataFrame:
    """Return the nodes that share at least the fraction ``bar`` of their shingles with other components.

    This prunes, in linear time, texts that became candidates only through a common passage or boilerplate.
    """
    postings = sets.join(nodes, "node").select(
        "node", "component", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = scratch.store(
        postings.groupBy("shingle")
        .agg(
            F.count("*").alias("n_nodes"),
            (F.min("component") < F.max("component")).alias("contested"),
        )
        .filter("contested")
    )
    return (
        salted_join(postings, shared_shingles, "shingle", "n_nodes", F.col("node"))
        .groupBy("node", "size")
        .count()
        .filter(F.col("count") * bar.denominator >= F.col("size") * bar.numerator)
    )


def _make_jaccard_matcher(bar: Fraction, members: pa.Table) -> LinkPredicate:
    """Build a predicate that tests whether members have a Jaccard similarity of at least ``bar``.

    Each set is encoded as a bitset, with one bit per shingle shared by two or more members.
    """
    sets = members["shingles"].combine_chunks()
    sizes = members["size"].to_numpy()
    codes = sets.flatten().dictionary_encode().indices.to_numpy()
    row_indices = sets.value_parent_indices().to_numpy()
    is_shared = np.bincount(codes) > 1
    bit_indices = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    row_indices = row_indices[is_shared[codes]]
    bits = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bits.ravel(),
        row_indices * bits.shape[1] + (bit_indices >> 6),
        1 << (bit_indices & 63).astype(np.uint64),
    )

    def is_similar(probe: int, candidates: np.ndarray) -> np.ndarray:
        overlaps = np.bitwise_count(bits[candidates] & bits[probe]).sum(
            axis=1, dtype=np.int64
        )
        return (
            overlaps * bar.denominator
            >= (sizes[probe] + sizes[candidates] - overlaps) * bar.numerator
        )

    return is_similar
