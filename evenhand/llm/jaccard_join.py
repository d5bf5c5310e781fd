"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Links are found by T-occurrence search over inverted lists. Spark prunes and partitions it without losing links:

1. Deduplicate identical texts, and prune texts with too many unique shingles to reach the threshold.
2. Keep only shared shingles, and group texts by those shingles and their size (the ``twins`` key). Texts in a group
   have the same neighbours, so one node represents them all. This collapses texts generated from one template.
3. In a large cluster of near duplicates, the nodes close enough to the centroid provably all link with each other.
   They form a *clique*, whose links are counted without a search.
4. Apply prefix filtering: two linked texts must share one of their rarest shingles. Each shingle maps to a *cell*,
   a blocking key equal to the smallest id containing it, and a text is assigned to the cells of its rarest shingles.
5. Split large cells into sub-partitions called *slabs*. A task indexes one slab, probes it with the texts of
   another, and returns one row per text rather than one per link.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.llm import arrays
from evenhand.llm.components import connected_components
from evenhand.llm.copies import distinct_texts, find_exact_duplicates
from evenhand.llm.divide_skip import Postings, divide_skip
from evenhand.llm.frames import (
    left_join_as_struct,
    limit_arrow_batch_bytes,
    digest,
    salted_join,
    shuffle_partitions,
    unused_column_name,
    text_or_empty,
)
from evenhand.llm.scratch import ScratchDirectory, store
from evenhand.llm.shingles import shingle_set

SLAB_TEXTS = 256
SLAB_SHINGLES = 500_000


def jaccard_join(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of ``similarity`` or more.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest id in its connected component)
    and ``n_links`` (the number of other documents it links with). Shingles are compared by 64-bit hashes.

    A null text, or one without words, has no shingles and no links. Rows with a null id are dropped. Rows that
    share an id are treated as one document, represented by one of their texts. Other columns are ignored.
    """
    return _link_documents(docs, width, similarity).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`jaccard_join` component, with all its columns.

    Rows that share an id are deduplicated. Documents without words and rows with a null id are always kept.
    """
    match_col = unused_column_name(docs, "found")
    row_col = unused_column_name(docs, "row")
    representatives = (
        _link_documents(docs, width, similarity)
        .filter("doc_id = component_id")
        .select("doc_id", "digest")
    )
    deduplicated = (
        left_join_as_struct(
            docs,
            representatives.hint("shuffle_hash"),
            {"doc_id": F.col("doc_id")},
            match_col,
        )
        .filter(F.startswith(digest(text_or_empty()), F.col(match_col)["digest"]))
        .drop(match_col)
        .select("doc_id", F.struct("*").alias(row_col))
        .groupBy("doc_id")
        .agg(F.first(row_col).alias(row_col))
    )
    return deduplicated.select(f"{row_col}.*").union(
        docs.filter(F.col("doc_id").isNull())
    )


def _link_documents(docs: DataFrame, width: int, similarity: float) -> DataFrame:
    if width < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "width must be positive, and similarity above 0 and at most 1."
        )
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    limit_arrow_batch_bytes(docs.sparkSession)
    with ScratchDirectory(docs.sparkSession, "jaccard") as scratch:
        duplicates = find_exact_duplicates(docs, scratch)
        shingle_sets = scratch.store(
            _prefilter_shingle_sets(docs, duplicates, width, threshold)
        )
        candidates = scratch.store(
            _shared_shingle_sets(shingle_sets, threshold, scratch)
        )
        groups = scratch.store(
            candidates.groupBy("twins").agg(
                F.min("doc_id").alias("node"),
                F.count("*").alias("n_texts"),
                F.sum("copies").alias("n_docs"),
                *[
                    F.first(name).alias(name)
                    for name in ("size", "shingles", "cells", "home")
                ],
            )
        )
        cliques = _find_cliques(groups, threshold, scratch)
        edges = scratch.store(
            _search(groups, cliques, threshold, scratch).unionByName(
                cliques.drop("clique")
            )
        )
        components = connected_components(edges.filter("other < node"), scratch)
        group_links = scratch.store(
            _summarise_group_links(groups, edges, components, threshold)
        )
        linked = salted_join(
            candidates.select("doc_id", "twins"),
            group_links,
            "twins",
            "n_texts",
            F.col("doc_id"),
        )
        text_links = scratch.store(
            shingle_sets.drop("shingles")
            .join(linked, "doc_id", "left")
            .withColumnRenamed("doc_id", "first_id")
        )

        has_words = F.col("size") > 0
        n_links = (
            F.coalesce("n_linked_twins", "copies")
            - 1
            + F.coalesce("n_partners", F.lit(0))
        )
        result = salted_join(
            duplicates.drop("copies"), text_links, "first_id", "copies", F.col("doc_id")
        ).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.when(has_words, F.coalesce("component", "first_id"))
            .otherwise(F.col("doc_id"))
            .alias("component_id"),
            F.when(has_words, n_links).otherwise(0).alias("n_links"),
            "digest",
        )
        return store(result, "jaccard-links")


def _meets_threshold(
    overlap: Column | np.ndarray, union: Column | np.ndarray, threshold: Fraction
) -> Column | np.ndarray:
    return overlap * threshold.denominator >= union * threshold.numerator


def _prefilter_shingle_sets(
    docs: DataFrame, duplicates: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each distinct text's ``copies``, ``size`` and ``shingles`` (null if it cannot link with another text).

    A text can only link if at most ``1 - threshold`` of its shingles are unique to it. Counting shingles in a somewhat
    larger fraction of the hash range, across the whole corpus, rules out most texts with a much smaller shuffle.
    """
    texts = distinct_texts(docs, duplicates)
    sampled_shingles = shingle_set(
        F.col("text"), width, share=float(1 - threshold) * 1.5 + 0.02
    )
    unique_counts = (
        texts.select("doc_id", F.explode(sampled_shingles).alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_texts"))
        .filter("n_texts = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_own"))
    )
    size = F.size("shingles").cast("long")
    is_candidate = _meets_threshold(
        size - F.coalesce("n_own", F.lit(0)), size, threshold
    )
    return (
        texts.join(unique_counts.hint("merge"), "doc_id", "left")
        .join(duplicates.select("doc_id", "copies").hint("merge"), "doc_id", "left")
        .withColumn("shingles", shingle_set(F.col("text"), width))
        .select(
            "doc_id",
            "copies",
            size.alias("size"),
            F.when(is_candidate, F.col("shingles")).alias("shingles"),
        )
    )


def _shared_shingle_sets(
    shingle_sets: DataFrame, threshold: Fraction, scratch: ScratchDirectory
) -> DataFrame:
    """Return the remaining candidate texts with their shared ``shingles``, ``cells`` and ``twins`` group key.

    ``home`` is the most frequent cell among a text's shared shingles.
    """
    postings = shingle_sets.select("doc_id", F.explode("shingles").alias("shingle"))
    shared_shingles = scratch.store(
        postings.groupBy("shingle")
        .agg(F.count("*").alias("n_texts"), F.min("doc_id").alias("cell"))
        .filter("n_texts > 1")
    )
    required_overlap = F.expr(
        f"(size * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    )
    prefix_length = (F.size("entries") - required_overlap + 1).cast("int")
    return (
        salted_join(postings, shared_shingles, "shingle", "n_texts", F.col("doc_id"))
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("n_texts", "cell", "shingle"))).alias(
                "entries"
            ),
            F.mode("cell", deterministic=True).alias("home"),
        )
        .join(shingle_sets.drop("shingles").hint("shuffle_hash"), "doc_id")
        .filter(prefix_length > 0)
        .select(
            "doc_id",
            "copies",
            "size",
            "home",
            F.col("entries.shingle").alias("shingles"),
            F.array_distinct(F.slice("entries.cell", 1, prefix_length)).alias("cells"),
            digest(
                F.array_append("entries.shingle", F.col("size")).cast("string")
            ).alias("twins"),
        )
    )


def _find_cliques(
    groups: DataFrame, threshold: Fraction, scratch: ScratchDirectory
) -> DataFrame:
    """Return each ``node`` of a ``clique``, with the clique's smallest node as ``other``.

    ``n_partners`` counts the documents in the clique's other nodes.

    Nodes are clustered by ``home``, and a cluster's centroid is the set of shingles found in most of its nodes. Two
    nodes share at least the centroid shingles that neither lacks. They must link if each would meet the threshold
    against a node of its own size that lacks the same number of centroid shingles, but different ones.
    """
    nodes = groups.select(
        "node", "n_docs", "size", "shingles", F.col("home").alias("clique")
    )
    salt = F.col("node")
    large_clusters = scratch.store(
        nodes.groupBy("clique")
        .agg(F.count("*").alias("n_nodes"))
        .filter(F.col("n_nodes") > SLAB_TEXTS)
    )
    if large_clusters.isEmpty():
        return nodes.limit(0).selectExpr(
            "node", "clique", "node AS other", "n_docs AS n_partners"
        )
    centroids = scratch.store(
        salted_join(nodes, large_clusters, "clique", "n_nodes", salt)
        .withColumn("shingle", F.explode("shingles"))
        .groupBy("clique", "n_nodes", "shingle")
        .count()
        .filter("2 * count > n_nodes")
        .groupBy("clique", "n_nodes")
        .agg(F.collect_list("shingle").alias("centre"))
    )
    min_overlap = (
        2 * F.size(F.array_intersect("shingles", "centre")) - F.size("centre")
    ).cast("long")
    members = scratch.store(
        salted_join(nodes, centroids, "clique", "n_nodes", salt)
        .filter(
            _meets_threshold(min_overlap, 2 * F.col("size") - min_overlap, threshold)
        )
        .select("node", "clique", "n_docs")
    )
    totals = members.groupBy("clique").agg(
        F.count("*").alias("n_nodes"),
        F.min("node").alias("other"),
        F.sum("n_docs").alias("all_docs"),
    )
    joined = salted_join(members, scratch.store(totals), "clique", "n_nodes", salt)
    return scratch.store(
        joined.selectExpr("node", "clique", "other", "all_docs - n_docs AS n_partners")
    )


def _search(
    groups: DataFrame,
    cliques: DataFrame,
    threshold: Fraction,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Search each cell for links, returning edges from a ``node`` to an ``other`` node in its component.

    Summed per node, ``n_partners`` counts the links not already counted by its clique. A cell's largest clique gets
    separate *closed* slabs, numbered after the *open* ones. Closed slabs are only compared with open slabs.
    """

    def count_slabs(n_nodes: Column, size: Column) -> Column:
        return F.least(
            F.ceil(F.greatest(n_nodes / SLAB_TEXTS, size / SLAB_SHINGLES)), n_nodes
        )

    members = groups.join(cliques.select("node", "clique"), "node", "left").select(
        "node",
        "clique",
        "n_docs",
        "size",
        "shingles",
        "cells",
        F.explode("cells").alias("cell"),
    )
    n_clique_nodes, n_clique_shingles = (
        F.coalesce(F.col("largest")[name], F.lit(0)) for name in ("n_nodes", "size")
    )
    cells = scratch.store(
        members.groupBy("cell", "clique")
        .agg(F.count("*").alias("n_nodes"), F.sum("size").alias("size"))
        .groupBy("cell")
        .agg(
            F.max(
                F.when(
                    F.col("clique").isNotNull(), F.struct("n_nodes", "size", "clique")
                )
            ).alias("largest"),
            *[F.sum(name).alias(name) for name in ("n_nodes", "size")],
        )
        .select(
            "cell",
            "n_nodes",
            F.col("largest.clique").alias("closed"),
            count_slabs(n_clique_nodes, n_clique_shingles).alias("n_closed"),
            count_slabs(
                F.col("n_nodes") - n_clique_nodes, F.col("size") - n_clique_shingles
            ).alias("n_open"),
        )
        .filter("n_nodes > 1 AND n_open > 0")
    )
    is_closed = F.col("clique") == F.col("closed")
    n_open = F.col("n_open")
    n_closed = F.col("n_closed")
    node_hash = F.xxhash64("node")
    slab = F.when(is_closed, n_open + F.pmod(node_hash, n_closed)).otherwise(
        F.pmod(node_hash, n_open)
    )
    n_paired_slabs = F.when(is_closed, n_open).otherwise(n_open + n_closed)
    return (
        salted_join(members, cells, "cell", "n_nodes", F.col("node"))
        .withColumn("slab", slab)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_paired_slabs - 1)))
        .withColumns(
            {
                "indexed": F.least("slab", "partner"),
                "probing": F.greatest("slab", "partner"),
            }
        )
        # Search cost isn't proportional to input bytes, so fix the partition count to prevent AQE coalescing by size.
        .repartition(
            shuffle_partitions(groups.sparkSession), "cell", "indexed", "probing"
        )
        .groupBy("cell", "indexed", "probing")
        .applyInArrow(
            lambda members: _search_slabs(members, threshold),
            "node long, other long, n_partners long",
        )
    )


def _build_inverted_lists(
    shingles: pa.ListArray, n_indexed: int
) -> tuple[list[Postings], list[np.ndarray]]:
    """Return the inverted lists of the first ``n_indexed`` texts, and the list ids for every text's shingles.

    Shingles that occur in exactly the same texts, such as those of a shared passage, are merged into one weighted list.
    """
    codes = shingles.flatten().dictionary_encode().indices.to_numpy()
    text_ids = shingles.value_parent_indices().to_numpy()
    signatures = np.zeros(codes.max() + 1, np.uint64)
    np.add.at(
        signatures, codes, arrays.mix64(text_ids.view(np.uint64) + arrays.GOLDEN_GAMMA)
    )
    _, representative_codes, weights = np.unique(
        signatures, return_index=True, return_counts=True
    )
    list_ids = np.full(len(signatures), -1)
    list_ids[representative_codes] = np.arange(len(representative_codes))
    text_ids = text_ids[list_ids[codes] >= 0]
    list_ids = list_ids[codes][list_ids[codes] >= 0]

    list_ids_by_text = np.split(
        list_ids, np.searchsorted(text_ids, np.arange(1, len(shingles)))
    )
    text_ids, list_ids = text_ids[text_ids < n_indexed], list_ids[text_ids < n_indexed]
    bounds = np.cumsum(np.bincount(list_ids, minlength=len(weights)))[:-1]
    return (
        list(
            map(
                Postings,
                np.split(text_ids[np.argsort(list_ids, kind="stable")], bounds),
                weights.tolist(),
            )
        ),
        list_ids_by_text,
    )


def _search_slabs(members: pa.Table, threshold: Fraction) -> pa.Table:
    """Index one slab of a cell and probe it with the texts of the same or another slab.

    Each probe uses the minimum overlap required by any candidate of a feasible size. To avoid double counting, a link
    is counted only in the first cell that both texts share, and is skipped if they are in the same clique.
    """
    members = members.sort_by([("slab", "ascending"), ("node", "ascending")])
    cell, indexed_slab, probe_slab = (
        members[name][0].as_py() for name in ("cell", "indexed", "probing")
    )
    nodes, n_docs, sizes, slabs = (
        members[name].to_numpy() for name in ("node", "n_docs", "size", "slab")
    )
    n_indexed = int(np.sum(slabs == indexed_slab))
    shingles = members["shingles"].combine_chunks()
    n_shared = shingles.value_lengths().to_numpy()
    postings, list_ids_by_text = _build_inverted_lists(shingles, n_indexed)
    dedup_keys = [
        {other for other in cells if other < cell}
        | ({("clique", clique)} if clique is not None else set())
        for cells, clique in zip(
            members["cells"].to_pylist(), members["clique"].to_pylist()
        )
    ]

    roots = nodes.copy()
    n_partners = np.zeros(len(nodes), np.int64)
    for probe in np.flatnonzero(slabs == probe_slab).tolist():
        n_searched = min(probe, n_indexed)
        min_overlaps = -(
            -(sizes[probe] + sizes[:n_searched])
            * threshold.numerator
            // (threshold.numerator + threshold.denominator)
        )
        min_overlaps = min_overlaps[
            min_overlaps <= np.minimum(n_shared[probe], n_shared[:n_searched])
        ]
        if not len(min_overlaps):
            continue
        candidates, overlaps = divide_skip(
            [postings[i] for i in list_ids_by_text[probe]],
            int(min_overlaps.min()),
            n_searched,
        )
        matches = candidates[
            _meets_threshold(
                overlaps, sizes[probe] + sizes[candidates] - overlaps, threshold
            )
        ]
        new_matches = [
            text_id
            for text_id in matches.tolist()
            if dedup_keys[probe].isdisjoint(dedup_keys[text_id])
        ]
        if new_matches:
            n_partners[probe] += n_docs[new_matches].sum()
            n_partners[new_matches] += n_docs[probe]
            merged_roots = np.unique(roots[[probe, *new_matches]])
            roots[np.isin(roots, merged_roots)] = merged_roots[0]
    return pa.table({"node": nodes, "other": roots, "n_partners": n_partners}).filter(
        n_partners > 0
    )


def _summarise_group_links(
    groups: DataFrame, edges: DataFrame, components: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``component`` and link counts of each group that has links.

    Texts in a group can share a neighbour without linking with each other.
    """
    n_shared = F.size("shingles").cast("long")
    has_internal_links = _meets_threshold(
        n_shared, 2 * F.col("size") - n_shared, threshold
    )
    return (
        groups.select(
            "twins",
            "node",
            "n_texts",
            F.when(has_internal_links, F.col("n_docs")).alias("n_linked_twins"),
        )
        .join(
            edges.groupBy("node").agg(F.sum("n_partners").alias("n_partners")),
            "node",
            "left",
        )
        .join(components, "node", "left")
        .filter("n_linked_twins IS NOT NULL OR n_partners IS NOT NULL")
        .withColumn("component", F.coalesce("component", "node"))
        .drop("node")
    )
