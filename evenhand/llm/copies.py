"""Exact deduplication, so that expensive operators process each distinct text only once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.llm.frames import digest, salted_join, text_or_empty
from evenhand.llm.scratch import ScratchDirectory


def find_exact_duplicates(docs: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return one row per ``doc_id`` with its text's ``digest``, ``n_bytes``, ``first_id`` and number of ``copies``.

    Rows with a null id are dropped. If an id has several different texts, the one with the smallest digest is used.
    """
    text_info = F.struct(
        digest(text_or_empty()).alias("digest"),
        F.octet_length(text_or_empty()).alias("n_bytes"),
    )
    digests = scratch.store(
        docs.filter(F.col("doc_id").isNotNull())
        .select(F.col("doc_id").cast("long"), text_info.alias("text"))
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
        .select("doc_id", "text.*")
    )
    digest_stats = scratch.store(
        digests.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    return scratch.store(
        salted_join(digests, digest_stats, "digest", "copies", F.col("doc_id"))
    )


def distinct_texts(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Deduplicate texts using :func:`find_exact_duplicates` output, keeping and partitioning by the smallest ``doc_id``."""
    canonical_ids = duplicates.filter(F.col("doc_id") == F.col("first_id")).select(
        "doc_id", "digest"
    )
    return (
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        .join(canonical_ids.hint("shuffle_hash"), "doc_id")
        # An equality predicate would become a join key, partitioning the result by both doc_id and digest.
        .filter(F.startswith(digest(F.col("text")), F.col("digest")))
        .groupBy("doc_id")
        .agg(F.first("text").alias("text"))
    )
