"""Predefined jobs that run the corpus operators on the warehouse's documents with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.llm.decontamination import find_leaks
from evenhand.llm.frames import text_or_empty
from evenhand.llm.hilbert_shards import assign_shards, stored_size
from evenhand.llm.jaccard_join import jaccard_join
from evenhand.llm.license_scan import fit_license_model, scan_licenses
from evenhand.llm.line_dedup import remove_repeated_lines
from evenhand.llm.minhash import minhash_components
from evenhand.llm.mixing import Recipe, mix_sources, repeating_weights
from evenhand.llm.scratch import store
from evenhand.llm.secret_scan import BASE_KINDS, EXAMPLE, LIVE, scan_secrets
from evenhand.llm.suffix_dedup import remove_repeats
from evenhand.llm.token_alignment import align_tokens, count_links, score_links
from evenhand.llm.token_groups import TokenizerPair
from evenhand.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity, score_toxicity
from evenhand.llm.whitening import fit_whitening

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
SHARD_DIMENSIONS = ("source", "lang", "n_chars")
N_SHARDS = 24
TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the third of the documents whose labels are held out from training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_toxicity_model(
    spark: SparkSession, folder: str, docs: DataFrame
) -> ToxicityModel:
    return fit_toxicity(
        docs, read_table(spark, folder, "labels").filter(~is_held_out())
    )


def training_recipe(whole_documents: bool = False) -> Recipe:
    """Return a recipe for 1.5 times the corpus, with source weights cycling through 5, 2, 1 and at most two epochs."""
    return Recipe(
        repeating_weights(5, 2, 1),
        share=1.5,
        max_epochs=2,
        whole_documents=whole_documents,
    )


def remove_repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 50-byte substring that occurs in an earlier document, and return per-document removal statistics."""
    cleaned = remove_repeats(read_table(spark, folder, "documents"), min_length=50)
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, at 0.8 Jaccard similarity on five-word shingles."""
    return jaccard_join(read_table(spark, folder, "documents"), width=5, similarity=0.8)


def rate_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using a grammar tuned on the training split's labels."""
    docs = read_table(spark, folder, "documents")
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return score_toxicity(docs, train_toxicity_model(spark, folder, docs)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_clauses",
    )


def mix_to_target_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words the training mix samples from each document and which shards contain them."""
    return mix_sources(
        read_table(spark, folder, "documents"), training_recipe()
    ).report()


def shard_by_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size and clustered by source, language and length."""
    metadata = read_table(spark, folder, "documents").select(
        "doc_id",
        *SHARD_DIMENSIONS,
        stored_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    return assign_shards(
        metadata, SHARD_DIMENSIONS, N_SHARDS, F.col("size")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def remove_repeated_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate runs of lines that cover at least three lines, at least 50 words or an entire document."""
    cleaned = remove_repeated_lines(
        read_table(spark, folder, "documents"), min_lines=3, min_words=50
    )
    return cleaned.select(
        "doc_id",
        F.size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
        "text",
    )


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find the credentials in each document, treating the document as a repository and its source as the owner."""

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)),
            ",",
        )

    return scan_secrets(
        read_table(spark, folder, "documents"), F.col("doc_id"), F.col("source")
    ).select(
        "doc_id",
        *[
            F.size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        F.sha2(format_spans(filter_findings("kind", *BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
        *[
            F.size(filter_findings("verdict", verdict))
            .cast("long")
            .alias(f"n_{verdict}")
            for verdict in (LIVE, EXAMPLE)
        ],
    )


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items in each document, allowing an edit distance of up to 10% of an item's characters."""
    leaks = find_leaks(
        read_table(spark, folder, "documents"),
        read_table(spark, folder, "benchmark"),
        error_rate=0.1,
    )
    return leaks.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.col("leaks.item_id").alias("item_ids"),
        F.col("leaks.distance").alias("distances"),
    )


def identify_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the license families each document declares and the paragraphs that declare them."""
    docs = read_table(spark, folder, "documents")
    return scan_licenses(docs, fit_license_model(docs)).select(
        "doc_id", "licenses", "notices"
    )


def mark_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near duplicates at 0.8 Jaccard similarity on word bigrams, and flag the document to keep in each group."""
    return minhash_components(
        read_table(spark, folder, "documents"), width=2, similarity=0.8
    )


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Project each embedding onto the top four whitened components and report its exact distance from the centroid."""
    embeddings = read_table(spark, folder, "embeddings")
    whitening = fit_whitening(embeddings, components=4, scale=256)
    explained_variance = F.lit(whitening.explained.tolist()).cast("array<double>")
    return (
        whitening.apply(embeddings)
        .select(
            "vec_id", "deviation", F.posexplode("whitened").alias("index", "whitened")
        )
        .select(
            "vec_id",
            (F.col("index") + 1).alias("component"),
            F.lit(whitening.count).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained_variance, "index").alias("explained"),
            F.lit(whitening.identity_error()).alias("identity_error"),
        )
    )


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency.

    Vocabularies are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
    """
    vocab_dir = os.environ[TOKENIZER_FOLDER_VARIABLE]
    tokenizers = TokenizerPair.from_files(
        f"{vocab_dir}/byte_bpe_50k.json", f"{vocab_dir}/piece_bpe_32k.model"
    )
    aligned = align_tokens(read_table(spark, folder, "documents"), tokenizers)
    groups_hash = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    alignments = store(
        aligned.withColumn("groups_sha256", groups_hash).drop("groups"), "alignments"
    )
    return score_links(alignments, count_links(alignments)).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
