"""Mix sources to target weights using only DataFrame functions.

Each source's documents are concatenated in a seeded random order and repeated until the source reaches its target.
That stream is split into blocks, and the block count is the source's exact quota. A splitting tree assigns blocks to
shards, each document goes to the shard of the block it starts in, and every shard is shuffled independently.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenhand.llm.frames import (
    digest,
    deduplicate_by_key,
    salted_join,
    text_or_empty,
    word_count,
)
from evenhand.llm.ledger import RangePrefixSums
from evenhand.llm.scratch import store
from evenhand.llm.splitting_tree import assign_blocks_to_shards

_ORDER_BITS = 40


@dataclass(frozen=True)
class Recipe:
    """Configuration for a mix. ``weight`` is an expression over ``source``, ``source_size`` and ``source_number``.

    Sources are numbered from 0 in code point order, nulls last. The budget, ``share`` times the total word count, is
    allocated by weight. Each target is capped at ``max_epochs`` times the source's size, and the excess is
    redistributed to the other sources. Null and negative weights count as 0. The document that crosses its source's
    target is truncated there; with ``whole_documents``, it is included in full if at least half of it fits.
    """

    weight: Column
    share: float = 1.0
    max_epochs: float = 2.0
    whole_documents: bool = False
    block_words: int = 2048
    shard_words: int = 4_000_000
    seed: int = 0


def repeating_weights(*weights: float) -> Column:
    """Return a weight expression that cycles through ``weights`` by source number."""
    return F.array(*[F.lit(float(weight)) for weight in weights])[
        F.col("source_number") % len(weights)
    ]


@dataclass(frozen=True)
class Mix:
    """A planned mix: ``documents`` with sizes, ``sources`` with targets, and one row per sample in ``uses``."""

    docs: DataFrame
    documents: DataFrame
    sources: DataFrame
    uses: DataFrame
    n_shards: int
    recipe: Recipe

    def layout(self) -> DataFrame:
        """Return each sample's ``shard``, ``position``, ``epoch``, number of words ``taken`` and input ``row``.

        Each shard gets its own partition, so task size depends on the recipe rather than the corpus size.
        """
        sort_cols = ["shard", "ticket", "key", "epoch"]
        position = (
            F.row_number().over(Window.partitionBy("shard").orderBy(*sort_cols[1:])) - 1
        )
        return (
            deduplicate_by_key(self.docs, _row_key())
            .join(self.uses.hint("merge"), "key")
            .repartitionById(self.n_shards, "shard")
            .sortWithinPartitions(*sort_cols)
            .select("shard", position.alias("position"), "epoch", "taken", "row")
        )

    def texts(self) -> DataFrame:
        """Return one input row per sample, in layout order, with its text truncated to the allocated word count."""
        if self.recipe.whole_documents:
            return self.layout().select("row.*")
        text, n_words = F.col("row.text"), F.col("taken")
        prefix = F.regexp_substr(text, F.format_string(r"\A(?:\s*+\S++){%d}+", n_words))
        truncated_row = F.col("row").withField(
            "text", F.when(n_words < word_count(text), prefix).otherwise(text)
        )
        return self.layout().select(truncated_row.alias("row")).select("row.*")

    def report(self) -> DataFrame:
        """Return each document's ``size``, ``source_size``, source ``target``, total words ``taken`` and ``shards``."""
        usage = self.uses.groupBy("key").agg(
            F.sum("taken").alias("taken"), F.collect_list("shard").alias("shards")
        )
        return (
            _join_sources(self.documents, self.sources)
            .join(usage, "key", "left")
            .withColumns(
                {
                    "taken": F.coalesce("taken", F.lit(0)),
                    "shards": F.coalesce(F.sort_array("shards"), F.array()),
                }
            )
            .select("doc_id", "size", "source_size", "target", "taken", "shards")
        )


def mix_sources(docs: DataFrame, recipe: Recipe) -> Mix:
    """Plan a mix of the documents by ``source``. Sizes are counts of words separated by ASCII whitespace.

    The result is deterministic for the same documents and recipe, regardless of partitioning. Null counts as a
    separate source. Null or empty texts have size 0 and are never sampled. Rows are deduplicated on id (including
    null), source and text. Empty input gives an empty mix.
    """
    size = word_count(text_or_empty())
    doc_sizes = docs.select(
        _row_key().alias("key"),
        "doc_id",
        F.struct("source").alias("origin"),
        size.alias("size"),
    )
    documents = store(doc_sizes.distinct(), "mix-documents")
    sources = store(_compute_source_targets(documents, recipe), "mix-sources")
    n_shards = max(
        1,
        math.ceil((sources.agg(F.sum("wanted")).first()[0] or 0) / recipe.shard_words),
    )
    blocks = assign_blocks_to_shards(sources, n_shards, recipe.seed)
    samples = _build_source_streams(documents, sources, recipe).join(
        blocks.hint("merge"), ["source_number", "block"]
    )
    sort_key = _shuffle_key(recipe, F.col("key")).alias("ticket")
    return Mix(
        docs,
        documents,
        sources,
        samples.select("key", "epoch", "taken", "shard", sort_key),
        n_shards,
        recipe,
    )


def with_mixed_order(texts: DataFrame, recipe: Recipe) -> DataFrame:
    """Restore the ordering columns that :meth:`Mix.texts` drops, so later steps can keep a whole-document mix in order.

    ``epoch`` numbers a document's samples from 0, and ``ticket`` is the random sort key used to shuffle that sample.
    """
    epoch = F.row_number().over(Window.partitionBy(_row_key()).orderBy("doc_id")) - 1
    return texts.withColumn("epoch", epoch).withColumn(
        "ticket", _shuffle_key(recipe, _row_key())
    )


def _shuffle_key(recipe: Recipe, key: Column) -> Column:
    return F.xxhash64(F.lit(recipe.seed), "epoch", key)


def _row_key() -> Column:
    return digest(
        F.to_json(F.struct("doc_id", "source", F.xxhash64("text").alias("text")))
    )


def _join_sources(documents: DataFrame, sources: DataFrame) -> DataFrame:
    return salted_join(documents, sources, "origin", "n_docs", F.col("key"))


def _compute_source_targets(documents: DataFrame, recipe: Recipe) -> DataFrame:
    """Return one row per source with its word target and block quota. Windows run over sources, never documents.

    This is a water-filling allocation: sources reach their limits in order of limit / weight. The words per unit of
    weight increase as long as the next source is capped, so the maximum along that order is the final value.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    by_capacity = Window.orderBy(
        F.try_divide("limit", "weight").asc_nulls_last(), "source_number"
    )
    all_sources = Window.partitionBy()
    budget = F.sum("source_size").over(all_sources) * float(recipe.share)
    allocated = F.coalesce(
        F.sum("limit").over(by_capacity.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    remaining_weight = (
        F.sum("weight").over(all_sources)
        - F.sum("weight").over(by_capacity)
        + F.col("weight")
    )
    words_per_weight = F.coalesce(F.max("level").over(all_sources), F.lit(0))
    return (
        documents.groupBy("origin")
        .agg(
            F.col("origin.source").alias("source"),
            F.count("*").alias("n_docs"),
            F.sum("size").alias("source_size"),
        )
        .withColumn("source_number", F.row_number().over(by_name) - 1)
        .withColumn(
            "source_offset", F.sum("source_size").over(by_name) - F.col("source_size")
        )
        .withColumn("weight", F.greatest(recipe.weight.cast("double"), F.lit(0.0)))
        .withColumn("limit", F.col("source_size") * float(recipe.max_epochs))
        .withColumn(
            "level",
            F.when(
                F.col("weight") > 0, F.try_divide(budget - allocated, remaining_weight)
            ),
        )
        .withColumn("target", F.least("limit", F.col("weight") * words_per_weight))
        .withColumn("wanted", F.least(F.round("target").cast("long"), F.floor("limit")))
        .withColumn("quota", F.ceil(F.col("wanted") / recipe.block_words))
        .drop("level", "limit")
    )


def _build_source_streams(
    documents: DataFrame, sources: DataFrame, recipe: Recipe
) -> DataFrame:
    """Return one row per sample with its ``epoch``, number of words ``taken`` and starting ``block``."""
    random_order = F.shiftrightunsigned(
        F.xxhash64(F.lit(recipe.seed), "document"), 64 - _ORDER_BITS
    )
    keyed_docs = (
        _join_sources(documents.filter("size > 0"), sources)
        .withColumnRenamed("key", "document")
        .withColumn(
            "key",
            F.shiftleft(F.col("source_number").cast("long"), _ORDER_BITS)
            + random_order,
        )
    )
    start_offset = (
        F.col("epoch") * F.col("source_size") + F.col("offset") - F.col("source_offset")
    )
    remaining = F.col("wanted") - start_offset
    n_words = (
        F.when(2 * remaining >= F.col("size"), F.col("size"))
        if recipe.whole_documents
        else F.least("size", remaining)
    )
    return (
        RangePrefixSums.of(keyed_docs)
        .number(keyed_docs, "document")
        .withColumn(
            "epoch",
            F.explode(
                F.sequence(F.lit(0), F.lit(max(math.ceil(recipe.max_epochs) - 1, 0)))
            ),
        )
        .withColumns(
            {"taken": n_words, "block": F.floor(start_offset / recipe.block_words)}
        )
        .filter("taken > 0")
        .select(
            F.col("document").alias("key"), "epoch", "taken", "source_number", "block"
        )
    )
