"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages process
texts of any length without truncation, pass through extra columns of any name, and return no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.llm.decontamination import drop_contaminated
from evenhand.llm.hilbert_shards import assign_shards
from evenhand.llm.jaccard_join import drop_near_duplicates
from evenhand.llm.mixing import mix_sources, with_mixed_order
from evenhand.llm.queries import (
    N_SHARDS,
    read_table,
    train_toxicity_model,
    training_recipe,
)
from evenhand.llm.scratch import ScratchDirectory, store
from evenhand.llm.toxicity import drop_toxic

# Exclude source so every shard preserves the source mix. Include epoch so repeats of a document end up far apart.
SHARD_DIMENSIONS = ("epoch", "lang", "n_chars")


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity grammar.

    Each row is evaluated on its text alone, so null and duplicate ids have no effect. Null and empty texts are kept.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir, docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster.

    Among rows sharing an id, one with the smallest digest is kept. Rows with a null id or no words are always kept.
    """
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Each row is evaluated independently, so null and duplicate ids have no effect. Null and empty texts are kept.
    """
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), error_rate=0.1
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Each document is returned in full, once per time it is sampled.

    Null sources and ids are ordinary values. Texts with no words are never sampled, and identical rows count as one.
    """
    return mix_sources(docs, training_recipe(whole_documents=True)).texts()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and ``slot``, balancing shards by bytes, and add the mix's ``epoch`` and ``ticket``.

    Nulls sort first on the Hilbert curve, and ``ticket`` breaks ties. These four columns and ``curve_index`` overwrite
    any existing columns with the same names.
    """
    ordered_df = with_mixed_order(docs, training_recipe(whole_documents=True))
    return assign_shards(ordered_df, SHARD_DIMENSIONS, N_SHARDS, ticket=F.col("ticket"))


STAGES = [
    ("toxicity", filter_toxic),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written to the shared directory and read back. Intermediate outputs are deleted at the end.
    """
    docs, (*upstream_stages, (last_name, last_stage)) = (
        read_table(spark, sf_dir, "documents"),
        STAGES,
    )
    with ScratchDirectory(spark, "pipeline") as scratch:
        for _, stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return store(last_stage(spark, docs, sf_dir), f"pipeline-{last_name}")
