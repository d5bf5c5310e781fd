import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from evenhand.llm import queries
from evenhand.llm.hilbert_shards import assign_shards, hilbert_index, write_shards
from evenhand.llm.ledger import RANGES_PER_PARTITION
from tests.helpers import as_pandas, assert_same_rows, get_query_plan
from tests.llm.corpora import (
    documents,
    random_text,
    read_parquet_rows,
    with_conflicting_columns,
)


@pytest.mark.parametrize("dimensions, bits", [(1, 5), (2, 5), (3, 4), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.indices([1 << bits] * dimensions).reshape(dimensions, -1)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


def assert_contiguous_shards(sharded, sizes, n_shards):
    """Assert that shards are contiguous Hilbert ranges split by cumulative size, each with consecutive slots."""
    ordered = sharded.assign(bytes=sizes).sort_values(["shard", "slot"])
    assert ordered.curve_index.is_monotonic_increasing
    assert (ordered.slot == ordered.groupby("shard").cumcount()).all()
    assert (
        ordered.shard
        == np.floor(
            (ordered.bytes.cumsum() - ordered.bytes / 2) / sizes.sum() * n_shards
        )
    ).all()


def test_shard_by_metadata_balances_shards_by_bytes(spark, data_root):
    folder = data_root / "sf0.01"
    sharded = as_pandas(queries.shard_by_metadata(spark, str(folder)))
    assert_contiguous_shards(sharded, sharded["size"], 24)
    texts = {row["doc_id"]: row["text"].encode() for row in read_parquet_rows(folder)}
    expected = {
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    }
    assert (
        set(sharded[["doc_id", "size", "text_crc32", "law"]].itertuples(index=False))
        == expected
    )
    assert set(sharded.shard) == set(range(24))


def test_filter_on_either_dimension_skips_most_files(spark, either_way, tmp_path):
    grid = spark.range(1024).selectExpr(
        "id AS doc_id",
        "exp(id % 32) AS `a.b`",
        "format_string('v%02d', id DIV 32) AS c",
    )
    sharded = assign_shards(grid, ["a.b", "c"], 16, size=F.lit(1), bits=5)
    manifest = write_shards(sharded, ["a.b", "c"], str(tmp_path / "shards"))
    assert [row.n_rows for row in manifest.collect()] == [64] * 16
    assert manifest.where("'v11' BETWEEN c.min AND c.max").count() == 4
    assert manifest.where("exp(20) BETWEEN `a.b`.min AND `a.b`.max").count() == 4


def test_partitions_follow_hilbert_order_and_balance_skewed_row_sizes(spark):
    docs = spark.range(4000).selectExpr(
        "id AS doc_id", "id AS length", "if(id < 3000, 1, 1000) AS bytes"
    )
    sharded = assign_shards(docs, ["length"], 8, size=F.col("bytes"))
    assert "hashpartitioning" not in get_query_plan(sharded)
    pdf = as_pandas(sharded.withColumn("task", F.spark_partition_id()))
    assert_contiguous_shards(pdf, pdf.bytes, 8)
    assert pdf.sort_values(["shard", "slot"]).task.is_monotonic_increasing
    task_loads = pdf.groupby("task").bytes.agg(["count", "sum"])
    range_load = np.array([1, 1000]) * 4000 / (4 * RANGES_PER_PARTITION)
    assert (
        len(task_loads) == 4
        and (task_loads.max() <= 2 * task_loads.mean() + range_load).all()
    )


def test_handles_nulls_ties_duplicate_rows_long_texts_and_conflicting_columns(spark):
    rng = random.Random(1)
    rows = [(doc_id, "same") for doc_id in range(300)] + [
        (None, None),
        (None, ""),
        (7, "same"),
        (8, random_text(rng, 2000)),
    ]
    sources = ["hot"] * 250 + rng.choices([None, "", "x" * 5000, 'é"'], k=54)
    docs = with_conflicting_columns(
        documents(spark, rows, source=sources, lang=[None] * 304),
        "shard",
        "key",
        "row",
        "range",
    )
    sharded = assign_shards(docs, ["source", "lang"], 40)
    assert_same_rows(
        sharded.drop("source"),
        assign_shards(docs.repartition(5), ["source", "lang"], 40).drop("source"),
    )
    pdf = as_pandas(sharded)
    assert_contiguous_shards(
        pdf, pdf.text.fillna("").str.encode("utf-8").str.len() + 8, 40
    )
    assert len(pdf) == 304 and pdf[pdf.source == "hot"].shard.nunique() > 3
    assert (pdf[["key", "row", "range", "size"]] == "clutter").all(axis=None)


def test_distinct_values_with_long_common_prefix_get_separate_shards(spark):
    docs = spark.range(800).selectExpr(
        "id AS doc_id", "repeat('é', 3000) || (id % 8) || repeat('z', 900) AS path"
    )
    pairs = (
        assign_shards(docs, ["path"], 8, size=F.lit(1))
        .selectExpr("doc_id % 8", "shard")
        .distinct()
    )
    assert sorted(pairs.collect()) == [(shard, shard) for shard in range(8)]


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(documents(spark, [], source=[]), ["source"], 24).collect() == []
    )
