import math
import random
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from evenhand.llm import queries
from evenhand.llm.frames import word_count
from evenhand.llm.mixing import Recipe, mix_sources
from evenhand.llm.splitting_tree import assign_blocks_to_shards, hypergeometric
from tests.helpers import as_pandas, assert_same_rows, get_query_plan
from tests.llm.corpora import (
    documents,
    random_text,
    read_parquet_rows,
    with_conflicting_columns,
)


def expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(names)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while capped := [
        name
        for name in weights
        if budget * weights[name] / sum(weights.values()) > 2 * sizes[name]
    ]:
        for name in capped:
            targets[name] = 2 * sizes[name]
            budget -= targets[name]
            del weights[name]
    return targets | {
        name: budget * weight / sum(weights.values())
        for name, weight in weights.items()
    }


def check_report(report, rows):
    """Check the report's word counts and targets against ``rows``, a mapping of doc_id to (source, text)."""
    sizes, sampled_words = Counter(), Counter()
    for source, text in rows.values():
        sizes[source] += len((text or "").encode().split())
    targets = expected_targets(sizes)
    report_rows = report.collect()
    assert Counter(row.doc_id for row in report_rows) == Counter(list(rows))
    for row in report_rows:
        source, text = rows[row.doc_id]
        assert (row.size, row.source_size) == (
            len((text or "").encode().split()),
            sizes[source],
        )
        assert (
            row.target == pytest.approx(targets[source])
            and 0 <= row.taken <= 2 * row.size
        )
        sampled_words[source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = rng.choices(["big", "Z", "a", "é", "", None], [30, 1, 4, 3, 2, 2], k=900)
    rows = {
        doc_id: (source, random_text(rng, rng.randint(1, 40)))
        for doc_id, source in enumerate(sources)
    }
    return rows | {
        -1: ("a", None),
        -2: ("void", " \t"),
        -3: ("big", random_text(rng, 30_000)),
        None: ("a", "no id"),
    }


@pytest.fixture(scope="module")
def docs(spark, rows):
    records = [*rows.items(), *list(rows.items())[:20]]
    df = documents(
        spark,
        [(doc_id, text) for doc_id, (_, text) in records],
        source=[entry[0] for _, entry in records],
    )
    return with_conflicting_columns(df, "key", "row", "shard", "taken")


def make_small_recipe(**overrides):
    return replace(
        queries.training_recipe(), block_words=50, shard_words=6000, **overrides
    )


def test_word_count_splits_on_ascii_whitespace(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("a語\xa0\x1c \t\n\x0b\x0c\r", repeat=length)
    ]
    counts = as_pandas(
        documents(spark, enumerate(texts)).select(
            "doc_id", word_count(F.col("text")).alias("words")
        )
    )
    assert counts.sort_values("doc_id").words.tolist() == [
        len(text.encode().split()) for text in texts
    ]


def test_sources_meet_targets_without_python_udfs(docs, rows):
    report = mix_sources(docs, make_small_recipe()).report()
    check_report(report, rows)
    assert not any(
        node in get_query_plan(report)
        for node in ("Python", "Arrow", "RDD", "Cartesian", "NestedLoop")
    )


def test_layout_is_independent_of_partitioning_and_keeps_whole_documents(docs):
    mix = mix_sources(docs, make_small_recipe(whole_documents=True))
    repartitioned_mix = mix_sources(
        docs.repartition(7), make_small_recipe(whole_documents=True)
    )
    columns = ["shard", "position", "epoch", "taken", "row.doc_id", "row.text"]
    assert_same_rows(
        mix.layout().select(columns), repartitioned_mix.layout().select(columns)
    )
    layout = as_pandas(mix.layout().select(columns))
    assert mix.texts().columns == docs.columns and layout.shard.nunique() > 8
    assert sorted(len(row.text.split()) for row in mix.texts().collect()) == sorted(
        layout.taken
    )
    assert (layout.taken == layout.text.str.split().str.len()).all()
    assert all(
        sorted(positions) == list(range(len(positions)))
        for _, positions in layout.groupby("shard").position
    )


def test_layout_uses_one_partition_per_shard(docs):
    mix = mix_sources(docs, make_small_recipe())
    layout = as_pandas(
        mix.layout().select("shard", "position", F.spark_partition_id().alias("task"))
    )
    assert layout.shard.nunique() > 1 and (layout.shard == layout.task).all()


def test_excludes_sources_with_null_weight(docs):
    recipe = Recipe(F.when(F.col("source") == "Z", 1), share=3, max_epochs=2.5)
    sampled = as_pandas(mix_sources(docs, recipe).report().where("taken > 0"))
    assert sampled.source_size.nunique() == 1 and sampled.taken.sum() == math.floor(
        2.5 * sampled.source_size[0]
    )


def test_splitting_tree_assigns_each_block_once_with_random_shuffle_variance(spark):
    quotas, n_shards = [9000, 0, 3000, 7, 1], 75
    sources = spark.createDataFrame(enumerate(quotas), "source_number int, quota long")
    assigned = as_pandas(assign_blocks_to_shards(sources, n_shards, seed=3))
    assert sorted(zip(assigned.source_number, assigned.block)) == [
        (s, b) for s, quota in enumerate(quotas) for b in range(quota)
    ]
    assert (
        set(assigned.shard.value_counts()) == {160, 161}
        and assigned.shard.nunique() == n_shards
    )
    assert assigned[
        assigned.source_number == 2
    ].shard.value_counts().var() == pytest.approx(160 * 0.25 * 0.75, rel=0.45)


def test_samples_follow_hypergeometric_distribution(spark):
    def draw_samples(count, *params):
        return as_pandas(
            spark.range(count).select(
                hypergeometric(*[F.lit(n).cast("long") for n in params], F.col("id"))
            )
        ).iloc[:, 0]

    pmf = [
        math.comb(7, k) * math.comb(13, 15 - k) / math.comb(20, 15) for k in range(8)
    ]
    np.testing.assert_allclose(
        np.bincount(draw_samples(20_000, 20, 7, 15)) / 20_000, pmf, atol=0.01
    )
    assert (
        (draw_samples(4, 10**11, 4 * 10**10, 10**9) - 4 * 10**8)
        .abs()
        .between(1, 80_000)
        .all()
    )


def test_empty_input_returns_empty_mix(spark):
    mix = mix_sources(documents(spark, [], source=[]), queries.training_recipe())
    assert mix.report().collect() == mix.texts().collect() == []


def test_query_matches_reference_water_filling(spark, data_root):
    folder = data_root / "sf0.001"
    rows = {
        row["doc_id"]: (row["source"], row["text"]) for row in read_parquet_rows(folder)
    }
    check_report(queries.mix_to_target_weights(spark, str(folder)), rows)
