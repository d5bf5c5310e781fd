import random
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from evenhand.llm.scratch import store
from evenhand.plans.workspace import get_shared_folder
from tests.helpers import as_pandas
from tests.llm.corpora import (
    documents,
    random_text,
    with_conflicting_columns,
    replace_random_words,
)


def write_tables(spark, folder, docs, benchmark_text):
    docs.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        str(folder / "documents.parquet")
    )
    spark.range(0).selectExpr("id AS doc_id", "0 AS toxic").write.parquet(
        str(folder / "labels.parquet")
    )
    spark.createDataFrame(
        [(0, benchmark_text)], "item_id long, text string"
    ).write.parquet(str(folder / "benchmark.parquet"))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = random_text(rng, 30)
    clean = {doc_id: random_text(rng, 200) for doc_id in range(10, 70)}
    # Synthetic insult. This document is first in its near-duplicate cluster, so deduplication must keep the next one.
    toxic = {1: f"{clean[10]} You idiot."}
    duplicates = {70: clean[11], 71: replace_random_words(rng, clean[12], 1)}
    contaminated = {
        2: f"{random_text(rng, 50)} {benchmark_text} {random_text(rng, 50)}"
    }
    empty = {3: None, 4: ""}
    rows = [
        *(clean | toxic | duplicates | contaminated | empty).items(),
        (20, clean[20]),
    ]
    sources = [["a", "b", None][doc_id % 3] for doc_id, _ in rows]
    write_tables(
        spark,
        tmp_path,
        with_conflicting_columns(
            documents(spark, rows, source=sources, lang=sources), "row"
        ),
        benchmark_text,
    )

    docs, ids_by_stage = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = store(stage(spark, docs, str(tmp_path)), name)
        ids_by_stage[name] = Counter(row.doc_id for row in docs.collect())

    assert ids_by_stage["toxicity"] == Counter(
        [*clean, *duplicates, *contaminated, *empty, 20]
    )
    assert ids_by_stage["near_duplicates"] == Counter([*clean, *contaminated, *empty])
    assert ids_by_stage["decontamination"] == Counter([*clean, *empty])
    assert (
        set(ids_by_stage["mixing"]) <= set(clean)
        and max(ids_by_stage["mixing"].values()) == 2
    )
    assert Counter(
        doc_id % 3 for doc_id in ids_by_stage["mixing"].elements()
    ) == pytest.approx({0: 40, 1: 33, 2: 17}, abs=1)
    assert (
        ids_by_stage["sharding"] == ids_by_stage["mixing"]
        and docs.select("shard").distinct().count() == 24
    )


def test_pipeline_preserves_mix_with_edge_cases_and_cleans_up_intermediates(
    spark, tmp_path
):
    rng = random.Random(2)
    edge_cases = [
        (None, random_text(rng, 40)),
        (None, random_text(rng, 40)),
        (1, random_text(rng, 40)),
        (1, random_text(rng, 40)),
        (2, "x" * 30_000),
    ]
    rows = [
        *edge_cases,
        *(
            (doc_id, random_text(rng, rng.randint(100, 300)))
            for doc_id in range(10, 700)
        ),
    ]
    sources = ["abcde"[index % 5] if index > 4 else "a" for index in range(len(rows))]
    write_tables(
        spark,
        tmp_path,
        documents(spark, rows, source=sources, lang=[None] * len(rows)),
        None,
    )
    existing_paths = set(Path(get_shared_folder(spark)).glob("evenhand/pipeline*"))

    result = as_pandas(
        corpus_pipeline.run(spark, str(tmp_path)).orderBy("shard", "slot")
    )
    assert (
        result[result.doc_id.isna()].text.nunique() == 2
        and result[result.doc_id == 1].text.nunique() == 1
    )
    assert result[result.doc_id == 2].epoch.sort_values().tolist() == [0, 1]
    assert result.epoch.sum() > 300 and (result.text == result.text.shift()).sum() <= 1
    assert result.groupby("shard").source.nunique().median() == 5
    assert (
        len(
            set(Path(get_shared_folder(spark)).glob("evenhand/pipeline*"))
            - existing_paths
        )
        == 1
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, documents(spark, [], source=[], lang=[]), None)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
