import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from evenhand.llm import jaccard_join as joining
from evenhand.llm import queries
from evenhand.llm.components import connected_components
from evenhand.llm.divide_skip import Postings, divide_skip
from evenhand.llm.jaccard_join import drop_near_duplicates, jaccard_join
from evenhand.llm.scratch import ScratchDirectory
from tests.llm.corpora import (
    documents,
    random_text,
    read_parquet_rows,
    with_conflicting_columns,
    replace_random_words,
    words,
)


def brute_force(rows, width=5, percent=80):
    sets = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - width + 1, bool(tokens)))
        sets[doc_id] = {tuple(tokens[start : start + width]) for start in starts}
    adjacency = {
        src: [
            dst
            for dst, b in sets.items()
            if dst != src and a and 100 * len(a & b) >= percent * len(a | b)
        ]
        for src, a in sets.items()
    }
    components = {}
    for root in sorted(sets):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in components:
                components[node] = root
                stack += adjacency[node]
    return {
        (doc_id, len(sets[doc_id]), components[doc_id], len(adjacency[doc_id]))
        for doc_id in sets
    }


def make_overlapping_corpus():
    rng = random.Random(5)
    bases = [random_text(rng, rng.randint(20, 120)) for _ in range(12)]
    texts = bases + [
        replace_random_words(rng, rng.choice(bases), rng.randint(0, 3))
        for _ in range(120)
    ]
    cluster_base = random_text(rng, 110)
    chain_tokens = words(rng, 200)
    template = random_text(rng, 24)
    texts += [
        replace_random_words(rng, cluster_base, rng.randint(1, 2)) for _ in range(60)
    ]
    texts += [" ".join(chain_tokens[start : start + 60]) for start in range(0, 140, 5)]
    # These variants match the template at exactly 80% similarity but do not match each other.
    texts += [template] + [f"{template} {random_text(rng, 5)}" for _ in range(4)]
    texts += [bases[0]] * 300 + [
        None,
        "",
        " \t\n",
        "One two",
        "one\x0bTWO ",
        "one two three",
        "É",
        "é",
        "a " * 50,
        "a " * 7,
    ]
    return list(zip(rng.sample(range(-1000, 2**40), len(texts)), texts))


@pytest.mark.parametrize("width, percent", [(5, 80), (2, 55)])
def test_links_and_components_match_brute_force_across_blocks(
    spark, monkeypatch, width, percent
):
    monkeypatch.setattr(joining, "SLAB_TEXTS", 9)
    rows = make_overlapping_corpus()
    result = jaccard_join(documents(spark, rows), width, percent / 100).collect()
    assert len(result) == len(rows) and set(map(tuple, result)) == brute_force(
        rows, width, percent
    )


def test_dense_near_duplicate_cluster_is_counted_without_block_search(
    spark, monkeypatch
):
    def fail_if_called(*_):
        raise AssertionError("A slab was searched.")

    monkeypatch.setattr(joining, "_search_slabs", fail_if_called)
    rng = random.Random(8)
    original = random_text(rng, 400)
    rows = [(doc_id, replace_random_words(rng, original, 2)) for doc_id in range(600)]
    assert {
        (row.component_id, row.n_links)
        for row in jaccard_join(documents(spark, rows)).collect()
    } == {(0, 599)}


def test_drop_near_duplicates_keeps_one_document_per_component(spark, monkeypatch):
    monkeypatch.setattr(joining, "SLAB_TEXTS", 9)
    rows = make_overlapping_corpus()
    retained_ids = sorted(
        row.doc_id for row in drop_near_duplicates(documents(spark, rows)).collect()
    )
    assert retained_ids == sorted(
        {component for _, _, component, _ in brute_force(rows)}
    )


def test_handles_long_texts_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rng = random.Random(6)
    long_text = random_text(rng, 120_000)
    rows = [
        (None, "a b"),
        (1, long_text),
        (1, long_text),
        (2, replace_random_words(rng, long_text, 50)),
        (3, "a b"),
        (4, "x"),
        (4, "y"),
        (5, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "component_id", "shingles")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [None, 1, 3, 4, 5]
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_link_near_duplicates_matches_brute_force(spark, data_root):
    folder = data_root / "sf0.001"
    expected = brute_force(
        [(row["doc_id"], row["text"]) for row in read_parquet_rows(folder)]
    )
    assert (
        set(map(tuple, queries.link_near_duplicates(spark, str(folder)).collect()))
        == expected
    )


@given(
    st.lists(st.tuples(st.sets(st.integers(0, 30)), st.integers(1, 4))),
    st.integers(1, 12),
    st.integers(0, 31),
)
def test_divide_skip_returns_exactly_the_records_meeting_threshold(
    posting_lists, threshold, id_limit
):
    counts = Counter(
        record for records, weight in posting_lists for record in list(records) * weight
    )
    postings = [
        Postings(np.array(sorted(records), np.int64), weight)
        for records, weight in posting_lists
    ]
    expected = {
        record: count
        for record, count in counts.items()
        if count >= threshold and record < id_limit
    }
    assert dict(zip(*divide_skip(postings, threshold, id_limit))) == expected


def test_connected_components_on_shuffled_path_and_large_star_graphs(spark):
    path = random.Random(7).sample(range(24), 24)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (2000, leaf) for leaf in range(1000, 1600)
    ]
    with ScratchDirectory(spark, "test") as scratch:
        actual = dict(
            connected_components(
                spark.createDataFrame(edges, "node long, other long"), scratch
            ).collect()
        )
    assert actual == dict.fromkeys(path, 0) | dict.fromkeys(
        [*range(1000, 1600), 2000], 1000
    )
