import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from evenhand.llm import components, queries, slab_links
from evenhand.llm.hamming_join import SignatureLayout, hamming_components, index_cells
from evenhand.llm.minhash import choose_layout, minhash, minhash_components
from evenhand.llm.scratch import ScratchDirectory
from tests.llm.corpora import (
    documents,
    random_text,
    read_parquet_rows,
    with_conflicting_columns,
    replace_random_words,
)


def shingles(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def connected_component_ids(nodes, has_edge):
    reachable = {node: {node} for node in nodes}
    for src, dst in combinations(nodes, 2):
        if reachable[src] is not reachable[dst] and has_edge(src, dst):
            merged = reachable[src] | reachable[dst]
            reachable.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in reachable.items()}


def brute_force(rows, width, percent=80):
    sets = {
        doc_id: shingles(text, width) for doc_id, text in rows if doc_id is not None
    }
    roots = connected_component_ids(
        sets,
        lambda a, b: sets[a]
        and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]),
    )
    return sorted(
        (doc_id, len(sets[doc_id]), roots[doc_id], doc_id == roots[doc_id])
        for doc_id in sets
    )


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_mark_near_duplicates_matches_brute_force(spark, data_root):
    rows = [
        (row["doc_id"], row["text"]) for row in read_parquet_rows(data_root / "sf0.001")
    ]
    result = queries.mark_near_duplicates(spark, str(data_root / "sf0.001"))
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert (
        collect_sorted_rows(result) == brute_force(rows, 2)
        and not result.filter("NOT kept").isEmpty()
    )


def test_handles_edge_cases_and_pairs_exactly_at_threshold(spark):
    rng = random.Random(1)
    long_text = random_text(rng, 60_000)
    texts = [
        None,
        "",
        " \n",
        None,
        "One",
        "oNE\t",
        "É",
        "é",
        long_text,
        replace_random_words(rng, long_text, 900),
    ]
    for pair_index in range(40):
        tokens = [f"w{pair_index}x{position}" for position in range(11)]
        texts += [" ".join(tokens), " ".join(tokens[: 9 - pair_index % 2])]
    rows = [*enumerate(texts, start=-3), (1, "One"), (None, "One")]
    result = minhash_components(
        with_conflicting_columns(documents(spark, rows), "kept", "node", "sketch"),
        width=2,
    )
    assert collect_sorted_rows(result) == brute_force(rows, 2)


def test_handles_empty_input_and_duplicate_ids_with_different_texts(spark):
    assert minhash_components(documents(spark, [])).count() == 0
    assert collect_sorted_rows(
        minhash_components(documents(spark, [(1, "a b"), (1, "c d")]))
    ) == [(1, 1, 1, True)]


def test_clusters_spanning_many_blocks_match_brute_force(
    spark, either_way, monkeypatch
):
    monkeypatch.setattr(slab_links, "SLAB_NODES", 8)
    rng = random.Random(2)
    cluster_base = random_text(rng, 100)
    shared_prefix = random_text(rng, 80)
    texts = [
        replace_random_words(rng, cluster_base, edits)
        for edits in (1, 4, 5, 6, 8)
        for _ in range(20)
    ]
    texts += [
        f"{shared_prefix} {random_text(rng, rng.randint(8, 40))}" for _ in range(50)
    ]
    texts += [replace_random_words(rng, text, 2) for text in texts[80::7]]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    expected = brute_force(rows, 2)
    assert 20 < sum(row[3] for row in expected) < 120
    assert (
        collect_sorted_rows(minhash_components(documents(spark, rows), width=2))
        == expected
    )


@pytest.mark.parametrize(
    "layout",
    [SignatureLayout(6), SignatureLayout(3, chunk_length=16, bits=2, chunk_errors=2)],
)
def test_hamming_join_finds_all_pairs_at_radius_for_any_error_distribution(
    spark, layout
):
    rng = np.random.default_rng(3)
    originals = rng.integers(
        0, 2**layout.bits, (60, layout.chunks, layout.chunk_length)
    )
    copies = originals.copy()
    for index, copy in enumerate(copies):
        # Every chunk exceeds the error limit by one, except for one chunk in every second copy.
        match_chunk = rng.integers(layout.chunks) if index % 2 else None
        for chunk, values in enumerate(copy):
            values[
                rng.choice(
                    layout.chunk_length,
                    layout.chunk_errors + (chunk != match_chunk),
                    replace=False,
                )
            ] ^= 2
    values = np.concatenate([originals, copies]).reshape(120, -1)
    expected = connected_component_ids(
        range(120), lambda a, b: np.sum(values[a] != values[b]) <= layout.radius
    )
    signatures = spark.createDataFrame(
        enumerate(layout.pack(values).tolist()), "node long, signature array<long>"
    )
    with ScratchDirectory(spark, "test") as scratch:
        cells = index_cells(signatures, layout, scratch)
        actual = dict(
            hamming_components(
                signatures, cells, layout, layout.radius, lambda x: x, scratch
            ).collect()
        )
    assert (
        len(actual) == 60
        and {node: actual.get(node, node) for node in expected} == expected
    )


@pytest.mark.parametrize("task_edges", [0, 10_000])
def test_star_contraction_and_single_task_components_match_brute_force(
    spark, monkeypatch, task_edges
):
    monkeypatch.setattr(components, "MAX_TASK_EDGES", task_edges)
    rng = random.Random(5)
    edges = {(hub, neighbour) for hub in (1000, 1001) for neighbour in range(500, 800)}
    edges |= {
        tuple(sorted(rng.sample(range(-100, 100), 2), reverse=True)) for _ in range(110)
    }
    expected = connected_component_ids(
        sorted({node for edge in edges for node in edge}), lambda a, b: (b, a) in edges
    )
    with ScratchDirectory(spark, "test") as scratch:
        actual = components.connected_components(
            spark.createDataFrame([*edges] * 2, "node long, other long"), scratch
        )
        assert sorted(actual.collect()) == sorted(expected.items())


def test_signature_hamming_distance_estimates_jaccard_distance(spark):
    rng, layout = random.Random(4), choose_layout(0.8)
    texts = [
        text
        for base in (random_text(rng, 200) for _ in range(300))
        for text in (base, replace_random_words(rng, base, 11))
    ]
    signatures_df = documents(spark, enumerate(texts)).select(
        "doc_id", minhash(F.col("text"), 2, layout)["signature"]
    )
    signatures = np.array(
        [signature for _, signature in collect_sorted_rows(signatures_df)]
    )
    sets = [shingles(text, 2) for text in texts]
    jaccard_distances = np.array(
        [1 - len(a & b) / len(a | b) for a, b in zip(sets[::2], sets[1::2])]
    )
    errors = (
        layout.distances(signatures[::2], signatures[1::2])
        - layout.length * jaccard_distances
    )
    z_scores = errors / np.sqrt(
        layout.length * jaccard_distances * (1 - jaccard_distances)
    )
    assert (
        (layout.length, layout.radius) == (192, 47)
        and abs(z_scores.mean()) < 0.25
        and 0.85 < z_scores.std() < 1.15
    )
