import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from evenhand.llm import queries
from evenhand.llm.decontamination import drop_contaminated, find_leaks
from evenhand.llm.edit_search import EditSearch
from tests.helpers import get_query_plan
from tests.llm.corpora import (
    documents,
    random_text,
    read_parquet_rows,
    with_conflicting_columns,
)


def normalise_text(text):
    return re.sub(r"[\W_]+", " ", (text or "").lower()).lstrip()


def min_substring_edit_distance(pattern, text):
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, using dynamic programming."""
    code_points = np.array(list(map(ord, text)), int)
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return int(row.min())


def brute_force(texts, patterns, error_rate, pad=" "):
    return {
        (text_id, pattern_id, distance)
        for text_id, text in enumerate(texts)
        for pattern_id, pattern in enumerate(patterns)
        for distance in [
            min_substring_edit_distance(
                pad + pattern + pad, pad + normalise_text(text) + pad
            )
        ]
        if distance <= int(len(pattern) * error_rate)
    }


def apply_char_edits(rng, text, count):
    """Apply ``count`` random character insertions, deletions or substitutions to ``text``."""
    for _ in range(count):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "q", f"q{text[position]}"])
            + text[position + 1 :]
        )
    return text


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abÉ, ", max_size=60), min_size=1, max_size=4),
    st.lists(st.text("abé", min_size=1, max_size=24), max_size=4),
    st.sampled_from([0, 0.1, 0.3, 0.5]),
    st.booleans(),
)
def test_edit_search_matches_brute_force(texts, patterns, error_rate, whole_words):
    actual = {
        match[:3]
        for match in EditSearch(patterns, error_rate, whole_words).search(texts)
    }
    assert actual == brute_force(texts, patterns, error_rate, " " * whole_words)


@pytest.mark.parametrize(
    "error_rate, block_chars", [(0.1, 1 << 20), (0.1, 400), (0.01, 1 << 20)]
)
def test_leaks_near_edit_threshold_match_brute_force(spark, error_rate, block_chars):
    rng = random.Random(1)
    items = [random_text(rng, rng.randint(6, 50)) for _ in range(8)]
    texts = [
        f"{random_text(rng, 5)}. {apply_char_edits(rng, item, rng.randint(0, int(1.6 * error_rate * len(item))))}, {random_text(rng, 5)}"
        for item in items * 12
    ]
    benchmark = spark.createDataFrame(
        [*enumerate(items), (0, items[0]), (8, None), (9, "ka")],
        "item_id long, text string",
    )
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)),
        benchmark,
        error_rate,
        block_chars=block_chars,
    )
    assert "Join" not in get_query_plan(leaks_df)
    rows = leaks_df.collect()
    expected = brute_force(texts, items, error_rate)
    short_item_leaks = {
        (doc_id, 9, 0)
        for doc_id, text in enumerate(texts)
        if "ka" in normalise_text(text).split()
    }
    leaks = sorted(
        (row.doc_id, leak.item_id, leak.distance) for row in rows for leak in row.leaks
    )
    assert leaks == sorted(expected | short_item_leaks) and short_item_leaks
    assert len(texts) / 2 < len(expected) < len(texts)


def test_short_items_use_same_error_rate_and_partial_words_count_as_edits(spark):
    items = [
        (1, "What is 2+2?"),
        (2, "Oslo"),
        (3, "OSLO!"),
        (4, "?!"),
        (5, "Name a prime number"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {
        "Oslo": [(2, 0, 4), (3, 0, 4)],
        "So -- WHAT is 2 + 2? What is 2+2?": [(1, 0, 19)],
        "Czechoslovakia, or somewhat is 2+22, or what is 3+3": [],
        "what is": [],
        "2+2": [],
        "  ...to Oslo.": [(2, 0, 12), (3, 0, 12)],
        None: [],
        "What is 2+3?": [(1, 1, 11)],
        "Now name a prima number.": [(5, 1, 23)],
    }
    docs = (
        documents(spark, enumerate(expected)).coalesce(1).sortWithinPartitions("doc_id")
    )
    assert {
        row.text: list(map(tuple, row.leaks))
        for row in find_leaks(docs, benchmark).collect()
    } == expected
    assert sorted(
        row.doc_id for row in drop_contaminated(docs, benchmark).collect()
    ) == [2, 3, 4, 6]


def test_handles_casing_punctuation_long_texts_and_edge_cases(spark):
    item = "Which planet is closest to the sun?"
    long_text = random_text(random.Random(2), 300_000)
    leaked = f"{long_text} --- WHICH planet, is\n closest to the Sun"
    rows = [
        (None, item),
        (1, long_text),
        (2, f"{leaked}!!"),
        (3, None),
        (4, ""),
        (4, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "leaks", "row")
    benchmark = spark.createDataFrame([(None, item)], "item_id long, text string")
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [1, 3, 4, 4]
    assert list(
        map(tuple, find_leaks(docs, benchmark).filter("doc_id = 2").first().leaks)
    ) == [(None, 0, len(leaked))]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    assert find_leaks(documents(spark, []), benchmark).collect() == []


def test_find_benchmark_leaks_detects_verbatim_matches(spark, data_root):
    folder = data_root / "sf0.01"
    items = [
        (item["item_id"], normalise_text(item["text"]).strip())
        for item in read_parquet_rows(folder, "benchmark")
    ]
    texts = {
        row["doc_id"]: normalise_text(row["text"]) for row in read_parquet_rows(folder)
    }
    expected = {
        doc_id: [item_id for item_id, item in items if item in text]
        for doc_id, text in texts.items()
    }
    rows = queries.find_benchmark_leaks(spark, str(folder)).collect()
    verbatim = {
        row.doc_id: [
            item for item, edits in zip(row.item_ids, row.distances) if not edits
        ]
        for row in rows
    }
    assert verbatim == expected and any(expected.values())
