import hashlib
import random
import re
import struct

import pyarrow as pa
import pytest

from evenhand.llm import queries, shared_regions, suffix_dedup
from evenhand.llm.suffix_dedup import remove_repeats
from tests.helpers import get_query_plan
from tests.llm.corpora import (
    documents,
    random_text,
    read_parquet_rows,
    with_conflicting_columns,
    replace_random_words,
)


def brute_force(rows, length):
    """Deduplicate substrings by brute force and map each doc_id to (removed spans, remaining bytes)."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + length] = b"\1" * length
        seen.update(windows)
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result[doc_id] = [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], remaining
    return result


def outcome(docs, length=50):
    rows = remove_repeats(docs, length).collect()
    return {
        row.doc_id: ([tuple(span) for span in row.removed], bytes(row.kept))
        for row in rows
    }


def make_overlapping_corpus():
    rng = random.Random(1)
    passages = [random_text(rng, rng.randint(3, 40)) for _ in range(12)]
    texts = [
        " ".join(
            rng.choice([random_text(rng, 6), *passages])
            for _ in range(rng.randint(1, 6))
        )
        for _ in range(120)
    ]
    texts += [replace_random_words(rng, text, 2) for text in texts[:30]] + texts[:10]
    texts += ["".join(rng.choices("ab", weights=[30, 1], k=200)) for _ in range(10)]
    texts += [
        None,
        "",
        "short",
        "short",
        "\0" * 70,
        "\0" * 60,
        "x" * 49,
        "x" * 49,
        "y" * 50,
        "y" * 50,
    ]
    return list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.mark.parametrize("length", [9, 50, 64, 131])
def test_dedup_matches_brute_force_across_many_blocks(spark, monkeypatch, length):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 700)
    monkeypatch.setattr(shared_regions, "MAX_REGION_WINDOWS", 150)
    rows = make_overlapping_corpus()
    assert outcome(documents(spark, rows), length) == brute_force(rows, length)


def test_dedup_matches_brute_force_across_multiple_lanes(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 700)
    monkeypatch.setattr(suffix_dedup, "BLOCKS_PER_LANE", 10)
    rows = make_overlapping_corpus()
    assert outcome(documents(spark, rows)) == brute_force(rows, 50)


@pytest.mark.parametrize("batch_rows", [1, 2, 3, 100])
def test_equal_pairs_share_rank_across_batches_and_interleaved_rows(
    monkeypatch, batch_rows
):
    monkeypatch.setattr(suffix_dedup, "RANKING_BYTES", 1)
    positions = [
        block << 20 | offset for offset, block in enumerate([4, 3, 0, 5, 2, 1, 9, 3])
    ]
    pairs = pa.table(
        {
            "head": [1, 1, 1, 1, 2, 2, 2, 2],
            "tail": [5, 5, 6, 5, 5, 6, 5, 5],
            "place": positions,
        }
    )
    packed_rows = pa.Table.from_batches(
        suffix_dedup._rank_runs("place", iter(pairs.to_batches(batch_rows)))
    ).to_pylist()
    ranks = {
        (row["block"], offset): rank
        for row in packed_rows
        for offset, rank in struct.iter_unpack("<iq", row["parcel"])
    }
    first_group_ranks = dict.fromkeys([(4, 0), (3, 1), (5, 3)], positions[1])
    second_group_keys = [(2, 4), (9, 6), (3, 7)]
    assert ranks == first_group_ranks | dict.fromkeys(second_group_keys, positions[4])


def test_buckets_use_explicit_partition_ids_instead_of_hash_partitioning(spark):
    plan = get_query_plan(
        shared_regions.find_shared_regions(
            documents(spark, make_overlapping_corpus()), 50, 10**9
        )
    )
    assert (
        "shufflepartitionidpassthrough" in plan
        and "hashpartitioning(bucket" not in plan
    )


def test_run_is_emitted_in_batch_where_its_anchor_repeats():
    def make_batch(doc_id, anchors, known):
        unused = [0] * len(anchors)
        row = {
            "doc_id": [doc_id] * len(anchors),
            "start": unused,
            "windows": unused,
            "known": known,
        }
        return pa.RecordBatch.from_pylist([row]).append_column(
            "anchor", pa.array([anchors], pa.list_(pa.int32()))
        )

    bucket = [
        make_batch(1, [7, 8, 9], [False, True, False]),
        make_batch(2, [8, 5], [False] * 2),
        make_batch(3, [7, 8], [False] * 2),
    ]
    output_batches = [
        runs.to_pylist()
        for runs in shared_regions._filter_repeated_anchors(iter(bucket))
    ]
    assert [
        [(run["doc_id"], run["anchor"]) for run in runs] for runs in output_batches
    ] == [
        [(1, 8)],
        [(2, 8)],
        [(1, 7), (3, 7), (3, 8)],
    ]


def test_length_threshold_is_exact_and_matches_respect_document_boundaries(spark):
    text = "".join(random.Random(2).choices("abcdefghijklmnop", k=200))
    rows = [
        (1, text[:100]),
        (2, text[100:]),
        (3, f"<{text[:49]}>"),
        (4, f"[{text[10:60]}]"),
        (5, text[70:130]),
    ]
    rows.append((6, 2 * text[::-1]))
    removed = {
        doc_id: spans
        for doc_id, (spans, _) in outcome(documents(spark, rows).coalesce(1)).items()
    }
    assert removed == {1: [], 2: [], 3: [], 4: [(1, 51)], 5: [], 6: []}


def test_deduplicates_long_text_spanning_multiple_blocks(spark):
    rng = random.Random(3)
    long_text = random_text(rng, 150_000)
    rows = [(1, long_text), (2, replace_random_words(rng, long_text, 40))]
    assert outcome(documents(spark, rows)) == brute_force(rows, 50)


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    text = random_text(random.Random(4), 30)
    rows = [(None, text), (1, text), (1, text), (2, text), (2, text), (3, None)]
    result = (
        remove_repeats(
            with_conflicting_columns(documents(spark, rows), "kept", "start")
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [bytes(row.kept) for row in result] == [text.encode()] * 3 + [b""] * 3
    assert {(row.start, row["odd.name"], row["_found"]) for row in result} == {
        ("clutter",) * 3
    }


def test_empty_input_returns_no_rows(spark):
    assert outcome(documents(spark, [])) == {}


def test_query_matches_brute_force(spark, data_root):
    folder = data_root / "sf0.001"
    rows = [(row["doc_id"], row["text"]) for row in read_parquet_rows(folder)]
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = {
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (spans, remaining) in brute_force(rows, 50).items()
    }
    assert (
        set(
            map(tuple, queries.remove_repeated_substrings(spark, str(folder)).collect())
        )
        == expected
    )
