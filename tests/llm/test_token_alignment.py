import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from evenhand.llm import queries, token_alignment
from evenhand.llm.token_alignment import align_tokens, count_links, score_links
from evenhand.llm.token_groups import TokenizerPair
from tests.llm.corpora import (
    documents,
    random_text,
    read_parquet_rows,
    with_conflicting_columns,
)

COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ[queries.TOKENIZER_FOLDER_VARIABLE]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def brute_force(rows, paths):
    """Compute reference alignments by encoding each full text and mapping every byte to its token in both encodings."""
    tokenizer_a = Tokenizer.from_file(paths[0])
    tokenizer_b = SentencePieceProcessor(model_file=paths[1])
    tokenizer_a.encode_special_tokens = True

    def piece_to_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text):
        a_ids = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
        b_ids = tokenizer_b.encode(text or "")
        if not text or b"".join(map(piece_to_bytes, b_ids)) != f" {text}".encode():
            return [], [], [], []
        a_byte_to_token = [
            index
            for index, token_id in enumerate(a_ids)
            for _ in tokenizer_a.id_to_token(token_id)
        ]
        b_byte_to_token = [
            index
            for index, token_id in enumerate(b_ids)
            for _ in piece_to_bytes(token_id)
        ]
        links = sorted(set(zip(a_byte_to_token, b_byte_to_token, strict=True)))
        is_group_start = [
            i != previous[0] and j != previous[1]
            for (i, j), previous in zip(links, [(-1, -1), *links])
        ]
        groups = {}
        for group_id, link in zip(accumulate(is_group_start), links):
            groups.setdefault(group_id, []).append(link)
        serialized_groups = [
            "|".join(
                ",".join(str(ids[k]) for k in sorted(set(indices)))
                for ids, indices in zip((a_ids, b_ids), zip(*group))
            )
            for group in groups.values()
        ]
        return a_ids, b_ids, serialized_groups, [(a_ids[i], b_ids[j]) for i, j in links]

    results = [(doc_id, *align_text(text)) for doc_id, text in rows]
    counts = Counter(link for *_, links in results for link in links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        (
            doc_id,
            *map(len, (a_ids, b_ids, serialized_groups, links)),
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(counts[link] for link in links),
            ";".join(serialized_groups),
        )
        for doc_id, a_ids, b_ids, serialized_groups, links in results
    ]


def test_query_matches_brute_force(spark, data_root, paths):
    rows = [
        (row["doc_id"], row["text"]) for row in read_parquet_rows(data_root / "sf0.001")
    ]
    expected = [
        (*row, text and hashlib.sha256(text.encode()).hexdigest())
        for *row, text in brute_force(rows, paths)
    ]
    result = queries.align_tokenizers(spark, str(data_root / "sf0.001"))
    assert result.dtypes == [
        *((name, "bigint") for name in COLUMNS),
        ("groups_sha256", "string"),
    ]
    assert Counter(map(tuple, result.collect())) == Counter(expected)


@pytest.mark.parametrize("broadcast_pairs", [1_000_000, 5])
def test_per_word_alignment_matches_full_text_alignment_on_edge_cases(
    spark, paths, monkeypatch, broadcast_pairs
):
    monkeypatch.setattr(token_alignment, "MAX_BROADCAST_PAIRS", broadcast_pairs)
    rng = random.Random(1)
    parts = [
        *"      \n\t\r\x00\x1c\x85\xa0   　'.;7é語🙂“ア",
        "'s",
        "the",
        "ing",
        "<|endoftext|>",
        "<s>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(1500)]
    texts += [
        None,
        "",
        " ",
        "a ",
        "a ▁b the",
        "<0x41>",
        random_text(rng, 20_000),
        "x" * 30_000,
        " " * 500,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (0, "other"), (None, "no id")]
    aligned = align_tokens(
        with_conflicting_columns(documents(spark, rows), "links", "spaced"),
        TokenizerPair.from_files(*paths),
    )
    result = score_links(
        with_conflicting_columns(aligned, "n_best"), count_links(aligned)
    ).select(*COLUMNS, "groups")
    assert Counter(map(tuple, result.collect())) == Counter(brute_force(rows, paths))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_tokens(spark, paths, rows):
    aligned = align_tokens(documents(spark, rows), TokenizerPair.from_files(*paths))
    result = score_links(aligned, count_links(aligned)).select(*COLUMNS, "groups")
    assert sorted(map(tuple, result.collect())) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows
    ]


def test_provided_vocabularies_support_per_word_tokenization(paths):
    assert TokenizerPair.from_files(*paths).keeps_words_apart
