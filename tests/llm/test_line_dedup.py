import random

import pytest

from evenhand.llm import queries
from evenhand.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import documents, read_parquet_rows, with_conflicting_columns


def brute_force(rows, min_lines, min_words=50):
    seen, result = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        lines, removed = (text or "").split("\n"), set()
        non_blank = [
            (index, line.encode().strip())
            for index, line in enumerate(lines)
            if line.encode().strip()
        ]
        for length in range(1, min_lines + 1):
            for start in range(len(non_blank) - length + 1):
                indices, window = zip(*non_blank[start : start + length])
                is_eligible = (
                    length in (min_lines, len(non_blank))
                    or len(b" ".join(window).split()) >= min_words
                )
                removed.update(indices if is_eligible and window in seen else ())
                seen.add(window)
        cleaned_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        result[doc_id] = sorted(removed), None if text is None else cleaned_text
    return result


def outcome(cleaned_df):
    return {row.doc_id: (row.removed_lines, row.text) for row in cleaned_df.collect()}


@pytest.mark.parametrize("min_lines", [1, 3, 5])
def test_remove_repeated_lines_matches_brute_force(spark, min_lines):
    rng = random.Random(min_lines)
    lines = ["", " ", "hot", " hot\r", "hot", "é", *(f"line {i}" for i in range(8))]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 25))) for _ in range(400)]
    texts += [*texts[:5], None, "", "\n\n", "same\n" * 30]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert outcome(
        remove_repeated_lines(documents(spark, rows), min_lines)
    ) == brute_force(rows, min_lines)


def test_removes_duplicate_long_passages_and_documents_below_min_lines(spark):
    def make_line(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    at_threshold = make_line("a", 50)
    below_threshold = make_line("b", 49)
    line_pair = f"{make_line('c', 25)}\n\n{make_line('d', 25)}"
    cases = [
        ("One short line.", []),
        ("One short line.", [0]),
        ("Two short\nlines.", []),
        ("Two short\nlines.", [0, 1]),
        (f"Title\n{at_threshold}\n{below_threshold}\n{line_pair}\nFooter", []),
        (f"e\n{at_threshold}\nf", [1]),
        (f"g\n{below_threshold}\nh\nFooter", []),
        (f"i\n{line_pair}\nj", [1, 3]),
        (f"Title\n{at_threshold}\nk", [0, 1]),
        (f"{make_line('l', 80)}\nm\n{make_line('l', 80)}", [2]),
        (below_threshold, [0]),
        ("One short line.\nAnd a new one.", []),
    ]
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    actual = outcome(remove_repeated_lines(documents(spark, rows)))
    assert [actual[doc_id][0] for doc_id, _ in rows] == [
        removed for _, removed in cases
    ]
    assert actual == brute_force(rows, 3)


def test_handles_documents_with_many_lines(spark):
    lines = [f"line {i}" for i in range(40_000)]
    rows = [
        (1, "\n".join(lines)),
        (2, "\n".join(["new", *lines[100:30_000], "newer", *lines[:2]])),
    ]
    assert outcome(remove_repeated_lines(documents(spark, rows))) == brute_force(
        rows, 3
    )


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [(doc_id, "a\nb\nc") for doc_id in (None, 1, 1, 2, 2)]
    cleaned_df = remove_repeated_lines(
        with_conflicting_columns(
            documents(spark, rows), "lines", "numbers", "removed_lines"
        )
    )
    actual = [
        (row.text, row.lines, row.numbers)
        for row in cleaned_df.orderBy("doc_id").collect()
    ]
    assert actual == [
        (text, "clutter", "clutter") for text in ["a\nb\nc"] * 3 + [""] * 2
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_remove_repeated_line_runs_matches_brute_force(spark, data_root):
    folder = data_root / "sf0.01"
    expected = brute_force(
        [(row["doc_id"], row["text"]) for row in read_parquet_rows(folder)], 3
    )
    assert outcome(queries.remove_repeated_line_runs(spark, str(folder))) == expected
