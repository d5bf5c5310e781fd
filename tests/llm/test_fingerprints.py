import random
from os.path import commonprefix

from pyspark.sql import functions as F

from evenhand.llm.fingerprints import (
    BASES,
    MODULI,
    common_extensions,
    compare_versions,
    fingerprint,
    spans_equal,
)
from tests.llm.corpora import documents, random_text, with_conflicting_columns


def test_spans_and_extensions_match_direct_string_comparison(spark):
    rng = random.Random(1)

    def make_case():
        left, right = (
            "".join(rng.choices("a😀\0", [12, 1, 1], k=rng.randint(0, 40)))
            for _ in range(2)
        )
        return (
            left,
            right,
            [
                (rng.randint(0, 42), rng.randint(0, 42), rng.randint(0, 12))
                for _ in range(30)
            ],
        )

    df = spark.createDataFrame(
        [make_case() for _ in range(60)],
        "a string, b string, spans array<struct<i int, j int, n int>>",
    )
    starts = F.transform("spans", lambda span: F.struct(span.i, span.j))
    for a, b, spans, equal, extensions in df.select(
        "*", spans_equal(df.a, df.b, df.spans), common_extensions(df.a, df.b, starts)
    ).collect():
        assert equal == [
            i + n <= len(a) and j + n <= len(b) and a[i : i + n] == b[j : j + n]
            for i, j, n in spans
        ]
        assert extensions == [len(commonprefix([a[i:], b[j:]])) for i, j, _ in spans]


def test_null_and_negative_offsets_return_false_or_zero(spark):
    text = F.lit("aaa")
    spans = F.expr("array((0, 1, 2), (-1, 0, 1), (0, NULL, 1), NULL)")
    starts = F.expr("array((0, 1), (-1, 0), NULL)")
    row = (
        spark.range(1)
        .select(spans_equal(text, text, spans), common_extensions(text, text, starts))
        .first()
    )
    assert list(row) == [[True, False, False, False], [2, 0, 0]]


def test_fingerprint_encodes_length_and_polynomial_hashes_of_full_text(spark):
    def polynomial_hash(text, base, modulus):
        value = 0
        for character in reversed(text):
            value = (value * base + ord(character)) % modulus
        return value

    long_text = random_text(random.Random(2), 60_000)
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                (None, text)
                for text in (None, "", "\0", "é😀", "é😀", long_text, f"{long_text}.")
            ],
        )
    )
    for text, actual in docs.select("text", fingerprint(docs.text)).collect():
        values = [
            len(text or ""),
            *(polynomial_hash(text or "", *pair) for pair in zip(BASES, MODULI)),
        ]
        assert actual == "".join(f"{value:08x}" for value in values)


def test_similarity_is_fraction_of_text_in_common_spans(spark):
    pairs = [
        ("abcdef", "abcdef", 1.0),
        ("abcdef", "abXef", 4 / 6),
        ("aaaa", "aa", 0.5),
        ("ab", "ba", 0.0),
    ]
    pairs += [(None, "", 1.0), ("a", None, 0.0)]
    text = random_text(random.Random(3), 1000)[:3000]
    pairs += [
        (text, f"X{text[1:-1]}X", 2998 / 3000),
        (text, f"X{text[1:900]}XXX{text[900:-1]}X", 2998 / 3003),
    ]
    df = spark.createDataFrame(pairs, "a string, b string, expected double")
    for expected, comparison in df.select(
        "expected", compare_versions(df.a, df.b)
    ).collect():
        (version,) = comparison.versions
        assert version.likeness == expected and (
            version.fingerprint == comparison.fingerprint
        ) == (expected == 1)


def test_empty_input_returns_no_rows(spark):
    assert documents(spark, []).select(fingerprint(F.col("text"))).collect() == []
