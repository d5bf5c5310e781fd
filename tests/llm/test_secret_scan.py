"""Tests for secret scanning. All credentials are fake and randomly generated."""

import hashlib
import random
import re
import string

from pyspark.sql import functions as F

from evenhand.llm import queries
from evenhand.llm.secret_scan import scan_secrets
from tests.llm.corpora import documents, random_text, with_conflicting_columns

BASE_RULES = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


def base_spans(text):
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(spans)]


def random_token(seed, length=36):
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def test_query_matches_reference_base_spans(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "toKen",
        "secret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
        "AKIA",
        "ABCD1234",
    ]
    parts += ["0123456789abcdef"] * 3 + ["AKIAQRSTUVWXYZ", "apikey = ", "PASSWD':'"]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(500)] + [
        None,
        "",
        f"{random_text(rng, 200_000)} token={'f' * 32}",
    ]
    docs = documents(spark, enumerate(texts), source=[None] * len(texts))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.find_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, spans in zip(actual, map(base_spans, texts), strict=True):
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [
            sum(span.startswith(kind) for span in spans) for kind, *_ in BASE_RULES
        ]
        assert [span for span in row.spans.split(",") if span in spans] == spans
    assert (
        min(
            sum(row[name] for row in actual)
            for name in ("n_assign", "n_access", "n_hex")
        )
        > 50
    )


def test_assignment_span_includes_keyword_and_reports_value_offset(spark):
    docs = documents(spark, [(1, f"😀 token = '{'0f' * 16}'")])
    findings = scan_secrets(docs, F.col("doc_id"), F.lit("owner")).first().findings
    spans = [
        (finding.kind, finding.start, finding.value_start, finding.end)
        for finding in findings
    ]
    assert spans == [("assign", 2, 11, 43), ("hex", 11, 11, 43)]


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    shared_token = random_token(1)
    private_token = random_token(2)
    vendor_token = f"ghp_{random_token(3)}"
    shared_vendor_token = f"ghp_{random_token(4)}"
    rows = [
        (f"owner{n % 4}", f"token={shared_token} and {shared_vendor_token}")
        for n in range(600)
    ]
    rows += [("owner0", f"secret: {private_token}")] * 9
    rows += [
        (
            None,
            f"use {vendor_token}, {random_token(5, 48)} or password=changeme123 at /a/rather/long/path/to/some/plain/file",
        )
    ]
    docs = documents(
        spark, enumerate(text for _, text in rows), source=[owner for owner, _ in rows]
    )
    findings = {
        row.doc_id: [
            (finding.kind, finding.n_repositories, finding.n_owners, finding.verdict)
            for finding in row.findings
        ]
        for row in scan_secrets(docs, F.col("doc_id"), F.col("source")).collect()
    }
    assert findings[0] == findings[599] == [("assign", 600, 4, "example")]
    assert findings[600] == [("assign", 9, 1, "live")]
    assert findings[609] == [
        ("vendor", 1, 1, "live"),
        ("random", 1, 1, "live"),
        ("assign", 1, 1, "placeholder"),
    ]


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (None, f"token={random_token(1)}"),
        (1, f"token={random_token(2)}"),
        (1, f"token={random_token(2)}"),
        (2, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "row", "owner", "candidates"
    )
    scanned = (
        scan_secrets(docs, F.col("doc_id"), F.col("owner")).orderBy("doc_id").collect()
    )
    assert [
        (row.doc_id, [finding.n_repositories for finding in row.findings])
        for row in scanned
    ] == [
        (None, [1]),
        (1, [1]),
        (1, [1]),
        (2, []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        scan_secrets(documents(spark, []), F.col("doc_id"), F.lit("owner")).collect()
        == []
    )
