"""Detect credentials and classify them using corpus-wide frequency.

A value published by many owners in many repositories is a copied example. A high-entropy value with only a few
owners is probably live. Values are hashed before they leave the task that found them.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from evenhand.llm.frames import limit_arrow_batch_bytes, salted_join
from evenhand.llm.scratch import store


class Detector(NamedTuple):
    """A regex whose only capture group is the value. Base detectors report the full match regardless of verdict."""

    kind: str
    pattern: str
    min_length: int
    is_base: bool = False


# Publicly documented credential formats. Findings with the same start offset are listed in this order.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        True,
    ),
    Detector("access", r"(AKIA[A-Z0-9]+)", 16, True),
    Detector("hex", r"([0-9a-f]{32,})", 32, True),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s*([A-Za-z0-9+/][A-Za-z0-9+/=\s]*[A-Za-z0-9+/=])",
        40,
    ),
    Detector(
        "vendor",
        r"\b((?:gh[pousr]_|github_pat_|glpat-|xox[abps]-|[sr]k_live_|AIza|npm_)[A-Za-z0-9_-]+)",
        24,
    ),
    Detector("bearer", r"Bearer +([A-Za-z0-9+/_.=-]+)", 20),
    Detector("url", r"://[^\s:/@]+:([^\s/@]+)@", 8),
    Detector("random", r"([A-Za-z0-9+/_-]{32,}={0,2})", 32),
)
BASE_KINDS = tuple(detector.kind for detector in DETECTORS if detector.is_base)
EXAMPLE = "example"
LIVE = "live"
PLACEHOLDER = "placeholder"

_PLACEHOLDER_WORDS = re.compile(
    "example|sample|dummy|change_?me|placeholder|redacted|your[_-]|password|xxxx|123456",
    re.I,
)
MIN_BITS_PER_CHARACTER = 2.75
# Without a keyword or prefix as context, a value needs higher entropy than ordinary words and paths.
MIN_BITS_WITHOUT_CONTEXT = 4.3
_CANDIDATES_SCHEMA = "array<struct<start int, detector int, end int, value_start int, value_hash binary, looks_live boolean>>"


def scan_secrets(
    docs: DataFrame,
    repository: Column,
    owner: Column,
    min_example_repos: int = 5,
    min_example_owners: int = 3,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, sorted by start offset and then detector order.

    A finding has a ``kind``, ``start`` and ``end`` offsets in code points (end exclusive), the ``n_repositories`` and
    ``n_owners`` that share its value, and a ``verdict``. The verdict is *example* if both counts reach their minimums;
    otherwise it is *live* or *placeholder* according to :func:`is_likely_credential`. Base detectors report all their
    findings. Other detectors report only live values that don't overlap an earlier detector's value. An assignment's
    span starts at its keyword, and ``value_start`` is the offset of the credential itself.

    Null text has no findings. All null owners count as one, as do null repositories. Every input row produces an
    output row regardless of its id, and duplicate rows don't affect the counts. Other columns are ignored.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    scanned_docs = store(
        docs.select(
            "doc_id",
            F.xxhash64(repository).alias("repository"),
            F.xxhash64(owner).alias("owner"),
            _find_candidates(F.col("text")).alias("candidates"),
        ).withColumn("row", F.monotonically_increasing_id()),
        "secret-candidates",
    )
    candidates = scanned_docs.select(
        "row", "doc_id", "repository", "owner", F.inline("candidates")
    )
    value_counts = store(
        candidates.groupBy("value_hash").agg(
            F.count("*").alias("uses"),
            F.count_distinct("owner", "repository").alias("n_repositories"),
            F.count_distinct("owner").alias("n_owners"),
        ),
        "secret-ownership",
    )

    is_example = (F.col("n_repositories") >= min_example_repos) & (
        F.col("n_owners") >= min_example_owners
    )
    verdict = (
        F.when(is_example, EXAMPLE)
        .when(F.col("looks_live"), LIVE)
        .otherwise(PLACEHOLDER)
    )
    kind = F.array(*[F.lit(detector.kind) for detector in DETECTORS])[F.col("detector")]
    finding = F.struct(
        kind.alias("kind"),
        "start",
        "end",
        "n_repositories",
        "n_owners",
        verdict.alias("verdict"),
        "value_start",
    )
    reported_finding = F.when(
        kind.isin(*BASE_KINDS) | (verdict == LIVE),
        F.struct("start", "detector", finding.alias("finding")),
    )
    doc_findings = (
        salted_join(
            candidates, value_counts, "value_hash", "uses", F.xxhash64("row", "start")
        )
        .groupBy("row", "doc_id")
        .agg(
            F.sort_array(F.collect_list(reported_finding))["finding"].alias("findings")
        )
        .drop("row")
    )
    return doc_findings.union(
        scanned_docs.where(F.size("candidates") == 0).select("doc_id", F.array())
    )


def is_likely_credential(value: str, has_context: bool = True) -> bool:
    """Return whether a value has the entropy and character mix of a generated credential and no placeholder words."""
    entropy = -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )
    n_classes = sum(
        any(map(predicate, value))
        for predicate in (str.islower, str.isupper, str.isdigit)
    )
    min_entropy, min_classes = (
        (MIN_BITS_PER_CHARACTER, 2) if has_context else (MIN_BITS_WITHOUT_CONTEXT, 3)
    )
    looks_random = entropy >= min_entropy and (
        n_classes >= min_classes or value.startswith("AKIA")
    )
    return looks_random and not _PLACEHOLDER_WORDS.search(value)


def _find_candidates(text: Column) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(_CANDIDATES_SCHEMA))

    @F.arrow_udf(_CANDIDATES_SCHEMA)
    def secret_candidates(texts: pa.Array) -> pa.Array:
        """Prefilter with Arrow's linear-time regex engine, then locate matches only in the few texts that pass."""
        detectors_by_row: dict[int, list[int]] = {}
        for detector_index, detector in enumerate(DETECTORS):
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, detector.pattern)
            ).to_pylist():
                detectors_by_row.setdefault(row, []).append(detector_index)
        candidates = {
            row: _locate_secrets(texts[row].as_py(), indices)
            for row, indices in detectors_by_row.items()
        }
        return pa.array(
            [candidates.get(row, []) for row in range(len(texts))], arrow_type
        )

    return secret_candidates(text)


def _locate_secrets(text: str, detector_indices: list[int]) -> list[tuple]:
    candidates = []
    matched_mask = bytearray(len(text))
    for detector_index in detector_indices:
        detector = DETECTORS[detector_index]
        for match in re.finditer(detector.pattern, text, re.ASCII):
            value, (start, end) = match[1], match.span(1)
            if len(value) >= detector.min_length and (
                detector.is_base or matched_mask.find(1, start, end) < 0
            ):
                matched_mask[start:end] = b"\1" * len(value)
                value_hash = hashlib.blake2b(value.encode(), digest_size=16).digest()
                span_start = match.start() if detector.is_base else start
                candidates.append(
                    (
                        span_start,
                        detector_index,
                        end,
                        start,
                        value_hash,
                        is_likely_credential(value, detector.kind != "random"),
                    )
                )
    return candidates
