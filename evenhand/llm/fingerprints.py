"""Text and substring fingerprints based on polynomial prefix hashes.

These are row-wise column functions that work on any DataFrame without a shuffle. Positions are zero-based code
point offsets, and null text is treated as empty.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from evenhand.llm.frames import limit_arrow_batch_bytes

# Three primes below 2 ** 31, each with a base larger than any code point. Together they give a 93-bit hash.
MODULI = (2_147_483_647, 2_147_483_629, 2_147_483_587)
BASES = (742_938_285, 1_583_458_089, 1_343_714_438)
# Stride and length of the probes that ``likeness`` uses to find the next matching span after a mismatch.
PROBE_STRIDE, PROBE_LENGTH = 64, 16


def fingerprint(text: Column) -> Column:
    """Return the text's length and hashes as 32 hex digits. Equal texts have equal fingerprints."""
    return _make_prefix_hash_udf(
        lambda hasher, text: hasher.prefixes(text).fingerprint(), "string"
    )(text)


def spans_equal(left: Column, right: Column, spans: Column) -> Column:
    """Return whether the substrings are equal for each (left start, right start, length) struct in ``spans``.

    A span that contains a null or is out of bounds gives false. Each comparison takes constant time.
    """

    def compare_spans(
        hasher: PrefixHasher, left: str, right: str, spans: list[dict] | None
    ) -> list[bool]:
        left_hashes = hasher.prefixes(left)
        right_hashes = hasher.prefixes(right)
        return [
            _is_valid_request(span) and left_hashes.agrees(right_hashes, *span.values())
            for span in spans or ()
        ]

    typed_spans = spans.cast("array<struct<start long, other_start long, length long>>")
    return _make_prefix_hash_udf(compare_spans, "array<boolean>")(
        left, right, typed_spans
    )


def common_extensions(left: Column, right: Column, starts: Column) -> Column:
    """Return the length of the longest common extension for each (left start, right start) struct in ``starts``.

    A null or out-of-bounds start gives 0. Each query takes one binary search.
    """

    def compute_extensions(
        hasher: PrefixHasher, left: str, right: str, starts: list[dict] | None
    ) -> list[int]:
        left_hashes = hasher.prefixes(left)
        right_hashes = hasher.prefixes(right)
        return [
            (
                left_hashes.extension(right_hashes, *start.values())
                if _is_valid_request(start)
                else 0
            )
            for start in starts or ()
        ]

    return _make_prefix_hash_udf(compute_extensions, "array<long>")(
        left, right, starts.cast("array<struct<start long, other_start long>>")
    )


def compare_versions(text: Column, *versions: Column) -> Column:
    """Return a struct of the text's ``fingerprint`` and a ``versions`` array of (``fingerprint``, ``likeness``).

    ``likeness`` is a version's similarity to the text: the fraction of the longer of the two covered by their common
    prefix, their common suffix, and matching spans at the same offset from the start or end. It is 1 if and only if
    the texts are equal, including when both are empty.
    """

    def compare_row(hasher: PrefixHasher, text: str, *versions: str) -> dict:
        original = hasher.prefixes(text)
        comparisons = [
            (other.fingerprint(), original.likeness(other))
            for other in map(hasher.prefixes, versions)
        ]
        return {"fingerprint": original.fingerprint(), "versions": comparisons}

    return_type = "struct<fingerprint string, versions array<struct<fingerprint string, likeness double>>>"
    return _make_prefix_hash_udf(compare_row, return_type)(text, *versions)


def _is_valid_request(request: dict | None) -> bool:
    return request is not None and all(
        value is not None and value >= 0 for value in request.values()
    )


def _make_prefix_hash_udf(
    row_fn: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    limit_arrow_batch_bytes(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def prefix_hashes(*columns: pa.Array) -> pa.Array:
        hasher = PrefixHasher()
        return pa.array(
            [
                row_fn(hasher, *row)
                for row in zip(*(column.to_pylist() for column in columns))
            ],
            arrow_type,
        )

    return prefix_hashes


class PrefixHasher:
    """Builds prefix hash arrays. Caches the powers of each base, doubling the cache as needed for longer texts."""

    def __init__(self) -> None:
        self._moduli = np.array(MODULI, np.uint64)[:, None]
        self._powers = np.ones((len(MODULI), 1), np.uint64)

    def prefixes(self, text: str | None) -> PrefixHashes:
        code_points = np.frombuffer((text or "").encode("utf-32-le"), np.uint32)
        while (n_cached := self._powers.shape[1]) <= len(code_points):
            multipliers = np.array(
                [
                    [pow(base, n_cached, modulus)]
                    for base, modulus in zip(BASES, MODULI)
                ],
                np.uint64,
            )
            self._powers = np.hstack(
                [self._powers, self._powers * multipliers % self._moduli]
            )
        sums = np.zeros((len(MODULI), len(code_points) + 1), np.uint64)
        for row, terms, modulus in zip(
            sums, self._powers[:, : len(code_points)] * code_points, MODULI
        ):
            np.cumsum(terms - terms // modulus * modulus, out=row[1:])
        return PrefixHashes(sums, self._powers)


class PrefixHashes:
    """A text's prefix sums of ``code_point * base ** position``, with one array per modulus."""

    def __init__(self, sums: np.ndarray, powers: np.ndarray) -> None:
        self.length = sums.shape[1] - 1
        self._sums = [memoryview(row) for row in sums]
        self._powers = [memoryview(row) for row in powers]

    def fingerprint(self) -> str:
        hashes = (sums[-1] % modulus for sums, modulus in zip(self._sums, MODULI))
        return "".join(f"{value:08x}" for value in (self.length, *hashes))

    def agrees(
        self, other: PrefixHashes, start: int, other_start: int, length: int
    ) -> bool:
        """Return whether two spans hash equally. Cross-multiplying by powers of the base avoids a modular inverse."""
        if start + length > self.length or other_start + length > other.length:
            return False
        for sums, other_sums, powers, modulus in zip(
            self._sums, other._sums, self._longer(other)._powers, MODULI
        ):
            span_hash = sums[start + length] - sums[start]
            other_hash = other_sums[other_start + length] - other_sums[other_start]
            if (span_hash * powers[other_start] - other_hash * powers[start]) % modulus:
                return False
        return True

    def extension(self, other: PrefixHashes, start: int, other_start: int) -> int:
        max_length = min(self.length - start, other.length - other_start)
        return _binary_search_max(
            max_length, lambda length: self.agrees(other, start, other_start, length)
        )

    def _extension_back(
        self, other: PrefixHashes, end: int, other_end: int, max_length: int
    ) -> int:
        return _binary_search_max(
            max_length,
            lambda length: self.agrees(other, end - length, other_end - length, length),
        )

    def likeness(self, other: PrefixHashes) -> float:
        prefix_length = self.extension(other, 0, 0)
        max_length = self._longer(other).length
        suffix_length = self._extension_back(
            other,
            self.length,
            other.length,
            min(self.length, other.length) - prefix_length,
        )
        interior_length = self._shared_between(
            other,
            prefix_length,
            self.length - suffix_length,
            other.length - suffix_length,
        )
        return (
            (prefix_length + interior_length + suffix_length) / max_length
            if max_length
            else 1.0
        )

    def _shared_between(
        self, other: PrefixHashes, prefix_length: int, end: int, other_end: int
    ) -> int:
        """Count matching characters by probing at equal offsets from the start or end and extending hits both ways."""
        n_matched = 0
        cursor = prefix_length
        other_cursor = prefix_length
        for start, shift in product(
            range(prefix_length, end - PROBE_LENGTH + 1, PROBE_STRIDE),
            {0, other_end - end},
        ):
            in_bounds = (
                start >= cursor
                and other_cursor <= start + shift <= other_end - PROBE_LENGTH
            )
            if in_bounds and self.agrees(other, start, start + shift, PROBE_LENGTH):
                backward = self._extension_back(
                    other,
                    start,
                    start + shift,
                    start - max(cursor, other_cursor - shift),
                )
                forward = min(
                    self.extension(other, start, start + shift),
                    end - start,
                    other_end - start - shift,
                )
                n_matched = n_matched + backward + forward
                cursor = start + forward
                other_cursor = start + shift + forward
        return n_matched

    def _longer(self, other: PrefixHashes) -> PrefixHashes:
        return self if self.length >= other.length else other


def _binary_search_max(high: int, predicate: Callable[[int], bool]) -> int:
    low = 0
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if predicate(mid) else (low, mid - 1)
    return low
