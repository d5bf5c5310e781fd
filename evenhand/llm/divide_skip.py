"""T-occurrence search with DivideSkip (Li, Lu and Lu, 2008): find records in at least T sorted posting lists."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np

# The cost of a binary search relative to a merge step, which determines how many lists are treated as long. It is low
# because a single vectorised call probes a list for all candidates.
PROBE_COST = 0.001


class Postings(NamedTuple):
    """A posting list shared by ``weight`` shingles with identical records, and therefore counted ``weight`` times."""

    records: np.ndarray
    weight: int


def divide_skip(
    posting_lists: Sequence[Postings], threshold: int, upper_bound: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the record ids below ``upper_bound`` that occur at least ``threshold`` times, and their counts.

    The longest lists are split off with a total weight below the threshold, so every match must appear in a short list.
    The short lists are merged to generate candidates, and only those candidates are looked up in the long lists.
    """
    short_lists = sorted(
        (postings for postings in posting_lists if len(postings.records)),
        key=lambda p: len(p.records),
    )
    max_long_weight = (
        min(
            threshold - 1,
            threshold / (PROBE_COST * math.log2(len(short_lists[-1].records)) + 1),
        )
        if short_lists
        else 0
    )
    long_lists, long_weight = [], 0
    while short_lists and long_weight + short_lists[-1].weight <= max_long_weight:
        long_weight += short_lists[-1].weight
        long_lists.append(short_lists.pop())

    candidates, counts = (
        np.array(
            _merge_skip(short_lists, threshold - long_weight, upper_bound), np.int64
        )
        .reshape(-1, 2)
        .T
    )
    for records, weight in long_lists if len(candidates) else ():
        counts += weight * (
            records.take(records.searchsorted(candidates), mode="clip") == candidates
        )
    return candidates[counts >= threshold], counts[counts >= threshold]


def _merge_skip(
    posting_lists: Sequence[Postings], threshold: int, upper_bound: int
) -> list[tuple[int, int]]:
    """Merge the posting lists with a heap, skipping records that cannot reach ``threshold`` occurrences."""
    records = [memoryview(postings.records) for postings in posting_lists]
    weights = [postings.weight for postings in posting_lists]
    heap = [(entries[0], list_idx, 0) for list_idx, entries in enumerate(records)]
    heapify(heap)
    matches = []
    while heap and heap[0][0] < upper_bound:
        record, popped, count = heap[0][0], [], 0
        while heap and heap[0][0] == record:
            popped.append(heappop(heap))
            count += weights[popped[-1][1]]
        if count >= threshold:
            matches.append((record, count))
            target = record + 1
        else:
            while heap and count + weights[heap[0][1]] < threshold:
                popped.append(heappop(heap))
                count += weights[popped[-1][1]]
            if not heap:
                break
            target = heap[0][0]
        for _, list_idx, position in popped:
            position = bisect_left(records[list_idx], target, position)
            if position < len(records[list_idx]):
                heappush(heap, (records[list_idx][position], list_idx, position))
    return matches
