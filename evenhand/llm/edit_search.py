"""Approximate multi-pattern search within an edit distance, using pigeonhole filtering.

A pattern that allows k errors is split into k + 1 seeds, so any match contains one seed exactly. By the same
principle, one of its *sections* (a few consecutive seeds) has fewer errors than seeds. An Aho-Corasick automaton finds
the seeds; Myers' bit-parallel algorithm then verifies each hit's section, and the full pattern for hits that pass.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice, pairwise
from typing import TypeVar

import numpy as np

from evenhand.llm import arrays

Bits = TypeVar("Bits", int, np.ndarray)

PIECES_PER_SECTION = 4
SECTION_BITS = 62
# Sections are verified on code points modulo this value. Collisions can only lower a distance, so no match is lost.
_LETTERS = 64
HITS_AT_ONCE = 1 << 13
_BLANK, _SEPARATOR = ord(" "), ord("\n")


def myers_distances(match_masks: Iterable[Bits], length: Bits) -> Iterator[Bits]:
    """Yield, for each text position, the pattern's minimum edit distance to a substring ending there (Myers, 1999).

    ``match_masks`` holds one bitmask per text character, marking the pattern positions equal to it. Use Python
    integers for one pattern of any length, or arrays to vectorise over many short patterns.
    """
    all_ones, last_bit = (1 << length) - 1, length - 1
    vert_pos, vert_neg, distance = all_ones, 0, length
    for match_mask in match_masks:
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance = distance + (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        horiz_pos = horiz_pos << 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & all_ones
        vert_neg = horiz_pos & diag_zero & all_ones
        yield distance


class Normaliser:
    """Lower-cases alphanumeric characters and collapses each run of other characters into a single space."""

    def __init__(self) -> None:
        self._table = np.zeros(sys.maxunicode + 1, np.uint32)

    def fold(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised code points, with a newline after each text, and a mask of the input positions kept."""
        code_points = np.frombuffer(
            "".join(f"{text}\n" for text in texts).encode("utf-32-le"), np.uint32
        )
        normalised = self._table.take(code_points)
        if not normalised.all():
            for code_point in np.unique(code_points[normalised == 0]).tolist():
                self._table[code_point] = (
                    ord(chr(code_point).lower()[0])
                    if chr(code_point).isalnum()
                    else _BLANK
                )
            normalised = self._table.take(code_points)
        normalised[
            arrays.lengths_to_offsets([len(text) + 1 for text in texts])[1:] - 1
        ] = _SEPARATOR
        keep_mask = normalised != _BLANK
        keep_mask[1:] |= normalised[:-1] > _BLANK
        return normalised[keep_mask], keep_mask

    def __call__(self, text: str) -> str:
        return _decode_code_points(self.fold([text])[0]).strip()


class EditSearch:
    """A fuzzy search index of normalised ``patterns``, each allowing up to ``error_rate`` times its length in edits.

    With ``whole_words``, starting inside a word costs a match one extra edit, as does ending inside a word.
    """

    def __init__(
        self, patterns: Sequence[str], error_rate: float, whole_words: bool = False
    ) -> None:
        # Import lazily so that the other corpus operators work without this package.
        import ahocorasick

        self._margin = " " * whole_words
        self.patterns = patterns
        self.budgets = [math.floor(len(pattern) * error_rate) for pattern in patterns]
        self._normaliser = Normaliser()
        postings_by_seed = defaultdict(list)
        section_masks = []
        for pattern_id, (pattern, max_edits) in enumerate(zip(patterns, self.budgets)):
            seed_spans = list(
                pairwise(
                    len(pattern) * index // (max_edits + 1)
                    for index in range(max_edits + 2)
                )
            )
            seeds_per_section = (
                min(
                    PIECES_PER_SECTION,
                    SECTION_BITS // math.ceil(len(pattern) / len(seed_spans)),
                )
                or 1
            )
            for section in np.array_split(
                seed_spans, math.ceil(len(seed_spans) / seeds_per_section)
            ):
                section_start = section[0, 0]
                text = pattern[section_start : section[-1, 1]][:SECTION_BITS]
                for start, end in section:
                    posting = (
                        pattern_id,
                        end,
                        len(section_masks),
                        section_start,
                        len(text),
                        len(section) - 1,
                    )
                    postings_by_seed[pattern[start:end]].append(posting)
                masks = _position_masks(ord(character) % _LETTERS for character in text)
                section_masks.append(
                    np.array([masks[symbol] for symbol in range(_LETTERS)], np.int64)
                )

        self._section_masks = np.array(section_masks).ravel()
        self._uses = np.array(
            list(chain.from_iterable(postings_by_seed.values())), np.int64
        )
        self._use_offsets = arrays.lengths_to_offsets(
            [len(postings) for postings in postings_by_seed.values()]
        )
        self._pieces = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for seed_id, seed in enumerate(postings_by_seed):
            self._pieces.add_word(seed, seed_id)
        self._pieces.make_automaton()

    def search(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, pattern index, minimum distance, end of the first best match in the original text)."""
        if not self.patterns:
            return
        code_points, keep_mask = self._normaliser.fold(texts)
        joined = _decode_code_points(code_points)
        text_ends = np.flatnonzero(code_points == _SEPARATOR)
        candidate_starts: dict[tuple[int, int], set[int]] = defaultdict(set)
        hits = self._pieces.iter(joined)
        while len(
            batch := np.fromiter(
                chain.from_iterable(islice(hits, HITS_AT_ONCE)), np.int64
            )
        ):
            hit_ends, pattern_ids, starts = self._verify_sections(
                code_points, *batch.reshape(-1, 2).T
            )
            for row, pattern_id, start in zip(
                np.searchsorted(text_ends, hit_ends).tolist(),
                pattern_ids.tolist(),
                starts.tolist(),
            ):
                candidate_starts[row, pattern_id].add(start)

        source_offsets = np.flatnonzero(keep_mask) if candidate_starts else None
        padded = self._margin + joined
        for (row, pattern_id), starts in sorted(candidate_starts.items()):
            text_start = int(text_ends[row - 1]) + 1 if row else 0
            distance, end = self._best_match(
                padded, text_start, int(text_ends[row]), pattern_id, sorted(starts)
            )
            if distance <= self.budgets[pattern_id]:
                yield row, pattern_id, distance, int(
                    source_offsets[end]
                    - (source_offsets[text_start - 1] if row else -1)
                )

    def _verify_sections(
        self, code_points: np.ndarray, hit_ends: np.ndarray, seed_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the end position, pattern id and estimated match start of each seed hit whose section matches."""
        counts = self._use_offsets[seed_ids + 1] - self._use_offsets[seed_ids]
        pattern_ids, seed_ends, section_ids, section_starts, lengths, max_edits = (
            np.ascontiguousarray(
                self._uses[arrays.concat_ranges(self._use_offsets[seed_ids], counts)].T
            )
        )
        hit_ends = np.repeat(hit_ends, counts)
        starts = hit_ends + 1 - seed_ends
        window_starts = starts + section_starts - max_edits
        mask_offsets = section_ids * _LETTERS
        match_masks = (
            self._section_masks.take(
                mask_offsets
                + (code_points.take(window_starts + step, mode="clip") & _LETTERS - 1)
            )
            for step in range((lengths + 2 * max_edits).max())
        )
        is_match = np.zeros(len(hit_ends), bool)
        for distance in myers_distances(match_masks, lengths):
            is_match |= distance <= max_edits
        return hit_ends[is_match], pattern_ids[is_match], starts[is_match]

    def _best_match(
        self,
        text: str,
        text_start: int,
        text_end: int,
        pattern_id: int,
        starts: list[int],
    ) -> tuple[int, int]:
        """Return the best match's distance and end position. Overlapping windows are merged to avoid rescanning."""
        margin = len(self._margin)
        max_edits = self.budgets[pattern_id]
        pattern = self._margin + self.patterns[pattern_id] + self._margin
        windows: list[list[int]] = []
        for start in starts:
            low, high = max(start - max_edits, text_start), min(
                start + len(pattern) + max_edits, text_end + 2 * margin
            )
            if windows and low <= windows[-1][1]:
                windows[-1][1] = high
            else:
                windows.append([low, high])
        masks = _position_masks(pattern)
        masks["\n"] = masks[" "]
        distance, match_end = min(
            min(
                zip(
                    myers_distances(
                        map(masks.__getitem__, text[low:high]), len(pattern)
                    ),
                    range(low, high),
                )
            )
            for low, high in windows
        )
        return distance, match_end - margin * (1 + text[match_end].isspace())


def _position_masks(symbols: Iterable[object]) -> dict[object, int]:
    masks: dict[object, int] = defaultdict(int)
    for position, symbol in enumerate(symbols):
        masks[symbol] |= 1 << position
    return masks


def _decode_code_points(code_points: np.ndarray) -> str:
    return code_points.tobytes().decode("utf-32-le")
