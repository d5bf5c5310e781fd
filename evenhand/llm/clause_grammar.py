"""A weighted finite-state grammar for detecting abusive clauses.

Five small transducers each recognise one construction. Their input and output symbols are word classes, and their
composition is compiled into a single deterministic transition table. Arcs are weighted by named factors, which can
be shared between arcs and tuned on labelled data. A clause's weight is the product of the factors along its path.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from enum import IntEnum, IntFlag, auto
from typing import NamedTuple


class Symbol(IntEnum):
    WORD = 0
    INSULT = auto()
    INTENT = auto()
    VIOLENCE = auto()
    KILLING = auto()
    TARGET = auto()
    POSSESSIVE = auto()
    DEAR = auto()
    THIRD_PERSON = auto()
    SPEAKER = auto()
    NEGATION = auto()
    REPORT = auto()
    OPEN_QUOTE = auto()
    CLOSE_QUOTE = auto()
    PAUSE = auto()
    CLAUSE_END = auto()
    LINE_END = auto()
    ABUSE = auto()


class Factor(IntFlag):
    THREAT = auto()
    TARGETED = auto()
    NEGATED = auto()
    REPORTED = auto()


N_PATTERNS = 1 << len(Factor)
VIOLENT_ACT_SYMBOLS = (Symbol.VIOLENCE, Symbol.KILLING)
END_SYMBOLS = (Symbol.CLAUSE_END, Symbol.LINE_END)
# The window size of each construction, in words.
SPEAKER_REACH = 2
THREAT_REACH = 3
NEGATION_REACH = 4
TARGET_REACH = 5


class Arc(NamedTuple):
    state: Hashable
    output: Symbol
    factors: int = 0


class Transducer(NamedTuple):
    start: Hashable
    step: Callable[[Hashable, Symbol], Arc]


def _insult_step(owned: bool, symbol: Symbol) -> Arc:
    """Tag insults as abuse. "Your" marks a target only before a ``DEAR`` word, so "your eggs" or "your coat" does not."""
    if owned and symbol is Symbol.DEAR:
        return Arc(False, Symbol.TARGET)
    return Arc(
        symbol is Symbol.POSSESSIVE, Symbol.ABUSE if symbol is Symbol.INSULT else symbol
    )


_IDLE = ((), 0, False)
_COMMAND = (VIOLENT_ACT_SYMBOLS, 1, False)


def _threat_step(state: tuple[tuple[Symbol, ...], int, bool], symbol: Symbol) -> Arc:
    """Match threats: an intent, a violent act and a person, in that order. Imperatives need no intent.

    "Them" is ambiguous (it could mean eggs or a team), so a third person matches only after an intent to kill.
    """
    expected, reach, has_intent = state
    if symbol in END_SYMBOLS or symbol in (Symbol.PAUSE, Symbol.OPEN_QUOTE):
        return Arc(_COMMAND, symbol)
    if symbol in expected and symbol in VIOLENT_ACT_SYMBOLS:
        targets = (
            (Symbol.TARGET, Symbol.THIRD_PERSON)
            if has_intent and symbol is Symbol.KILLING
            else (Symbol.TARGET,)
        )
        return Arc((targets, THREAT_REACH, False), symbol)
    if symbol in expected:
        return Arc(_IDLE, Symbol.ABUSE, Factor.THREAT)
    if symbol is Symbol.INTENT:
        return Arc((VIOLENT_ACT_SYMBOLS, THREAT_REACH, True), symbol)
    return Arc((expected, reach - 1, has_intent) if reach > 1 else _IDLE, symbol)


def _negation_step(reach: int, symbol: Symbol) -> Arc:
    """Track negation scope, which ends after a few words or at punctuation. A second negation cancels the first."""
    if symbol is Symbol.NEGATION:
        return Arc(0 if reach else NEGATION_REACH, symbol)
    if symbol in END_SYMBOLS or symbol is Symbol.PAUSE:
        return Arc(0, symbol)
    return Arc(
        max(reach - 1, 0),
        symbol,
        Factor.NEGATED if reach and symbol is Symbol.ABUSE else 0,
    )


def _reported_speech_step(state: tuple[bool, bool, int], symbol: Symbol) -> Arc:
    """Track speech attributed to others (until the clause ends) and quotations (until closed or the line ends)."""
    in_report, in_quote, speaker_reach = state
    in_report = (symbol is Symbol.REPORT and not speaker_reach) or (
        in_report and symbol not in END_SYMBOLS
    )
    in_quote = symbol is Symbol.OPEN_QUOTE or (
        in_quote and symbol not in (Symbol.CLOSE_QUOTE, Symbol.LINE_END)
    )
    speaker_reach = (
        SPEAKER_REACH
        if symbol is Symbol.SPEAKER
        else max(speaker_reach - 1, 0) * (symbol is Symbol.WORD)
    )
    return Arc(
        (in_report, in_quote, speaker_reach),
        symbol,
        Factor.REPORTED if symbol is Symbol.ABUSE and (in_report or in_quote) else 0,
    )


def _target_step(state: tuple[Symbol | None, int], symbol: Symbol) -> Arc:
    """Mark abuse as targeted when the addressee is mentioned shortly before or after it."""
    last_seen, reach = state
    if symbol in (Symbol.TARGET, Symbol.ABUSE):
        return Arc(
            (symbol, TARGET_REACH),
            symbol,
            Factor.TARGETED if last_seen not in (None, symbol) else 0,
        )
    return Arc(
        (
            (last_seen, reach - 1)
            if reach > 1 and symbol not in END_SYMBOLS
            else (None, 0)
        ),
        symbol,
    )


CASCADE = (
    Transducer(False, _insult_step),
    Transducer(_COMMAND, _threat_step),
    Transducer(0, _negation_step),
    Transducer((False, False, 0), _reported_speech_step),
    Transducer((None, 0), _target_step),
)


def compose(*transducers: Transducer) -> Transducer:
    """Compose transducers so that the output of each is the input of the next."""

    def step(states: tuple[Hashable, ...], symbol: Symbol) -> Arc:
        next_states, factors = [], 0
        for transducer, state in zip(transducers, states):
            state, symbol, arc_factors = transducer.step(state, symbol)
            next_states.append(state)
            factors |= arc_factors
        return Arc(tuple(next_states), symbol, factors)

    return Transducer(tuple(transducer.start for transducer in transducers), step)


class TransitionTable:
    """Precomputed transitions for all reachable states of a transducer."""

    def __init__(self, transducer: Transducer) -> None:
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        self._arcs: list[list[tuple[int, int, bool, bool]]] = []
        for state in states:
            self._arcs.append([])
            for next_state, output, factors in (
                transducer.step(state, symbol) for symbol in Symbol
            ):
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                self._arcs[-1].append(
                    (
                        state_ids[next_state],
                        int(factors),
                        output is Symbol.ABUSE,
                        output in END_SYMBOLS,
                    )
                )

    def clauses(
        self, symbols: Iterable[int], strengths: Iterable[float]
    ) -> Iterator[tuple[int, float]]:
        """Yield the factor bitmask and total abuse strength of each abusive clause in a line."""
        state, pattern, total_strength = 0, 0, 0.0
        for symbol, strength in zip(symbols, strengths):
            state, factors, is_abuse, is_end = self._arcs[state][symbol]
            pattern |= factors
            if is_abuse:
                total_strength += strength
            elif is_end and total_strength:
                yield pattern, total_strength
                pattern, total_strength = 0, 0.0
