"""A weighted finite-state grammar for detecting abusive clauses.

Five small transducers process a clause as a sequence of word classes. Each rewrites symbols and multiplies weights,
and their composition is compiled into one transition table. A match is an INSULT or THREAT output symbol. Its weight
is the arc weight multiplied by the final weight of the state in which the clause ends.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

from keyscout.llm import abuse_words

SYMBOL_IDS = range(12)
(
    OTHER,
    STOP,
    PAUSE,
    QUOTE,
    INSULT,
    INTENSIFIER,
    INTENT,
    VIOLENCE,
    TARGET,
    NEGATION,
    REPORT,
    THREAT,
) = SYMBOL_IDS

# Maps tokens with a fixed role in the grammar to symbols. STOP ends a clause; PAUSE ends a phrase within a clause.
FUNCTION_TOKENS = {
    **dict.fromkeys([*".!?;", *abuse_words.CONJUNCTIONS], STOP),
    **dict.fromkeys(",:", PAUSE),
    **dict.fromkeys('"“”„«»', QUOTE),
    **dict.fromkeys(abuse_words.INTENSIFIERS, INTENSIFIER),
    **dict.fromkeys(abuse_words.INTENT_MARKERS, INTENT),
    **dict.fromkeys(abuse_words.VIOLENT_VERBS, VIOLENCE),
    **dict.fromkeys(abuse_words.TARGET_WORDS, TARGET),
    **dict.fromkeys(abuse_words.NEGATIONS, NEGATION),
    **dict.fromkeys(abuse_words.REPORTING_VERBS, REPORT),
}

# Multipliers applied to a match's weight based on its context.
INTENSIFIER_WEIGHT = 1.5
TARGETED_WEIGHT = 2.0
NO_INTENT_WEIGHT = 0.4
NEGATION_WEIGHT = 0.1
REPORTED_SPEECH_WEIGHT = 0.25

# Number of tokens for which a partial threat match or a negation stays active.
THREAT_WINDOW = 3
NEGATION_WINDOW = 4

Arc = tuple[Hashable, int, float]


class Transducer(NamedTuple):
    """A deterministic weighted transducer: `arc` maps (state, input symbol) to (next state, output symbol, weight)."""

    start: Hashable
    arc: Callable[[Hashable, int], Arc]
    final: Callable[[Hashable], float] = lambda state: 1.0


class Grammar(NamedTuple):
    """A compiled transducer with start state 0, transitions `arcs[state][symbol]` and final weights `finals[state]`."""

    arcs: list[list[Arc]]
    finals: list[float]

    def matches(self, clause: Iterable[int]) -> Iterator[tuple[int, int, float]]:
        """Return the position, output symbol and weight of each match in a clause."""
        state, raw_matches = 0, []
        for position, symbol in enumerate(clause):
            state, output, weight = self.arcs[state][symbol]
            if output in (INSULT, THREAT):
                raw_matches.append((position, output, weight))
        return (
            (position, output, weight * self.finals[state])
            for position, output, weight in raw_matches
        )


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of `first` into `second`. States are pairs and weights multiply."""

    def arc(state: tuple, symbol: int) -> Arc:
        first_state, intermediate_symbol, first_weight = first.arc(state[0], symbol)
        second_state, output, second_weight = second.arc(state[1], intermediate_symbol)
        return (first_state, second_state), output, first_weight * second_weight

    return Transducer(
        (first.start, second.start),
        arc,
        lambda state: first.final(state[0]) * second.final(state[1]),
    )


def compile_transducer(transducer: Transducer) -> Grammar:
    """Assign ids to the reachable states and build the transition table."""
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    arcs = []
    for state in states:
        outgoing_arcs = [transducer.arc(state, symbol) for symbol in SYMBOL_IDS]
        for next_state, _, _ in outgoing_arcs:
            if state_ids.setdefault(next_state, len(states)) == len(states):
                states.append(next_state)
        arcs.append(
            [
                (state_ids[next_state], output, weight)
                for next_state, output, weight in outgoing_arcs
            ]
        )
    return Grammar(arcs, [transducer.final(state) for state in states])


def abuse_grammar() -> Grammar:
    """Compose and compile the threat, insult, negation, reported speech and target transducers, in that order."""
    stages = [
        Transducer(((), 0), _threat_arc),
        Transducer(False, _insult_arc),
        Transducer(0, _negation_arc),
        Transducer((False, False), _reported_speech_arc),
        Transducer(
            False,
            _target_arc,
            lambda is_targeted: TARGETED_WEIGHT if is_targeted else 1.0,
        ),
    ]
    return compile_transducer(reduce(compose, stages))


def _threat_arc(state: tuple[tuple[int, ...], int], symbol: int) -> Arc:
    """Emit THREAT at the end of `will hurt you`, `will you hurt` (non-English word order) or `hurt you`."""
    patterns = {
        (INTENT, VIOLENCE, TARGET): 1.0,
        (INTENT, TARGET, VIOLENCE): 1.0,
        (VIOLENCE, TARGET): NO_INTENT_WEIGHT,
    }
    prefix, reach = state
    for candidate in ((*prefix, symbol), (symbol,)):
        if candidate in patterns:
            return ((), 0), THREAT, patterns[candidate]
        if any(pattern[: len(candidate)] == candidate for pattern in patterns):
            return (candidate, THREAT_WINDOW), symbol, 1.0
    return (
        (prefix, reach - 1) if reach > 1 and symbol != PAUSE else ((), 0),
        symbol,
        1.0,
    )


def _insult_arc(is_intensified: bool, symbol: int) -> Arc:
    """Upweight an insult that directly follows an intensifier."""
    return (
        symbol == INTENSIFIER,
        symbol,
        INTENSIFIER_WEIGHT if is_intensified and symbol == INSULT else 1.0,
    )


def _negation_arc(reach: int, symbol: int) -> Arc:
    """Downweight tokens in the window after a negation, within the same phrase."""
    remaining = (
        NEGATION_WINDOW
        if symbol == NEGATION
        else 0 if symbol == PAUSE else max(reach - 1, 0)
    )
    return remaining, symbol, NEGATION_WEIGHT if reach else 1.0


def _reported_speech_arc(state: tuple[bool, bool], symbol: int) -> Arc:
    """Downweight tokens that are quoted or follow a reporting verb."""
    is_reported, is_quoted = state
    return (
        (is_reported or symbol == REPORT, is_quoted != (symbol == QUOTE)),
        symbol,
        REPORTED_SPEECH_WEIGHT if any(state) else 1.0,
    )


def _target_arc(is_targeted: bool, symbol: int) -> Arc:
    """Track whether any part of the clause addresses a person, which determines the final weight."""
    return is_targeted or symbol == TARGET, symbol, 1.0
