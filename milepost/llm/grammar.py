"""A grammar for detecting abusive clauses, composed of weighted finite-state transducers.

Each transducer reads a clause's token classes, optionally rewrites them, and assigns each a weight.
The composed transducer tags abusive tokens and weights them by context: "you are an idiot" gets
full weight, "what an idiot" a reduced weight, and "you are not an idiot" or "she said you are an
idiot" a very low weight.
"""

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce
from itertools import accumulate
from typing import Self

import numpy as np


class Symbol(IntEnum):
    """Token classes for words and punctuation. ``ABUSE`` is only produced by transducers."""

    WORD = 0
    END = 1
    QUOTE = 2
    INSULT = 3
    INTENSIFIER = 4
    VIOLENCE = 5
    INTENT = 6
    TARGET = 7
    NEGATION = 8
    REPORT = 9
    SPEAKER = 10
    ABUSE = 11


# Seed lexicon, with one line each for English, German, French and Spanish.
WORD_CLASSES = {
    Symbol.INSULT: """
        idiot idiots moron morons imbecile fool stupid dumb loser losers jerk scum bastard asshole
        dummkopf trottel vollidiot arschloch versager abschaum blöd dumm
        idiote imbécile crétin abruti connard stupide ordure minable
        idiota imbécil estúpido estúpida tonto gilipollas pendejo escoria
    """,
    Symbol.INTENSIFIER: """
        complete total utter absolute damn bloody fucking
        totaler verdammter
        sale gros
        maldito completo
    """,
    Symbol.VIOLENCE: """
        kill murder stab shoot strangle punch hurt
        töten umbringen erschießen verprügeln
        tuer frapper étrangler
        matar golpear apuñalar
    """,
    Symbol.INTENT: """
        will ll shall gonna going want should go
        werde werden sollte
        vais allons veux
        voy vamos quiero
    """,
    Symbol.TARGET: """
        you your yourself yourselves he she him her they them
        du dich dir euch
        tu te toi vous
        tú eres usted ustedes
    """,
    Symbol.NEGATION: """
        not no never nobody don doesn didn isn aren wasn weren wouldn ain
        nicht kein keine nie niemals
        pas jamais aucun
        nunca jamás ningún
    """,
    Symbol.REPORT: """
        said says told called wrote shouted claimed quoted
        sagte sagt nannte schrieb
        dit disait écrit traité
        dijo dice llamó escribió
    """,
    Symbol.SPEAKER: """
        i we
        ich wir
        je nous
        yo nosotros
    """,
}

END_MARKS = ".!?;\n"
QUOTE_MARKS = '"“”„«»'

_SCOPE_WORDS = 4
_INTENSIFIER_WEIGHT = 1.5
_NEGATION_WEIGHT = 0.1
_REPORTED_SPEECH_WEIGHT = 0.1
_UNTARGETED_WEIGHT = 0.4

# Maps (state, input symbol) to (next state, output symbol, weight).
TransitionFn = Callable[[Hashable, Symbol], tuple[Hashable, int, float]]


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer with tables indexed by state and symbol. It starts in state 0."""

    targets: np.ndarray
    outputs: np.ndarray
    weights: np.ndarray

    @classmethod
    def explore(cls, initial_state: Hashable, transition: TransitionFn) -> Self:
        """Build transition tables for all reachable states. ``END`` resets to the initial state."""
        states, arcs = [initial_state], []
        for state in states:
            for symbol in Symbol:
                next_state, output, weight = transition(state, symbol)
                next_state = initial_state if symbol == Symbol.END else next_state
                if next_state not in states:
                    states.append(next_state)
                arcs.append((states.index(next_state), output, weight))
        return cls(*(np.reshape(table, (-1, len(Symbol))) for table in zip(*arcs)))

    def then(self, other: Self) -> Self:
        """Compose with ``other``, feeding it this transducer's output and multiplying weights."""

        def transition(
            state: tuple[int, int], symbol: Symbol
        ) -> tuple[Hashable, int, float]:
            first_arc = state[0], symbol
            second_arc = state[1], self.outputs[first_arc]
            next_state = self.targets[first_arc], other.targets[second_arc]
            return (
                next_state,
                other.outputs[second_arc],
                self.weights[first_arc] * other.weights[second_arc],
            )

        return self.explore((0, 0), transition)

    def run(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the output symbol and weight for each input symbol."""
        table = self.targets.tolist()
        state_iter = accumulate(
            symbols.tolist(), lambda state, symbol: table[state][symbol], initial=0
        )
        states = np.fromiter(state_iter, int, len(symbols))
        return self.outputs[states, symbols], self.weights[states, symbols]


def build_transducers() -> list[Transducer]:
    """Build the insult, threat, negation, reported-speech and target transducers, in that order."""
    return [
        Transducer.explore(False, _insult_transition),
        Transducer.explore(1, _threat_transition),
        Transducer.explore(0, _negation_transition),
        Transducer.explore("own", _reported_speech_transition),
        Transducer.explore(False, _target_transition),
    ]


def build_clause_grammar() -> Transducer:
    """Compose all transducers. The weight on ``END`` applies to the whole clause."""
    return reduce(Transducer.then, build_transducers())


def _insult_transition(intensified: bool, symbol: Symbol) -> tuple[bool, Symbol, float]:
    if symbol == Symbol.INSULT:
        return False, Symbol.ABUSE, _INTENSIFIER_WEIGHT if intensified else 1.0
    return symbol == Symbol.INTENSIFIER, symbol, 1.0


def _threat_transition(reach: int, symbol: Symbol) -> tuple[int, Symbol, float]:
    """Tag a violent verb as abuse shortly after an intent word or as an opening imperative."""
    output = Symbol.ABUSE if symbol == Symbol.VIOLENCE and reach else symbol
    return _SCOPE_WORDS if symbol == Symbol.INTENT else max(reach - 1, 0), output, 1.0


def _negation_transition(reach: int, symbol: Symbol) -> tuple[int, Symbol, float]:
    weight = _NEGATION_WEIGHT if symbol == Symbol.ABUSE and reach else 1.0
    return (
        _SCOPE_WORDS if symbol == Symbol.NEGATION else max(reach - 1, 0),
        symbol,
        weight,
    )


def _reported_speech_transition(
    voice: str, symbol: Symbol
) -> tuple[str, Symbol, float]:
    """Downweight abuse in quotes or after a reporting verb that is not in the first person."""
    if voice in ("quoted", "reported"):
        is_closing_quote = voice == "quoted" and symbol == Symbol.QUOTE
        return (
            "own" if is_closing_quote else voice,
            symbol,
            _REPORTED_SPEECH_WEIGHT if symbol == Symbol.ABUSE else 1.0,
        )
    if symbol == Symbol.REPORT and voice != "speaker":
        return "reported", symbol, 1.0
    return (
        {Symbol.QUOTE: "quoted", Symbol.SPEAKER: "speaker"}.get(symbol, "own"),
        symbol,
        1.0,
    )


def _target_transition(aimed: bool, symbol: Symbol) -> tuple[bool, Symbol, float]:
    weight = _UNTARGETED_WEIGHT if symbol == Symbol.END and not aimed else 1.0
    return aimed or symbol == Symbol.TARGET, symbol, weight
