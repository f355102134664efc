"""Small weighted transducers that find insults and threats in a clause, and their composition.

A transducer reads the kinds of a clause's words one by one and writes another kind for each,
with a factor for the word's weight. Composed, each reads what the one before it wrote:

- reported speech and negation weaken the insults and threats shortly after them;
- the target transducer marks those shortly before or after a person, who makes them weigh more;
- the insult transducer keeps insults that are part of a statement: a person, another insult
  or a word that ties words together ("the", "is", "of") is close by;
- the threat transducer keeps threats that a person follows.

A listed word outside such a clause, as in a list of words, counts nothing. Where several readings fit, the best one counts.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from functools import cache
from typing import NamedTuple

#: Persons, words that tie others into a statement, negation and reported speech in English, German, French and Spanish.
TARGET = frozenset("you your yours yourself u he she they them him her du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes eres".split())
TIE = frozenset(
    "the a an this that these such is are was were be what of in to by as with from for on at and or it so "
    "der die das ein eine dieser diese ist sind war von zu mit und oder so le la les un une ce cette est sont de et ou "
    "el los las una este esta es son del con y o".split()
)
NEGATION = frozenset("not no never isn't aren't wasn't don't doesn't nicht kein keine nie ne pas jamais nunca jamás".split())
REPORTED = frozenset("said says say called calls wrote writes quote quoted alleged sagte sagt schrieb dit écrit disait dijo dice escribió".split())
#: Verbs that make a threat when a person follows.
THREAT = frozenset("kill hurt beat destroy shoot stab burn töten schlagen tuer frapper matar golpear".split())
#: How a person, negation and reported speech change a weight, and how many words they reach.
TARGET_FACTOR, NEGATION_FACTOR, REPORTED_FACTOR, REACH = 1.25, 0.5, 0.6, 4

State = Hashable
Arc = tuple[State, str, float]


class Transducer(NamedTuple):
    """``step`` gives the arcs for a state and a kind of word: next state, kind written, factor."""

    start: State
    step: Callable[[State, str], list[Arc]]
    is_end: Callable[[State], bool]


def weakened_after(trigger: str, factor: float) -> Transducer:
    """Insults and threats up to ``REACH`` words after a ``trigger`` lose weight."""

    def step(left: int, kind: str) -> list[Arc]:
        found = left and kind in ("insult", "threat")
        return [(REACH if kind == trigger else max(0, left - 1), kind, factor if found else 1.0)]

    return Transducer(0, step, lambda _: True)


def aimed() -> Transducer:
    """Marks insults and threats near a person.

    The state holds how many more words the last person reaches, and within how many words
    a person must follow because a find was marked in advance (0: none must).
    """

    def step(state: tuple[int, int], kind: str) -> list[Arc]:
        person, due = state
        if kind == "target":
            return [((REACH, 0), kind, 1.0)]
        if due == 1:
            return []
        after = (max(0, person - 1), max(0, due - 1))
        arcs = [(after, kind, 1.0)]
        if kind in ("insult", "threat"):
            arcs.append(((after[0], after[1] or REACH), f"{kind} before target", TARGET_FACTOR))
            if person:
                arcs.append((after, f"{kind} after target", TARGET_FACTOR))
        return arcs

    return Transducer((0, 0), step, lambda state: not state[1])


def insults() -> Transducer:
    """Keeps insults near a person, a tying word or another insult; others weigh nothing.

    An insult that is the whole clause is kept too, as an exclamation. But for that, the state
    is like that of :func:`aimed`, for all that makes an insult part of a statement.
    """

    def step(state: State, kind: str) -> list[Arc]:
        if state == "exclaimed":
            return []
        if state == "begin":
            return step((0, 0), kind) + ([("exclaimed", "kept", 1.0)] if kind == "insult" else [])
        tied, due = state
        if kind == "insult" and not tied:
            return [((REACH, REACH), "kept", 1.0), ((REACH, 0), "kept", 0.0)]
        if kind in ("target", "tie") or kind.startswith("insult"):
            return [((REACH, 0), "kept" if kind.startswith("insult") else kind, 1.0)]
        return [] if due == 1 else [((max(0, tied - 1), max(0, due - 1)), kind, 1.0)]

    return Transducer("begin", step, lambda state: state in ("begin", "exclaimed") or not state[1])


def threats() -> Transducer:
    """Keeps threats that a person follows; other threats weigh nothing."""

    def step(state: int, kind: str) -> list[Arc]:
        if kind == "threat before target":
            return [(state, "kept", 1.0)]
        return [(state, kind, 0.0 if kind.startswith("threat") else 1.0)]

    return Transducer(0, step, lambda _: True)


def composed(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that does what ``second`` does with what ``first`` writes."""

    @cache
    def step(state: tuple[State, State], kind: str) -> list[Arc]:
        return [
            ((one, two), written, factor * again)
            for one, between, factor in first.step(state[0], kind)
            for two, written, again in second.step(state[1], between)
        ]

    return Transducer((first.start, second.start), step, lambda state: first.is_end(state[0]) and second.is_end(state[1]))


def clause_transducer() -> Transducer:
    """All five transducers as one."""
    whole = weakened_after("reported", REPORTED_FACTOR)
    for part in (weakened_after("negation", NEGATION_FACTOR), aimed(), insults(), threats()):
        whole = composed(whole, part)
    return whole


def kind_of(word: str) -> str:
    """What a word that is no insult is to the grammar."""
    for kind, words in (("target", TARGET), ("negation", NEGATION), ("reported", REPORTED), ("threat", THREAT), ("tie", TIE)):
        if word in words:
            return kind
    return "other"


def best_reading(grammar: Transducer, clause: Iterable[tuple[str, float]]) -> float:
    """The highest sum of weights that a complete path gives to a clause of (kind, weight)."""
    paths = {grammar.start: 0.0}
    for kind, weight in clause:
        reached: dict[State, float] = {}
        for state, score in paths.items():
            for after, _, factor in grammar.step(state, kind):
                reached[after] = max(reached.get(after, 0.0), score + weight * factor)
        paths = reached
    return max(score for state, score in paths.items() if grammar.is_end(state))
