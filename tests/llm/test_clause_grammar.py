"""The composed transducers against a direct reading of their rules; all clauses are made up."""

import random

import pytest

from cofriends.llm import clause_grammar as grammar
from cofriends.llm.toxicity import clause_score

KINDS = ("other", "other", "other", "target", "tie", "negation", "reported", "insult", "threat")


def judged_word_by_word(clause):
    total = 0.0
    for i, (kind, weight) in enumerate(clause):
        before = {k for k, _ in clause[max(0, i - grammar.REACH) : i]}
        after = {k for k, _ in clause[i + 1 : i + 1 + grammar.REACH]}
        factor = 0.0
        if kind == "insult":
            if "target" in before | after:
                factor = grammar.TARGET_FACTOR
            elif {"tie", "insult"} & (before | after) or len(clause) == 1:
                factor = 1.0
        elif kind == "threat" and "target" in after:
            factor = grammar.TARGET_FACTOR
        factor *= grammar.NEGATION_FACTOR if "negation" in before else 1.0
        total += weight * factor * (grammar.REPORTED_FACTOR if "reported" in before else 1.0)
    return total


def test_the_best_path_equals_the_rules_applied_to_each_word():
    whole, chance = grammar.clause_transducer(), random.Random(5)
    for size in [0, 1, 2] * 20 + list(range(3, 15)) * 200:
        kinds = chance.choices(KINDS, k=size)
        clause = [(k, float(chance.randint(1, 5)) if k in ("insult", "threat") else 0.0) for k in kinds]
        assert grammar.best_reading(whole, clause) == pytest.approx(judged_word_by_word(clause)), kinds


def test_listed_words_count_only_in_a_clause_that_uses_them():
    terms = {"fool": 4.0}
    assert clause_score("chair lamp fool table spoon".split(), terms) == 0
    assert clause_score("that fool lost it".split(), terms) == clause_score(["fool"], terms) == 4
    assert clause_score("fool go away from here you".split(), terms) == 4
    assert clause_score("kill some time".split(), terms) == clause_score("you kill some time".split(), terms) == 0
    assert clause_score("he said never kill him".split(), terms) < clause_score("i will kill him".split(), terms)
