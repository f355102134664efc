"""Toxicity of documents by a weighted grammar over the words of a clause.

Insults, whole words or stems, get their weights from labelled documents. Transducers for
insult, threat, target, negation and reported speech, composed into one
(:mod:`cofriends.llm.clause_grammar`), decide which of them count in their clause and how much. A
document's features are its clause scores; a logistic curve turns them into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofriends.llm.clause_grammar import THREAT, Transducer, best_reading, clause_transducer, kind_of
from cofriends.llm.shared import written
from cofriends.llm.words import release_memory

THREAT_WEIGHT = 3.0
STEM_LETTERS = (4, 5, 6)
#: A term counts if it is in this many toxic documents and this much likelier there, two standard errors off.
LEAST_DOCUMENTS, LEAST_LOG_ODDS, MOST_TERMS = 5, 3.0, 50_000
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE = re.compile(r"[^.;:!?\n]+")


class ToxicityModel(NamedTuple):
    """Weights of whole words and of stems (ending in ``*``), and the logistic curve over a document's features."""

    terms: dict[str, float]
    curve: tuple[float, ...]


#: What holds without a lesson from labels: nothing speaks against a text.
NOTHING_LEARNED = ToxicityModel({}, (-3.0, 0.0, 0.0, 0.0))


def terms_of(word: str) -> Iterator[str]:
    """The word itself and its stems."""
    yield word
    for size in STEM_LETTERS:
        if len(word) > size:
            yield word[:size] + "*"


@cache
def _clause_transducer() -> Transducer:
    return clause_transducer()


def clause_score(words: list[str], terms: dict[str, float]) -> float:
    """The weight of the insults and threats that the grammar finds in one clause."""
    clause = []
    for word in words:
        weight = max(terms.get(t, 0.0) for t in terms_of(word))
        kind = "insult" if weight else kind_of(word)
        clause.append((kind, THREAT_WEIGHT if kind == "threat" else weight))
    return best_reading(_clause_transducer(), clause)


class Grammar:
    """Scores texts; clauses without a term or threat are passed over at the speed of a string search."""

    def __init__(self, terms: dict[str, float]):
        import ahocorasick

        self.terms, self.finder = terms, ahocorasick.Automaton()
        for term in [t.rstrip("*") for t in terms] + sorted(THREAT):
            self.finder.add_word(term, len(term))
        self.finder.make_automaton()

    def features(self, text: str | None) -> tuple[float, float, float]:
        """The sum of clause scores on a log scale, the highest clause score, and the sum for each 100 words."""
        text = (text or "").lower()
        total = most = 0.0
        done = 0
        for end, size in self.finder.iter(text):
            start = end - size + 1
            if start < done or start and text[start - 1].isalpha():
                continue
            begin = max(text.rfind(mark, 0, start) for mark in ".;:!?\n") + 1
            clause = _CLAUSE.match(text, begin)
            done = clause.end()
            score = clause_score(_WORD.findall(clause[0]), self.terms)
            total, most = total + score, max(most, score)
        return math.log1p(total), min(most, 20.0) / 4, min(100 * total / (text.count(" ") + 1), 50.0) / 10


def _curve(features: np.ndarray, labels: np.ndarray, stands_for: np.ndarray, rounds: int = 60, decay: float = 1e-2) -> tuple[float, ...]:
    """Logistic regression by Newton steps; each row counts as many times as the rows it stands for."""
    x, weights = np.column_stack([np.ones(len(features)), features]), np.zeros(features.shape[1] + 1)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (stands_for * (p - labels)) + decay * weights
        step = np.linalg.solve((x * (stands_for * p * (1 - p))[:, None]).T @ x + decay * np.eye(len(weights)), slope)
        weights -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(weights.tolist())


def learn_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> ToxicityModel:
    """Learn from labelled documents: ``doc_id, text`` and ``doc_id, toxic``.

    At most ``most_rows`` rows of each label are used, chosen by a hash of their id; that bounds
    what is learned from, not what is scored. A rare label is thus never missed, and the
    rows count by how often their label occurs. Texts that repeat count once. Null texts,
    ids and labels are left out. Without labelled rows of both kinds nothing is learned and
    every text gets the same score, below 0.5.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    totals = dict(chosen.groupBy("toxic").count().collect())
    drawn = [chosen.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows) for label in (0, 1)]
    chosen = drawn[0].union(drawn[1])
    sample = docs.where("text is not null").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")
    sample = written(sample.dropDuplicates(["text"]), "labelled")
    sizes = dict(sample.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return NOTHING_LEARNED

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                found.update({t for w in set(_WORD.findall(text.lower())) if len(w) > 2 for t in terms_of(w)})
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["term", "n"])
        del found
        release_memory()

    def counted(label: int) -> DataFrame:
        return sample.where(F.col("toxic") == label).select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))

    often = counted(1).where(F.col("n") >= LEAST_DOCUMENTS).withColumnRenamed("n", "hits")
    both = often.join(counted(0), "term", "left").select("term", "hits", F.coalesce("n", F.lit(0)).alias("misses"))
    odds = F.log((F.col("hits") + 0.5) / (toxic + 1)) - F.log((F.col("misses") + 0.5) / (clean + 1))
    spread = F.sqrt(1 / (F.col("hits") + 0.5) + 1 / (F.col("misses") + 0.5))
    sure = both.select("term", (odds - 2 * spread).alias("least"), odds.alias("odds")).where(F.col("odds") >= LEAST_LOG_ODDS)
    terms = {r["term"]: float(r["odds"]) for r in sure.where("least > 0.5").orderBy(F.desc("least"), "term").limit(MOST_TERMS).collect()}

    rows = _with_features(sample, terms).select("features", "toxic").collect()
    found = np.array([r["toxic"] for r in rows], float)
    stands_for = np.where(found == 1, max(1.0, totals[1] / most_rows), max(1.0, totals[0] / most_rows))
    curve = _curve(np.array([r["features"] for r in rows]), found, stands_for)
    return ToxicityModel(terms, curve) if terms or curve[0] < 0 else NOTHING_LEARNED


def _with_features(docs: DataFrame, terms: dict[str, float]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    @F.pandas_udf("array<double>")
    def features(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        grammar = Grammar(shared.value)
        for texts in parts:
            yield texts.map(lambda t: list(grammar.features(t)), na_action=None)
        del grammar
        release_memory()

    return docs.withColumn("features", features("text"))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",), text_column: str = "text") -> DataFrame:
    """The columns ``keep`` and ``score``, from 0 to 1, by the whole text.

    Null and empty texts score as texts without finds. Repeated rows are each scored.
    """
    rows = docs.select(F.struct(*keep).alias("kept"), F.col(text_column).alias("text"))
    base, *weights = model.curve
    total = F.lit(base)
    for i, weight in enumerate(weights):
        total = total + F.col("features")[i] * F.lit(weight)
    return _with_features(rows, model.terms).select("kept.*", (1 / (1 + F.exp(-total))).alias("score"))
