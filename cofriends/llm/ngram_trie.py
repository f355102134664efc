"""Log probabilities of whole texts by a two-level n-gram trie in Elias-Fano form.

The model predicts each word from the one before it and falls back on how frequent
the word is: ``p(w | h) = (c(h, w) + m(h) p(w)) / (c(h) + m(h))``. The trie has the words
on its first level and the words before them on the second, so everything about a word
lies in one branch. Branches are spread over shards by a hash of the word. The positions of
all texts are dealt out in the same way, and each shard builds its part of the trie from
the training texts and scores its share of all positions. Very frequent words are spread
further, by the word before them.

``m(h)`` grows with ``c(h)``. A shard knows the counts of its own words but not of the words
before them, so a table of bounded size tells ``m`` for every word by its hash. Where words
share a place in it, they share a weight, and all probabilities still add up to one.
"""

from __future__ import annotations

import math
import mmap
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cofriends.llm.shared import written
from cofriends.llm.words import mixed, release_memory, slices, word_ids

FREQUENT_WORDS = 1 << 18
SHARD_TOKENS, SCORED_TOKENS = 4_000_000, 1 << 19
#: Text that is dealt out to the shards at a time.
DEALT_BYTES = 8 << 20
#: The weight of a word's own frequency after another word: a share of the other's count, and so much at least.
LEAST_WEIGHT, WEIGHT_SHARE = 4.0, 0.5
WEIGHTS = 1 << 22
#: Marks a word that is not among the frequent ones; the other bits tell its place in the row's list.
RARE = np.uint32(1 << 31)
#: Ids of the end of a text and of the place before its first word.
END, START = np.uint64(1), np.uint64(2)
_STEPS = 1024


class EliasFano:
    """Sorted distinct integers: low bits side by side, high bits in unary, all in one memory map."""

    def __init__(self, values: np.ndarray):
        self.size, top = len(values), int(values[-1]) + 1 if len(values) else 1
        self.low_bits = max(8, int(math.log2(max(1, top / max(1, self.size)))))
        low = (values & np.uint64((1 << self.low_bits) - 1)).astype(np.min_scalar_type((1 << self.low_bits) - 1))
        high = (values >> np.uint64(self.low_bits)).view(np.int64)
        self.buckets = int(high[-1]) + 1 if self.size else 0
        unary = np.zeros(self.size + self.buckets, bool)
        high += np.arange(self.size)
        unary[high] = True
        del high
        packed = np.packbits(unary)
        self.map = mmap.mmap(-1, max(1, low.nbytes + packed.nbytes))
        self.map.write(low)
        self.map.write(packed)
        self.low = np.frombuffer(self.map, low.dtype, self.size)
        self.high = np.frombuffer(self.map, np.uint8, packed.nbytes, low.nbytes)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each value, or -1: a search for its successor among those with the same high bits."""
        if not self.size:
            return np.full(len(wanted), -1)
        zeros = np.flatnonzero(np.unpackbits(self.high, count=self.size + self.buckets) == 0)
        ends = np.concatenate([[0], zeros - np.arange(self.buckets)])
        bucket = np.minimum(wanted >> np.uint64(self.low_bits), np.uint64(self.buckets)).astype(np.int64)
        inside = bucket < self.buckets
        bucket[~inside] = 0
        low = (wanted & np.uint64((1 << self.low_bits) - 1)).astype(self.low.dtype)
        first, last = ends[bucket], ends[bucket + 1]
        stop = last.copy()
        while (open_ := first < last).any():
            middle = (first + last) >> 1
            less = self.low[np.minimum(middle, self.size - 1)] < low
            first, last = np.where(open_ & less, middle + 1, first), np.where(open_ & ~less, middle, last)
        found = inside & (first < stop)
        found[found] = self.low[first[found]] == low[found]
        return np.where(found, first, -1)


class Frequent:
    """The most frequent words with their training counts, and the weights of all words by their hash."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray, places: np.ndarray, most: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.counts = ids[order], counts[order].astype(np.float64)
        self.weights = np.full(WEIGHTS, LEAST_WEIGHT, np.float32)
        self.weights[places] = np.maximum(LEAST_WEIGHT, WEIGHT_SHARE * most)

    def rank(self, ids: np.ndarray) -> np.ndarray:
        """The place of each word in the table, or -1."""
        at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        return np.where(self.ids[at] == ids, at, -1)

    def weight(self, ids: np.ndarray) -> np.ndarray:
        return self.weights[(ids & np.uint64(WEIGHTS - 1)).astype(np.int64)].astype(np.float64)


class Shard:
    """The part of the trie that holds some words: first the words, then what stands before each."""

    def __init__(self, frequent: Frequent, words: np.ndarray, contexts: np.ndarray):
        names, counts = np.unique(words, return_counts=True)
        self.frequent, self.words, self.counts = frequent, EliasFano(names), counts.astype(np.float64)
        self.names = np.unique(contexts)
        pairs = self._pairs(np.searchsorted(names, words), contexts)
        del words, contexts
        pairs.sort()
        last = np.flatnonzero(np.append(pairs[1:] != pairs[:-1], len(pairs) > 0))
        pairs, self.pair_counts = pairs[last], np.diff(last, prepend=-1)
        del last
        self.pairs = EliasFano(pairs)
        del pairs
        self.quantised = np.rint(np.log2(self.pair_counts) * _STEPS).astype(np.uint16)

    def _pairs(self, node: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Contexts relative to their word, laid end to end."""
        pairs = node.view(np.uint64) << np.uint64(32)
        pairs |= np.searchsorted(self.names, contexts).view(np.uint64)
        return pairs

    def score(self, words: np.ndarray, contexts: np.ndarray, divisor: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each position: log10 by the word's frequency alone, its share of the text's log10 probability, and whether the word is known.

        A rare context divides by its own count, which only its own shard knows; that shard
        adds this part where the context stands as a word.
        """
        rank, before = self.frequent.rank(words), self.frequent.rank(contexts)
        node = self.words.find(words)
        count = np.zeros(len(words))
        count[node >= 0] = self.counts[node[node >= 0]]
        hot, known = rank >= 0, before >= 0
        count[hot] = self.frequent.counts[rank[hot]]
        share, weight = (count + 0.5) / divisor, self.frequent.weight(contexts)
        met = np.flatnonzero(node >= 0)
        at = np.searchsorted(self.names, contexts[met])
        met = met[(at < len(self.names)) & (self.names[np.minimum(at, len(self.names) - 1)] == contexts[met])]
        child = self.pairs.find(self._pairs(node[met], contexts[met]))
        met, child = met[child >= 0], child[child >= 0]
        pairs = np.zeros(len(words))
        pairs[met] = np.exp2(self.quantised[child] / _STEPS)
        score = np.log10(pairs + weight * share)
        score[known] -= np.log10(self.frequent.counts[before[known]] + weight[known])
        score[~hot] -= np.log10(count[~hot] + self.frequent.weight(words[~hot]))
        return np.log10(share), score, count > 0


def _positions(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of each text and its end, what stands before each, and the number of tokens of each text."""
    ids, starts = word_ids(part.column("text"), lower=True)
    tokens = np.insert(ids, starts[1:], END)
    starts = starts + np.arange(len(starts))
    before = np.concatenate([[START], tokens[:-1]])
    before[starts[:-1]] = START
    return tokens, before, np.diff(starts)


_ROW = "slice long, shard int, doc_ids array<long>, held_out array<boolean>, texts binary, counts binary, rare binary, words binary, contexts binary"
_SUMS = "slice long, doc_ids array<long>, held_out array<boolean>, texts binary, tokens binary, known binary, base binary, score binary"


_KINDS = {"tokens": np.int32, "known": np.int32, "base": np.float64, "score": np.float64}
_TYPES = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<boolean>": pa.list_(pa.bool_())}


def _schema(columns: str) -> pa.Schema:
    return pa.schema([(name, _TYPES[kind]) for name, kind in (c.split(" ") for c in columns.split(", "))])


def _names(columns: str) -> list[str]:
    return _schema(columns).names


def _coded(rank: np.ndarray, ids: np.ndarray, rare: np.ndarray) -> bytes:
    return np.where(rank >= 0, rank.astype(np.uint32), RARE | np.searchsorted(rare, ids).astype(np.uint32)).tobytes()


def _decoded(data: bytes, rare: np.ndarray, frequent: Frequent) -> np.ndarray:
    codes = np.frombuffer(data, np.uint32)
    is_rare = codes >= RARE
    ids = frequent.ids[np.where(is_rare, 0, codes)]
    ids[is_rare] = rare[codes[is_rare] ^ RARE]
    return ids


def _dealt_rows(table: pa.Table) -> list[dict]:
    """The rows that were dealt to a shard. Their words stay in the table's own memory; only the short columns are copied."""
    long = ["rare", "words", "contexts"]
    rows = table.drop_columns(long).to_pylist()
    for name in long:
        for row, value in zip(rows, table.column(name), strict=True):
            row[name] = value.as_buffer()
    return rows


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text with a model of those for which ``held_out`` is false.

    Tokens are the words with A-Z in lower case and one end for each text. Returns ``doc_id,
    held_out, n_tokens, n_known`` (tokens that training texts have), ``train_tokens,
    base_score`` (the text's log10 probability by word frequency alone) and ``score``. A null
    or empty text is its end alone. A null ``held_out`` counts as true. Repeated rows are
    trained on and scored once each. Without training texts all words are equally unlikely.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"), F.coalesce(held_out, F.lit(True)).alias("held_out"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words, counts = np.unique(_positions(part)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    words = texts.where("not held_out").mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = written(words, "word-counts")
    end = F.col("word") == int(np.uint64(END).view(np.int64))
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.sum(F.when(end, F.col("n"))), F.lit(0))).first()
    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    train_tokens, distinct, ends = map(int, total)
    divisor = train_tokens + 0.5 * (distinct + 1)
    ids, counts = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    others = ids != END
    heavy = words.where(F.col("n") * WEIGHT_SHARE > LEAST_WEIGHT).groupBy(F.col("word").bitwiseAND(WEIGHTS - 1).alias("place")).agg(F.max("n").alias("n")).toArrow()
    places, most = np.append(heavy["place"].to_numpy(), int(START)), np.append(heavy["n"].to_numpy(), ends)
    table = Frequent(np.concatenate([ids[others], [END, START]]), np.concatenate([counts[others], [ends, ends]]), places, most)
    shards = max(1, math.ceil(train_tokens / SHARD_TOKENS))
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, first = shared.value, TaskContext.get().partitionId() << 32
        for number, part in enumerate(slices(batches, "text", DEALT_BYTES)):
            tokens, before, sizes = _positions(part)
            rank, context = frequent.rank(tokens), frequent.rank(before)
            # All places of a rare word meet in one shard; those of a frequent one only if the same word stands before them.
            spread = np.where(rank >= 0, mixed(tokens + mixed(before)), tokens * np.uint64(0x9E3779B97F4A7C15))
            shard = ((spread >> np.uint64(32)) % np.uint64(shards)).astype(np.int32)
            text = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
            order = np.argsort(shard, kind="stable")
            met, starts = np.unique(shard[order], return_index=True)
            doc_ids, held = part.column("doc_id").to_pylist(), part.column("held_out")
            for s, own in zip(met.tolist(), np.split(order, starts[1:]), strict=True):
                texts_met, counts = np.unique(text[own], return_counts=True)
                rare = np.unique(np.concatenate([tokens[own][rank[own] < 0], before[own][context[own] < 0]]))
                data = [texts_met.astype(np.int32), counts.astype(np.int32), rare]
                data = [d.tobytes() for d in data] + [_coded(rank[own], tokens[own], rare), _coded(context[own], before[own], rare)]
                row = [first + number, s, doc_ids, held.take(pa.array(texts_met)).to_pylist(), *data]
                # The ids travel once, with the first shard; the flags of the texts met, with each.
                doc_ids = None
                yield pa.RecordBatch.from_pylist([dict(zip(_names(_ROW), row, strict=True))], schema=_schema(_ROW))

    def scored(rows: pa.Table) -> pa.Table:
        frequent, rows = shared.value, _dealt_rows(rows)
        words, contexts = [], []
        for row in rows:
            train = ~np.repeat(np.array(row["held_out"], bool), np.frombuffer(row["counts"], np.int32))
            rare = np.frombuffer(row["rare"], np.uint64)
            words.append(_decoded(row["words"], rare, frequent)[train])
            contexts.append(_decoded(row["contexts"], rare, frequent)[train])
        # The pieces are let go before the trie is built.
        words, contexts = np.concatenate(words), np.concatenate(contexts)
        trie = Shard(frequent, words, contexts)
        del words, contexts
        found = []
        for row in rows:
            counts, rare = np.frombuffer(row["counts"], np.int32), np.frombuffer(row["rare"], np.uint64)
            word, context = (_decoded(row[c], rare, frequent) for c in ("words", "contexts"))
            parts = [trie.score(word[at : at + SCORED_TOKENS], context[at : at + SCORED_TOKENS], divisor) for at in range(0, len(word), SCORED_TOKENS)]
            # Positions came in the order of their shard and then of the text, so each text's stand together.
            base, score, known = (np.add.reduceat(np.concatenate(c).astype(np.float64), np.cumsum(counts) - counts) for c in zip(*parts, strict=True))
            sums = [row["texts"], row["counts"], known.astype(np.int32).tobytes(), base.tobytes(), score.tobytes()]
            found.append(dict(zip(_names(_SUMS), [row["slice"], row["doc_ids"], row["held_out"], *sums], strict=True)))
        release_memory()
        return pa.Table.from_pylist(found, schema=_schema(_SUMS))

    def summed(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        doc_ids = next(r["doc_ids"] for r in rows if r["doc_ids"] is not None)
        held, totals = np.zeros(len(doc_ids), bool), {n: np.zeros(len(doc_ids), k) for n, k in _KINDS.items()}
        for row in rows:
            texts = np.frombuffer(row["texts"], np.int32)
            held[texts] = row["held_out"]
            for name, kind in _KINDS.items():
                totals[name][texts] += np.frombuffer(row[name], kind)
        columns = [pa.array(doc_ids, pa.int64()), pa.array(held), *(pa.array(totals[n].astype(np.int64 if k is np.int32 else k)) for n, k in _KINDS.items())]
        return pa.table(columns, ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    parts = texts.mapInArrow(dealt, _ROW).groupBy("shard").applyInArrow(scored, _SUMS)
    found = parts.groupBy("slice").applyInArrow(summed, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return found.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score")
