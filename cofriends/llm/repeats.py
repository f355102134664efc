"""Removal of long passages that repeat across a corpus, by compacting a De Bruijn graph.

Runs of a few words are the nodes of the graph, and a text is a walk over them. Each
window of 20 words names one of its nodes, the one with the least hash. A stretch of
windows that name the same node is a path without branches: equal texts give equal
paths, wherever they stand. So whole paths are compared first. Only where one node lies
on several different paths can windows repeat in part, and there the first copy of each
path is taken apart into its windows, read again at their source coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofriends.llm.shared import written
from cofriends.llm.words import FIRST, SECOND, mixed, release_memory, slices, window_hashes, word_ids, word_lists

WINDOW_WORDS = 20
NODE_WORDS = 5


def _running_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    length = 1
    while 2 * length <= width:
        values, length = np.minimum(values[:-length], values[length:]), 2 * length
    rest = width - length
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def text_paths(ids: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """The unbranched paths of each text: its number, first window, count of windows, node and hash of all words."""
    count = len(ids) - window + 1
    if count < 1:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    hashes = window_hashes(ids, NODE_WORDS)
    # The upper half of the hash decides, then the leftmost place, so no window comes twice on a path.
    ranked = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    nodes = _running_min(ranked, window - NODE_WORDS + 1)[:count] & np.uint64(0xFFFFFFFF)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    inside = text[:count] == text[window - 1 :]
    begins = np.r_[True, (nodes[1:] != nodes[:-1]) | (text[1:count] != text[: count - 1]) | (inside[1:] != inside[:-1])]
    first = np.flatnonzero(begins)
    sizes = np.diff(np.r_[first, count])
    # The windows' hashes in order stand for the path's words.
    place = np.arange(count) - np.repeat(first, sizes)
    whole = np.add.reduceat(mixed(window_hashes(ids, window) + place.astype(np.uint64) * np.uint64(SECOND)), first)
    kept = inside[first]
    first, sizes = first[kept], sizes[kept]
    return text[first], first - starts[text[first]], sizes, hashes[nodes[first]], whole[kept]


def _merged(spans: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    begin = end = -1
    for a, b in sorted(spans):
        if a > end:
            if end > begin:
                yield begin, end
            begin, end = a, b
        else:
            end = max(end, b)
    if end > begin:
        yield begin, end


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Spans of words that are covered by windows found earlier in the corpus: ``doc_id, begin, end``.

    ``docs`` has ``doc_id`` and ``text``. Earlier means a smaller id, or an earlier word of
    the same document. Spans may overlap.
    """

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            text, start, size, node, whole = text_paths(*word_ids(part.column("text")), window)
            columns = [part.column("doc_id").take(pa.array(text)), pa.array(start), pa.array(size)]
            columns += [pa.array(node.view(np.int64)), pa.array(whole.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "size", "node", "whole"])

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in paths(batches):
            yield batch.select(["node"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            ids, starts = word_ids(part.column("text"))
            one, two = window_hashes(ids, window, FIRST), window_hashes(ids, window, SECOND)
            wanted = part.column("paths")
            offsets = wanted.offsets.to_numpy()
            text = np.repeat(np.arange(len(part)), np.diff(offsets))
            spans = wanted.values.slice(offsets[0], offsets[-1] - offsets[0])
            begin, size = spans.field("start").to_numpy(), spans.field("size").to_numpy()
            row = np.repeat(np.arange(len(text)), size)
            start = begin[row] + np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            at = starts[text[row]] + start
            columns = [part.column("doc_id").take(pa.array(text[row])), pa.array(start)]
            columns += [pa.array(one[at].view(np.int64)), pa.array(two[at].view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "one", "two"])

    place = F.struct("doc_id", "start")
    repeated = docs.mapInArrow(nodes, "node long").groupBy("node").count().where("count > 1").select("node")
    found = docs.mapInArrow(paths, "doc_id long, start long, size long, node long, whole long")
    found = written(found.join(repeated, "node"), "paths")
    firsts = written(found.groupBy("node", "whole", "size").agg(F.min(place).alias("first")), "first-paths")
    later = found.join(firsts, ["node", "whole", "size"]).where(~F.col("first").eqNullSafe(place))
    later = later.select("doc_id", F.col("start").alias("begin"), (F.col("start") + F.col("size") + (window - 1)).alias("end"))

    branching = firsts.groupBy("node").count().where("count > 1").select("node")
    apart = firsts.join(branching, "node").select("first.doc_id", "first.start", "size")
    apart = apart.groupBy(F.col("doc_id").alias("of_doc")).agg(F.collect_list(F.struct("start", "size")).alias("paths"))
    texts = docs.join(apart, F.col("doc_id").eqNullSafe(F.col("of_doc"))).select("doc_id", "text", "paths")
    single = written(texts.mapInArrow(windows, "doc_id long, start long, one long, two long"), "windows")
    earliest = single.groupBy("one", "two").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    again = single.join(earliest, ["one", "two"]).where(~F.col("first").eqNullSafe(place))
    return later.union(again.select("doc_id", F.col("start").alias("begin"), (F.col("start") + window).alias("end")))


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Drop every word covered by a window of ``window`` words that also starts earlier in the corpus.

    Returns one row per row of ``docs``: the columns ``keep``, ``n_words, n_removed, kept_text``
    (the words left, joined by one space). Windows are judged on the texts as given. Null and
    empty texts have no words. A null id counts as smaller than all others. Rows that repeat
    an id with its text are one place in the corpus and lose the same words.
    """

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def cut(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, found in parts:
            rows = []
            for text, spans in zip(texts, found, strict=True):
                own = word_lists(pa.array([text], pa.string()))[0].to_pylist()
                kept, at, removed = [], 0, 0
                for begin, end in _merged([(s["begin"], s["end"]) for s in (spans if spans is not None else ())]):
                    kept += own[at:begin]
                    removed, at = removed + end - begin, end
                rows.append((len(own), removed, " ".join(kept + own[at:])))
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])
        release_memory()

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    spans = repeated_spans(texts, window).groupBy(F.col("doc_id").alias("of_doc"))
    spans = spans.agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    rows = docs.select(F.struct(*keep).alias("kept"), F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    joined = rows.join(spans, F.col("doc_id").eqNullSafe(F.col("of_doc")), "left")
    return joined.select("kept", cut("text", "spans").alias("cut")).select("kept.*", "cut.*")
