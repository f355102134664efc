"""Hard negatives: for an anchor and one of its positives, rows of other labels that score almost as high.

All rows are dealt to the leaves of a tree of split points. An anchor visits the leaves that
can hold scores in its window; there every row is scored. Its positives are found first,
with a window from the scores of its own leaf, and their scores make the windows of the
negatives. Leaves are cut into blocks of bounded size. A task holds one block and lets the
visiting anchors stream past, so neither side of a crowded leaf is ever gathered.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cofriends.llm.shared import written
from cofriends.llm.split_tree import SplitTree

#: The split points are drawn from this many rows; everything else covers all rows.
SAMPLE_ROWS = 4096
BLOCK_ROWS, ANCHOR_ROWS = 16384, 128
_ROW = "leaf int, part int, visit boolean, id long, label long, v array<long>, bounds array<double>"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of ``width`` numbers, shorter ones filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _planted(rows: DataFrame, width: int) -> tuple[Broadcast, DataFrame]:
    """The tree with the ranges of all rows, and the rows with their leaf."""
    sample = rows.select("v").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow()["v"].combine_chunks()
    tree = SplitTree(_matrix(sample, width))
    context = rows.sparkSession.sparkContext
    bare = context.broadcast(tree)

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = SplitTree.__new__(SplitTree)
        own.__dict__ |= bare.value.__dict__ | {"low": bare.value.low.copy(), "high": bare.value.high.copy()}
        for batch in batches:
            own.add(_matrix(batch.column("v"), width))
        met = np.flatnonzero(own.low <= own.high)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(own.low[met]), pa.array(own.high[met])], ["place", "low", "high"])

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = bare.value.place(_matrix(batch.column("v"), width))[0]
            yield pa.RecordBatch.from_arrays([pa.array(leaf.astype(np.int32)), *batch.columns], ["leaf", *batch.schema.names])

    met = rows.mapInArrow(ranges, "place long, low double, high double").groupBy("place").agg(F.min("low").alias("low"), F.max("high").alias("high")).toArrow()
    places = met["place"].to_numpy()
    tree.low[places], tree.high[places] = met["low"].to_numpy(), met["high"].to_numpy()
    return context.broadcast(tree), rows.mapInArrow(leaves, "leaf int, id long, label long, v array<long>")


def _met(batches: Iterator[pa.RecordBatch], width: int, answer: Callable[..., dict[str, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Score the visitors of each block, which follow its rows, and pass on what ``answer`` picks."""
    block, key, parts = None, None, []
    for batch in batches:
        leaf, part, visit = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("leaf", "part", "visit"))
        ends = np.flatnonzero((leaf[1:] != leaf[:-1]) | (part[1:] != part[:-1]) | (visit[1:] != visit[:-1])) + 1
        for start, stop in zip([0, *ends], [*ends, batch.num_rows], strict=True):
            if start == stop:
                continue
            piece = batch.slice(start, stop - start)
            if key != (leaf[start], part[start]):
                key, parts, block = (leaf[start], part[start]), [], None
            if not visit[start]:
                parts.append((piece["id"].to_numpy(), piece["label"].to_numpy(), _matrix(piece["v"], width)))
                continue
            if block is None and parts:
                ids, labels, values = (np.concatenate(c) for c in zip(*parts, strict=True))
                order = np.argsort(ids, kind="stable")
                block, parts = (ids[order], labels[order], values[order]), []
            for at in range(0, len(piece) if block else 0, ANCHOR_ROWS):
                asked = piece.slice(at, ANCHOR_ROWS)
                scores = _matrix(asked["v"], width) @ block[2].T
                bounds = asked["bounds"]
                found = answer(asked["id"].to_numpy(), asked["label"].to_numpy(), _matrix(bounds, int(np.diff(bounds.offsets.to_numpy()).max())), *block[:2], scores)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found.values()], list(found))


def _first(group: np.ndarray, count: int) -> np.ndarray:
    """Marks the first ``count`` of each run of equal values."""
    return np.arange(len(group)) - np.searchsorted(group, group) < count


def _ranked(group: np.ndarray, row: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers by group, highest score first; rows are numbered by id, so ties go to the smaller id."""
    score = scores[group, row]
    order = np.lexsort((row, -score, group))
    return group[order], row[order], score[order]


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """The highest-scoring rows of another label within a window below each of an anchor's positives.

    Both tables have ``id, label`` and an array ``v`` of whole numbers; the score is the inner
    product. An anchor's positives are the ``positives`` other rows of its label with the
    highest scores. A negative scores no more than the positive and at least ``least_percent``
    percent of it. Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. All ties go to the smaller id, and where there are fewer rows, all are
    returned. Rows with a null id, label or array take no part; a null number counts as zero, and
    so do places past the end of a shorter array. Scores are exact up to 2**53.
    """

    def usable(df: DataFrame) -> DataFrame:
        whole = F.transform("v", lambda x: F.coalesce(x.cast("long"), F.lit(0)))
        return df.select(F.col("id").cast("long"), F.col("label").cast("long"), whole.alias("v")).where("id is not null and label is not null and v is not null")

    rows, anchors = written(usable(rows), "rows"), usable(anchors)
    width = max(rows.agg(F.max(F.size("v"))).first()[0] or 0, anchors.agg(F.max(F.size("v"))).first()[0] or 0, 1)
    tree, placed = _planted(rows, width)
    placed = written(placed, "leaves")
    parts = np.zeros(tree.value.ways**2, np.int64)
    for leaf, size in placed.groupBy("leaf").count().collect():
        parts[leaf] = math.ceil(size / BLOCK_ROWS)
    of_leaf = F.array(*map(F.lit, parts.tolist()))[F.col("leaf")]
    own_part = F.pmod(F.xxhash64("id"), of_leaf).cast("int").alias("part")
    blocks = placed.select("leaf", own_part, F.lit(False).alias("visit"), "id", "label", "v", F.lit(None).cast("array<double>").alias("bounds"))

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """An anchor for every block it must see: all that can hold scores from the first of its bounds to the last, or one of its own leaf if it has none."""
        for whole in batches:
            for at in range(0, whole.num_rows, ANCHOR_ROWS):
                batch = whole.slice(at, ANCHOR_ROWS)
                x, bounds = _matrix(batch["v"], width), batch["bounds"].to_pylist()
                if bounds[0]:
                    reached = tree.value.reached(x, np.array([b[0] for b in bounds]), np.array([b[1] for b in bounds]))
                    row, leaf = np.nonzero(reached)
                    many = parts[leaf]
                    row, leaf, part = np.repeat(row, many), np.repeat(leaf, many), np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                else:
                    row, leaf = np.arange(len(x)), tree.value.place(x)[0]
                    part = batch["id"].to_numpy() % np.maximum(parts[leaf], 1)
                taken = batch.take(pa.array(row))
                columns = [pa.array(leaf.astype(np.int32)), pa.array(part.astype(np.int32)), pa.array(np.ones(len(row), bool)), *taken.columns]
                yield pa.RecordBatch.from_arrays(columns, ["leaf", "part", "visit", "id", "label", "v", "bounds"])

    def meeting(asking: DataFrame, answer: Callable[..., dict[str, np.ndarray]], schema: str) -> DataFrame:
        both = blocks.unionByName(asking.select("id", "label", "v", "bounds").mapInArrow(visits, _ROW))
        return both.repartition("leaf", "part").sortWithinPartitions("leaf", "part", "visit").mapInArrow(lambda found: _met(found, width, answer), schema)

    def best_of_label(names, labels, bounds, ids, others, scores) -> dict[str, np.ndarray]:
        fits = (labels[:, None] == others) & (names[:, None] != ids)
        if bounds.shape[1]:
            fits &= scores >= bounds[:, :1]
        anchor, row, score = _ranked(*np.nonzero(fits), scores)
        kept = _first(anchor, positives)
        return {"anchor_id": names[anchor[kept]], "positive_id": ids[row[kept]], "positive_score": score[kept].astype(np.int64)}

    def below_positives(names, labels, bounds, ids, others, scores) -> dict[str, np.ndarray]:
        fits = (labels[:, None] != others) & (scores >= bounds[:, :1]) & (scores <= bounds[:, 1:2])
        anchor, row, score = _ranked(*np.nonzero(fits), scores)
        found = []
        for limit in bounds[:, 2:].T:
            top = limit[anchor]
            inside = np.flatnonzero((score <= top) & (100 * score >= least_percent * top))
            inside = inside[_first(anchor[inside], negatives)]
            found.append((anchor[inside], row[inside], score[inside], top[inside]))
        anchor, row, score, top = (np.concatenate(c) for c in zip(*found, strict=True))
        return {"anchor_id": names[anchor], "positive_score": top.astype(np.int64), "negative_id": ids[row], "negative_score": score.astype(np.int64)}

    def best(found: DataFrame, group: list[str], prefix: str, count: int) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc(f"{prefix}_score"), f"{prefix}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    positive_row = "anchor_id long, positive_id long, positive_score long"
    near = meeting(anchors.withColumn("bounds", F.array().cast("array<double>")), best_of_label, positive_row)
    near = near.groupBy("anchor_id").agg(F.min("positive_score").alias("least"), F.count("*").alias("n"))
    least = F.coalesce(F.when(F.col("n") >= positives, F.col("least").cast("double")), F.lit(-math.inf))
    first = anchors.join(near, F.col("id") == F.col("anchor_id"), "left").withColumn("bounds", F.array(least, F.lit(math.inf)))
    paired = written(best(meeting(first, best_of_label, positive_row), ["anchor_id"], "positive", positives).drop("rank"), "positives")

    # A negative score has no window below it.
    limits = paired.where("positive_score >= 0").groupBy("anchor_id").agg(F.collect_set(F.col("positive_score").cast("double")).alias("tops"))
    bounds = F.concat(F.array(F.array_min("tops") * least_percent / 100 - 1, F.array_max("tops")), F.array_sort("tops"))
    asking = anchors.join(limits, F.col("id") == F.col("anchor_id")).withColumn("bounds", bounds)
    found = meeting(asking, below_positives, "anchor_id long, positive_score long, negative_id long, negative_score long")
    found = best(found, ["anchor_id", "positive_score"], "negative", negatives)
    return paired.join(found, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
