"""Exact top-k inner products by reading sorted lists in order, without random access.

For a block of vectors every dimension has a sorted list of its values. A batch of
queries reads all lists from both ends, level by level. What has been read adds to each
candidate's partial score; what has not lies between the two places reached, which
bounds the rest from below and above. Reading stops once few candidates can still reach
the k-th best lower bound. Only their final scores are then computed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VECTOR_BLOCK, QUERY_BLOCK, QUERY_BATCH = 8192, 4096, 256
#: The share of each list left unread after each level.
UNREAD = (0.2, 0.05, 0.0)
#: Reading stops when at most this many candidates a query remain, as a multiple of k.
REMAINING = 8


def top_of_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best rows of a block for each query: query number, row number and exact score.

    Ties go to the smaller id. A row with the query's own id is passed over.
    """
    size, k = len(vectors), min(k, len(vectors))
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * vectors.shape[1]
    kind = np.float32 if largest < 2**24 else np.float64
    values, wanted = vectors.astype(kind), queries.astype(kind)
    lists = np.sort(values, axis=0)
    partial, read = np.zeros((len(queries), size), kind), np.zeros(values.shape, bool)
    own = query_ids[:, None] == ids[None, :]
    for share in UNREAD:
        left = int(size * share)
        low, high = lists[(size - left) // 2], lists[min(size - 1, (size + left) // 2)]
        now = (values <= low) | (values >= high) if left else np.ones(values.shape, bool)
        partial += wanted @ np.where(now & ~read, values, 0).T
        read = now
        unread = (~read).astype(kind)
        ends = wanted * low, wanted * high
        lower, upper = partial + np.minimum(*ends) @ unread.T, partial + np.maximum(*ends) @ unread.T
        lower[own], upper[own] = -np.inf, -np.inf
        least = np.partition(lower, size - k, axis=1)[:, size - k, None]
        candidates = upper >= least
        candidates[own] = False
        if np.count_nonzero(candidates) <= REMAINING * k * len(queries):
            break
    query, row = np.nonzero(candidates)
    score = np.einsum("ij,ij->i", queries[query], vectors[row])
    order = np.lexsort((ids[row], -score, query))
    query, row, score = query[order], row[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], row[rank < k], score[rank < k]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of integers as rows, shorter ones filled up with zeros."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1])[None, :] < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for every row of ``queries``.

    Both have an id and an array of integers. Returns ``query_id, rank, vec_id, score``; ties go
    to the smaller id, and a query never finds its own id. Rows with a null id or array take no
    part; a null element counts as zero, and so do places past the end of a shorter array. With
    fewer than ``k`` others, all are returned. Rows that repeat an id are candidates each.
    Vectors and queries meet block by block, so no task holds more than one block of each.
    """

    def usable(df: DataFrame) -> DataFrame:
        whole = F.transform(vector_column, lambda x: F.coalesce(x.cast("long"), F.lit(0)))
        return df.select(F.col(id_column).cast("long").alias("id"), whole.alias("v")).where("id is not null and v is not null")

    def blocks(df: DataFrame, own: str, size: int, other: str, others: int) -> DataFrame:
        count = max(1, math.ceil(df.count() / size))
        mine = F.pmod(F.xxhash64("id"), F.lit(count)).alias(own)
        return df.select("id", "v", mine, F.explode(F.expr(f"sequence(0L, {others - 1}L)")).alias(other))

    def best(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if len(rows) and len(asked):
            ids, values, names, wanted = rows["id"].to_numpy(), _matrix(rows["v"]), asked["id"].to_numpy(), _matrix(asked["v"])
            width = max(values.shape[1], wanted.shape[1])
            values, wanted = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (values, wanted))
            parts = []
            for at in range(0, len(names), QUERY_BATCH):
                q, r, s = top_of_block(ids, values, names[at : at + QUERY_BATCH], wanted[at : at + QUERY_BATCH], k)
                parts.append((names[at + q], ids[r], s))
            found = [np.concatenate(c) for c in zip(*parts, strict=True)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found), strict=True)))

    vectors, queries = usable(vectors), usable(queries)
    query_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    vector_blocks = max(1, math.ceil(vectors.count() / VECTOR_BLOCK))
    left = blocks(vectors, "block", VECTOR_BLOCK, "part", query_blocks).groupBy("block", "part")
    right = blocks(queries, "part", QUERY_BLOCK, "block", vector_blocks).groupBy("block", "part")
    found = left.cogroup(right).applyInArrow(best, "query_id long, vec_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
