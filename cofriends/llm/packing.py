"""Token sequences of a fixed length with little padding, packed by multiway differencing.

Documents longer than a sequence are cut; full pieces are sequences of their own. The
remaining pieces are packed in groups by the Karmarkar-Karp method: every piece starts
as a partition of its own into k windows, all but one empty. The two partial partitions
with the largest differences between their windows are merged again and again, the
fullest window of one with the emptiest of the other. This gives near-equal windows.
If one exceeds the sequence length, the group is packed anew into one window more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofriends.llm.token_files import with_end_id
from cofriends.llm.token_ids import CACHED_WORDS, shared_token_ids
from cofriends.llm.words import slices

SEQUENCE_TOKENS = 4096
GROUP_SEQUENCES = 192
PIECE_SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def near_equal_windows(sizes: list[int], windows: int) -> list[list[int]]:
    """Split the positions of ``sizes`` into ``windows`` lists with near-equal sums."""
    if windows == 1:
        return [list(range(len(sizes)))]
    heap, joined = [], [(0, 0)] * (len(sizes) + 1)
    for i, size in enumerate(sizes):
        sums, members = np.zeros(windows, np.int64), np.zeros(windows, np.int64)
        sums[0], members[0] = size, i + 1
        heap.append((-size, i, sums, members))
    heapq.heapify(heap)
    order = len(sizes)
    while len(heap) > 1:
        _, _, sums, members = heapq.heappop(heap)
        _, _, others, added = heap[0]
        sums, added = sums + others[::-1], added[::-1]
        both = np.flatnonzero((members > 0) & (added > 0))
        members = np.maximum(members, added) if not len(both) else members + added
        if len(both):
            pairs = np.stack([members[both] - added[both], added[both]], axis=1)
            members[both] = np.arange(len(joined), len(joined) + len(both))
            joined.extend(map(tuple, pairs.tolist()))
        falling = np.argsort(-sums, kind="stable")
        sums, members, order = sums[falling], members[falling], order + 1
        heapq.heapreplace(heap, (int(sums[-1] - sums[0]), order, sums, members))

    def positions(top: int) -> list[int]:
        out, stack = [], [top]
        while stack:
            node = stack.pop()
            if node > len(sizes):
                stack.extend(joined[node])
            elif node:
                out.append(node - 1)
        return sorted(out)

    return [positions(m) for m in heap[0][3].tolist()] if heap else []


def pack_sizes(sizes: list[int], capacity: int) -> list[list[int]]:
    """The fewest windows, counting up from the least possible, in which none exceeds ``capacity``."""
    windows = -(-sum(sizes) // capacity)
    while True:
        packed = near_equal_windows(sizes, windows)
        if all(sum(sizes[i] for i in w) <= capacity for w in packed):
            return [w for w in packed if w]
        windows += 1


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    drops_space: bool = True,
    sequence_tokens: int = SEQUENCE_TOKENS,
    group_sequences: int = GROUP_SEQUENCES,
    id_column: str = "doc_id",
    text_column: str = "text",
    cached_words: int = CACHED_WORDS,
    text_bytes: int = 8 << 20,
) -> DataFrame:
    """Encode every whole text, end it with ``end_id`` and pack the ids into sequences.

    Returns one row per piece: ``doc_id, start`` (the document's ids before it), ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens, sequence_id, offset`` (where the piece
    lies in its sequence). A null or empty text is its end id alone. Documents stay whole
    unless they are longer than a sequence. Each Spark partition packs its own documents,
    a group of about ``group_sequences`` sequences at a time, so nothing is shuffled and
    memory is bounded. Repeated rows are packed once each. Python processes keep the ids of
    ``cached_words`` words after the tasks end; fewer leave more memory to other work there.
    About ``text_bytes`` of text are encoded at a time; less takes less memory, and a little longer.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_token_ids(tokenizer_file, drops_space, cached_words)
        sequence = TaskContext.get().partitionId() << 36
        waiting, held = [], 0

        def rows(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), _ARROW, strict=True)], _NAMES)

        def packed() -> list[tuple]:
            nonlocal sequence
            out = []
            for window in pack_sizes([len(p[2]) // 4 for p in waiting], sequence_tokens):
                offset = 0
                for i in window:
                    out.append((*waiting[i], sequence, offset))
                    offset += len(waiting[i][2]) // 4
                sequence += 1
            waiting.clear()
            return out

        for part in slices(batches, "text", text_bytes):
            ids, starts = with_end_id(*encoder.encode(part.column("text")), end_id)
            data, out = ids.tobytes(), []
            for doc, begin, end in zip(part.column("doc_id").to_pylist(), starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                for at in range(begin, end, sequence_tokens):
                    size = min(sequence_tokens, end - at)
                    piece = (doc, at - begin, data[4 * at : 4 * (at + size)], end - begin)
                    if size == sequence_tokens:
                        out.append((*piece, sequence, 0))
                        sequence += 1
                    else:
                        waiting.append(piece)
                        held += size
                if held >= group_sequences * sequence_tokens:
                    out += packed()
                    held = 0
            if out:
                yield rows(out)
        if waiting:
            yield rows(packed())

    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(pieces, PIECE_SCHEMA)


_NAMES = [part.split()[0] for part in PIECE_SCHEMA.split(", ")]
_ARROW = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
