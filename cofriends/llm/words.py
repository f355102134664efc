"""Words of whole texts as 64-bit ids, computed on Arrow batches.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. The functions work on slices of a few megabytes
of text, so memory does not depend on how many rows Spark puts in a batch.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_WRAP = (1 << 64) - 1
#: Odd multipliers for the two independent halves of a 128-bit sequence hash.
FIRST, SECOND = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
_BASE = 0xD6E8FEB86659FD93
#: What each byte counts in a word's hash: fixed pseudo-random odd numbers.
_BYTE_VALUES = np.random.Generator(np.random.PCG64(2026)).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_kept = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def release_memory() -> None:
    """Give freed memory back to the system, since Python processes outlive their tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def slices(batches: Iterable[pa.RecordBatch], text: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds about ``max_bytes`` of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        for start, stop in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield batch.slice(start, stop - start)
    release_memory()


def word_lists(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in order, and where each text's words begin (one more entry than texts)."""
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    flat, offsets = lists.values, lists.offsets.to_numpy().astype(np.int64)
    kept = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(kept.to_numpy(zero_copy_only=False), dtype=np.int64)])
    return flat.filter(kept), before[offsets] - before[offsets[0]] if len(offsets) else np.zeros(1, np.int64)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of ``_BASE`` and of its inverse modulo 2**64, kept for the next call."""
    if len(_kept[0]) < size:
        for i, base in enumerate((_BASE, pow(_BASE, -1, _WRAP + 1))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _kept[i] = np.cumprod(steps, dtype=np.uint64)
    return _kept[0][:size], _kept[1][:size]


def word_ids(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit id for every word, and where each text's words begin.

    The id is a polynomial hash of the word's bytes. All words share one running
    sum over the bytes, from which each takes its part, so no word is handled
    on its own.
    """
    words, starts = word_lists(texts, lower)
    if not len(words):
        return np.zeros(0, np.uint64), starts
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    first = ends[0]
    data = np.frombuffer(words.buffers()[2], np.uint8)[first : ends[-1]]
    powers, inverses = _powers(len(data) + 1)
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=running[1:])
    ends = ends - first
    own = (running[ends[1:]] - running[ends[:-1]]) * inverses[ends[:-1]]
    return mixed(own + np.diff(ends).astype(np.uint64)), starts


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits; one to one."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def window_hashes(ids: np.ndarray, width: int, multiplier: int = FIRST) -> np.ndarray:
    """A hash for each run of ``width`` consecutive ids, by its first position.

    Runs of doubled length are built from two neighbours, so the work grows
    with the logarithm of ``width``.
    """
    if len(ids) < width:
        return np.zeros(0, np.uint64)
    power, length, total, done = ids, 1, None, 0
    while True:
        if width & length:
            if total is None:
                total = power
            else:
                shifted = power[done : done + len(ids)]
                size = min(len(total), len(shifted))
                total = total[:size] * np.uint64(pow(multiplier, length, _WRAP + 1)) + shifted[:size]
            done += length
        if done == width:
            return mixed(total[: len(ids) - width + 1])
        power = power[: len(power) - length] * np.uint64(pow(multiplier, length, _WRAP + 1)) + power[length:]
        length *= 2


def signed(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit values as Spark's LONG, bit for bit."""
    return pa.array(values.view(np.int64))
