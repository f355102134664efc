"""Token ids of a corpus in files of compressed byte or bit planes.

Each file holds a range of document ids in ascending order, as frames of whole
documents. A frame's ids are cut into blocks of a fixed size. A block is transposed:
first the lowest byte (or bit) of all its ids, then the next one, and so on, which
puts like values side by side. Each plane is compressed with zstandard on its own. The
frame's ``plane_bytes`` is the index: the size of every compressed plane, block by
block, so a reader finds and unpacks only the blocks it needs. Frames are Parquet
rows, so any storage that Spark writes to will do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cofriends.llm.token_ids import shared_token_ids
from cofriends.llm.words import slices

BLOCK_IDS = 65_536
FRAME_TEXT_BYTES = 8 << 20
FRAME_SCHEMA = (
    "file_key long, frame int, start long, doc_ids array<long>, doc_tokens array<long>, "
    "bit_planes boolean, block_ids int, plane_bytes array<int>, planes binary"
)


def pack_planes(ids: np.ndarray, block_ids: int = BLOCK_IDS, bit_planes: bool = False) -> tuple[list[int], bytes]:
    """The sizes of all compressed planes and the planes themselves, block after block."""
    pack, planes = zstandard.ZstdCompressor(level=1), []
    for at in range(0, len(ids), block_ids):
        block = np.ascontiguousarray(ids[at : at + block_ids], dtype="<u4").view(np.uint8).reshape(-1, 4).T
        if bit_planes:
            block = [np.packbits(row >> bit & 1) for row in block for bit in range(8)]
        planes += [pack.compress(np.ascontiguousarray(row)) for row in block]
    return [len(p) for p in planes], b"".join(planes)


def unpack_planes(count: int, plane_bytes: list[int], planes: bytes, block_ids: int = BLOCK_IDS, bit_planes: bool = False) -> np.ndarray:
    """The ``count`` ids that :func:`pack_planes` stored."""
    unpack, out, at = zstandard.ZstdDecompressor(), np.zeros(count, "<u4"), 0
    rows, sizes = 32 if bit_planes else 4, iter(plane_bytes)
    for begin in range(0, count, block_ids):
        size = min(block_ids, count - begin)
        block = np.zeros((4, size), np.uint8)
        for row in range(rows):
            length = next(sizes)
            plane = np.frombuffer(unpack.decompress(planes[at : at + length]), np.uint8)
            at += length
            if bit_planes:
                block[row // 8] |= np.unpackbits(plane, count=size) << (row % 8)
            else:
                block[row] = plane
        out[begin : begin + size] = np.ascontiguousarray(block.T).view("<u4").ravel()
    return out


def with_end_id(ids: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Add ``end_id`` after the ids of each text."""
    return np.insert(ids, starts[1:], np.uint32(end_id)), starts + np.arange(len(starts))


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_ids: int = BLOCK_IDS,
    bit_planes: bool = False,
) -> None:
    """Encode every whole text and write the ids in ascending order of ``id_column``.

    ``end_id`` follows each document. A null or empty text has that id alone. Null ids
    come first; documents with equal ids keep no particular order among themselves.
    An empty table gives files without frames. ``path`` must not exist.
    """

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start, key = shared_token_ids(tokenizer_file), 0, None
        for frame, part in enumerate(slices(batches, "text", FRAME_TEXT_BYTES)):
            ids, starts = with_end_id(*encoder.encode(part.column("text")), end_id)
            sizes, planes = pack_planes(ids, block_ids, bit_planes)
            doc_ids = part.column("doc_id").to_pylist()
            key = doc_ids[0] if not frame else key
            row = [key, frame, start, doc_ids, np.diff(starts).tolist(), bit_planes, block_ids, sizes, planes]
            start += len(ids)
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _ARROW, strict=True)], _NAMES)

    ordered = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(frames, FRAME_SCHEMA).write.option("compression", "uncompressed").parquet(path)


_NAMES = [part.split()[0] for part in FRAME_SCHEMA.split(", ")]
_ARROW = [pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.bool_(), pa.int32(), pa.list_(pa.int32()), pa.binary()]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers. The offsets of the files come from one total for each
    file, so what is broadcast has as many rows as there are files.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                sizes = np.array(row["doc_tokens"], np.int64)
                ids = unpack_planes(int(sizes.sum()), row["plane_bytes"], row["planes"], row["block_ids"], row["bit_planes"])
                ends = np.cumsum(sizes)
                offsets = pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["file_key"]] * len(sizes), pa.int64()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["start"] + ends - sizes),
                        pa.array(sizes),
                        pa.Array.from_buffers(pa.binary(), len(sizes), [None, offsets, pa.py_buffer(ids)]),
                    ],
                    ["file_key", "doc_id", "start", "n_tokens", "ids"],
                )

    frames = spark.read.schema(FRAME_SCHEMA).parquet(path)
    totals = frames.groupBy("file_key").agg(F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("total"))
    before = Window.orderBy(F.col("file_key").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col("file_key").alias("of_file"), F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    found = frames.mapInArrow(documents, "file_key long, doc_id long, start long, n_tokens long, ids binary")
    joined = found.join(F.broadcast(offsets), F.col("file_key").eqNullSafe(F.col("of_file")))
    return joined.select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids")
