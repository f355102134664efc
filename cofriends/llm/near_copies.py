"""Groups of near-identical documents, found with a forest of sorted MinHash signatures.

A document is the set of its runs of five words. Its signature has several orders, each
with a few minimum hashes. Sorted by one order, similar documents stand next to each
other, and the length of the common prefix tells how alike they are likely to be. Where
many documents share a short prefix, neighbours are those with the longest one, so the
depth of comparison follows how crowded a region is. Candidate pairs are confirmed on the
full sets, and confirmed pairs are joined into groups.

Neighbours can miss links, above all among many variants of a text that is not there
itself. Two sets that are similar enough always share one of their rarest runs, so
documents of different groups that do are compared as well, which makes the groups exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cofriends.llm.shared import written
from cofriends.llm.words import FIRST, SECOND, mixed, slices, window_hashes, word_ids
from cofriends.operators.components import connected_components

SHINGLE_WORDS = 5
ORDERS, DEPTH, LEAST_PREFIX = 16, 5, 3
#: How many following documents are neighbours in a region of up to CROWDED documents, and in larger ones.
NEIGHBOURS, CROWDED_NEIGHBOURS, CROWDED = 15, 3, 16
#: How often runs occur is estimated from one document in SAMPLED and kept in this many counters. It orders the runs only.
SAMPLED, COUNTERS = 64, 1 << 22
#: Documents that share a rare run are compared in parts of about this many.
PART_ROWS = 1000
_MULTIPLIERS = np.random.Generator(np.random.PCG64(16)).integers(0, 1 << 63, ORDERS * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``width`` words, A-Z in lower case.

    A text with fewer words has its whole sequence as one run; one without words has none.
    """
    ids, starts = word_ids(texts, lower=True)
    runs = window_hashes(ids, width)
    for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if end - begin >= width:
            yield np.unique(runs[begin : end - width + 1])
        elif end > begin:
            yield window_hashes(ids[begin:end], end - begin) ^ np.uint64(end - begin)
        else:
            yield runs[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least hash of a set under each of ``ORDERS * DEPTH`` hash functions, as 32-bit numbers."""
    least = np.full(len(_MULTIPLIERS), 0xFFFFFFFF, np.uint64)
    for at in range(0, len(shingles), 4096):
        least = np.minimum(least, ((shingles[at : at + 4096, None] * _MULTIPLIERS) >> np.uint64(32)).min(axis=0))
    return least.astype(">u4")


def parities(shingles: np.ndarray) -> bytes:
    """For each place of a bit table, whether an odd number of the set's hashes fall there.

    The table has a power of two of places, one at least for each hash. A longer table
    becomes a shorter one by xor of its halves.
    """
    places = 1 << max(6, (len(shingles) - 1).bit_length())
    counts = np.bincount((shingles & np.uint64(places - 1)).astype(np.int64), minlength=places)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def least_difference(x: bytes, y: bytes) -> int:
    """A number of hashes that two sets differ by at least, from their bit tables: every odd place has one."""
    size = min(len(x), len(y))
    folded = (np.bitwise_xor.reduce(np.frombuffer(z, np.uint8).reshape(-1, size), axis=0) for z in (x, y))
    return int.from_bytes(np.bitwise_xor(*folded).tobytes(), "little").bit_count()


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        sizes, first, second, keys, bits = [], [], [], [], []
        for shingles in shingle_sets(part.column("text")):
            sizes.append(len(shingles))
            first.append(mixed(shingles * np.uint64(FIRST)).sum(dtype=np.uint64))
            second.append(mixed(shingles ^ np.uint64(SECOND)).sum(dtype=np.uint64))
            data = signature(shingles).tobytes() if len(shingles) else b""
            keys.append([data[i : i + 4 * DEPTH] for i in range(0, len(data), 4 * DEPTH)])
            bits.append(parities(shingles))
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(np.array(first, np.uint64).view(np.int64)),
                pa.array(np.array(second, np.uint64).view(np.int64)),
                pa.array(keys, pa.list_(pa.binary())),
                pa.array(bits, pa.binary()),
            ],
            ["doc_id", "n_shingles", "set_a", "set_b", "orders", "bits"],
        )


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of near neighbours in rows sorted by order and key."""
    tail = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if tail is None else pa.concat_tables([tail, pa.Table.from_batches([batch])])
        fresh = 0 if tail is None else len(tail)
        tail = table.slice(max(0, len(table) - CROWDED))
        order = table["order"].to_numpy()
        docs = table["doc_id"].to_numpy()
        keys = np.frombuffer(b"".join(table["key"].to_pylist()), ">u4").reshape(-1, DEPTH)
        same = (order[1:] == order[:-1]) & (keys[1:, :LEAST_PREFIX] == keys[:-1, :LEAST_PREFIX]).all(axis=1)
        region = np.concatenate([[0], np.cumsum(~same)])
        crowded = np.bincount(region)[region] > CROWDED
        found = []
        for step in range(1, NEIGHBOURS + 1):
            left = np.arange(max(0, fresh - step), len(docs) - step)
            left = left[region[left] == region[left + step]]
            left = left[~crowded[left]] if step > CROWDED_NEIGHBOURS else left
            found.append(np.stack([docs[left], docs[left + step]]))
        a, b = np.concatenate(found, axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def _central_pairs(keys: DataFrame) -> DataFrame:
    """Every document of a crowded region with the region's most central one.

    Variants of one original may each resemble the original and not each other. The
    original agrees with most variants in every order, so it is the document whose keys
    are shared by the most others.
    """
    shared = keys.join(keys.groupBy("order", "key").agg(F.count("*").alias("n")), ["order", "key"])
    central = shared.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    rows = keys.withColumn("region", F.substring("key", 1, 4 * LEAST_PREFIX))
    crowded = rows.groupBy("order", "region").count().where(F.col("count") > CROWDED).drop("count")
    rows = rows.join(crowded, ["order", "region"]).join(central, "doc_id")
    centres = rows.groupBy("order", "region").agg(F.max(F.struct("weight", (-F.col("doc_id")).alias("minus"))).alias("top"))
    pairs = rows.join(centres, ["order", "region"]).select("doc_id", (-F.col("top.minus")).alias("centre"))
    return pairs.select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b"))


def candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` of documents that are neighbours in some order.

    Rows are dealt out by ranges of (order, key, document), so a region of any size is
    spread over tasks. A pair that a border parts in one order meets in the others.
    """
    keys = profiles.select("doc_id", F.posexplode("orders").alias("order", "key"))
    ranged = keys.repartitionByRange("order", "key", "doc_id").sortWithinPartitions("order", "key", "doc_id")
    near = ranged.mapInArrow(_neighbours, "a long, b long")
    return near.union(_central_pairs(keys)).where("a < b").distinct()


def possible_pairs(pairs: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """The pairs that may have the stated similarity, going by the sizes and bit tables of ``sets``: ``doc_id, n_shingles, bits``.

    It drops no pair that has it, and most others, so that few texts need to be moved.
    """

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = [least_difference(x, y) for x, y in zip(batch["bits_a"].to_pylist(), batch["bits_b"].to_pylist(), strict=True)]
            total = batch["n_a"].to_numpy() + batch["n_b"].to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array((100 + least_percent) * np.array(apart, np.int64) <= (100 - least_percent) * total))

    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(end), F.col("n_shingles").alias(f"n_{end}"), F.col("bits").alias(f"bits_{end}")), end)
    near = pairs.where(f"100 * least(n_a, n_b) >= {least_percent} * greatest(n_a, n_b)")
    return near.select("a", "b", "n_a", "n_b", "bits_a", "bits_b").mapInArrow(likely, "a long, b long")


def confirmed_pairs(pairs: DataFrame, texts: DataFrame, least_percent: int) -> DataFrame:
    """The pairs ``a < b`` whose full sets have ``100 * intersection >= least_percent * union``."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text_a"):
            kept = []
            for x, y in zip(shingle_sets(part.column("text_a")), shingle_sets(part.column("text_b")), strict=True):
                shared = len(x) + len(y) - len(np.union1d(x, y))
                kept.append(100 * shared >= least_percent * (len(x) + len(y) - shared))
            yield part.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("doc_id"))
    both = ends.join(texts, "doc_id").groupBy("a", "b").agg(F.min_by("text", "doc_id").alias("text_a"), F.max_by("text", "doc_id").alias("text_b"))
    return both.mapInArrow(confirm, "a long, b long")


def _run_counts(texts: DataFrame) -> np.ndarray:
    """About how often each run occurs in a sample of the documents, by the low bits of its hash."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = np.concatenate(list(shingle_sets(part.column("text")))) & np.uint64(COUNTERS - 1)
            places, counts = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(places.astype(np.int32)), pa.array(counts)], ["place", "n"])

    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0).select("text")
    often = sample.mapInArrow(runs, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).where("n > 1").toArrow()
    counts = np.zeros(COUNTERS, np.uint16)
    counts[often["place"].to_numpy()] = np.minimum(often["n"].to_numpy(), 0xFFFF)
    return counts


def _rare_runs(texts: DataFrame, least_percent: int) -> DataFrame:
    """Each document's rarest runs, so many that two documents of the stated similarity share one: ``doc_id, size, runs``."""
    shared = texts.sparkSession.sparkContext.broadcast(_run_counts(texts))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sizes, runs = [], []
            for shingles in shingle_sets(part.column("text")):
                order = np.argsort(shared.value[shingles & np.uint64(COUNTERS - 1)], kind="stable")
                sizes.append(len(shingles))
                runs.append(shingles[order[: len(shingles) - (least_percent * len(shingles) + 99) // 100 + 1]].view(np.int64))
            columns = [part.column("doc_id"), pa.array(sizes, pa.int32()), pa.array(runs, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "runs"])

    return texts.mapInArrow(rarest, "doc_id long, size int, runs array<long>")


def pairs_between_groups(texts: DataFrame, groups: DataFrame, least_percent: int) -> DataFrame:
    """Every pair ``a < b`` of documents of different groups that may have the stated similarity.

    ``groups`` has ``doc_id, group``; documents that are not in it are left out. In each list of
    documents that share a rare run, those outside its largest group are compared with all
    of other groups, so a list of one group costs nothing, however long it is.
    """
    rows = _rare_runs(texts, least_percent).join(groups, "doc_id").select("doc_id", "group", "size", F.posexplode("runs").alias("place", "run"))
    by_run = Window.partitionBy("run")
    mixed_lists = rows.withColumn("least", F.min("group").over(by_run)).withColumn("most", F.max("group").over(by_run)).where("least < most")
    rows = written(mixed_lists.select("run", "doc_id", "group", F.col("size").alias("n"), (F.col("size") - F.col("place")).alias("rest")), "shared-runs")
    sizes = rows.groupBy("run", "group").agg(F.count("*").alias("members")).groupBy("run").agg(
        F.max_by("group", F.struct("members", "group")).alias("largest"), F.ceil(F.sum("members") / PART_ROWS).cast("int").alias("parts")
    )
    rows = rows.join(sizes, "run")
    left = rows.where("group != largest").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).alias("x")
    right = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")).alias("y")
    # No more than the rest of either list, from the shared run on, can be common to both sets.
    possible = F.expr(f"least(x.rest, y.rest) * {100 + least_percent}L >= {least_percent}L * (x.n + y.n)")
    once = F.expr("x.group != y.group and (y.group = y.largest or x.doc_id < y.doc_id)")
    near = left.join(right, (F.col("x.run") == F.col("y.run")) & (F.col("x.part") == F.col("y.part")) & once & possible)
    return near.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()


def near_copy_groups(docs: DataFrame, least_percent: int = 85, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents linked by a similarity of at least ``least_percent`` percent.

    Returns one row per row of ``docs``: ``doc_id, n_shingles, component_id`` (the smallest id
    of the group) and ``kept`` (true for that document). Documents with equal sets are one
    class from the start and only its smallest id is compared further. Null, empty and blank
    texts are groups of their own. A row with a null id is kept, with a null group, and links
    nothing. Repeated rows share a group.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    profiles = written(
        texts.mapInArrow(_profiles, "doc_id long, n_shingles long, set_a long, set_b long, orders array<binary>, bits binary"), "signatures"
    )
    named = profiles.where("n_shingles > 0 and doc_id is not null")
    same = named.groupBy("set_a", "set_b", "n_shingles")
    classes = written(same.agg(F.min("doc_id").alias("first"), F.min_by(F.struct("orders", "bits"), "doc_id").alias("of_first")), "classes")
    sets = classes.select(F.col("first").alias("doc_id"), "n_shingles", "of_first.*")

    def linked_pairs(pairs: DataFrame) -> DataFrame:
        return confirmed_pairs(written(possible_pairs(pairs, sets, least_percent), "possible-pairs"), texts, least_percent)

    links = linked_pairs(candidate_pairs(sets.select("doc_id", "orders")))
    linked = connected_components(links)
    groups = classes.join(linked, F.col("first") == F.col("node"), "left").select(
        "set_a", "set_b", "n_shingles", "first", F.coalesce("component", "first").alias("group")
    )
    groups = written(groups, "groups")
    named_groups = groups.select(F.col("first").alias("doc_id"), "group")
    missed = linked_pairs(pairs_between_groups(texts, named_groups, least_percent))
    for end in ("a", "b"):
        missed = missed.join(named_groups.select(F.col("doc_id").alias(end), F.col("group").alias(f"group_{end}")), end)
    merged = connected_components(missed, "group_a", "group_b")
    groups = groups.join(merged, F.col("group") == F.col("node"), "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "group").alias("group")
    )
    component = F.when(F.col("n_shingles") > 0, F.col("group")).otherwise(F.col("doc_id"))
    found = profiles.drop("orders", "bits").join(groups, ["set_a", "set_b", "n_shingles"], "left")
    found = found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
