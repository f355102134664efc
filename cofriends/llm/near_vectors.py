"""Groups of near-identical vectors, found in cells of a lattice.

Vectors are hashed to cells of the lattice E8 in several tables. A vector is compared
with those in its own cells and in the likeliest cells around them, and the cosine of each
pair is computed from the full vectors.

Large groups of copies would give a pair for each two members. All vectors within half
the allowed angle of one centre are near each other, however, so such a tight group needs
no pairs: it is counted as a whole, and only its links to other vectors are looked for.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofriends.llm.lattice import LatticeTables
from cofriends.llm.shared import written
from cofriends.operators.components import connected_components

#: Ten tables of sixteen coordinates each. Of pairs just at the threshold, 99% share a cell that one of them looks into.
TABLES, GROUPS, PROBES = 10, 2, 4
#: The width of a cell as a multiple of the distance of two vectors at the threshold.
CELL = 5.0
#: Cells with as many vectors are tried as tight groups.
CROWDED = 32
#: Vectors hashed at a time; each is compared with all cells around its own.
HASHED_ROWS = 256


def unit_rows(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and unit vectors of the rows of each length that occurs."""
    sizes = np.diff(column.offsets.to_numpy())
    starts = np.cumsum(sizes) - sizes
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        found = values[starts[rows, None] + np.arange(size)]
        found = found / np.abs(found).max(axis=1, keepdims=True)
        yield rows, found / np.linalg.norm(found, axis=1, keepdims=True)


@functools.lru_cache(maxsize=8)
def _tables(size: int, least_cosine: float) -> LatticeTables:
    return LatticeTables(size, TABLES, GROUPS, CELL * np.sqrt(2 - 2 * least_cosine), PROBES)


def _with_cells(vectors: DataFrame, least_cosine: float) -> DataFrame:
    """``id, cells``: for each table, a vector's own cell and then those it looks into."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, HASHED_ROWS) for whole in batches for at in range(0, whole.num_rows, HASHED_ROWS)):
            for rows, units in unit_rows(batch.column("v")):
                cells = _tables(units.shape[1], least_cosine).cells(units).reshape(len(units), -1).view(np.int64)
                lists = pa.ListArray.from_arrays(np.arange(len(units) + 1, dtype=np.int32) * cells.shape[1], cells.ravel())
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows)), lists], ["id", "cells"])

    return vectors.mapInArrow(hashed, "id long, cells array<long>")


def _cosine_at_least(pairs: DataFrame, least: float, keep: list[str]) -> DataFrame:
    """The rows whose arrays ``v`` and ``w`` have one length and a cosine of ``least`` or more."""

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = np.zeros(batch.num_rows, bool)
            others = {u.shape[1]: (rows, u) for rows, u in unit_rows(batch.column("w"))}
            for rows, units in unit_rows(batch.column("v")):
                where, other = others.get(units.shape[1], (rows[:0], units[:0]))
                both, left, right = np.intersect1d(rows, where, assume_unique=True, return_indices=True)
                kept[both] = np.einsum("ij,ij->i", units[left], other[right]) >= least
            yield batch.select(keep).filter(pa.array(kept))

    return pairs.mapInArrow(checked, pairs.select(keep).schema)


def _centres(members: DataFrame) -> DataFrame:
    """The mean direction of each group of ``members``: ``cell, w``. Each batch adds up its own vectors first."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column("cell").to_numpy()
            for rows, units in unit_rows(batch.column("v")):
                names, group = np.unique(cells[rows], return_inverse=True)
                order = np.argsort(group, kind="stable")
                sums = np.add.reduceat(units[order], np.searchsorted(group[order], np.arange(len(names))))
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(list(sums), pa.list_(pa.float64()))], ["cell", "w"])

    def total(sums: pa.Table) -> pa.Table:
        lists = sums["w"].to_pylist()
        whole = np.sum([x for x in lists if len(x) == len(lists[0])], axis=0)
        return pa.table({"cell": sums["cell"][:1], "w": pa.array([whole], pa.list_(pa.float64()))})

    schema = "cell long, w array<double>"
    centres = members.select("cell", "v").mapInArrow(added, schema).groupBy("cell").applyInArrow(total, schema)
    return centres.where("exists(w, x -> x != 0)")


def tight_groups(vectors: DataFrame, visits: DataFrame, least_cosine: float) -> DataFrame:
    """Vectors that lie so close around a common centre that all are linked: ``id, part, members``.

    Every vector is tried with the most crowded cell that it lies in or looks into.
    ``part`` is the smallest id of the group.
    """
    crowded = visits.where("own").groupBy("cell").agg(F.count("*").alias("n")).where(F.col("n") >= CROWDED)
    tried = visits.join(crowded, "cell").groupBy("id").agg(F.max(F.struct("n", "cell")).alias("top"))
    members = written(tried.select("id", F.col("top.cell").alias("cell")).join(vectors, "id"), "crowded-cells")
    half = float(np.cos(np.arccos(least_cosine) / 2 - 1e-7))
    close = _cosine_at_least(members.join(_centres(members), "cell"), half, ["id", "cell"])
    close = written(close, "tight-groups")
    return close.join(close.groupBy("cell").agg(F.min("id").alias("part"), F.count("*").alias("members")), "cell").drop("cell")


def near_vector_groups(vectors: DataFrame, least_cosine: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is at least ``least_cosine`` and group those that links connect.

    Returns one row per id: ``vec_id, n_links`` (other vectors linked to it directly),
    ``component_id`` (the smallest id of the group) and ``kept`` (true for that vector). Links are
    confirmed on the full vectors; about one in a hundred of those just at the threshold is
    missed, and fewer above it. Vectors that are null, empty or zero, or hold a null or non-finite
    number, link with nothing, and neither do vectors of different lengths. Of rows that
    repeat an id, the one with the smallest vector counts. A null id is one row without a group.
    """
    usable = "v is not null and exists(v, x -> x != 0) and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
    rows = rows.groupBy("id").agg(F.min(F.when(F.expr(usable), F.col("v"))).alias("v"))
    known = written(rows.where("id is not null and v is not null"), "vectors")
    cells = F.posexplode("cells").alias("place", "cell")
    visits = written(_with_cells(known, least_cosine).select("id", cells).select("id", "cell", (F.col("place") % (PROBES + 1) == 0).alias("own")), "cells")
    tight = written(tight_groups(known, visits, least_cosine), "tight-members")

    placed = visits.join(tight.select("id", "part"), "id", "left").withColumn("part", F.coalesce("part", "id"))
    x, y = placed.alias("x"), placed.where("own").alias("y")
    met = x.join(y, F.expr("x.cell = y.cell and x.part != y.part"))
    met = met.select(F.expr("if(x.id < y.id, struct(x.id as a, x.part as part_a, y.id as b, y.part as part_b), struct(y.id as a, y.part as part_a, x.id as b, x.part as part_b))").alias("pair"))
    pairs = met.select("pair.*").distinct()
    pairs = pairs.join(known.withColumnRenamed("id", "a"), "a").join(known.select(F.col("id").alias("b"), F.col("v").alias("w")), "b")
    links = written(_cosine_at_least(pairs, least_cosine, ["a", "part_a", "b", "part_b"]), "links")

    outside = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("outside"))
    joined = connected_components(links, "part_a", "part_b")
    found = rows.select("id").join(tight, "id", "left").join(outside, "id", "left").withColumn("part", F.coalesce("part", "id"))
    found = found.join(joined, F.col("part") == F.col("node"), "left").select(
        F.col("id").alias("vec_id"),
        (F.coalesce(F.col("members") - 1, F.lit(0)) + F.coalesce("outside", F.lit(0))).alias("n_links"),
        F.coalesce("component", "part").alias("component_id"),
    )
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
