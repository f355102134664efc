"""Pairing the people who share a key, with hub splitting.

A wedge is one person pair plus one friend both of them list.  An id listed
by ``d`` people gives ``d(d-1)/2`` wedges, so a single popular id can produce
more rows than a task can hold even though its input is small; adaptive skew
handling only sees input bytes and will not notice.  The pairing here is a
self equi-join on the key in which the listers of a hub are hashed into
blocks of about ``block_size`` people and the join runs on
``(key, block_i, block_j)`` with ``block_i <= block_j``.  Every unordered pair
is formed exactly once, and no join key carries more than about
``block_size^2`` pairs, whatever the degree of the hub.  Keys with at most
``block_size`` listers keep a single block, so the common case is a plain
join on the key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 1024
#: People who list more ids than this are met by others, and gather nobody themselves.
LONG_LIST = 4096


def hub_blocks(edges: DataFrame, keys: Sequence[str], block_size: int) -> DataFrame:
    """``keys, _blocks`` for the keys with more than ``block_size`` listers.

    Only hubs appear, so the table is small whenever hubs are rare; the join
    that attaches it is left to adaptive execution, which broadcasts it once
    its real size is known and keeps a shuffle join otherwise.
    """
    listers = edges.groupBy(*keys).agg(F.count(F.lit(1)).alias("_listers"))
    return listers.where(F.col("_listers") > block_size).select(
        *keys, F.ceil(F.col("_listers") / F.lit(block_size)).cast("int").alias("_blocks")
    )


def _with_blocks(edges: DataFrame, keys: Sequence[str], block_size: int, hubs: DataFrame | None = None) -> DataFrame:
    """Add ``_blocks`` (blocks of the key) and ``_blk`` (this person's block)."""
    hubs = hub_blocks(edges, keys, block_size) if hubs is None else hubs
    blocked = edges.join(hubs, list(keys), "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    return blocked.withColumn("_blk", F.pmod(F.xxhash64("person"), F.col("_blocks")).cast("int"))


def pair_up(
    edges: DataFrame,
    keys: Sequence[str] = ("friend",),
    carry: Sequence[str] = (),
    block_size: int = DEFAULT_BLOCK_SIZE,
    include_self: bool = False,
) -> DataFrame:
    """All pairs of distinct people that share a key, smaller id first.

    ``edges`` holds ``keys``, ``person`` and the ``carry`` columns, with one
    row per (key, person).  The result has ``keys, person_a, person_b`` and
    each carried column twice, suffixed ``_a`` and ``_b``.  With
    ``include_self`` a person is also paired with themself once per key.
    """
    if block_size < 1:
        raise ValueError("block_size must be at least 1")
    keys = list(keys)
    blocked = _with_blocks(edges, keys, block_size)
    left = blocked.select(
        *keys,
        F.col("person").alias("_x"),
        *[F.col(c).alias(f"{c}_x") for c in carry],
        F.col("_blk").alias("_bi"),
        F.explode(F.sequence(F.col("_blk"), F.col("_blocks") - 1)).alias("_bj"),
    )
    right = blocked.select(
        *keys,
        F.col("person").alias("_y"),
        *[F.col(c).alias(f"{c}_y") for c in carry],
        F.explode(F.sequence(F.lit(0), F.col("_blk"))).alias("_bi"),
        F.col("_blk").alias("_bj"),
    )
    # Hash the probe side on the full join key, so the expansion is spread by
    # (key, block_i, block_j) even when the other side ends up broadcast.  The
    # partition count is left to adaptive execution: a fixed count kept it
    # from re-planning the join and made small and large runs slower.
    join_keys = [*keys, "_bi", "_bj"]
    left = left.repartition(*join_keys)
    ordered = (F.col("_x") <= F.col("_y")) if include_self else (F.col("_x") < F.col("_y"))
    joined = left.join(right, join_keys).where((F.col("_bi") < F.col("_bj")) | ordered)
    x_first = F.col("_x") <= F.col("_y")
    carried = []
    for c in carry:
        carried.append(F.when(x_first, F.col(f"{c}_x")).otherwise(F.col(f"{c}_y")).alias(f"{c}_a"))
        carried.append(F.when(x_first, F.col(f"{c}_y")).otherwise(F.col(f"{c}_x")).alias(f"{c}_b"))
    return joined.select(
        *keys,
        F.least("_x", "_y").alias("person_a"),
        F.greatest("_x", "_y").alias("person_b"),
        *carried,
    )


def wedges(edges: DataFrame, group_cols: Sequence[str] = (), block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """``[group_cols,] person_a, person_b, friend``: one row per pair and shared friend.

    ``edges`` is a distinct ``[group_cols,] person, friend`` table.
    """
    keys = [*group_cols, "friend"]
    return pair_up(edges, keys=keys, block_size=block_size).select(*group_cols, "person_a", "person_b", "friend")


def listers_of_friends(edges: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """``edges`` with ``people``: everyone who lists the same friend, the person included.

    A hub's listers come in several rows, one for each block of about
    ``block_size`` people, and a join key holds the listers of two blocks.
    """
    blocked = _with_blocks(edges, ["friend"], block_size)
    every_block = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    theirs = blocked.groupBy("friend", "_blocks", "_blk").agg(F.collect_list("person").alias("people"))
    theirs = theirs.select("friend", "people", every_block.alias("_bi"), F.col("_blk").alias("_bj"))
    own = blocked.select(*edges.columns, F.col("_blk").alias("_bi"), every_block.alias("_bj"))
    return own.join(theirs, ["friend", "_bi", "_bj"]).drop("_bi", "_bj")


def friends_with_listers(
    edges: DataFrame,
    group_cols: Sequence[str] = (),
    carry: Sequence[str] = (),
    block_size: int = DEFAULT_BLOCK_SIZE,
    include_self: bool = False,
) -> DataFrame:
    """``[group_cols,] friend, person, other_person``: whom each person meets through a friend that they list.

    ``edges`` is a distinct ``[group_cols,] person, friend`` table. ``other_person`` is an array; every
    two people who list a friend meet once, so only one of them has the other there. Each carried
    column stands there for the ``person`` and, with ``other_`` before its name, as an array for the others.
    With ``include_self`` everyone also meets themself once for each friend.

    All rows of a person lie in one partition, so what two people share is gathered without
    moving each pair on its own. Of two people, the one with a list of over ``LONG_LIST`` ids is
    among the others. So a very long list is spread over all who share a friend with it.
    Listers of a hub are gathered in blocks of about ``block_size``.
    """
    keys, owner = [*group_cols, "friend"], [*group_cols, "person"]
    edges = edges.where(reduce(and_, [F.col(c).isNotNull() for c in [*keys, "person"]]))
    # Both tables have at most one row for each LONG_LIST or block_size edges.
    long = F.broadcast(hub_blocks(edges, owner, LONG_LIST).withColumnRenamed("_blocks", "_long"))
    marked = edges.join(long, owner, "left").withColumn("_long", F.col("_long").isNotNull())
    blocked = _with_blocks(marked, keys, block_size, F.broadcast(hub_blocks(edges, keys, block_size)))
    # Whoever comes first in this order has the other one, whatever friend they share.
    listers = blocked.groupBy(*keys, "_blocks", "_blk").agg(
        F.sort_array(F.collect_list(F.struct("_long", "person", *carry))).alias("_people")
    )
    first = F.col("_at") + (1 if include_self else 2)
    within = listers.select(*keys, "_people", F.posexplode("_people").alias("_at", "_own"))
    within = within.select(*keys, "_own", F.slice("_people", first, F.size("_people")).alias("_others"))
    hubs = listers.where("_blocks > 1")
    rest = hubs.select(*keys, F.col("_blk").alias("_rest"), F.col("_people").alias("_others"))
    across = hubs.join(rest, keys).where("_blk <> _rest").select(*keys, F.explode("_people").alias("_own"), "_others")
    across = across.withColumn("_others", F.filter("_others", lambda other: other > F.col("_own")))
    met = within.union(across).where(F.size("_others") > 0).select(
        *keys, *[F.col(f"_own.{c}").alias(c) for c in ("person", *carry)], *[F.col(f"_others.{c}").alias(f"other_{c}") for c in ("person", *carry)]
    )
    return met.repartition(*owner)


def people_met(edges: DataFrame, carry: Sequence[str], block_size: int = DEFAULT_BLOCK_SIZE, include_self: bool = False) -> DataFrame:
    """``friend, person, other`` and the carried columns: :func:`friends_with_listers` with one row for each of the others."""
    met = friends_with_listers(edges, carry=carry, block_size=block_size, include_self=include_self)
    others = F.explode(F.arrays_zip("other_person", *[f"other_{c}" for c in carry])).alias("_other")
    rows = met.select("friend", "person", *carry, others)
    return rows.select("friend", "person", *carry, F.col("_other.other_person").alias("other"), *[f"_other.other_{c}" for c in carry])


def pair_with_block_split(
    probe: DataFrame,
    build: DataFrame,
    keys: Sequence[str] = ("friend",),
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Join ``probe`` people with ``build`` people sharing a key, splitting hub keys.

    Each side is hashed into blocks by its own number of people per key, and
    each row is copied to every block of the other side.  A join key then holds
    about ``block_size`` people a side, whichever side the hub is on, and a few
    probe people of a large hub cost one copy of it.  Returns the keys, ``_x``
    (the probe person), ``_y`` (the build person) and the other build columns.
    """
    keys = list(keys)
    probe_hubs, build_hubs = hub_blocks(probe, keys, block_size), hub_blocks(build, keys, block_size)
    probe_rows = _copied_to_blocks(_with_blocks(probe, keys, block_size, probe_hubs), keys, build_hubs, "_bx", "_by")
    build_rows = _copied_to_blocks(_with_blocks(build, keys, block_size, build_hubs), keys, probe_hubs, "_by", "_bx")
    join_keys = [*keys, "_bx", "_by"]
    probe_rows = probe_rows.select(*join_keys, F.col("person").alias("_x")).repartition(*join_keys)
    return probe_rows.join(build_rows.withColumnRenamed("person", "_y"), join_keys).drop("_bx", "_by")


def _copied_to_blocks(blocked: DataFrame, keys: Sequence[str], other_hubs: DataFrame, own: str, other: str) -> DataFrame:
    """Name each row's block ``own`` and copy the row to every block, ``other``, of the other side's key."""
    rows = blocked.drop("_blocks").withColumnRenamed("_blk", own).join(other_hubs, list(keys), "left")
    blocks = F.sequence(F.lit(0), F.coalesce("_blocks", F.lit(1)) - 1)
    return rows.withColumn(other, F.explode(blocks)).drop("_blocks")
