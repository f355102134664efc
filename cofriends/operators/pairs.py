"""All-pairs common friends and the measures derived from them.

Every query here starts from a distinct edge table ``person, friend`` and
goes through the inverted index: each person receives the listers of their
friends (:func:`cofriends.operators.wedges.friends_with_listers`), and what two
people share is put together there.  Only pairs that share someone are ever
formed, and none is moved on its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cofriends.operators.wedges import DEFAULT_BLOCK_SIZE, LONG_LIST, friends_with_listers, hub_blocks, listers_of_friends, people_met, wedges


def collect_common_friends(pair_friends: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Group wedges by pair into a sorted ``common_friends`` list."""
    return pair_friends.groupBy(*group_cols, "person_a", "person_b").agg(
        F.sort_array(F.collect_list("friend")).alias("common_friends")
    )


def _in_order(met: DataFrame, group_cols: Sequence[str], *columns: str) -> DataFrame:
    """People who met as ``person_a`` and ``person_b``, smaller id first."""
    return met.select(*group_cols, F.least("person", "other").alias("person_a"), F.greatest("person", "other").alias("person_b"), *columns)


def _shared_by_two(rows: pa.Table, person: np.ndarray) -> pa.RecordBatch:
    """Each two people of ``rows`` with the friends through whom they met, in the order of the rows.

    ``person`` numbers the people of the rows from 0.
    """
    met = rows.column("other_person").combine_chunks()
    others, row = met.flatten(), np.repeat(np.arange(len(rows)), pc.list_value_length(met).to_numpy())
    coded = others.dictionary_encode()
    pair = person[row] * len(coded.dictionary) + coded.indices.to_numpy()
    order = np.argsort(pair, kind="stable")
    starts = np.flatnonzero(np.diff(pair[order], prepend=-1))
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    friends = pa.ListArray.from_arrays(offsets, rows.column("friend").combine_chunks().take(pa.array(row[order])))
    own = rows.drop_columns(["friend", "other_person"]).take(pa.array(row[order[starts]])).combine_chunks()
    columns = [c.combine_chunks() for c in own.columns]
    return pa.RecordBatch.from_arrays([*columns, others.take(pa.array(order[starts])), friends], [*own.column_names, "other", "common_friends"])


def _shared_friends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """:func:`_shared_by_two` over rows sorted by person, a batch of people at a time."""
    held: list[pa.RecordBatch] = []

    def found(last: bool) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held).combine_chunks()
        new = np.zeros(len(rows), bool)
        for name in set(rows.column_names) - {"friend", "other_person"}:
            column = rows.column(name)
            new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy()
        end = len(rows) if last else int(np.flatnonzero(new)[-1]) if new.any() else 0
        if end:
            yield _shared_by_two(rows[:end], np.cumsum(new[:end]))
        held[:] = rows[end:].to_batches()

    for batch in batches:
        held.append(batch)
        # A person with many rows is looked at again only once these have doubled.
        if batch.num_rows and sum(b.num_rows for b in held) >= 2 * held[0].num_rows:
            yield from found(last=False)
    if held:
        yield from found(last=True)


def common_friends(
    edges: DataFrame, group_cols: Sequence[str] = (), block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """``[group_cols,] person_a, person_b, common_friends`` for every pair sharing anyone.

    ``person_a < person_b`` in byte order, the list is ascending and has no
    repeats.  With ``group_cols`` (say a roster id) pairs are formed only
    within each group.
    """
    met = friends_with_listers(edges, group_cols, block_size=block_size).select(*group_cols, "person", "friend", "other_person")
    own = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in met.schema if f.name not in ("friend", "other_person"))
    found = met.sortWithinPartitions(*group_cols, "person", "friend").mapInArrow(_shared_friends, f"{own}, other string, common_friends array<string>")
    return _in_order(found, group_cols, "common_friends")


def common_friends_with_duplicates(listings: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """The multiset answer of the index method over raw listing counts.

    ``listings`` is ``person, friend, n`` (:func:`listing_counts`).  For
    ``a < b`` friend ``f`` appears ``n(a,f)*n(b,f)`` times; a person listing
    ``f`` ``n`` times forms the self-pair ``(a, a)`` with ``f`` repeated
    ``n(n-1)/2`` times.  Pairs with no entry are absent.
    """
    met = people_met(listings, carry=("n",), block_size=block_size, include_self=True)
    same = F.col("person") == F.col("other")
    times = F.when(same, F.col("n") * (F.col("n") - 1) / 2).otherwise(F.col("n") * F.col("other_n")).cast("int")
    found = (
        met.select("person", "other", "friend", times.alias("_times"))
        .where(F.col("_times") > 0)
        .groupBy("person", "other")
        .agg(F.sort_array(F.flatten(F.collect_list(F.array_repeat("friend", F.col("_times"))))).alias("common_friends"))
    )
    return _in_order(found, (), "common_friends")


def common_friend_counts(edges: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """``person_a, person_b, n_common``: sizes of the non-empty intersections."""
    return common_friends(edges, block_size=block_size).select("person_a", "person_b", F.size("common_friends").cast("long").alias("n_common"))


def pairs_with_min_common(edges: DataFrame, k: int = 5, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Pairs sharing at least ``k`` friends, with the list and its length."""
    if k < 1:
        raise ValueError("k must be at least 1")
    return common_friends(edges, block_size=block_size).withColumn("n_common", F.size("common_friends").cast("long")).where(F.col("n_common") >= k)


def hub_report(edges: DataFrame, min_listers: int = 10, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Per listed id with at least ``min_listers`` listers: its load on the job.

    ``friend, n_listers, n_pairs, n_sole_pairs``.  ``n_pairs`` is the wedge
    count the id adds (``d(d-1)/2``); ``n_sole_pairs`` is how many pairs share
    this id and nothing else, so they exist in the answer only because of it.
    Comparing the two tells whether a hub's blocks are spent on pairs the
    other friends would make anyway.
    """
    if min_listers < 1:
        raise ValueError("min_listers must be at least 1")
    sole = (
        common_friends(edges, block_size=block_size)
        .where(F.size("common_friends") == 1)
        .groupBy(F.get("common_friends", F.lit(0)).alias("friend"))
        .agg(F.count(F.lit(1)).alias("n_sole_pairs"))
    )
    d = F.col("n_listers")
    listers = (
        edges.groupBy("friend")
        .agg(F.count(F.lit(1)).alias("n_listers"))
        .where(d >= min_listers)
        .withColumn("n_pairs", F.shiftright(d * (d - 1), 1))
    )
    return listers.join(sole, "friend", "left").select(
        "friend", "n_listers", "n_pairs", F.coalesce("n_sole_pairs", F.lit(0)).cast("long").alias("n_sole_pairs")
    )


def common_friend_jaccard(
    edges: DataFrame, set_sizes: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Jaccard overlap ``|N(a)∩N(b)| / |N(a)∪N(b)|`` for pairs sharing anyone.

    ``set_sizes`` is ``person, n_friends`` (one row per person).
    """
    sized = edges.join(set_sizes.select("person", F.col("n_friends").cast("int").alias("n_friends")), "person")
    counts = people_met(sized, carry=("n_friends",), block_size=block_size).groupBy("person", "other")
    counts = counts.agg(F.count(F.lit(1)).alias("n_common"), F.first(F.col("n_friends") + F.col("other_n_friends")).alias("_both"))
    n_union = F.col("_both") - F.col("n_common")
    return _in_order(counts, (), "n_common", "_both").select(
        "person_a",
        "person_b",
        "n_common",
        n_union.cast("long").alias("n_union"),
        (F.col("n_common") / n_union).cast("double").alias("jaccard"),
    )


def common_friends_of_person(edges: DataFrame, person: str) -> DataFrame:
    """``person, common_friends`` for everyone sharing a friend with ``person``.

    Only the chosen person's edges are gathered, and they are matched on
    ``friend`` against everyone else's, so the work is the chosen person's
    wedges, not the whole graph's.
    """
    theirs = edges.where(F.col("person") == F.lit(person)).select("friend")
    others = edges.where(F.col("person") != F.lit(person))
    return (
        others.join(theirs, "friend", "left_semi")
        .groupBy("person")
        .agg(F.sort_array(F.collect_list("friend")).alias("common_friends"))
    )


def common_friends_of_mutuals(edges: DataFrame, mutual_pairs: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Common friends only for pairs who list each other.

    The wedges are semi-joined to the mutual pairs on the pair key, and the
    grouping by pair reuses that join's partitioning, so the filter costs no
    extra shuffle.
    """
    w = wedges(edges, block_size=block_size).join(mutual_pairs, ["person_a", "person_b"], "left_semi")
    return collect_common_friends(w)


def friend_recommendations(edges: DataFrame, top: int = 10, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """People you may know: per person, the ``top`` non-friends sharing most friends.

    Candidates are other people whom the person does not list, ranked by shared friends descending, then id ascending.
    Each person receives the listers of each friend as one array and counts them, so
    no pair of people is moved on its own. People with a list of over ``LONG_LIST`` ids are
    spread over slices of their candidates. The rank filter keeps only the best ``top`` of
    each slice before they are brought together.
    """
    slices = hub_blocks(edges, ["person"], LONG_LIST).withColumnRenamed("_blocks", "slices")
    sliced = edges.join(slices, "person", "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    near = listers_of_friends(sliced, block_size)
    whole = F.array(F.struct("friend", "people"))
    single = F.expr("concat(array(struct(friend, slice(people, 1, 0) as people)), transform(people, p -> struct(cast(null as string) as friend, array(p) as people)))")
    parts = near.select("person", "slices", F.explode(F.when(F.col("slices") == 1, whole).otherwise(single)).alias("part")).select("person", "slices", "part.*")
    slice_of = F.pmod(F.xxhash64(F.coalesce("friend", F.get("people", F.lit(0)))), F.col("slices"))
    parts = parts.select("person", F.when(F.col("slices") == 1, 0).otherwise(slice_of).alias("slice"), "friend", "people").repartition("person", "slice")
    # The friend stands first and is no candidate.
    met = parts.select("person", "slice", F.posexplode(F.concat(F.array("friend"), "people")).alias("place", "candidate"))
    counts = met.where("candidate is not null and candidate != person").groupBy("person", "slice", "candidate")
    candidates = counts.agg(F.count_if(F.col("place") > 0).alias("n_common"), F.min("place").alias("place")).where("place > 0")
    order = Window.partitionBy("person").orderBy(F.col("n_common").desc(), F.col("candidate").asc())
    return (
        candidates.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("person", F.col("rank").cast("int").alias("rank"), "candidate", F.col("n_common").cast("long").alias("n_common"))
    )


def wedge_total(adjacency_people: DataFrame, edges: DataFrame) -> DataFrame:
    """One row sizing the all-pairs job: people, edges, listed ids, wedges, largest hub.

    People and per-friend lister counts are stacked into one table so that a
    single aggregation gives every figure.
    """
    per_friend = edges.groupBy("friend").agg(F.count(F.lit(1)).alias("d")).select(
        F.lit(None).cast("string").alias("person"), "d"
    )
    people = adjacency_people.select("person").distinct().select("person", F.lit(None).cast("long").alias("d"))
    stacked = people.unionByName(per_friend)
    d = F.col("d")
    return stacked.agg(
        F.count("person").alias("n_people"),
        F.coalesce(F.sum(d), F.lit(0)).cast("long").alias("n_edges"),
        F.count(d).alias("n_listed"),
        F.coalesce(F.sum(F.shiftright(d * (d - 1), 1)), F.lit(0)).cast("long").alias("n_wedges"),
        F.coalesce(F.max(d), F.lit(0)).cast("long").alias("max_listers"),
    )


def approx_pair_count(edges: DataFrame, log2_size: int = 12) -> DataFrame:
    """Estimate the number of pairs sharing a friend without forming them.

    Every friend gets a sketch of the people who list them.  The merged sketches
    of a person's friends estimate how many people share one with that person;
    those numbers, without the person, add up to twice the pairs.  The work grows
    with the edges, not with the pairs.  A sketch has ``2 ** log2_size`` registers
    (an error of about 1.6% for one person by default), and errors of different
    people largely cancel out.  ``n_wedges`` is exact and bounds the pair count
    from above.
    """
    listers = edges.groupBy("friend").agg(
        F.hll_sketch_agg("person", F.lit(log2_size)).alias("_listers"), (F.count(F.lit(1)) - 1).alias("_others")
    )
    people = (
        edges.join(listers, "friend")
        .groupBy("person")
        .agg(F.hll_union_agg("_listers").alias("_sharing"), F.sum("_others").alias("_others"))
    )
    return people.agg(
        F.coalesce(F.sum(F.hll_sketch_estimate("_sharing") - 1) / 2, F.lit(0.0)).alias("n_pairs_estimate"),
        F.coalesce(F.shiftright(F.sum("_others"), 1), F.lit(0)).cast("long").alias("n_wedges"),
    )
