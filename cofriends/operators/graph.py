"""Graph building blocks over the adjacency table ``person, friends``.

The graph is directed: a person lists friends, nobody is made to list them
back.  Ids are exact strings (binary UTF-8 order and equality).  Every
operator pre-aggregates before it shuffles on a key that can be hot, so a
person or a friend holding a large share of the rows is spread over many
tasks until its own output row is built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longer lists than this are kept in several rows.
LONG_LIST = 4096


def invert_edges(adjacency: DataFrame) -> DataFrame:
    """One ``friend, person`` row per occurrence of an id in someone's list."""
    return adjacency.select(F.explode("friends").alias("friend"), "person")


def listing_counts(adjacency: DataFrame) -> DataFrame:
    """``person, friend, n``: how many times each person lists each id."""
    return (
        adjacency.select("person", F.explode("friends").alias("friend"))
        .groupBy("person", "friend")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def distinct_edges(adjacency: DataFrame) -> DataFrame:
    """Distinct ``person, friend`` edges: repeated lines and tokens add nothing."""
    return adjacency.select("person", F.explode("friends").alias("friend")).distinct()


def lists_in_parts(rows: DataFrame, key: str, by: str, item: Column | str, longest: int = LONG_LIST) -> DataFrame:
    """``key, n, items``: the ``item`` of every row of a key as an array, and their number ``n``.

    A key with more than ``longest`` rows gets several arrays, dealt out by the column ``by``;
    ``n`` counts the items of all of them. Joining such a table and exploding it afterwards moves
    and sorts one row for each key, not one for each item.
    """
    long = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > longest)
    part = F.coalesce(F.pmod(F.xxhash64(by), F.ceil(F.col("n") / longest)), F.lit(0)).alias("part")
    parts = rows.join(long, key, "left").select(key, "n", part, F.col(item).alias("item") if isinstance(item, str) else item.alias("item"))
    items = parts.groupBy(key, "part").agg(F.coalesce(F.first("n"), F.count(F.lit(1))).alias("n"), F.collect_list("item").alias("items"))
    return items.drop("part")


def friend_sets(adjacency: DataFrame) -> DataFrame:
    """Merge a person's rows into one sorted, deduplicated ``friends`` set.

    A person whose lists are all empty keeps a row with an empty set.  The
    edges are deduplicated (shuffled on the pair of ids) before they are
    gathered per person, so a hot person's rows are spread until the last
    step, which builds only its own set.
    """
    edges = adjacency.select("person", F.explode_outer("friends").alias("friend")).distinct()
    return (
        edges.groupBy("person")
        .agg(F.sort_array(F.collect_list("friend")).alias("friends"))
        .withColumn("n_friends", F.size("friends").cast("long"))
    )


def build_index(adjacency: DataFrame) -> DataFrame:
    """Inverted index ``friend, people, n_people``: who lists each id.

    ``people`` has one entry per occurrence (repeated lines and tokens
    repeat the person), in ascending byte order.  Occurrences are counted per
    (friend, person) first, so the shuffle on ``friend`` moves one row per
    distinct lister rather than one per token.
    """
    counts = listing_counts(adjacency)
    return (
        counts.groupBy("friend")
        .agg(F.sort_array(F.flatten(F.collect_list(F.array_repeat("person", F.col("n").cast("int"))))).alias("people"))
        .withColumn("n_people", F.size("people").cast("long"))
    )


def distinct_index(edges: DataFrame) -> DataFrame:
    """Index over distinct edges: ``friend, people, n_people`` with each person once."""
    return (
        edges.groupBy("friend")
        .agg(F.sort_array(F.collect_list("person")).alias("people"))
        .withColumn("n_people", F.size("people").cast("long"))
    )


def friend_popularity(adjacency: DataFrame) -> DataFrame:
    """Per listed id: every occurrence, distinct listers, and the pairs it alone makes."""
    counts = listing_counts(adjacency)
    return (
        counts.groupBy("friend")
        .agg(F.sum("n").alias("n_entries"), F.count(F.lit(1)).alias("n_listers"))
        .withColumn("n_pairs", F.shiftright(F.col("n_listers") * (F.col("n_listers") - 1), 1))
    )


def lister_counts(edges: DataFrame, keys: tuple[str, ...] = ("friend",)) -> DataFrame:
    """Distinct listers per key of a distinct edge table."""
    return edges.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_listers"))


def person_out_degrees(adjacency: DataFrame) -> DataFrame:
    """Per person with a line: lines, friend tokens with repeats, distinct friends."""
    per_line = adjacency.groupBy("person").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.size("friends")).cast("long").alias("n_entries"),
    )
    distinct_friends = distinct_edges(adjacency).groupBy("person").agg(F.count(F.lit(1)).alias("n_friends"))
    return per_line.join(distinct_friends, "person", "left").select(
        "person", "n_lines", "n_entries", F.coalesce("n_friends", F.lit(0)).cast("long").alias("n_friends")
    )


def self_listed_people(adjacency: DataFrame) -> DataFrame:
    """People who list their own id, with how many such tokens they wrote."""
    return (
        adjacency.select("person", F.explode("friends").alias("friend"))
        .where(F.col("friend") == F.col("person"))
        .groupBy("person")
        .agg(F.count(F.lit(1)).alias("n_entries"))
    )


def reciprocal_pairs(edges: DataFrame) -> DataFrame:
    """Pairs ``person_a < person_b`` who each list the other."""
    forward = edges.where(F.col("person") < F.col("friend")).select(
        F.col("person").alias("person_a"), F.col("friend").alias("person_b")
    )
    backward = edges.where(F.col("friend") < F.col("person")).select(
        F.col("friend").alias("person_a"), F.col("person").alias("person_b")
    )
    return forward.join(backward, ["person_a", "person_b"], "left_semi")


def one_way_edges(edges: DataFrame, people_with_lines: DataFrame) -> DataFrame:
    """Listings not returned: ``person`` lists ``friend`` but not the other way."""
    reverse = edges.select(F.col("friend").alias("person"), F.col("person").alias("friend"))
    one_way = edges.where(F.col("person") != F.col("friend")).join(reverse, ["person", "friend"], "left_anti")
    owners = people_with_lines.select(F.col("person").alias("friend"), F.lit(True).alias("friend_has_line"))
    return one_way.join(owners, "friend", "left").select(
        "person", "friend", F.coalesce("friend_has_line", F.lit(False)).alias("friend_has_line")
    )
