"""The network of mutual friends: how firmly people are tied in, and chains of introductions.

Two people are linked if each lists the other. Every step of a search or of a repeated
computation is stored, so the loss of an executor costs one step at most.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cofriends.operators.components import connected_components
from cofriends.operators.graph import reciprocal_pairs
from cofriends.session import stored

#: Passes between two stored states of the cores.
CORE_PASSES = 4


def mutual_links(edges: DataFrame) -> DataFrame:
    """``person, friend`` for each mutual friendship, in both directions."""
    ends = "array(struct(person_a as person, person_b as friend), struct(person_b as person, person_a as friend))"
    return reciprocal_pairs(edges).select(F.explode(F.expr(ends)).alias("link")).select("link.*")


def friend_cores(edges: DataFrame) -> DataFrame:
    """``person, n_links, core``: the largest k such that a group of people with k links each inside it has the person.

    Everyone starts with their number of links. A person keeps k only if k of their friends
    have k or more, which is checked again until nothing changes. What counts is how many
    friends have each number, so a person's friends are never gathered. A long chain loosens
    from its ends, one person a pass.
    """
    links = stored(mutual_links(edges))
    degrees = stored(links.groupBy("person").agg(F.count(F.lit(1)).alias("n_links")))
    cores, total = degrees.select("person", F.col("n_links").alias("core")), None
    downwards = Window.partitionBy("person").orderBy(F.desc("core"))
    while True:
        for _ in range(CORE_PASSES):
            theirs = links.join(cores.withColumnRenamed("person", "friend"), "friend").groupBy("person", "core").agg(F.count(F.lit(1)).alias("n"))
            held = theirs.withColumn("held", F.least("core", F.sum("n").over(downwards)))
            cores = held.groupBy("person").agg(F.max("held").alias("core"))
        cores = stored(cores)
        before, total = total, cores.agg(F.sum("core")).first()[0]
        # Cores never rise, so an equal sum means that none has changed.
        if total == before:
            return degrees.join(cores, "person").select("person", "n_links", F.col("core").cast("int").alias("core"))


def shortest_chains(links: DataFrame, pairs: DataFrame) -> DataFrame:
    """``a, b, path``: one shortest chain of links between the two people of each pair that has one.

    Both ends search in turn, one step at a time, and the first person whom both reach lies on
    a shortest chain. A person one step further on was not met in the last two steps, so only
    those are kept. Pairs of different circles are left out at the start, so every search ends.
    """
    key = ["a", "b", "node"]
    circles = stored(connected_components(links, "person", "friend"))
    for end in ("a", "b"):
        pairs = pairs.join(circles.select(F.col("node").alias(end), F.col("component").alias(f"circle_{end}")), end)
    pairs = stored(pairs.where("a != b and circle_a = circle_b").select("a", "b"))
    now = [pairs.select("a", "b", F.col(end).alias("node"), F.array(end).alias("path")) for end in ("a", "b")]
    last = [side.select(key).limit(0) for side in now]
    found, side = [], 0
    while not now[side].isEmpty():
        step = now[side].join(links, F.col("node") == F.col("person")).select("a", "b", F.col("friend").alias("node"), F.concat("path", F.array("friend")).alias("path"))
        met = now[side].select(key)
        step = stored(step.groupBy(key).agg(F.min("path").alias("path")).join(met.union(last[side]), key, "left_anti"))
        meeting = step.join(now[1 - side].withColumnRenamed("path", "rest"), key)
        # Both parts end with the person in the middle.
        whole = F.expr("concat(path, slice(reverse(rest), 2, size(rest)))" if side == 0 else "concat(rest, slice(reverse(path), 2, size(path)))")
        found.append(stored(meeting.groupBy("a", "b").agg(F.min(whole).alias("path"))))
        last[side], now[side] = met, stored(step.join(found[-1], ["a", "b"], "left_anti"))
        side = 1 - side
        now[side] = now[side].join(found[-1].select("a", "b"), ["a", "b"], "left_anti")
    return reduce(DataFrame.union, found) if found else pairs.select("a", "b", F.array("a").alias("path"))


def introduction_paths(requests: DataFrame, edges: DataFrame) -> DataFrame:
    """``n_steps, path`` for each request: the shortest chain of mutual friendships from ``person_x`` to ``person_y``.

    Equal ids are no step apart. Both are null where no chain exists or ``person_y`` is null.
    """
    a, b = F.least("person_x", "person_y"), F.greatest("person_x", "person_y")
    pairs = requests.where("person_y is not null").select(a.alias("a"), b.alias("b")).distinct()
    chains = shortest_chains(stored(mutual_links(edges)), pairs)
    answered = requests.withColumns({"a": a, "b": b}).join(chains, ["a", "b"], "left")
    path = F.expr("case when person_x = person_y then array(person_x) when person_x = a then path when person_y is not null then reverse(path) end")
    answered = answered.withColumn("path", path)
    return answered.select("request_id", "person_x", "person_y", F.when(F.col("path").isNotNull(), F.size("path") - 1).alias("n_steps"), "path")
