"""Bringing every spelling of a numeric id to one form, so that the same person matches everywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofriends.functions.text import WHITE_SPACE, comma_pieces, contains_any, repaired_id
from cofriends.operators.graph import friend_sets


def _with_person(lines: DataFrame) -> DataFrame:
    pieces = lines.withColumn("_pieces", comma_pieces("value"))
    person = repaired_id(F.get("_pieces", 0))
    named = (F.size("_pieces") >= 2) & (person != "") & ~contains_any(person, WHITE_SPACE)
    return pieces.withColumn("_person", F.when(named, person))


def repaired_lists(lines: DataFrame) -> DataFrame:
    """``person, friends, spellings``: one list for each repaired person, and how exports spelled them.

    Friends are repaired too and stand once each. Lines that name nobody are left out.
    """
    named = _with_person(lines).where("_person is not null").select(F.col("_person").alias("person"), "_pieces")
    spaced = F.translate(F.get("_pieces", 1), WHITE_SPACE, " " * len(WHITE_SPACE))
    tokens = named.select("person", F.explode_outer(F.array_remove(F.split(spaced, " ", -1), "")).alias("friend"))
    # Repaired one by one after the split: an id is then a plain column and stays in generated code.
    lists = friend_sets(tokens.select("person", F.when(F.col("friend").isNotNull(), F.array(repaired_id("friend"))).alias("friends")))
    spellings = named.select("person", F.get("_pieces", 0).alias("spelling")).distinct().groupBy("person").agg(F.sort_array(F.collect_list("spelling")).alias("spellings"))
    return lists.join(spellings, "person").select("person", "friends", "spellings")


def unrepairable_lines(lines: DataFrame) -> DataFrame:
    """The lines, as they are, that have no list or whose person is empty or holds white space even after repair."""
    return _with_person(lines).where("_person is null").select(lines.columns)


def friend_list_lines(lists: DataFrame) -> DataFrame:
    """``value``: each list as a line ``person, f1 f2 ...`` that the common-friends jobs read."""
    return lists.select(F.concat("person", F.lit(", "), F.array_join("friends", " ")).alias("value"))
