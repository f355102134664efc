"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofriends.session import reliable_checkpoint


def _least_neighbour(links: DataFrame) -> DataFrame:
    """For every node ``u``, the least node among itself and its neighbours ``v``."""
    return links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def connected_components(edges: DataFrame, a: str = "a", b: str = "b", max_rounds: int = 100) -> DataFrame:
    """The least node that each node can reach: ``node, component``.

    ``edges`` may repeat, run in either direction or join a node to itself; an edge with
    a null end is ignored. Nodes without an edge are not in the result. Each round links
    every node's larger neighbours, then its smaller ones, to the least node it knows,
    until every component is a star around its least node. The number of rounds grows with
    the logarithm of the longest chain. Neighbours are joined to their least node, never
    gathered in one place, so a node with very many of them is split like any skewed key.
    """
    edges = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    links = reliable_checkpoint(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    state = None
    for _ in range(max_rounds):
        both = links.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("e")).select("e.*")
        large = both.join(_least_neighbour(both), "u").where("v > u or u = v").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")
        )
        links = reliable_checkpoint(small.select("e.*").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return links.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
        state = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
