"""Named queries over rosters, logged pair lookups and saved indexes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofriends import operators as ops
from cofriends.operators import network
from cofriends.operators import requests as req
from cofriends.operators import rosters as ros
from cofriends.plans import jobs
from cofriends.plans.common import (
    line_adjacency,
    page_edges,
    pages_adjacency,
    pair_requests,
    rosters,
    saved_index_lines,
)
from cofriends.session import stored
from cofriends.sources import derive_roster, saved_index_entries as entries_of


def _lists_of(people: DataFrame, adjacency: DataFrame) -> DataFrame:
    """The lists of ``people``, stored. Those of everyone else are moved once at most, and never id by id."""
    return stored(adjacency.select("person", "friends").join(people.select("person").distinct(), "person", "left_semi"))


def roster_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unordered pair of distinct members within each roster."""
    return ros.roster_pairs(ros.roster_members(rosters(spark, tables_dir)))


def roster_pair_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both friend sets attached to each roster pair whose members have lines."""
    sets = ops.friend_sets(line_adjacency(spark, tables_dir))
    return ros.roster_pair_lists(ros.roster_members(rosters(spark, tables_dir)), sets)


def roster_pair_intersections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every roster pair with lines and its common friends, empty ones kept."""
    members = ros.roster_members(rosters(spark, tables_dir))
    adjacency = _lists_of(members, line_adjacency(spark, tables_dir))
    return ros.roster_pair_intersections(members, stored(ops.distinct_edges(adjacency)), derive_roster(adjacency))


def common_friends_all_rosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Common friends of member pairs, within every roster at once."""
    members = ros.roster_members(rosters(spark, tables_dir))
    return ros.roster_common_friends(members, stored(ops.distinct_edges(_lists_of(members, line_adjacency(spark, tables_dir)))))


def roster_common_friends_by_name(spark: SparkSession, tables_dir: str, names: Sequence[str] | None = None) -> DataFrame:
    """Common friends of member pairs in the rosters that bear one of ``names`` (default every name)."""
    table = rosters(spark, tables_dir)
    named = ros.rosters_by_name(table, names)
    members = ros.roster_members(table).join(named.select("roster_id").distinct(), "roster_id", "left_semi")
    shared = ros.roster_common_friends(members, stored(ops.distinct_edges(_lists_of(members, line_adjacency(spark, tables_dir)))))
    return named.join(shared, "roster_id").select("roster_name", "roster_id", "person_a", "person_b", "common_friends")


def roster_invitations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whom each roster might invite: people outside it whom at least two members list."""
    members = ros.roster_members(rosters(spark, tables_dir))
    return ros.roster_invitations(members, stored(ops.distinct_edges(_lists_of(members, line_adjacency(spark, tables_dir)))))


def roster_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per roster: members, members with lines, pairs, and pairs sharing a friend."""
    table = rosters(spark, tables_dir)
    members = ros.roster_members(table)
    adjacency = _lists_of(members, line_adjacency(spark, tables_dir))
    shared = ros.roster_common_friends(members, stored(ops.distinct_edges(adjacency)))
    return ros.roster_coverage(table, members, derive_roster(adjacency), shared)


def request_pairs_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct unordered pairs asked about, with request counts."""
    return req.request_pairs_normalized(pair_requests(spark, tables_dir))


def request_answer_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: requests, retries within a minute, late arrivals and latency."""
    return req.request_answer_latency(pair_requests(spark, tables_dir))


def mutual_friends_for_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged lookup answered against the exported pages."""
    requests = pair_requests(spark, tables_dir)
    asked = requests.where("person_y is not null").select(F.explode(F.array("person_x", "person_y")).alias("person"))
    return req.answer_requests(requests, stored(ops.distinct_edges(_lists_of(asked, pages_adjacency(spark, tables_dir)))))


def saved_index_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved index lines as typed rows with sorted member lists."""
    return entries_of(saved_index_lines(spark, tables_dir))


def common_friends_from_saved_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Common friends finished from a saved index alone."""
    return jobs.common_friends_from_saved_index_job(saved_index_lines(spark, tables_dir))


def friends_as_of_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mutual friends known when each lookup came, and those that only later exports brought."""
    return req.friends_as_of_request(pair_requests(spark, tables_dir), pages_adjacency(spark, tables_dir, keep=("exported_at",)))


def introduction_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shortest chain of mutual friendships between the two people of each lookup."""
    return network.introduction_paths(pair_requests(spark, tables_dir), page_edges(spark, tables_dir))
