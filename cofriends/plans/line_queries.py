"""Named queries over the exported friend-list lines (``friend_lines``).

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame.  Malformed lines (fewer than two non-empty comma pieces)
are skipped here; the strict jobs in :mod:`cofriends.plans.jobs` fail on
them instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cofriends import operators as ops
from cofriends.operators import quality
from cofriends.plans import jobs
from cofriends.plans.common import friend_lines, line_adjacency, line_edges
from cofriends.sources import derive_roster as roster_of
from cofriends.sources import malformed_friend_lines as malformed_of

TOP_HUBS = 100
HUB_MIN_LISTERS = 10


def parse_friend_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows, one per well-formed line: ``file_name, line_no, person, friends``."""
    return line_adjacency(spark, tables_dir)


def malformed_friend_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine report of lines that cannot name a person and a list."""
    return malformed_of(friend_lines(spark, tables_dir)).select("file_name", "line_no", "value", "reason")


def invert_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``friend, person`` row per occurrence of an id in a list."""
    return ops.invert_edges(line_adjacency(spark, tables_dir))


def friend_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's lines merged into one sorted, deduplicated set."""
    return ops.friend_sets(line_adjacency(spark, tables_dir))


def derive_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everyone with a well-formed line, the roster that makes the roster method total."""
    return roster_of(line_adjacency(spark, tables_dir))


def wedges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per pair of people and a friend both list."""
    return ops.wedges(line_edges(spark, tables_dir))


def common_friends_lenient_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-pairs common friends of the well-formed lines, malformed ones set aside."""
    return jobs.lenient_common_friends_job(friend_lines(spark, tables_dir))


def formatted_result_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result lines in the order they are written, numbered from 1."""
    return jobs.numbered_result_lines(common_friends_lenient_job(spark, tables_dir))


def common_friends_of_mutuals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Common friends only for pairs who list each other."""
    edges = line_edges(spark, tables_dir)
    return ops.common_friends_of_mutuals(edges, ops.reciprocal_pairs(edges))


def reciprocal_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of distinct people who each list the other."""
    return ops.reciprocal_pairs(line_edges(spark, tables_dir))


def one_way_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that are not returned, and whether the friend has a line at all."""
    adjacency = line_adjacency(spark, tables_dir)
    return ops.one_way_edges(ops.distinct_edges(adjacency), roster_of(adjacency))


def friend_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed id: occurrences, distinct listers and the pairs it makes."""
    return ops.friend_popularity(line_adjacency(spark, tables_dir))


def top_hub_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred ids listed by the most people.

    The ordering with a limit runs as a per-task top-k merged once, so only
    a hundred rows per task are ever shuffled.
    """
    top = (
        ops.lister_counts(line_edges(spark, tables_dir))
        .orderBy(F.col("n_listers").desc(), F.col("friend").asc())
        .limit(TOP_HUBS)
    )
    # At most TOP_HUBS rows remain, so numbering them in one task is bounded.
    rank = F.row_number().over(Window.orderBy(F.col("n_listers").desc(), F.col("friend").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        "friend",
        F.col("n_listers").cast("long").alias("n_listers"),
        F.shiftright(F.col("n_listers") * (F.col("n_listers") - 1), 1).cast("long").alias("n_pairs"),
    )


def wedge_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row sizing the all-pairs job before it runs."""
    adjacency = line_adjacency(spark, tables_dir)
    return ops.wedge_total(adjacency, ops.distinct_edges(adjacency))


def hub_report(spark: SparkSession, tables_dir: str, min_listers: int = HUB_MIN_LISTERS) -> DataFrame:
    """Ids listed by at least ``min_listers`` people: listers, pairs made, pairs made alone."""
    return ops.hub_report(line_edges(spark, tables_dir), min_listers)


def person_out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person: lines, friend tokens and distinct friends."""
    return ops.person_out_degrees(line_adjacency(spark, tables_dir))


def self_listed_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People who list their own id, with how many such tokens."""
    return ops.self_listed_people(line_adjacency(spark, tables_dir))


def repeated_friend_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids one person lists more than once, twice-delivered files counted once."""
    return quality.repeated_friend_entries(friend_lines(spark, tables_dir))


def split_person_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People whose list is spread over several lines or files."""
    return quality.split_person_lines(friend_lines(spark, tables_dir))


def padded_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-digit ids written in more than one spelling through leading zeros."""
    return quality.padded_id_collisions(line_adjacency(spark, tables_dir))


def odd_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids holding anything but ASCII digits."""
    return quality.odd_ids(line_adjacency(spark, tables_dir))


def line_defects_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exported file: size, malformed lines, empty lists and CR endings."""
    return quality.line_defects_by_file(friend_lines(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose lines arrived more than once."""
    return quality.duplicate_deliveries(friend_lines(spark, tables_dir))


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that landed on a later day than the date in their name."""
    return quality.late_files(friend_lines(spark, tables_dir))


def repair_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every friend list with one spelling for each numeric id."""
    return jobs.repair_ids_job(friend_lines(spark, tables_dir))
