"""Named queries over the friend lists exported as API pages (``friend_lists``).

Pages follow the table null rules: a page with a null person is ignored, a
null friends array counts as empty and null elements are dropped.  A
person's pages, and repeated pages, merge into one set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofriends import operators as ops
from cofriends.operators import circles, communities, crowds, influence, network
from cofriends.plans.common import page_edges, pages_adjacency

WELCOME_ACCOUNT = "1"
DEFAULT_MIN_COMMON = 5
RECOMMENDATIONS_PER_PERSON = 10


def common_friends_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Common friends of every pair sharing anyone, over the exported pages."""
    return ops.common_friends(page_edges(spark, tables_dir))


def friend_sets_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's pages merged into one set, with the number of distinct pages."""
    pages = pages_adjacency(spark, tables_dir, keep=("page_id",))
    n_pages = (
        pages.select("person", "page_id").distinct().groupBy("person").agg(F.count(F.lit(1)).alias("n_pages"))
    )
    return ops.friend_sets(pages.select("person", "friends")).join(n_pages, "person").select(
        "person", "friends", "n_friends", "n_pages"
    )


def common_friend_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many friends each pair has in common, without the lists."""
    return ops.common_friend_counts(page_edges(spark, tables_dir))


def pairs_with_min_common(spark: SparkSession, tables_dir: str, k: int = DEFAULT_MIN_COMMON) -> DataFrame:
    """Pairs sharing at least ``k`` friends (default 5)."""
    return ops.pairs_with_min_common(page_edges(spark, tables_dir), k)


def common_friend_jaccard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlap of two friend sets relative to their union, for pairs sharing anyone."""
    edges = page_edges(spark, tables_dir)
    sizes = edges.groupBy("person").agg(F.count(F.lit(1)).alias("n_friends"))
    return ops.common_friend_jaccard(edges, sizes)


def common_friends_of_person(spark: SparkSession, tables_dir: str, person: str = WELCOME_ACCOUNT) -> DataFrame:
    """Everyone sharing a friend with ``person`` (default the welcome account)."""
    return ops.common_friends_of_person(page_edges(spark, tables_dir), person)


def friend_recommendations(
    spark: SparkSession, tables_dir: str, top: int = RECOMMENDATIONS_PER_PERSON
) -> DataFrame:
    """People you may know: the best ``top`` non-friends by shared friends."""
    return ops.friend_recommendations(page_edges(spark, tables_dir), top)


def approx_pair_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of pairs sharing a friend, and the exact wedge count."""
    return ops.approx_pair_count(page_edges(spark, tables_dir))


def friend_circles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circles of people connected through mutual friendships."""
    return circles.friend_circles(page_edges(spark, tables_dir))


def friend_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of pairs among each person's friends who know each other."""
    return circles.friend_clustering(page_edges(spark, tables_dir))


def friend_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities of people with many friendships inside and few to others."""
    return communities.friend_communities(page_edges(spark, tables_dir))


def friend_cores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How firmly everyone is tied into a group of mutual friends."""
    return network.friend_cores(page_edges(spark, tables_dir))


def influence_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People ranked by who lists them."""
    return influence.influence_rank(pages_adjacency(spark, tables_dir))


def reach_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many others everyone reaches in two and in three steps."""
    return influence.reach_sizes(pages_adjacency(spark, tables_dir))


def frequent_friend_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest sets of ids that at least five people list together."""
    return crowds.frequent_friend_sets(page_edges(spark, tables_dir), min_people=5)
