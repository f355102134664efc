"""Graph operators: edges, the inverted index, pairing, rosters, requests, reports."""

from cofriends.operators.graph import (
    build_index,
    distinct_edges,
    distinct_index,
    friend_popularity,
    friend_sets,
    invert_edges,
    lister_counts,
    listing_counts,
    one_way_edges,
    person_out_degrees,
    reciprocal_pairs,
    self_listed_people,
)
from cofriends.operators.pairs import (
    approx_pair_count,
    collect_common_friends,
    common_friend_counts,
    common_friend_jaccard,
    common_friends,
    common_friends_of_mutuals,
    common_friends_of_person,
    common_friends_with_duplicates,
    friend_recommendations,
    hub_report,
    pairs_with_min_common,
    wedge_total,
)
from cofriends.operators.wedges import DEFAULT_BLOCK_SIZE, pair_up, wedges

__all__ = [
    "DEFAULT_BLOCK_SIZE",
    "approx_pair_count",
    "build_index",
    "collect_common_friends",
    "common_friend_counts",
    "common_friend_jaccard",
    "common_friends",
    "common_friends_of_mutuals",
    "common_friends_of_person",
    "common_friends_with_duplicates",
    "distinct_edges",
    "distinct_index",
    "friend_popularity",
    "friend_recommendations",
    "hub_report",
    "friend_sets",
    "invert_edges",
    "lister_counts",
    "listing_counts",
    "one_way_edges",
    "pair_up",
    "pairs_with_min_common",
    "person_out_degrees",
    "reciprocal_pairs",
    "self_listed_people",
    "wedge_total",
    "wedges",
]
