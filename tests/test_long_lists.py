"""People with very long lists who belong to very many rosters: their lists are not copied into each."""

from __future__ import annotations

import re
from importlib import import_module
from itertools import combinations

import pytest
from builders import pair_map

from cofriends.operators import pairs

LONG, ROSTERS = 3000, 40
LISTS = {"hub": {str(i) for i in range(LONG)}} | {f"p{i}": {str(i), str(i + 1), "else"} for i in range(ROSTERS + 1)}
MEMBERS = {i: {"hub", f"p{i}", f"p{i + 1}", "unknown"} for i in range(ROSTERS)}
SHARED = {
    (i, a, b): sorted(LISTS[a] & LISTS[b])
    for i, people in MEMBERS.items()
    for a, b in combinations(sorted(people & LISTS.keys()), 2)
    if LISTS[a] & LISTS[b]
}


def small(rows) -> bool:
    """Two short lists a roster, and what the long one shares with them."""
    return len(rows) == 1 and rows[0] <= ROSTERS * 2 * 6


def test_recommendations_do_not_depend_on_how_lists_are_split(spark, monkeypatch):
    monkeypatch.setattr(pairs, "LONG_LIST", 4)
    lists = {f"p{i}": {f"p{(i * k) % 31}" for k in range(1, 2 + i % 9)} | {"all"} for i in range(30)}
    edges = spark.createDataFrame([(p, f) for p, friends in lists.items() for f in friends], "person string, friend string")
    expected = set()
    for p, friends in lists.items():
        best = sorted((-len(friends & lists[c]), c) for c in lists.keys() - friends - {p})[:3]
        expected |= {(p, rank, c, -n) for rank, (n, c) in enumerate(best, 1)}
    found = pairs.friend_recommendations(edges, top=3, block_size=7)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
    # Listers are moved by person, not one row for each pair of people.
    assert not re.search(r"hashpartitioning\(person#\d+, candidate#", found._jdf.queryExecution().executedPlan().toString())


@pytest.fixture
def split_lists(spark, monkeypatch):
    """People and their lists, with limits so low that some lists are long and some ids hubs; one id and one person are unknown."""
    monkeypatch.setattr(import_module("cofriends.operators.wedges"), "LONG_LIST", 5)
    lists = {f"p{i}": {f"p{(i * k) % 31}" for k in range(1, 2 + i % 9)} | {"all"} for i in range(30)}
    rows = [(p, f) for p, friends in lists.items() for f in sorted(friends)] + [("p1", None), ("p2", None), (None, "all")]
    return lists, spark.createDataFrame(rows, "person string, friend string")


def moves_pairs(found) -> bool:
    """Whether each pair of people is moved on its own."""
    return bool(re.search(r"hashpartitioning\(person_a#\d+, person_b#", found._jdf.queryExecution().executedPlan().toString()))


def test_common_friends_are_gathered_without_moving_pairs(split_lists):
    lists, edges = split_lists
    expected = {(a, b): sorted(lists[a] & lists[b]) for a, b in combinations(sorted(lists), 2)}
    found = pairs.common_friends(edges, block_size=7)
    assert pair_map(found) == expected and found.count() == len(expected) and not moves_pairs(found)
    strong = pairs.pairs_with_min_common(edges, 3, block_size=7)
    assert pair_map(strong) == {pair: friends for pair, friends in expected.items() if len(friends) > 2} and not moves_pairs(strong)


def test_overlap_of_lists_is_counted_without_moving_pairs(split_lists):
    lists, edges = split_lists
    sizes = edges.where("friend is not null").groupBy("person").count().withColumnRenamed("count", "n_friends")
    found = pairs.common_friend_jaccard(edges, sizes, block_size=7)
    expected = {(a, b, len(lists[a] & lists[b]), len(lists[a] | lists[b])) for a, b in combinations(sorted(lists), 2)}
    assert {tuple(r)[:4] for r in found.collect()} == expected and not moves_pairs(found)


def test_repeated_friends_are_gathered_without_moving_pairs(split_lists):
    lists, edges = split_lists
    found = pairs.common_friends_with_duplicates(edges.selectExpr("person", "friend", "if(friend = 'all', 2L, 1L) as n"), block_size=7)
    expected = {(a, b): sorted([*(lists[a] & lists[b]), "all", "all", "all"]) for a, b in combinations(sorted(lists), 2)}
    assert pair_map(found) == expected | {(p, p): ["all"] for p in lists} and not moves_pairs(found)
