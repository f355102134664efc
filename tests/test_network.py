"""Cores, introductions, influence, reach, communities and id repair, against plain Python on small made-up graphs."""

from __future__ import annotations

import datetime
import functools
import random
from itertools import combinations

import pytest

from cofriends.operators import  network
from cofriends.operators.graph import lists_in_parts


def edges_of(spark, graph):
    return spark.createDataFrame([(p, f) for p, fs in graph.items() for f in fs], "person string, friend string")


def lists_of(spark, graph):
    return spark.createDataFrame([(p, list(fs) * 2) for p, fs in graph.items()], "person string, friends array<string>")


@pytest.fixture(scope="module")
def graph():
    rng = random.Random(11)
    listed = {str(p): {str(rng.randrange(45)) for _ in range(rng.choice((0, 2, 4, 12)))} for p in range(40)}
    listed["hub"] = {str(p) for p in range(45)} | {"hub"}
    listed["alone"] = {"alone"}
    # A chain longer than the passes between two stored states.
    listed |= {f"c{i}": {f"c{i - 1}", f"c{i + 1}"} for i in range(1, 14)} | {"c0": {"c1"}, "c14": {"c13"}}
    return listed


@pytest.fixture(scope="module")
def mutual(graph):
    links = {p: {f for f in fs if f != p and p in graph.get(f, ())} for p, fs in graph.items()}
    return {p: fs for p, fs in links.items() if fs}


def steps_between(mutual, start):
    found, front, steps = {start: 0}, [start], 0
    while front:
        steps += 1
        front = sorted({f for p in front for f in mutual.get(p, ())} - set(found))
        found |= dict.fromkeys(front, steps)
    return found


def test_cores_match_pruning_by_hand(spark, graph, mutual):
    core, k = {}, 1
    while len(core) < len(mutual):
        left = set(mutual) - set(core)
        while weak := {p for p in left if len(mutual[p] & left) <= k}:
            left -= weak
            core |= dict.fromkeys(weak, k)
        k += 1
    got = {r[0]: (r[1], r[2]) for r in network.friend_cores(edges_of(spark, graph)).collect()}
    assert got == {p: (len(mutual[p]), core[p]) for p in mutual}


def test_introductions_take_the_fewest_steps(spark, graph, mutual):
    asked = [("c0", "c14"), ("c3", "c2"), ("c5", "5"), ("5", None), ("x", "x"), ("x", "5"), ("hub", "3"), ("c14", "c0")]
    asked += [(str(a), str(a + 7)) for a in range(30)]
    table = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(asked)], "request_id long, person_x string, person_y string")
    rows = {r["request_id"]: r for r in network.introduction_paths(table, edges_of(spark, graph)).collect()}
    assert len(rows) == len(asked)
    for i, (x, y) in enumerate(asked):
        steps, path = steps_between(mutual, x).get(y), rows[i]["path"]
        assert rows[i]["n_steps"] == steps
        if steps is None:
            assert path is None
        else:
            assert (path[0], path[-1], len(path)) == (x, y, steps + 1)
            assert all(b in mutual[a] for a, b in zip(path, path[1:]))


def sets_by_intersection(graph, min_people):
    """Every set that some people have in common, grown list by list; those within a larger frequent one go."""
    shared = set()
    for listed in map(frozenset, graph.values()):
        shared |= {listed} | {s & listed for s in shared}
    frequent = {s: n for s in shared if len(s) > 1 and (n := sum(s <= set(fs) for fs in graph.values())) >= min_people}
    return {(tuple(sorted(s)), n) for s, n in frequent.items() if not any(s < other for other in frequent)}


def test_long_lists_are_kept_in_a_few_arrays(spark):
    listed = [("hub", str(i)) for i in range(100)] + [("few", "a"), ("few", "b"), ("one", "a")]
    rows = lists_in_parts(spark.createDataFrame(listed, "person string, friend string"), "person", "friend", "friend", longest=20).collect()
    assert sorted((r["person"], r["n"]) for r in rows if r["person"] != "hub") == [("few", 2), ("one", 1)]
    hub = [r for r in rows if r["person"] == "hub"]
    assert 2 <= len(hub) <= 5 and {r["n"] for r in hub} == {100}
    assert sorted((r["person"], f) for r in rows for f in r["items"]) == sorted(listed)
