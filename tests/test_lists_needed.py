"""Queries on some people take up only the lists of those people."""

from __future__ import annotations

import datetime

import pytest
from builders import make_lines, make_pages

from cofriends.plans import group_queries

NOW = datetime.datetime(2026, 11, 1)
LISTS = {"100": ["7", "8"], "200": ["8", "9"], "300": ["7", "8"], "400": ["9"]}


@pytest.fixture
def unfolded(spark, tmp_path, monkeypatch):
    """Runs a query in which only 100, 200 and 500 matter, and names the people whose lists it turned into one row a friend."""
    make_lines(spark, [f"{p}, {' '.join(friends)}" for p, friends in LISTS.items()]).write.parquet(f"{tmp_path}/friend_lines.parquet")
    make_pages(spark, list(LISTS.items())).write.parquet(f"{tmp_path}/friend_lists.parquet")
    members = [(1, "choir", p) for p in ("100", "200", "500", None)]
    spark.createDataFrame(members, "roster_id long, roster_name string, person string").write.parquet(f"{tmp_path}/rosters.parquet")
    asked = [(1, "100", "200", NOW), (2, "100", "500", NOW), (3, "300", None, NOW)]
    spark.createDataFrame(asked, "request_id long, person_x string, person_y string, received_at timestamp").write.parquet(f"{tmp_path}/pair_requests.parquet")
    people, distinct_edges = set(), group_queries.ops.distinct_edges

    def seen(adjacency):
        people.update(r["person"] for r in adjacency.collect())
        return distinct_edges(adjacency)

    monkeypatch.setattr(group_queries.ops, "distinct_edges", seen)
    return lambda query: ([tuple(r) for r in getattr(group_queries, query)(spark, str(tmp_path)).collect()], people)


ANSWERS = {
    "roster_coverage": [(1, 3, 2, 3, 1)],
    "common_friends_all_rosters": [(1, "100", "200", ["8"])],
    "roster_invitations": [(1, 1, "8", 2)],
    "roster_common_friends_by_name": [("choir", 1, "100", "200", ["8"])],
    "roster_pair_intersections": [(1, "100", "200", ["8"], 1)],
    "mutual_friends_for_requests": [(1, "100", "200", ["8"], 1), (2, "100", "500", [], 0), (3, "300", None, None, None)],
}


@pytest.mark.parametrize("query", ANSWERS)
def test_only_lists_of_people_asked_about_are_unfolded(unfolded, query):
    rows, people = unfolded(query)
    assert sorted(rows) == ANSWERS[query] and people == {"100", "200"}
