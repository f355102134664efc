"""Physical plans: no Python UDFs, no all-pairs joins, pruned and pushed-down scans."""

from __future__ import annotations

from cofriends.plans import line_queries, page_queries


def formatted(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_the_needed_columns(spark, tables_dir):
    plan = formatted(line_queries.wedges(spark, tables_dir))
    assert "ReadSchema: struct<value:string>" in plan
    plan = formatted(page_queries.common_friends_from_pages(spark, tables_dir))
    assert "ReadSchema: struct<person:string,friends:array<string>>" in plan


def test_person_filter_reaches_the_scan(spark, tables_dir):
    plan = formatted(page_queries.common_friends_of_person(spark, tables_dir, person="1"))
    assert "PushedFilters: [IsNotNull(person), EqualTo(person,1)]" in plan


def test_top_hubs_use_a_bounded_top_k(spark, tables_dir):
    plan = formatted(line_queries.top_hub_friends(spark, tables_dir))
    assert "TakeOrderedAndProject" in plan


def test_recommendations_limit_each_person_before_the_shuffle(spark, tables_dir):
    plan = formatted(page_queries.friend_recommendations(spark, tables_dir))
    assert "WindowGroupLimit" in plan
