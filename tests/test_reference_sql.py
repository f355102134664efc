"""Each named query against its DuckDB reference SQL on the sf0.01 tables."""

from __future__ import annotations

import datetime
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from cofriends.plans import group_queries, line_queries, page_queries

SQL_DIR = Path(line_queries.__file__).resolve().parent
TABLES = ("friend_lines", "friend_lists", "rosters", "pair_requests", "saved_index_lines")
MODULES = (line_queries, page_queries, group_queries)


def _query(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def _normal(v):
    if isinstance(v, (list, tuple)):
        return tuple(_normal(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("sql_file", sorted(SQL_DIR.glob("*.sql")), ids=lambda p: p.stem)
def test_query_matches_reference_sql(spark, duck, tables_dir, sql_file):
    df = _query(sql_file.stem)(spark, tables_dir)
    rel = duck.execute(sql_file.read_text())
    names = [d[0] for d in rel.description]
    assert sorted(names) == sorted(df.columns)
    order = [names.index(c) for c in df.columns]
    expected = Counter(tuple(_normal(row[i]) for i in order) for row in rel.fetchall())
    got = Counter(tuple(_normal(row[c]) for c in df.columns) for row in df.collect())
    assert got == expected


def test_pair_estimate_is_within_two_percent(spark, duck, tables_dir):
    row = page_queries.approx_pair_count(spark, tables_dir).collect()[0]
    exact = page_queries.common_friends_from_pages(spark, tables_dir).count()
    wedges = duck.execute((SQL_DIR / "common_friend_counts.sql").read_text().replace(
        "SELECT a.person AS person_a, b.person AS person_b, count(*) AS n_common",
        "SELECT count(*) AS n",
    ).replace("GROUP BY a.person, b.person", "")).fetchall()[0][0]
    assert abs(row["n_pairs_estimate"] - exact) <= 0.02 * exact
    assert row["n_wedges"] == wedges
    assert row["n_wedges"] >= exact
