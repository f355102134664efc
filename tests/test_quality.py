"""Data-quality rules on values at the edge of their definitions."""

from __future__ import annotations

import re

from builders import make_files

from cofriends.functions import is_ascii_digits
from cofriends.operators.graph import friend_popularity
from cofriends.operators.quality import late_files, repeated_friend_entries
from cofriends.sources.lines import spread


def test_ids_ending_in_a_line_break_are_not_plain_digits(spark):
    ids = ["12", "12\n", "12\r", "12\u0085", "12 ", "", "１２"]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(ids)], "n int, id string")
    assert [r["n"] for r in rows.where(is_ascii_digits("id")).collect()] == [0]


def test_file_names_without_a_date_are_not_late(spark):
    lines = make_files(spark, {"elsewhere.txt": ["1, 2"], "exports/2026-10-30/friends-0.txt": ["1, 2"]})
    assert [(r["file_name"], r["days_late"]) for r in late_files(lines).collect()] == [("exports/2026-10-30/friends-0.txt", 2)]


def test_pair_counts_are_whole_numbers(spark):
    lines = spark.createDataFrame([(str(i), ["7"]) for i in range(5)], "person string, friends array<string>")
    row = friend_popularity(lines).first()
    assert row["n_pairs"] == 10 and dict(friend_popularity(lines).dtypes)["n_pairs"] == "bigint"


def test_repeated_entries_are_counted_without_moving_file_names(spark):
    lines = make_files(spark, {"a": ["1, 7 8 7 7", "1, 8 9", "2, 7", "3, "], "b": ["1, 7", "2, 5 5"]})
    found = repeated_friend_entries(lines.union(lines.where("file_name = 'a'")))
    assert sorted(tuple(r) for r in found.collect()) == [("1", "7", 4, 2), ("1", "8", 2, 2), ("2", "5", 2, 1)]
    moved = re.findall(r"hashpartitioning\(person[^)]*\)", found._jdf.queryExecution().executedPlan().toString())
    assert moved and not any("file_name" in keys for keys in moved)


def test_each_part_of_a_large_input_is_dealt_out_to_several_tasks(spark):
    parts = 2 * spark.sparkContext.defaultParallelism
    rows = spark.range(0, 1000, 1, parts)
    assert spread(rows).rdd.getNumPartitions() >= 4 * parts and spread(rows).count() == 1000
