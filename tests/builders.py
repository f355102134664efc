"""Builders of small input tables, the sample lists, and their answer."""

from __future__ import annotations

import datetime
from pathlib import Path

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("value", StringType()),
        StructField("landed_at", TimestampType()),
    ]
)
PAGES_SCHEMA = StructType(
    [
        StructField("page_id", LongType()),
        StructField("person", StringType()),
        StructField("page_no", IntegerType()),
        StructField("friends", ArrayType(StringType())),
    ]
)
LANDED = datetime.datetime(2026, 11, 1, 12, 0, 0)

# The sample friend lists: two exported files, six people.
SAMPLE_FILES = {
    "friends_list1.txt": ["100, 200 300 400 500", "200, 100 300 400", "300, 100 200 400 500", "400, 100 200 300"],
    "friends_list2.txt": ["500, 100 300", "600, 100"],
}
SAMPLE_ANSWER = {
    ("100", "200"): ["300", "400"],
    ("100", "300"): ["200", "400", "500"],
    ("100", "400"): ["200", "300"],
    ("100", "500"): ["300"],
    ("200", "300"): ["100", "400"],
    ("200", "400"): ["100", "300"],
    ("200", "500"): ["100", "300"],
    ("200", "600"): ["100"],
    ("300", "400"): ["100", "200"],
    ("300", "500"): ["100"],
    ("300", "600"): ["100"],
    ("400", "500"): ["100", "300"],
    ("400", "600"): ["100"],
    ("500", "600"): ["100"],
}


def make_lines(spark, lines, file_name="exports/2026-11-01/friends-0.txt", landed_at=LANDED):
    """A friend_lines table holding ``lines`` in order, one file."""
    rows = [(file_name, i + 1, v, landed_at) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def make_files(spark, files: dict[str, list[str]]):
    """A friend_lines table from several files."""
    rows = []
    for name, lines in files.items():
        rows += [(name, i + 1, v, LANDED) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def make_pages(spark, pages):
    """A friend_lists table from ``(person, friends)`` pairs, one page each."""
    rows = [(i + 1, person, 1, friends) for i, (person, friends) in enumerate(pages)]
    return spark.createDataFrame(rows, PAGES_SCHEMA)


def pair_map(df) -> dict[tuple[str, str], list[str]]:
    return {(r["person_a"], r["person_b"]): list(r["common_friends"]) for r in df.collect()}


def write_text_files(folder: Path, files: dict[str, list[str]]) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text("\n".join(lines))
