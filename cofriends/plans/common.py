"""Loaders shared by the named queries: tables of a folder turned into graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cofriends.operators import distinct_edges
from cofriends.sources import page_adjacency, parse_friend_lines, read_table
from cofriends.sources.lines import spread
from cofriends.sources.tables import FRIEND_LINES, FRIEND_LISTS, PAIR_REQUESTS, ROSTERS, SAVED_INDEX_LINES


def friend_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, FRIEND_LINES))


def friend_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, FRIEND_LISTS))


def rosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ROSTERS)


def pair_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PAIR_REQUESTS)


def saved_index_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SAVED_INDEX_LINES)


def line_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed friend lines as ``file_name, line_no, person, friends``; bad lines skipped."""
    return parse_friend_lines(friend_lines(spark, tables_dir), on_malformed="drop")


def line_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_edges(line_adjacency(spark, tables_dir))


def pages_adjacency(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Pages as ``[keep,] person, friends`` with the table null rules applied."""
    return page_adjacency(friend_lists(spark, tables_dir), keep)


def page_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_edges(pages_adjacency(spark, tables_dir))
